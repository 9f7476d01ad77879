"""Compares a Spark result with that of a SQL statement, whatever the order of the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, (int, float, decimal.Decimal))
                  else float(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(_norm(v) for v in r) for r in rows]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(spark_df: DataFrame, con, sql: str) -> None:
    """The Spark result and the SQL result hold the same columns and the same rows."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    s_sorted, d_sorted = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    for s_row, d_row in zip(s_sorted, d_sorted):
        assert all(_same(a, b) for a, b in zip(s_row, d_row)), f"{s_row} != {d_row}"
