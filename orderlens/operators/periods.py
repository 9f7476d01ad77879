"""Comparisons with the previous period present in the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_previous(df: DataFrame, cols: list[str], order: list[str],
                 by: list[str] | None = None) -> DataFrame:
    """Add ``prev_<col>``: the value on the previous row present, per ``by`` ordered by ``order``.

    The previous row is the latest earlier period that has data, not the calendar period
    before: a year or quarter without orders is skipped rather than counted as zero.  Called
    on rows already reduced to one per period (and entity), so an unpartitioned window here
    sorts a handful of rows.
    """
    w = Window.partitionBy(*(by or [])).orderBy(*order)
    return df.withColumns({f"prev_{c}": F.lag(c).over(w) for c in cols})


def season(day: Column) -> Column:
    """Northern-hemisphere season of a date: Winter is December to February."""
    m = F.month(day)
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").when(m.isNotNull(), "Autumn"))
