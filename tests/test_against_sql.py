"""Every analysis that has a cross-check SQL statement returns the same rows as that SQL.

An analysis ``name`` in a plans module may carry ``NAME_SQL``, a DuckDB statement over the
stored tables that states what it returns.  The test runs both on the same tables.
"""

from __future__ import annotations

import importlib
import inspect

import pytest

from sqlcompare import assert_same_rows

MODULES = ("orderlens.plans.sales", "orderlens.plans.products", "orderlens.plans.customers",
           "orderlens.plans.regions", "orderlens.plans.quality", "orderlens.plans.feeds",
           "orderlens.plans.mart", "orderlens.plans.lifecycle", "orderlens.plans.reconciliation")


def _pairs():
    for mod_name in MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod_name and isinstance(sql, str):
                yield pytest.param(fn, sql, id=name)


@pytest.mark.parametrize("query, sql", list(_pairs()))
def test_matches_sql(spark, sf, duck, query, sql):
    assert_same_rows(query(spark, sf), duck, sql)
