"""Typed reads: a stored table must have its documented columns and types."""

from __future__ import annotations

import pytest

from orderlens.plans import quality
from orderlens.sources.model import SchemaMismatch, read_table


def test_a_table_with_a_wrong_type_fails_the_read(spark, tmp_path):
    root = tmp_path / "model"
    root.mkdir()
    spark.createDataFrame([("P01", "x", "x", 1)],
                          "raw_name string, product_name string, product_id string, tier int"
                          ).write.parquet(str(root / "product_lookup.parquet"))
    with pytest.raises(SchemaMismatch, match="wrong type"):
        read_table(spark, str(root), "product_lookup")


def test_a_table_with_a_missing_column_fails_the_read(spark, tmp_path):
    root = tmp_path / "model"
    root.mkdir()
    spark.createDataFrame([("AAA",)], "alpha3 string").write.parquet(
        str(root / "country_lookup.parquet"))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, str(root), "country_lookup")


def test_a_rewritten_table_is_checked_again(spark, tmp_path):
    root = tmp_path / "model"
    root.mkdir()
    path = str(root / "country_lookup.parquet")
    spark.createDataFrame([("AAA", "AA")], "alpha3 string, alpha2 string").write.parquet(path)
    assert read_table(spark, str(root), "country_lookup").count() == 1
    spark.createDataFrame([("AAA", 1)], "alpha3 string, alpha2 int").write.mode(
        "overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(root), "country_lookup")


def test_integrity_checks_shuffle_whole_orders_once(spark, sf):
    plan = quality.model_integrity_checks(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    # One scan of the orders for the checks of each order, and one for those of their customers.
    assert len([line for line in plan.splitlines() if "Relation [order_id" in line and "usd_price" in line]) == 2
