"""Customers over time, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import lifecycle, products, reconciliation
from orderlens.sources.model import SCHEMAS


def _write(spark, root, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _order(order: str, customer: str, day: str | None, product: str, price: str) -> tuple:
    day = day and dt.date.fromisoformat(day)
    return (order, customer, day, product, product, Decimal(price), "mobile")


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is not None, str(v)) for v in r])


def test_customer_periods_have_no_gaps(spark, tmp_path):
    """Made-up changes: one joins and leaves the programme, one is resent, two come at the same time."""
    first, second, third = (dt.datetime(2025, 12, d) for d in (2, 3, 4))
    root = _write(
        spark, tmp_path,
        shop_customers=[("a", "FR", 0, "", None), ("still", "FR", 1, None, None)],
        country_lookup=[("FRA", "FR")],
        landing_customers=[
            (2, second, "a", "fra ", 0, "", None), (1, first, "a", "FRA", 1, "", None), (1, first, "a", "FRA", 1, "", None),
            (3, third, "a", "FR", 0, None, None), (1, first, "new", "DE", 0, "email", "mobile"),
            (2, first, "new", "DE", 1, "email", "mobile"), (3, second, "new", "DE", 1, "email", "mobile")])
    history = lifecycle.customer_history(spark, root)
    assert _rows(history) == _rows(spark.createDataFrame([
        ("a", "FR", 0, "", None, None, first, False), ("a", "FR", 1, "", None, first, second, False),
        ("a", "FR", 0, "", None, second, third, False), ("a", "FR", 0, None, None, third, None, True),
        ("still", "FR", 1, None, None, None, None, True), ("new", "DE", 1, "email", "mobile", first, None, True),
    ], history.schema))
    then = lifecycle.customers_as_of(history, dt.datetime(2025, 12, 2, 12)).select("user_id", "is_loyalty_member")
    assert _rows(then) == [("a", 1), ("new", 1), ("still", 1)]
    before = lifecycle.customers_as_of(history, dt.datetime(2025, 1, 1)).select("user_id", "is_loyalty_member")
    assert _rows(before) == [("a", 0), ("still", 1)]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Made-up orders of three years: a repeated one, an undated one, a tie between tiers and a gap year."""
    orders = [
        _order("1", "a", "2022-01-05", "P1", "10"), _order("1", "a", "2022-01-05", "P1", "10"),
        _order("2", "a", "2022-08-05", "P2", "10"), _order("3", "a", "2023-02-01", "P2", "4"),
        _order("4", "b", "2022-02-05", "P1", "30"), _order("5", "b", "2024-01-05", "P1", "5"),
        _order("6", "c", None, "P1", "99"), _order("7", "c", "2023-03-05", "P9", "7"), _order("8", "c", "2023-03-09", "P2", "1")]
    return _write(
        spark, tmp_path_factory.mktemp("shop"), shop_orders=orders,
        shop_customers=[("a", "FR", 1, "", None), ("b", "FR", 0, "", None), ("c", "FR", 0, None, None)],
        product_lookup=[("p1", "P1", "P1", "premium"), ("p2", "P2", "P2", "budget"), ("P2", "P2", "P2", "budget")])


def test_tier_moves(spark, shop):
    assert _rows(lifecycle.tier_migration(spark, shop)) == [
        (2022, "budget", "budget", 1, 100.0), (2022, "premium", None, 1, 100.0), (2023, "budget", None, 2, 100.0)]


def test_value_of_won_customers(spark, shop):
    found = lifecycle.acquisition_value(spark, shop)
    first = [tuple(r)[2:] for r in found.where("marketing_channel = ''").orderBy("quarters_since").collect()]
    assert [(r[0], r[2], str(r[3]), r[4]) for r in first] == [
        (0, 2, "40.00", 20.0), (1, 0, "0.00", 20.0), (2, 1, "10.00", 25.0), (3, 0, "0.00", 25.0), (4, 1, "4.00", 27.0),
        (5, 0, "0.00", 27.0), (6, 0, "0.00", 27.0), (7, 0, "0.00", 27.0), (8, 1, "5.00", 29.5)]
    assert found.where("marketing_channel IS NULL").count() == 5
    assert found.agg(F.sum("revenue")).first()[0] == Decimal("67.00")


def test_revenue_bridge(spark, shop):
    effects = {r[0]: tuple(map(float, r[1:])) for r in products.revenue_bridge(spark, shop, base=2022, year=2023).collect()}
    # Three orders in both years, so demand is unchanged.
    assert effects == {"P1": (40.0, 0.0, 0.0, -40.0, 0.0), "P2": (10.0, 5.0, 0.0, 10.0, -15.0), "P9": (0.0, 7.0, 0.0, 7.0, 0.0)}


def test_return_scores_order_customers_and_ignore_the_scored_year(spark, sf, tmp_path):
    scored = lifecycle.return_likelihood(spark, sf).collect()
    orders = spark.read.parquet(f"{sf}/shop_orders.parquet")
    came = {r[0] for r in orders.where("year(order_ts) = 2025").select("customer_id").distinct().collect()}
    back = [r["score"] for r in scored if r["user_id"] in came]
    gone = [r["score"] for r in scored if r["user_id"] not in came]
    right = sum((b > g) + (b == g) / 2 for b in back for g in gone)
    assert len(scored) > 1000 and right / (len(back) * len(gone)) >= 0.75

    orders.where("order_ts < '2025-01-01'").write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.read.parquet(f"{sf}/shop_customers.parquet").write.parquet(f"{tmp_path}/shop_customers.parquet")
    again = {r["user_id"]: r["score"] for r in lifecycle.return_likelihood(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({r["user_id"]: r["score"] for r in scored}, abs=1e-6)


def test_one_year_of_orders_gives_equal_scores(spark, tmp_path):
    root = _write(spark, tmp_path, shop_orders=[_order("1", "a", "2024-01-05", "P1", "10")], shop_customers=[("a", "FR", 1, "", None)])
    assert _rows(lifecycle.return_likelihood(spark, root)) == [("a", 1, 0.5)]


def test_feed_changes_add_up(spark, sf):
    rows = reconciliation.feed_reconciliation(spark, sf)
    outcomes = " + ".join(reconciliation.OUTCOMES)
    assert rows.count() and rows.where(f"rows_received != {outcomes}").count() == 0
    for feed in ("orders", "status", "customers"):
        sent = spark.read.parquet(f"{sf}/landing_{feed}.parquet").count()
        assert rows.where(F.col("feed") == feed).agg(F.sum("rows_received")).first()[0] == sent
