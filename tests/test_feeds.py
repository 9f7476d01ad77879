"""The write jobs of the daily refresh: complete outputs, reruns that change nothing, and
lookups that fail loudly on a conflicting key."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlens.operators import cleaning as C
from orderlens.plans import feeds
from orderlens.sources.model import Model


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_refresh_writes_a_readable_model_and_reruns_unchanged(spark, data_root, tmp_path):
    root = str(data_root / "sf0.001")
    out = str(tmp_path / "refresh")
    first = {r.table_name: r.rows for r in feeds.run_daily_refresh(spark, root, out).collect()}
    merged = Model(spark, f"{out}/model")
    orders_once = _rows(merged.table("shop_orders"))
    assert first["model/shop_orders"] == len(orders_once)
    assert first["model/shop_orders"] == merged.table("shop_orders").select("order_id").distinct().count()
    assert _rows(merged.table("shop_orders")) == _rows(feeds.merge_orders(spark, root))
    assert _rows(feeds.read_month_kpis(spark, f"{out}/monthly_kpis")) == _rows(
        feeds.incremental_monthly_kpis(spark, root))
    assert first["ingest/orders_quarantine"] == feeds.quarantined_orders(spark, root).count()
    again = {r.table_name: r.rows for r in feeds.run_daily_refresh(spark, root, out).collect()}
    assert again == first
    assert _rows(Model(spark, f"{out}/model").table("shop_orders")) == orders_once
    assert first["date_dim"] == first["model/shop_orders"]
    assert sum(name.startswith("reports/") for name in first) == 31


def test_monthly_kpis_keep_months_that_the_feed_does_not_touch(spark, tmp_path):
    # Made-up orders: one moves from March to April, one is new in April, February stays.
    orders = "order_id string, order_ts date, usd_price decimal(12,2)"
    def rows(*found):
        return spark.createDataFrame([(i, dt.date(2024, m, 5), Decimal(p)) for i, m, p in found], orders)

    stored = rows(("a", 2, 10), ("b", 3, 20))
    incoming, merged = rows(("b", 4, 30), ("c", 4, 50)), rows(("a", 2, 10), ("b", 4, 30), ("c", 4, 50))
    path = str(tmp_path / "kpis")
    marked = feeds.month_kpis(stored).withColumn("orders", F.lit(77).cast("bigint"))
    feeds.write_month_kpis(marked, path)
    for _ in range(2):
        feeds.refresh_month_kpis(path, stored, incoming, merged)
        found = {r.order_month_start.month: (r.orders, r.aov) for r in feeds.read_month_kpis(spark, path).collect()}
        assert found == {2: (77, 10.0), 4: (2, 40.0)}


def test_quarantine_names_a_reason_for_each_rejected_row(spark):
    # Made-up feed rows covering each way a raw order can be rejected.
    when = dt.datetime(2025, 12, 2, 8, 0)
    rows = [(1, when, None, "cus_a", "12/1/25", "P01", "Ilex Phone 15", "10.00", "mobile"),
            (1, when, "ord_b", " ", "12/1/25", "P01", "Ilex Phone 15", "10.00", "mobile"),
            (1, when, "ord_c", "cus_c", "12/1/25", "P01", "Ilex Phone 15", "-3.00", "mobile"),
            (1, when, "ord_d", "cus_d", "12/1/25", "P01", "Ilex Phone 15", "N/A", "mobile"),
            (1, when, "ord_e", "cus_e", "12/1/25", "P01", "Ilex Phone 15", "1.234", "mobile"),
            (1, when, "ord_f", "cus_f", "bad", "P01", "x", "$1,234.50", " Mobile ")]
    feed = spark.createDataFrame(rows, "batch_id bigint, ingested_at timestamp_ntz, "
                                       "order_id string, customer_id string, order_ts string, "
                                       "product_id string, product_name string, "
                                       "usd_price string, order_channel string")
    lookup = spark.createDataFrame([("ilex phone 15", "Ilex Phone 15", "P01", "premium")],
                                   "raw_name string, product_name string, product_id string, "
                                   "tier string")
    checked = {r.order_id: r for r in feeds.check_orders(feed, lookup).collect()}
    assert checked[None].reason == "missing order_id"
    assert checked["ord_b"].reason == "missing customer_id"
    assert {checked[k].reason for k in ("ord_c", "ord_d", "ord_e")} == {"invalid usd_price"}
    ok = checked["ord_f"]
    assert ok.reason is None and ok.order_ts is None and str(ok.usd_price) == "1234.50"
    assert ok.order_channel == "mobile" and ok.product_name == "x"


def test_latest_version_wins_and_full_repeats_count_once(spark):
    t1, t2 = dt.datetime(2025, 12, 1), dt.datetime(2025, 12, 5)
    df = spark.createDataFrame(
        [("a", t1, 1, 5), ("a", t2, 2, 7), ("a", t2, 2, 7), ("b", t1, 3, 1), ("b", t1, 4, 2)],
        "k string, at timestamp_ntz, batch bigint, v int")
    got = {r.k: (r.batch, r.v) for r in feeds.latest(df, "k", ["at", "batch"],
                                                     ["k", "at", "batch", "v"]).collect()}
    assert got == {"a": (2, 7), "b": (4, 2)}


def test_conflicting_lookup_key_fails_the_job(spark):
    lookup = spark.createDataFrame([("USA", "US"), ("usa ", "UM"), ("CAN", "CA")],
                                   "alpha3 string, alpha2 string")
    feed = spark.createDataFrame([("cus_1", "usa")], "user_id string, country_code string")
    with pytest.raises(PySparkException, match="conflicting country lookup key"):
        C.standardize_country(feed, "country_code", C.country_codes(lookup)).collect()


def test_repeated_lookup_rows_count_once(spark):
    lookup = spark.createDataFrame([("USA", "US"), ("USA", "US"), ("CAN", "CA")],
                                   "alpha3 string, alpha2 string")
    feed = spark.createDataFrame([("cus_1", " usa"), ("cus_2", "fr"), ("cus_3", None)],
                                 "user_id string, country_code string")
    got = dict(C.standardize_country(feed, "country_code", C.country_codes(lookup))
               .select("user_id", "country_code").collect())
    assert got == {"cus_1": "US", "cus_2": "FR", "cus_3": None}


def test_tables_with_conflicting_lookups_fail_the_cleaning_jobs(spark, data_root):
    odd = str(data_root / "odd")
    with pytest.raises(PySparkException, match="conflicting product"):
        feeds.ingest_landing_orders(spark, odd).collect()
    with pytest.raises(PySparkException, match="conflicting country lookup key"):
        feeds.ingest_landing_customers(spark, odd).collect()
