"""The streaming feed jobs: late rows, corrections, side output and restarts."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from orderlens.streaming import feeds as S

ORDER_SCHEMA = ("batch_id bigint, ingested_at timestamp_ntz, order_id string, "
                "customer_id string, order_ts string, product_id string, product_name string, "
                "usd_price string, order_channel string")

# Made-up feed batches: a correction that moves an order to another day, a late order, an
# older version that arrives after a newer one, and a row with an unreadable price.
BATCHES = [
    [(0, dt.datetime(2025, 12, 2, 9), "ord_a", "cus_1", "12/1/25", "P01", "ilex phone 15",
      "10.00", "mobile"),
     (0, dt.datetime(2025, 12, 2, 9), "ord_b", "cus_2", "2025-12-02", "P01", "Ilex Phone 15",
      "5.00", "desktop"),
     (0, dt.datetime(2025, 12, 2, 9), "ord_c", "cus_3", "12/2/25", "P01", "x", "N/A", "mobile")],
    [(1, dt.datetime(2025, 12, 6, 9), "ord_a", "cus_1", "12/3/25", "P01", "ilex phone 15",
      "20.00", "mobile"),
     (1, dt.datetime(2025, 12, 6, 9), "ord_d", "cus_4", "01-Oct-2025", "P01", "Ilex Phone 15",
      "7.00", "mobile")],
    [(2, dt.datetime(2025, 12, 1, 9), "ord_b", "cus_2", "2025-12-02", "P01", "Ilex Phone 15",
      "99.00", "desktop")],
]


def _lookup(spark):
    return spark.createDataFrame([("ilex phone 15", "Ilex Phone 15", "P01", "premium")],
                                 "raw_name string, product_name string, product_id string, "
                                 "tier string")


def _daily(spark, out):
    return {r.order_day: (r.orders, r.revenue) for r in S.daily_sales(spark, out).collect()}


def test_order_stream_keeps_latest_versions_and_moves_corrected_days(spark, tmp_path):
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    lookup = _lookup(spark)
    for rows in BATCHES:
        spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.catch_up_orders(spark, source, lookup, out)
    current = {r.order_id: r for r in S.current_orders(spark, out).collect()}
    assert set(current) == {"ord_a", "ord_b", "ord_d"}
    assert current["ord_a"].order_ts == dt.date(2025, 12, 3)
    assert current["ord_a"].usd_price == decimal.Decimal("20.00")
    assert current["ord_b"].usd_price == decimal.Decimal("5.00")
    assert current["ord_d"].order_ts == dt.date(2025, 10, 1)
    expected = {dt.date(2025, 12, 2): (1, decimal.Decimal("5.00")),
                dt.date(2025, 12, 3): (1, decimal.Decimal("20.00")),
                dt.date(2025, 10, 1): (1, decimal.Decimal("7.00"))}
    assert _daily(spark, out) == expected
    rejected = S.quarantine(spark, out).collect()
    assert [(r.order_id, r.reason) for r in rejected] == [("ord_c", "invalid usd_price")]

    # A stop after the last micro-batch ran but before it committed: it runs again on
    # restart and must neither lose nor double any row.
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    versions_before = spark.read.parquet(os.path.join(out, "versions")).count()
    S.catch_up_orders(spark, source, lookup, out)
    assert spark.read.parquet(os.path.join(out, "versions")).count() == versions_before
    assert _daily(spark, out) == expected


def test_status_stream_never_lets_an_older_state_win(spark, tmp_path):
    schema = ("batch_id bigint, updated_at timestamp_ntz, order_id string, ship_ts string, "
              "delivery_ts string, refund_ts string, is_refunded int")
    late = dt.datetime(2025, 12, 9)
    early = dt.datetime(2025, 12, 3)
    batches = [[(0, late, "ord_a", "12/2/25", "12/5/25", None, 0),
                (0, late, "ord_a", "12/2/25", "12/5/25", "12/8/25", 1),
                (0, early, None, "12/2/25", None, None, 0)],
               [(1, early, "ord_a", "12/2/25", None, None, 0),
                (1, early, "ord_b", "", "pending", None, None)]]
    source, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        S.catch_up_status(spark, source, out)
    current = {r.order_id: r for r in S.current_status(spark, out).collect()}
    assert set(current) == {"ord_a"}
    assert current["ord_a"].is_refunded == 1
    assert current["ord_a"].refund_ts == dt.date(2025, 12, 8)
    reasons = sorted(r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert reasons == ["missing is_refunded", "missing order_id"]
