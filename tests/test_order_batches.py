"""Each load batch of the order feed is merged at most once, whatever happens to a run."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from orderlens.plans import feeds
from orderlens.sources.model import SCHEMAS, Model

DAY = dt.date(2025, 12, 1)


def model(spark, root, sent: list[tuple[int, str, str]]) -> Model:
    """A made-up model with one stored order and a feed of (batch, order, price)."""
    feed = [(batch, dt.datetime(2025, 12, 2 + batch), order, "c", "12/1/25", "P1", "A", price, "mobile")
            for batch, order, price in sent]
    rows = {"shop_orders": [("kept", "c", DAY, "P1", "A", decimal.Decimal("1.00"), None)] * 2,
            "product_lookup": [("A", "A", "P1", "premium")], "landing_orders": feed}
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return Model(spark, str(root))


def prices(spark, out) -> dict[str, str]:
    return {r["order_id"]: str(r["usd_price"]) for r in feeds.read_merged_orders(spark, out).collect()}


def test_an_old_feed_changes_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    assert feeds.apply_order_feed(model(spark, tmp_path / "a", [(0, "x", "5.00"), (0, "kept", "2.00")]), out)
    assert prices(spark, out) == {"kept": "2.00", "x": "5.00"}
    assert feeds.apply_order_feed(model(spark, tmp_path / "b", [(0, "x", "5.00"), (1, "x", "7.00")]), out)
    assert prices(spark, out) == {"kept": "2.00", "x": "7.00"}
    assert not feeds.apply_order_feed(model(spark, tmp_path / "a2", [(0, "x", "5.00")]), out)
    assert prices(spark, out) == {"kept": "2.00", "x": "7.00"}


def test_a_merge_stopped_before_its_commit_is_repeated(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    feeds.apply_order_feed(model(spark, tmp_path / "a", [(0, "x", "5.00")]), out)
    later = model(spark, tmp_path / "b", [(1, "x", "7.00"), (1, "y", "3.00")])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.DataFrame.coalesce", stop)
        patch.setattr("pyspark.sql.classic.dataframe.DataFrame.coalesce", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            feeds.apply_order_feed(later, out)
    assert prices(spark, out) == {"kept": "1.00", "x": "5.00"}
    assert feeds.apply_order_feed(later, out)
    assert prices(spark, out) == {"kept": "1.00", "x": "7.00", "y": "3.00"}
