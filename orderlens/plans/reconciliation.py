"""What the feeds change: the outcome of every feed row, and the months whose figures are restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.operators import cleaning as C
from orderlens.plans import feeds
from orderlens.sources.folders import work_folder
from orderlens.sources.model import SCHEMAS, Model

# -- feed_reconciliation -------------------------------------------------------------------

OUTCOMES = ["resent", "rejected", "superseded", "replaced", "inserted"]


def _outcomes(feed: DataFrame, key: str, reason: Column, version: list[Column], stored: DataFrame) -> DataFrame:
    """Rows received and their outcomes per load batch of one feed.

    ``version`` orders the versions of a key and ends with the batch; ``stored`` has the keys that the
    model already holds. Rows are first reduced to one per key and batch, so a key that is sent over and
    over stays small.
    """
    sent = feed.groupBy(*feed.columns).agg(F.count("*").alias("sent"))
    sent = sent.select(F.col(key).alias("key"), "batch_id", "sent", reason.isNotNull().alias("bad"),
                       F.struct(*version).alias("version"))
    per_key = sent.groupBy("key", "batch_id", "bad").agg(
        F.sum("sent").alias("rows"), F.count("*").alias("different"), F.max("version").alias("version"))
    newest = F.max("version").over(Window.partitionBy("key", "bad"))
    per_key = per_key.withColumn("kept", (~F.col("bad") & (F.col("version") == newest)).cast("int"))
    known = stored.select(F.col(key).alias("known")).distinct()
    met = per_key.join(known, F.col("key") == F.col("known"), "left")
    is_known = F.col("known").isNotNull()
    return met.groupBy("batch_id").agg(
        F.sum("rows").alias("rows_received"), F.sum(F.col("rows") - F.col("different")).alias("resent"),
        F.sum(F.when(F.col("bad"), F.col("different")).otherwise(0)).alias("rejected"),
        F.sum(F.when(~F.col("bad"), F.col("different") - F.col("kept")).otherwise(0)).alias("superseded"),
        F.sum(F.when(is_known, F.col("kept")).otherwise(0)).alias("replaced"),
        F.sum(F.when(~is_known, F.col("kept")).otherwise(0)).alias("inserted"))


def reconcile_feeds(m: Model) -> DataFrame:
    """One row per feed and load batch: the rows received, each counted under exactly one outcome."""
    status = m.table("landing_status")
    dates = {c: feeds.parse_date(F.col(c)) for c in ("ship_ts", "delivery_ts", "refund_ts")}
    progress = feeds.stage((F.col("is_refunded") == 1) | dates["refund_ts"].isNotNull(),
                           dates["delivery_ts"].isNotNull(), dates["ship_ts"].isNotNull())
    arrival, updated, batch = F.col("ingested_at"), F.col("updated_at"), F.col("batch_id")
    parts = {
        "orders": _outcomes(m.table("landing_orders"), "order_id", feeds.order_reason(), [arrival, batch],
                            m.table("shop_orders")),
        "status": _outcomes(status, "order_id", feeds.status_reason(), [updated, progress.alias("progress"), batch],
                            m.table("order_status")),
        "customers": _outcomes(m.table("landing_customers"), "user_id", F.lit(None), [updated, batch],
                               m.table("shop_customers")),
    }
    rows = None
    for name, part in parts.items():
        part = part.select(F.lit(name).alias("feed"), "batch_id", "rows_received", *OUTCOMES)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Write the outcomes of all feed rows per load batch to a new folder and read them back."""
    out = work_folder(spark, "feed-reconciliation")
    reconcile_feeds(Model(spark, root)).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def _outcomes_sql(feed: str, key: str, bad: str, order: str, stored: str, stored_key: str) -> str:
    return f"""
SELECT '{feed.removeprefix('landing_')}' AS feed, batch_id, count(*) AS rows_received,
       count(*) FILTER (copy > 1) AS resent, count(*) FILTER (copy = 1 AND bad) AS rejected,
       count(*) FILTER (copy = 1 AND NOT bad AND place > 1) AS superseded,
       count(*) FILTER (copy = 1 AND NOT bad AND place = 1 AND known) AS replaced,
       count(*) FILTER (copy = 1 AND NOT bad AND place = 1 AND NOT known) AS inserted
FROM (SELECT *, row_number() OVER (PARTITION BY {key}, bad, copy = 1 ORDER BY {order} batch_id DESC) AS place,
             {key} IN (SELECT {stored_key} FROM {stored}) AS known
      FROM (SELECT *, {bad} AS bad, row_number() OVER (PARTITION BY {', '.join(SCHEMAS[feed].fieldNames())}) AS copy FROM {feed}))
GROUP BY 1, 2"""


_PARSED = {c: Q.parse_date(c) for c in ("ship_ts", "delivery_ts", "refund_ts")}
_STATUS_ORDER = (f"updated_at DESC, CASE WHEN is_refunded = 1 OR {_PARSED['refund_ts']} IS NOT NULL THEN 3 "
                 f"WHEN {_PARSED['delivery_ts']} IS NOT NULL THEN 2 WHEN {_PARSED['ship_ts']} IS NOT NULL THEN 1 ELSE 0 END DESC,")

_REJECTED_ORDER = f"""(order_id IS NULL OR customer_id IS NULL OR {Q.trim_space('customer_id')} = ''
  OR NOT coalesce(regexp_full_match({feeds._PRICE_TEXT}, '{C.PRICE_TEXT}'), false)
  OR TRY_CAST({feeds._PRICE_TEXT} AS DECIMAL(12,2)) IS NULL)"""

FEED_RECONCILIATION_SQL = " UNION ALL ".join([
    _outcomes_sql("landing_orders", "order_id", _REJECTED_ORDER, "ingested_at DESC,", "shop_orders", "order_id"),
    _outcomes_sql("landing_status", "order_id", "(order_id IS NULL OR is_refunded IS NULL)", _STATUS_ORDER,
                  "order_status", "order_id"),
    _outcomes_sql("landing_customers", "user_id", "false", "updated_at DESC,", "shop_customers", "user_id")])


# -- restated_months -----------------------------------------------------------------------

def restated_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose orders, revenue or refunds change once the order and status feeds are merged.

    Stored and incoming versions meet once per order; each order then counts in its published and in
    its restated month.
    """
    m = Model(spark, root)
    stored = m.orders("order_ts", "usd_price").select("order_id", F.struct("order_ts", "usd_price").alias("old"))
    sent = feeds.ingest_landing_orders(spark, root).select("order_id", F.struct("order_ts", "usd_price").alias("new"))
    refunds = m.status("is_refunded").withColumnRenamed("is_refunded", "was_refunded")
    changes = feeds.ingest_landing_status(spark, root).select("order_id", F.col("is_refunded").alias("now_refunded"))
    met = (stored.join(sent, "order_id", "full").join(refunds, "order_id", "left")
           .join(changes, "order_id", "left"))

    def side(order: Column, refunded: Column, sign: int) -> Column:
        return F.struct(order["order_ts"].alias("day"), order["usd_price"].alias("price"),
                        F.coalesce(refunded == 1, F.lit(False)).alias("refunded"), F.lit(sign).alias("side"))

    both = F.array(side(F.col("old"), F.col("was_refunded"), 0),
                   side(F.coalesce("new", "old"), F.coalesce("now_refunded", "was_refunded"), 1))
    sides = met.select(F.explode(both).alias("s")).select("s.*").where("day IS NOT NULL")

    def total(name: str, value: Column) -> list[Column]:
        return [M.money(F.coalesce(F.sum(F.when(F.col("side") == i, value)), F.lit(0))).alias(f"{when}_{name}")
                for i, when in enumerate(("published", "restated"))]

    months = sides.groupBy(F.trunc("day", "month").alias("order_month_start")).agg(
        F.count_if(F.col("side") == 0).alias("published_orders"), F.count_if(F.col("side") == 1).alias("restated_orders"),
        *total("gross", F.col("price")), *total("refunded", F.when(F.col("refunded"), F.col("price"))))
    changed = months.where("published_orders != restated_orders OR published_gross != restated_gross "
                           "OR published_refunded != restated_refunded")
    net = F.expr("(restated_gross - restated_refunded) - (published_gross - published_refunded)")
    return changed.withColumn("net_change", M.money(net))


def _months_sql(orders: str, status: str, name: str) -> str:
    return f"""{name} AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS mon, count(*) AS n, sum(usd_price) AS gross,
       coalesce(sum(usd_price) FILTER (s.is_refunded = 1), 0) AS refunded
      FROM {orders} o LEFT JOIN {status} s USING (order_id) WHERE order_ts IS NOT NULL GROUP BY 1)"""


RESTATED_MONTHS_SQL = f"""
WITH ms AS ({feeds.MERGE_ORDER_STATUS_SQL}), mo AS ({feeds.MERGE_ORDERS_SQL}), {Q.ORDERS_ONCE},
{_months_sql('so', 'order_status', 'p')}, {_months_sql('mo', 'ms', 'r')},
j AS (SELECT coalesce(p.mon, r.mon) AS order_month_start, CAST(coalesce(p.n, 0) AS BIGINT) AS published_orders,
             CAST(coalesce(r.n, 0) AS BIGINT) AS restated_orders, {Q.money('coalesce(p.gross, 0)')} AS published_gross,
             {Q.money('coalesce(r.gross, 0)')} AS restated_gross, {Q.money('coalesce(p.refunded, 0)')} AS published_refunded,
             {Q.money('coalesce(r.refunded, 0)')} AS restated_refunded
      FROM p FULL JOIN r ON p.mon = r.mon)
SELECT *, {Q.money('(restated_gross - restated_refunded) - (published_gross - published_refunded)')} AS net_change
FROM j WHERE published_orders <> restated_orders OR published_gross <> restated_gross OR published_refunded <> restated_refunded
"""
