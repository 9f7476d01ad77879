"""Daily feeds: validate the raw landing tables, merge them into the model, refresh KPIs.

Each feed goes through three steps:

1. *check*: parse and clean every row with column expressions and broadcast lookups, and
   give every invalid row a ``reason`` (rows are quarantined, never dropped silently);
2. *latest*: keep one row per key, the latest valid version.  This is a ``max`` over a
   struct whose leading fields are the ordering (arrival time, batch, ...).  Spark combines
   versions map-side, so each map task ships one row per key, and plans the struct ``max``
   as a sort-based aggregate that spills to disk instead of holding a key's rows;
3. *merge*: the stored rows whose key is absent from the feed, plus the feed's rows.  Both
   inputs are already hash-partitioned on the key by the steps before, so the anti-join and
   union add no further shuffle.

Everything is a pure DataFrame function; the ``write_*`` and ``run_daily_refresh`` jobs
write the results.  Writes replace their target, so rerunning a job after a failure or
with the same feed gives the same tables and never duplicates a row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import sqltext as Q
from orderlens.functions.text import name_key, parse_date, trim_space
from orderlens.operators import cleaning as C
from orderlens.plans import mart, quality, reports
from orderlens.plans.sales import _kpis
from orderlens.sources.folders import complete_parts, work_folder
from orderlens.sources.model import MODEL_TABLES, SCHEMAS, Model, ModelFolder, read_table

ORDER_COLS = [f.name for f in SCHEMAS["shop_orders"].fields]
STATUS_COLS = [f.name for f in SCHEMAS["order_status"].fields]
CUSTOMER_COLS = [f.name for f in SCHEMAS["shop_customers"].fields]

INGESTED_ORDER_COLS = ORDER_COLS + ["batch_id", "ingested_at"]
INGESTED_STATUS_COLS = ["order_id", "ship_ts", "delivery_ts", "refund_ts", "is_refunded",
                        "updated_at", "batch_id"]
INGESTED_CUSTOMER_COLS = CUSTOMER_COLS + ["updated_at"]


def latest(df: DataFrame, key: str, order: list[str | Column], cols: list[str]) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order``, then by the other columns.

    The remaining columns break full ties, so the pick is deterministic even between two
    different rows sent with the same arrival time and batch.
    """
    rest = [c for c in cols if c != key]
    ordered = [o if isinstance(o, Column) else F.col(o) for o in order]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(ordered)],
                          *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first failing rule's reason, or NULL for a valid row."""
    out = None
    for bad, why in rules:
        out = F.when(bad, F.lit(why)) if out is None else out.when(bad, F.lit(why))
    return out


# -- ingest_landing_orders -----------------------------------------------------------------

def order_reason() -> Column:
    """Why a raw order cannot be loaded: no order id, no customer, or an invalid price."""
    _, valid_price = C.price(F.col("usd_price"))
    blank_customer = F.col("customer_id").isNull() | (trim_space(F.col("customer_id")) == "")
    return _reason((F.col("order_id").isNull(), "missing order_id"),
                   (blank_customer, "missing customer_id"),
                   (~valid_price, "invalid usd_price"))


def check_orders(feed: DataFrame, product_lookup: DataFrame) -> DataFrame:
    """Landing orders parsed and cleaned, with ``reason`` set on rows to quarantine.

    Works on a batch or a streaming DataFrame: it is row-by-row plus a broadcast lookup.
    """
    amount, _ = C.price(F.col("usd_price"))
    spellings = C.product_spellings(product_lookup)
    checked = feed.withColumn("reason", order_reason())
    joined = checked.join(spellings, name_key(checked["product_name"]) == spellings["key"], "left")
    matched = F.col("key").isNotNull()
    return joined.select(
        "order_id", "customer_id", parse_date(F.col("order_ts")).alias("order_ts"),
        F.when(matched, F.col("canonical_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(matched, F.col("canonical_name")).otherwise(F.col("product_name"))
        .alias("product_name"),
        F.when(F.col("reason").isNull(), amount).alias("usd_price"),
        C.channel(F.col("order_channel")).alias("order_channel"),
        "batch_id", "ingested_at", "reason",
        F.col("order_ts").alias("order_ts_raw"), F.col("usd_price").alias("usd_price_raw"))


def latest_orders(checked: DataFrame) -> DataFrame:
    """The latest valid version of each order: latest arrival, then largest batch."""
    valid = checked.where(F.col("reason").isNull())
    return latest(valid, "order_id", ["ingested_at", "batch_id"],
                  INGESTED_ORDER_COLS).select(*INGESTED_ORDER_COLS)


def ingest_landing_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order feed validated and cleaned, one row per order_id in its latest version."""
    m = Model(spark, root)
    return latest_orders(check_orders(m.table("landing_orders"), m.table("product_lookup")))


def quarantined_orders(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that cannot be loaded, as sent, with the reason."""
    m = Model(spark, root)
    feed = m.table("landing_orders")
    return feed.withColumn("reason", order_reason()).where(F.col("reason").isNotNull())


_PRICE_TEXT = Q.trim_space("replace(replace(usd_price, '$', ''), ',', '')")

INGEST_LANDING_ORDERS_SQL = f"""
WITH pl AS (SELECT DISTINCT {Q.name_key('raw_name')} AS k, product_name, product_id
            FROM product_lookup),
p AS (SELECT *, CASE WHEN regexp_full_match({_PRICE_TEXT}, '{C.PRICE_TEXT}')
                     THEN TRY_CAST({_PRICE_TEXT} AS DECIMAL(38,10)) END AS num
      FROM landing_orders),
ok AS (SELECT * FROM p
       WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
         AND {Q.trim_space('customer_id')} <> ''
         AND num IS NOT NULL AND num >= 0 AND num = round(num, 2)
         AND TRY_CAST(num AS DECIMAL(12,2)) IS NOT NULL),
c AS (SELECT ok.order_id, ok.customer_id, {Q.parse_date('ok.order_ts')} AS order_ts,
             CASE WHEN pl.k IS NOT NULL THEN pl.product_id ELSE ok.product_id END AS product_id,
             CASE WHEN pl.k IS NOT NULL THEN pl.product_name ELSE ok.product_name END
               AS product_name,
             CAST(num AS DECIMAL(12,2)) AS usd_price,
             CASE WHEN lower({Q.trim_space('ok.order_channel')}) IN ('mobile', 'desktop')
                  THEN lower({Q.trim_space('ok.order_channel')}) END AS order_channel,
             ok.batch_id, ok.ingested_at
      FROM ok LEFT JOIN pl ON {Q.name_key('ok.product_name')} = pl.k),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
             batch_id DESC, customer_id DESC, order_ts DESC, product_id DESC,
             product_name DESC, usd_price DESC, order_channel DESC) AS rn FROM c)
SELECT order_id, customer_id, order_ts, product_id, product_name, usd_price, order_channel,
       batch_id, ingested_at
FROM r WHERE rn = 1
"""


# -- ingest_landing_status -----------------------------------------------------------------

def stage(refunded: Column, delivered: Column, shipped: Column) -> Column:
    """How far an order has got: 3 refunded, 2 delivered, 1 shipped, 0 none of these."""
    return (F.when(refunded, 3).when(delivered, 2).when(shipped, 1).otherwise(0))


def check_status(feed: DataFrame) -> DataFrame:
    """Status rows with the three dates parsed and ``reason`` set on rows to quarantine."""
    return feed.select(
        "order_id",
        parse_date(F.col("ship_ts")).alias("ship_ts"),
        parse_date(F.col("delivery_ts")).alias("delivery_ts"),
        parse_date(F.col("refund_ts")).alias("refund_ts"),
        "is_refunded", "updated_at", "batch_id", status_reason().alias("reason"))


def status_order() -> list[Column]:
    """Order of status versions: latest update, then furthest along, then latest batch."""
    progress = stage((F.col("is_refunded") == 1) | F.col("refund_ts").isNotNull(),
                     F.col("delivery_ts").isNotNull(), F.col("ship_ts").isNotNull())
    return [F.col("updated_at"), progress, F.col("batch_id")]


def latest_status(checked: DataFrame) -> DataFrame:
    valid = checked.where(F.col("reason").isNull())
    return latest(valid, "order_id", status_order(),
                  INGESTED_STATUS_COLS).select(*INGESTED_STATUS_COLS)


def ingest_landing_status(spark: SparkSession, root: str) -> DataFrame:
    """The status feed validated, one row per order_id in its latest, furthest state."""
    return latest_status(check_status(read_table(spark, root, "landing_status")))


def status_reason() -> Column:
    """Why a raw status row cannot be loaded: no order id or no refund flag."""
    return _reason((F.col("order_id").isNull(), "missing order_id"),
                   (F.col("is_refunded").isNull(), "missing is_refunded"))


def quarantined_status(spark: SparkSession, root: str) -> DataFrame:
    """Status rows that cannot be loaded, as sent, with the reason."""
    feed = read_table(spark, root, "landing_status")
    return feed.withColumn("reason", status_reason()).where(F.col("reason").isNotNull())


INGEST_LANDING_STATUS_SQL = f"""
WITH c AS (
  SELECT order_id, {Q.parse_date('ship_ts')} AS ship_ts,
         {Q.parse_date('delivery_ts')} AS delivery_ts, {Q.parse_date('refund_ts')} AS refund_ts,
         is_refunded, updated_at, batch_id
  FROM landing_status WHERE order_id IS NOT NULL AND is_refunded IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
        CASE WHEN is_refunded = 1 OR refund_ts IS NOT NULL THEN 3
             WHEN delivery_ts IS NOT NULL THEN 2 WHEN ship_ts IS NOT NULL THEN 1 ELSE 0 END DESC,
        batch_id DESC, ship_ts DESC, delivery_ts DESC, refund_ts DESC, is_refunded DESC) AS rn
      FROM c)
SELECT order_id, ship_ts, delivery_ts, refund_ts, is_refunded, updated_at, batch_id
FROM r WHERE rn = 1
"""


# -- ingest_landing_customers --------------------------------------------------------------

def ingest_landing_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer changes, country codes standardised, one row per user_id (latest change)."""
    m = Model(spark, root)
    feed = C.standardize_country(m.table("landing_customers").where(F.col("user_id").isNotNull()),
                                 "country_code", C.country_codes(m.table("country_lookup")))
    return latest(feed, "user_id", ["updated_at", "batch_id", "is_loyalty_member"],
                  INGESTED_CUSTOMER_COLS).select(*INGESTED_CUSTOMER_COLS)


INGEST_LANDING_CUSTOMERS_SQL = f"""
WITH cl AS (SELECT DISTINCT {Q.code_key('alpha3')} AS k, alpha2 FROM country_lookup),
c AS (SELECT lc.user_id, coalesce(cl.alpha2, {Q.code_key('lc.country_code')}) AS country_code,
             lc.is_loyalty_member, lc.marketing_channel, lc.account_creation_method,
             lc.updated_at, lc.batch_id
      FROM landing_customers lc LEFT JOIN cl ON {Q.code_key('lc.country_code')} = cl.k
      WHERE lc.user_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC,
        batch_id DESC, is_loyalty_member DESC, country_code DESC, marketing_channel DESC,
        account_creation_method DESC) AS rn FROM c)
SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method,
       updated_at
FROM r WHERE rn = 1
"""


# -- merges ----------------------------------------------------------------------------------

def upsert(stored: DataFrame, incoming: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Stored rows whose key the feed does not carry, plus every feed row (feed wins)."""
    kept = stored.join(incoming.select(key), key, "left_anti")
    return kept.select(*cols).unionByName(incoming.select(*cols))


def merged_orders(m: Model, incoming: DataFrame) -> DataFrame:
    return upsert(m.orders(*ORDER_COLS), incoming, "order_id", ORDER_COLS)


def apply_order_feed(m: Model, out: str) -> bool:
    """Merge the order feed's new load batches into the orders table under ``out``.

    Each merge writes a new version of the table to ``out/orders/<version>`` and then the load batches
    that it holds to ``out/batches/<version>``. Only that second write makes the version count. So a
    merge that was stopped part way is repeated, while a batch that is sent again, even over newer
    orders, is not applied twice. The first version starts from the model's stored orders. Returns
    False, and writes nothing, if the feed has no new batch.
    """
    spark = m.spark
    feed = m.table("landing_orders")
    version = max(complete_parts(spark, f"{out}/batches"), default=-1)
    batches = feed.select("batch_id").distinct()
    stored = m.orders(*ORDER_COLS)
    if version >= 0:
        stored = read_merged_orders(spark, out)
        applied = spark.read.parquet(f"{out}/batches/{version}")
        new = batches.join(applied, "batch_id", "left_anti")
        if new.isEmpty():
            return False
        feed, batches = feed.join(new, "batch_id", "left_semi"), applied.unionByName(new)
    incoming = latest_orders(check_orders(feed, m.table("product_lookup")))
    incoming.select(*ORDER_COLS).write.mode("overwrite").parquet(f"{out}/incoming/{version + 1}")
    incoming = spark.read.parquet(f"{out}/incoming/{version + 1}")
    merged = upsert(stored, incoming, "order_id", ORDER_COLS)
    merged.write.mode("overwrite").parquet(f"{out}/orders/{version + 1}")
    batches.coalesce(1).write.mode("overwrite").parquet(f"{out}/batches/{version + 1}")
    return True


def read_merged_orders(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of the orders table that ``apply_order_feed`` completed."""
    version = complete_parts(spark, f"{out}/batches")[-1]
    return spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{out}/orders/{version}")


def merge_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after the feed: each order in its feed version if sent, else stored."""
    out = work_folder(spark, "merged-orders")
    apply_order_feed(Model(spark, root), out)
    return read_merged_orders(spark, out)


_ORDERS_MERGED_SQL = f"""
inc AS ({INGEST_LANDING_ORDERS_SQL}),
mo AS (SELECT order_id, customer_id, order_ts, product_id, product_name, usd_price, order_channel
       FROM (SELECT DISTINCT * FROM shop_orders) so
       WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.order_id = so.order_id)
       UNION ALL
       SELECT order_id, customer_id, order_ts, product_id, product_name, usd_price, order_channel
       FROM inc)"""

MERGE_ORDERS_SQL = f"WITH {_ORDERS_MERGED_SQL}\nSELECT * FROM mo"


def merged_status(m: Model, incoming: DataFrame, orders: DataFrame) -> DataFrame:
    """Status after the feed, delivery days recomputed against ``orders`` (the merged ones)."""
    fields = ["order_id", "ship_ts", "delivery_ts", "refund_ts", "is_refunded"]
    stored = m.status(*fields[1:]).dropDuplicates(["order_id"])
    return quality.delivery_days(upsert(stored, incoming, "order_id", fields), orders)


def merge_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Fulfilment after the status feed, with delivery days from the merged orders."""
    m = Model(spark, root)
    orders = merged_orders(m, ingest_landing_orders(spark, root))
    return merged_status(m, ingest_landing_status(spark, root), orders)


MERGE_ORDER_STATUS_SQL = f"""
WITH {_ORDERS_MERGED_SQL},
ins AS ({INGEST_LANDING_STATUS_SQL}),
st AS (SELECT order_id, ship_ts, delivery_ts, refund_ts, is_refunded FROM order_status s
       WHERE NOT EXISTS (SELECT 1 FROM ins WHERE ins.order_id = s.order_id)
       UNION ALL SELECT order_id, ship_ts, delivery_ts, refund_ts, is_refunded FROM ins)
SELECT st.order_id, st.ship_ts, st.delivery_ts, st.refund_ts, st.is_refunded,
       CAST(date_diff('day', mo.order_ts, st.delivery_ts) AS INT) AS days_till_delivery
FROM st LEFT JOIN mo USING (order_id)
"""


def merged_customers(m: Model, incoming: DataFrame) -> DataFrame:
    stored = m.customers(*CUSTOMER_COLS[1:]).dropDuplicates(["user_id"])
    return upsert(stored, incoming, "user_id", CUSTOMER_COLS)


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers after the change feed; a changed customer takes every attribute from it."""
    return merged_customers(Model(spark, root), ingest_landing_customers(spark, root))


MERGE_CUSTOMERS_SQL = f"""
WITH inc AS ({INGEST_LANDING_CUSTOMERS_SQL})
SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method
FROM (SELECT DISTINCT * FROM shop_customers) c
WHERE NOT EXISTS (SELECT 1 FROM inc WHERE inc.user_id = c.user_id)
UNION ALL
SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method
FROM inc
"""


# -- incremental_monthly_kpis --------------------------------------------------------------

KPI_SCHEMA = "revenue decimal(22,2), orders bigint, aov double, order_month_start date"


def month_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, orders and AOV per calendar month of dated orders (one row per order_id)."""
    dated = orders.where(F.col("order_ts").isNotNull()).withColumn(
        "order_month_start", F.trunc("order_ts", "month"))
    return _kpis(dated, "order_month_start")


def touched_months(stored_orders: DataFrame, incoming: DataFrame) -> DataFrame:
    """Months a feed changes: those of its orders' new days and of their stored days."""
    old = stored_orders.join(incoming.select("order_id"), "order_id", "left_semi")
    days = old.select("order_ts").unionByName(incoming.select("order_ts"))
    return (days.where(F.col("order_ts").isNotNull())
            .select(F.trunc("order_ts", "month").alias("order_month_start")).distinct())


def read_month_kpis(spark: SparkSession, path: str) -> DataFrame:
    """The stored monthly KPIs; months that have lost all their orders are left out."""
    stored = spark.read.schema(KPI_SCHEMA).parquet(path).where(F.col("orders") > 0)
    return stored.select("order_month_start", "revenue", "orders", "aov")


def write_month_kpis(kpis: DataFrame, path: str) -> None:
    """Write monthly KPIs, replacing the months that ``kpis`` has and no others."""
    one_file_each = kpis.repartition("order_month_start")
    (one_file_each.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month_start").parquet(path))


def refresh_month_kpis(path: str, stored_orders: DataFrame, incoming: DataFrame,
                       merged: DataFrame) -> None:
    """Recompute and rewrite only the months of the stored table that the feed touches.

    A touched month without orders after the merge is stored with zero orders, since an
    overwrite cannot remove a month.  A rerun with the same feed writes the same rows.
    """
    months = touched_months(stored_orders, incoming)
    month = F.trunc("order_ts", "month")
    fresh = month_kpis(merged.join(months, month == months["order_month_start"], "left_semi"))
    rows = months.join(fresh, "order_month_start", "left")
    write_month_kpis(rows.fillna(0, ["orders"]), path)


def incremental_monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly KPIs of the model, then bring them up to date with the order feed."""
    m = Model(spark, root)
    stored_orders = m.orders("order_ts", "usd_price")
    path = work_folder(spark, "monthly-kpis")
    write_month_kpis(month_kpis(stored_orders), path)
    incoming = ingest_landing_orders(spark, root)
    refresh_month_kpis(path, stored_orders, incoming, merged_orders(m, incoming))
    return read_month_kpis(spark, path)


INCREMENTAL_MONTHLY_KPIS_SQL = f"""
WITH {_ORDERS_MERGED_SQL}
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month_start,
       {Q.money('sum(usd_price)')} AS revenue, CAST(count(order_id) AS BIGINT) AS orders,
       {Q.aov()} AS aov
FROM mo WHERE order_ts IS NOT NULL GROUP BY 1
"""


# -- jobs that write -----------------------------------------------------------------------

def write_ingested_orders(spark: SparkSession, root: str, out: str) -> None:
    """Write the cleaned order feed to ``out/orders`` and its rejects to ``out/quarantine``."""
    m = Model(spark, root)
    checked = check_orders(m.table("landing_orders"), m.table("product_lookup"))
    latest_orders(checked).write.mode("overwrite").parquet(os.path.join(out, "orders"))
    quarantined_orders(spark, root).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))


def write_ingested_status(spark: SparkSession, root: str, out: str) -> None:
    ingest_landing_status(spark, root).write.mode("overwrite").parquet(os.path.join(out, "status"))
    quarantined_status(spark, root).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine"))


def write_ingested_customers(spark: SparkSession, root: str, out: str) -> None:
    ingest_landing_customers(spark, root).write.mode("overwrite").parquet(
        os.path.join(out, "customers"))


def run_daily_refresh(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole daily job: check, ingest, merge, re-check and refresh the monthly KPIs.

    Writes a complete model under ``out/model`` (readable by :class:`Model`), the feeds'
    cleaned rows and rejects under ``out/ingest``, the checks of the merged model under
    ``out/checks``, the monthly KPIs under ``out/monthly_kpis``, the date table under
    ``out/date_dim``, the wide order table under ``out/order_mart`` and every report table,
    computed from it, under ``out/reports``.  Each intermediate
    result is written and read back before the next step uses it, which cuts the lineage
    (a lost executor recomputes one step, not the day) and lets a rerun replace every
    output whole.  Returns the row count of every written table.
    """
    quality.load_model(spark, root).collect()
    write_ingested_orders(spark, root, os.path.join(out, "ingest", "orders"))
    write_ingested_status(spark, root, os.path.join(out, "ingest", "status"))
    write_ingested_customers(spark, root, os.path.join(out, "ingest", "customers"))
    ingest = os.path.join(out, "ingest")
    orders_in = spark.read.parquet(os.path.join(ingest, "orders", "orders"))
    status_in = spark.read.parquet(os.path.join(ingest, "status", "status"))
    customers_in = spark.read.parquet(os.path.join(ingest, "customers", "customers"))

    m = Model(spark, root)
    model = os.path.join(out, "model")

    def path(name: str) -> str:
        return os.path.join(model, f"{name}.parquet")

    merged_orders(m, orders_in).write.mode("overwrite").parquet(path("shop_orders"))
    orders = spark.read.schema(SCHEMAS["shop_orders"]).parquet(path("shop_orders"))
    merged_status(m, status_in, orders).write.mode("overwrite").parquet(path("order_status"))
    merged_customers(m, customers_in).write.mode("overwrite").parquet(path("shop_customers"))
    for name in ("geo_lookup", "country_lookup", "product_lookup"):
        m.table(name).write.mode("overwrite").parquet(path(name))

    quality.write_integrity_checks(spark, model, os.path.join(out, "checks"))
    stored_orders = m.orders("order_ts", "usd_price")
    kpis = os.path.join(out, "monthly_kpis")
    write_month_kpis(month_kpis(stored_orders), kpis)
    refresh_month_kpis(kpis, stored_orders, orders_in, orders)
    report_tables = reports.EDA | reports.ADHOC
    order_mart = os.path.join(out, "order_mart")
    mart.write_order_mart(spark, model, order_mart)
    with_mart = ModelFolder(model, order_mart)
    quality.write_date_dim(spark, with_mart, os.path.join(out, "date_dim"))
    reports.write_report(spark, with_mart, os.path.join(out, "reports"), report_tables)

    written = {f"model/{t}": path(t) for t in MODEL_TABLES}
    written |= {"ingest/orders": os.path.join(ingest, "orders", "orders"),
                "ingest/orders_quarantine": os.path.join(ingest, "orders", "quarantine"),
                "ingest/status": os.path.join(ingest, "status", "status"),
                "ingest/status_quarantine": os.path.join(ingest, "status", "quarantine"),
                "ingest/customers": os.path.join(ingest, "customers", "customers"),
                "checks": os.path.join(out, "checks"),
                "order_mart": order_mart, "monthly_kpis": kpis, "date_dim": os.path.join(out, "date_dim")}
    written |= {f"reports/{name}": os.path.join(out, "reports", name) for name in report_tables}
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, p in written.items()]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job into a new folder; returns the row count of every written table."""
    return run_daily_refresh(spark, root, work_folder(spark, "daily-refresh"))


# -- quarantine_summary --------------------------------------------------------------------

def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows per feed, load batch and reason, to spot a bad batch at a glance."""
    orders = quarantined_orders(spark, root).select(
        F.lit("landing_orders").alias("feed"), "batch_id", "reason")
    status = quarantined_status(spark, root).select(
        F.lit("landing_status").alias("feed"), "batch_id", "reason")
    return (orders.unionByName(status).groupBy("feed", "batch_id", "reason")
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("feed", "batch_id", "reason"))


QUARANTINE_SUMMARY_SQL = f"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match({_PRICE_TEXT}, '{C.PRICE_TEXT}')
                          THEN TRY_CAST({_PRICE_TEXT} AS DECIMAL(38,10)) END AS num
           FROM landing_orders),
r AS (SELECT 'landing_orders' AS feed, batch_id,
             CASE WHEN order_id IS NULL THEN 'missing order_id'
                  WHEN customer_id IS NULL OR {Q.trim_space('customer_id')} = ''
                    THEN 'missing customer_id'
                  WHEN num IS NULL OR num < 0 OR num <> round(num, 2)
                       OR TRY_CAST(num AS DECIMAL(12,2)) IS NULL THEN 'invalid usd_price' END
               AS reason
      FROM p
      UNION ALL
      SELECT 'landing_status', batch_id,
             CASE WHEN order_id IS NULL THEN 'missing order_id'
                  WHEN is_refunded IS NULL THEN 'missing is_refunded' END
      FROM landing_status)
SELECT feed, batch_id, reason, CAST(count(*) AS BIGINT) AS rows
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""
