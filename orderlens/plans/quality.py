"""Data quality: cleaning rules on the raw feeds, their audit, profiles and model checks.

The rule functions return one row per input row (repeats included) with the raw and the
clean value side by side, so a reviewer can see what each rule did.  The lookups they join
are fixed lists, reduced to one row per key and broadcast behind a size check; the feed side
is never shuffled for them.  Profiles and checks are single aggregations per table, with
partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.functions.text import parse_date, region_key
from orderlens.operators import cleaning as C
from orderlens.operators.periods import season
from orderlens.sources.model import MODEL_TABLES, SCHEMAS, Model, read_table

PROFILED_TABLES = ("shop_orders", "shop_customers", "order_status")


# -- standardize_dates ---------------------------------------------------------------------

def standardize_dates(spark: SparkSession, root: str, max_year: int = 2030) -> DataFrame:
    """Each landing order's day as sent and as read from any of the four feed layouts."""
    feed = read_table(spark, root, "landing_orders")
    return feed.select("order_id", "ingested_at", F.col("order_ts").alias("order_ts_raw"),
                       parse_date(F.col("order_ts"), max_year).alias("order_ts"))


STANDARDIZE_DATES_SQL = f"""
SELECT order_id, ingested_at, order_ts AS order_ts_raw, {Q.parse_date('order_ts', 2030)} AS order_ts
FROM landing_orders
"""


# -- standardize_country_codes -------------------------------------------------------------

def standardize_country_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each customer change's country code as sent and as an upper-case alpha-2 code."""
    m = Model(spark, root)
    feed = read_table(spark, root, "landing_customers").select(
        "user_id", "updated_at", F.col("country_code").alias("country_code_raw"),
        F.col("country_code"))
    return C.standardize_country(feed, "country_code", C.country_codes(m.table("country_lookup")))


STANDARDIZE_COUNTRY_CODES_SQL = f"""
WITH cl AS (SELECT DISTINCT {Q.code_key('alpha3')} AS k, alpha2 FROM country_lookup)
SELECT lc.user_id, lc.updated_at, lc.country_code AS country_code_raw,
       coalesce(cl.alpha2, {Q.code_key('lc.country_code')}) AS country_code
FROM landing_customers lc LEFT JOIN cl ON {Q.code_key('lc.country_code')} = cl.k
"""


# -- standardize_regions -------------------------------------------------------------------

def standardize_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each country's region as stored and in its canonical spelling (NA, EMEA, LATAM, APAC)."""
    geo = Model(spark, root).table("geo_lookup")
    return geo.select("country_code", "country_name", F.col("region").alias("region_raw"),
                      region_key(F.col("region")).alias("region"))


STANDARDIZE_REGIONS_SQL = f"""
SELECT country_code, country_name, region AS region_raw, {Q.region('region')} AS region
FROM geo_lookup
"""


# -- canonicalize_products -----------------------------------------------------------------

def _canonical_feed(m: Model) -> DataFrame:
    feed = m.table("landing_orders").select(
        "order_id", "ingested_at", F.col("product_name").alias("product_name_raw"),
        F.col("product_name"), F.col("product_id").alias("product_id_raw"))
    return C.canonical_names(feed, "product_name", C.product_names(m.table("product_lookup")))


def canonicalize_products(spark: SparkSession, root: str) -> DataFrame:
    """Each landing order's product spelling as sent and its canonical product name."""
    return _canonical_feed(Model(spark, root)).select(
        "order_id", "ingested_at", "product_name_raw", "product_name")


_CANONICAL_SQL = f"""
pl AS (SELECT DISTINCT {Q.name_key('raw_name')} AS k, product_name FROM product_lookup),
canon AS (
  SELECT o.order_id, o.ingested_at, o.product_name AS product_name_raw,
         coalesce(pl.product_name, o.product_name) AS product_name, o.product_id AS product_id_raw
  FROM landing_orders o LEFT JOIN pl ON {Q.name_key('o.product_name')} = pl.k)"""

CANONICALIZE_PRODUCTS_SQL = f"""
WITH {_CANONICAL_SQL}
SELECT order_id, ingested_at, product_name_raw, product_name FROM canon
"""


# -- repair_product_ids --------------------------------------------------------------------

def _repaired_feed(m: Model) -> DataFrame:
    ids = C.product_ids(m.table("product_lookup"))
    canon = _canonical_feed(m)
    joined = canon.join(ids, canon["product_name"] == ids["key"], "left")
    product_id = F.coalesce(F.col("canonical_id"), F.col("product_id_raw"))
    return joined.withColumn("product_id", product_id).withColumn(
        "id_changed", C.differs(F.col("product_id"), F.col("product_id_raw")))


def repair_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each landing order's product id as sent and the id of its canonical product."""
    return _repaired_feed(Model(spark, root)).select(
        "order_id", "ingested_at", "product_name", "product_id_raw", "product_id", "id_changed")


REPAIR_PRODUCT_IDS_SQL = f"""
WITH {_CANONICAL_SQL},
ids AS (SELECT DISTINCT product_name, product_id FROM product_lookup)
SELECT c.order_id, c.ingested_at, c.product_name, c.product_id_raw,
       coalesce(ids.product_id, c.product_id_raw) AS product_id,
       coalesce(ids.product_id, c.product_id_raw) IS DISTINCT FROM c.product_id_raw AS id_changed
FROM canon c LEFT JOIN ids ON ids.product_name = c.product_name
"""


# -- cleaning_audit ------------------------------------------------------------------------

def _audit_rows(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule: rows read and rows whose clean value differs from the raw one."""
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(changed).alias(rule) for rule, changed in rules.items()])
    long = counts.unpivot(["rows"], list(rules), "rule", "changed_rows")
    return long.select("rule", "rows", "changed_rows",
                       M.pct(F.col("changed_rows"), F.col("rows")).alias("changed_pct"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many rows each cleaning rule changed, out of the rows it read."""
    m = Model(spark, root)
    raw = m.table("landing_orders").select(
        "order_id", "ingested_at", F.col("order_ts").alias("order_ts_raw"),
        F.col("product_name").alias("product_name_raw"), F.col("product_name"),
        F.col("product_id").alias("product_id_raw"))
    canon = C.canonical_names(raw, "product_name", C.product_names(m.table("product_lookup")))
    ids = C.product_ids(m.table("product_lookup"))
    repaired = canon.join(ids, canon["product_name"] == ids["key"], "left").withColumn(
        "product_id", F.coalesce(F.col("canonical_id"), F.col("product_id_raw")))
    clean_day = F.date_format(parse_date(F.col("order_ts_raw")), "yyyy-MM-dd")
    order_rules = _audit_rows(repaired, {
        "order_ts": C.differs(clean_day, F.col("order_ts_raw")),
        "product_name": C.differs(F.col("product_name"), F.col("product_name_raw")),
        "product_id": C.differs(F.col("product_id"), F.col("product_id_raw")),
    })
    countries = standardize_country_codes(spark, root)
    country_rule = _audit_rows(countries, {
        "country_code": C.differs(F.col("country_code"), F.col("country_code_raw"))})
    regions = standardize_regions(spark, root)
    region_rule = _audit_rows(regions, {
        "region": C.differs(F.col("region"), F.col("region_raw"))})
    return order_rules.unionByName(country_rule).unionByName(region_rule)


CLEANING_AUDIT_SQL = f"""
WITH {_CANONICAL_SQL},
ids AS (SELECT DISTINCT product_name, product_id FROM product_lookup),
rep AS (SELECT c.*, coalesce(ids.product_id, c.product_id_raw) AS product_id
        FROM canon c LEFT JOIN ids ON ids.product_name = c.product_name),
cl AS (SELECT DISTINCT {Q.code_key('alpha3')} AS k, alpha2 FROM country_lookup),
cc AS (SELECT lc.country_code AS raw, coalesce(cl.alpha2, {Q.code_key('lc.country_code')}) AS clean
       FROM landing_customers lc LEFT JOIN cl ON {Q.code_key('lc.country_code')} = cl.k),
rules AS (
  SELECT 'order_ts' AS rule, count(*) AS rows,
         count(*) FILTER (WHERE strftime({Q.parse_date('order_ts', 2030)}, '%Y-%m-%d')
                                IS DISTINCT FROM order_ts) AS changed_rows
  FROM landing_orders
  UNION ALL SELECT 'product_name', count(*),
         count(*) FILTER (WHERE product_name IS DISTINCT FROM product_name_raw) FROM rep
  UNION ALL SELECT 'product_id', count(*),
         count(*) FILTER (WHERE product_id IS DISTINCT FROM product_id_raw) FROM rep
  UNION ALL SELECT 'country_code', count(*),
         count(*) FILTER (WHERE clean IS DISTINCT FROM raw) FROM cc
  UNION ALL SELECT 'region', count(*),
         count(*) FILTER (WHERE {Q.region('region')} IS DISTINCT FROM region) FROM geo_lookup)
SELECT rule, CAST(rows AS BIGINT) AS rows, CAST(changed_rows AS BIGINT) AS changed_rows,
       {Q.pct('changed_rows', 'rows')} AS changed_pct
FROM rules
"""


# -- derive_date_dim -----------------------------------------------------------------------

def derive_date_dim(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each order's day: year, quarter, season, month and week."""
    orders = Model(spark, root).orders("order_ts")
    day = F.col("order_ts")
    return orders.select(
        "order_id", "order_ts",
        F.year(day).alias("order_year"),
        F.quarter(day).alias("order_quarter"),
        season(day).alias("order_season"),
        F.date_format(day, "MMMM").alias("order_month"),
        F.month(day).alias("order_month_num"),
        F.date_trunc("week", day).cast("date").alias("order_week_start"),
        F.trunc(day, "month").alias("order_month_start"),
        F.last_day(day).alias("order_month_end"))


DERIVE_DATE_DIM_SQL = """
WITH so AS (SELECT DISTINCT order_id, order_ts FROM shop_orders)
SELECT order_id, order_ts, CAST(year(order_ts) AS INT) AS order_year,
       CAST(quarter(order_ts) AS INT) AS order_quarter,
       CASE WHEN month(order_ts) IN (12, 1, 2) THEN 'Winter'
            WHEN month(order_ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_ts) IN (6, 7, 8) THEN 'Summer'
            WHEN month(order_ts) IS NOT NULL THEN 'Autumn' END AS order_season,
       monthname(order_ts) AS order_month, CAST(month(order_ts) AS INT) AS order_month_num,
       CAST(date_trunc('week', order_ts) AS DATE) AS order_week_start,
       CAST(date_trunc('month', order_ts) AS DATE) AS order_month_start,
       CAST(last_day(order_ts) AS DATE) AS order_month_end
FROM so
"""


def write_date_dim(spark: SparkSession, root: str, out: str) -> None:
    """Write the date table as Parquet to ``out`` (replacing what a previous run wrote)."""
    derive_date_dim(spark, root).write.mode("overwrite").parquet(out)


# -- derive_delivery_days ------------------------------------------------------------------

def delivery_days(status: DataFrame, orders: DataFrame) -> DataFrame:
    """Status rows with days from the order day to delivery; NULL when either is missing.

    ``orders`` holds one row per order_id with its ``order_ts``; the join is a left join on
    order_id, so every status row stays.
    """
    joined = status.join(orders.select("order_id", "order_ts"), "order_id", "left")
    return joined.select(
        "order_id", "ship_ts", "delivery_ts", "refund_ts", "is_refunded",
        F.datediff("delivery_ts", "order_ts").alias("days_till_delivery"))


def derive_delivery_days(spark: SparkSession, root: str) -> DataFrame:
    """Recompute each status row's delivery time from its order's day."""
    m = Model(spark, root)
    status = m.status("ship_ts", "delivery_ts", "refund_ts", "is_refunded")
    return delivery_days(status, m.orders("order_ts"))


DERIVE_DELIVERY_DAYS_SQL = """
SELECT s.order_id, s.ship_ts, s.delivery_ts, s.refund_ts, s.is_refunded,
       CAST(date_diff('day', so.order_ts, s.delivery_ts) AS INT) AS days_till_delivery
FROM order_status s LEFT JOIN (SELECT DISTINCT order_id, order_ts FROM shop_orders) so
  USING (order_id)
"""


# -- null_profile --------------------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of NULLs in every column of the three model tables (one scan per table)."""
    m = Model(spark, root)
    parts = []
    for name in PROFILED_TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        counts = m.table(name).agg(F.count(F.lit(1)).alias("rows"),
                                   *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot(["rows"], cols, "column_name", "null_count")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "rows", "null_count",
            M.pct(F.col("null_count"), F.col("rows")).alias("null_pct")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
    f"{Q.pct(f'count(*) FILTER (WHERE {f.name} IS NULL)', 'count(*)')} AS null_pct FROM {t}"
    for t in PROFILED_TABLES for f in SCHEMAS[t].fields)


# -- model_integrity_checks ----------------------------------------------------------------

def _check_rows(df: DataFrame, checks: dict[str, tuple[Column, Column]]) -> DataFrame:
    """One row per named check from a single aggregation: (rows examined, violations)."""
    aggs = []
    for name, (rows, bad) in checks.items():
        aggs += [rows.cast("bigint").alias(f"{name}__rows"),
                 bad.cast("bigint").alias(f"{name}__bad")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__rows`, `{n}__bad`" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, rows, violations)")


def model_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the model's keys and references, one row per check, zeros included."""
    m = Model(spark, root)
    stored = m.table("shop_orders")
    # One shuffle by order_id serves the count of copies, the removal of repeats and the status join.
    orders = stored.repartition("order_id").groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_n"))
    ids = C.product_ids(m.table("product_lookup"))
    orders = orders.join(ids, orders["product_name"] == ids["key"], "left").withColumn(
        "_known", F.col("key").isNotNull()).withColumn("_o", F.lit(True))
    status = m.status().groupBy("order_id").agg(F.count(F.lit(1)).alias("_s"))
    both = orders.join(status, "order_id", "full")
    has_order = F.col("_o").isNotNull()
    order_rows = F.count_if(has_order)
    stored_rows = F.coalesce(F.sum("_n"), F.lit(0))
    in_orders = {
        "repeated_order_rows": (stored_rows, stored_rows - order_rows),
        "orders_without_status": (order_rows, F.count_if(has_order & F.col("_s").isNull())),
        "status_without_order": (F.coalesce(F.sum("_s"), F.lit(0)),
                                 F.coalesce(F.sum(F.when(~has_order, F.col("_s"))), F.lit(0))),
        "undated_orders": (order_rows, F.count_if(has_order & F.col("order_ts").isNull())),
        "nonpositive_price": (order_rows, F.count_if(
            has_order & (F.col("usd_price").isNull() | (F.col("usd_price") <= 0)))),
        "product_id_name_mismatch": (order_rows, F.count_if(
            has_order & F.col("_known") & C.differs(F.col("product_id"), F.col("canonical_id")))),
        "unknown_product": (order_rows, F.count_if(has_order & ~F.col("_known"))),
    }
    order_checks = _check_rows(both, in_orders)

    # Orders are reduced to one row per customer before meeting the customer table, so the
    # shared guest account is one row in this join.
    per_customer = m.orders("customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    users = m.customers().select("user_id").distinct()
    linked = per_customer.join(users, per_customer["customer_id"] == users["user_id"], "left")
    customer_check = _check_rows(linked, {
        "orders_without_customer": (F.sum("n"), F.coalesce(
            F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0)))})

    geo = m.table("geo_lookup").select(F.col("country_code").alias("geo_code")).distinct()
    cust = m.customers("country_code")
    located = cust.join(geo, cust["country_code"] == geo["geo_code"], "left")
    geo_check = _check_rows(located, {
        "customers_without_geography": (F.count(F.lit(1)),
                                        F.count_if(F.col("geo_code").isNull()))})
    return order_checks.unionByName(customer_check).unionByName(geo_check)


MODEL_INTEGRITY_CHECKS_SQL = """
WITH so AS (SELECT DISTINCT * FROM shop_orders),
ids AS (SELECT DISTINCT product_name, product_id FROM product_lookup),
n AS (SELECT count(*) AS orders FROM so)
SELECT 'repeated_order_rows' AS check_name, (SELECT count(*) FROM shop_orders) AS rows,
       (SELECT count(*) FROM shop_orders) - (SELECT orders FROM n) AS violations
UNION ALL SELECT 'orders_without_customer', (SELECT orders FROM n),
  (SELECT count(*) FROM so WHERE NOT EXISTS
     (SELECT 1 FROM shop_customers c WHERE c.user_id = so.customer_id))
UNION ALL SELECT 'orders_without_status', (SELECT orders FROM n),
  (SELECT count(*) FROM so WHERE NOT EXISTS
     (SELECT 1 FROM order_status s WHERE s.order_id = so.order_id))
UNION ALL SELECT 'status_without_order', (SELECT count(*) FROM order_status),
  (SELECT count(*) FROM order_status s WHERE NOT EXISTS
     (SELECT 1 FROM so WHERE so.order_id = s.order_id))
UNION ALL SELECT 'customers_without_geography', (SELECT count(*) FROM shop_customers),
  (SELECT count(*) FROM shop_customers c WHERE c.country_code IS NULL OR NOT EXISTS
     (SELECT 1 FROM geo_lookup g WHERE g.country_code = c.country_code))
UNION ALL SELECT 'undated_orders', (SELECT orders FROM n),
  (SELECT count(*) FROM so WHERE order_ts IS NULL)
UNION ALL SELECT 'nonpositive_price', (SELECT orders FROM n),
  (SELECT count(*) FROM so WHERE usd_price IS NULL OR usd_price <= 0)
UNION ALL SELECT 'product_id_name_mismatch', (SELECT orders FROM n),
  (SELECT count(*) FROM so JOIN ids USING (product_name)
   WHERE so.product_id IS DISTINCT FROM ids.product_id)
UNION ALL SELECT 'unknown_product', (SELECT orders FROM n),
  (SELECT count(*) FROM so WHERE NOT EXISTS
     (SELECT 1 FROM ids WHERE ids.product_name = so.product_name))
"""


def write_integrity_checks(spark: SparkSession, root: str, out: str) -> None:
    """Write the check results as Parquet to ``out`` (replacing what a previous run wrote)."""
    model_integrity_checks(spark, root).write.mode("overwrite").parquet(out)


# -- load_model ----------------------------------------------------------------------------

def load_model(spark: SparkSession, root: str) -> DataFrame:
    """Read the six model tables with their documented schemas and register each as a view.

    A table whose columns or types differ fails here.  The result counts each table's
    stored rows, rows after exact repeats count once, and rows whose key column is NULL.
    """
    parts = []
    for name in MODEL_TABLES:
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(name)
        key = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(copies.agg(
            F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            .alias("null_key_rows")).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


LOAD_MODEL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"CAST(count(*) FILTER (WHERE {SCHEMAS[t].fields[0].name} IS NULL) AS BIGINT) "
    f"AS null_key_rows FROM {t}"
    for t in MODEL_TABLES)
