"""Regional performance: sales, delivery, refunds, top countries, adoption and recovery by region.

Orders reach a region through their customer's country.  Every analysis here first reduces
orders to one row per customer (and product or year), joining order status on order_id
beforehand when fulfilment is needed, then joins the customer table and the small geography
lookup.  The shared guest account is one row per group by then, so the customer join cannot
skew, and the geography lookup is broadcast only after its size is checked.  ``region`` is the
lookup's region upper-cased with every white-space character removed; a NULL region is a group
of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.sources.model import Model

SUMS = ("orders", "revenue", "priced", "refunds", "days", "delivered")


def geo_facts(m: Model, *keys: str, by: tuple[str, ...] = ("region",), dated: bool = False,
              years: tuple[int, ...] = (), status: bool = False) -> DataFrame:
    """Order facts per (``by`` geography columns, ``keys``).

    Columns: orders, revenue, priced (orders with a price) and, with ``status``, refunds,
    days (sum of delivery days) and delivered (orders with delivery days).  With ``status``
    orders without a status row drop out.  ``keys`` may name ``order_year`` (dated orders
    only) and columns of the orders.
    """
    customer = m.customer_keys()
    cols = [*customer, "usd_price"] + [k for k in keys if k != "order_year"]
    values = ("is_refunded", "days_till_delivery") if status else ()
    orders = m.dated(*cols, years=years, status=values) if dated else m.orders(*cols, status=values)
    aggs = [F.count("order_id").alias("orders"), F.sum("usd_price").alias("revenue"),
            F.count("usd_price").alias("priced")]
    if status:
        aggs += [F.sum("is_refunded").alias("refunds"),
                 F.sum("days_till_delivery").alias("days"),
                 F.count("days_till_delivery").alias("delivered")]
    per = orders.groupBy(*customer, *keys).agg(*aggs)
    joined = m.by_customer_geo(per, *by)
    names = [a for a in SUMS if a in per.columns]
    return joined.groupBy(*by, *keys).agg(*[F.sum(a).alias(a) for a in names])


# The joined orders of the cross-check SQL: repeats counted once, customer and country known.
JOINED_SQL = f"""{Q.ORDERS_ONCE},
j AS (SELECT o.*, c.is_loyalty_member, g.country_name, {Q.region('g.region')} AS region
      FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
      JOIN geo_lookup g ON c.country_code = g.country_code)"""

JOINED_STATUS_SQL = f"""{JOINED_SQL},
js AS (SELECT j.*, s.is_refunded, s.days_till_delivery FROM j JOIN order_status s USING (order_id))"""


# -- sales_by_region ----------------------------------------------------------------------

def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and AOV per region, undated orders included."""
    facts = geo_facts(Model(spark, root))
    return facts.select("region", M.money(F.col("revenue")).alias("revenue"), "orders",
                        M.ratio(F.col("revenue"), F.col("priced")).alias("aov")).orderBy("region")


SALES_BY_REGION_SQL = f"""
WITH {JOINED_SQL}
SELECT region, {Q.money('sum(usd_price)')} AS revenue, CAST(count(order_id) AS BIGINT) AS orders,
       {Q.aov()} AS aov
FROM j GROUP BY 1
"""


# -- revenue_by_region --------------------------------------------------------------------

def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue per region."""
    facts = geo_facts(Model(spark, root))
    return facts.select("region", M.money(F.col("revenue")).alias("revenue")).orderBy("region")


REVENUE_BY_REGION_SQL = f"""
WITH {JOINED_SQL}
SELECT region, {Q.money('sum(usd_price)')} AS revenue FROM j GROUP BY 1
"""


# -- delivery_by_region -------------------------------------------------------------------

def _delivery(m: Model) -> DataFrame:
    """Per region: exact average delivery days (decimal) and the count of delivered orders."""
    facts = geo_facts(m, status=True)
    return (facts.where(F.col("delivered") > 0)
            .select("region", M.ratio_dec(F.col("days"), F.col("delivered")).alias("avg_days"),
                    F.col("delivered").alias("total_orders")))


def delivery_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Average delivery days and delivered order count per region."""
    return (_delivery(Model(spark, root))
            .select("region", F.col("avg_days").cast("double").alias("avg_days_till_delivery"),
                    "total_orders").orderBy("region"))


DELIVERY_BY_REGION_SQL = f"""
WITH {JOINED_STATUS_SQL}
SELECT region, {Q.ratio('sum(days_till_delivery)', 'count(days_till_delivery)')} AS avg_days_till_delivery,
       CAST(count(days_till_delivery) AS BIGINT) AS total_orders
FROM js WHERE days_till_delivery IS NOT NULL GROUP BY 1
"""


# -- refunds_by_region_year ---------------------------------------------------------------

def refunds_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders, refunds and refund rate per region and order year, dated orders only."""
    facts = geo_facts(Model(spark, root), "order_year", dated=True, status=True)
    return (facts.select("region", "order_year", "orders",
                         F.col("refunds").cast("bigint").alias("refunds"),
                         M.pct(F.col("refunds"), F.col("orders")).alias("refund_rate"))
            .orderBy("region", "order_year"))


REFUNDS_BY_REGION_YEAR_SQL = f"""
WITH {JOINED_STATUS_SQL}
SELECT region, CAST(year(order_ts) AS INTEGER) AS order_year, CAST(count(order_id) AS BIGINT) AS orders,
       CAST(sum(is_refunded) AS BIGINT) AS refunds, {Q.pct('sum(is_refunded)', 'count(order_id)')} AS refund_rate
FROM js WHERE order_ts IS NOT NULL GROUP BY 1, 2
"""


# -- product_by_region --------------------------------------------------------------------

def product_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Orders, refund rate, revenue and revenue per order for each product in each region.

    Orders without a product id count as no order, so their two rates are NULL.
    """
    facts = geo_facts(Model(spark, root), "product_id", "product_name", status=True)
    named = F.when(F.col("product_id").isNotNull(), F.col("orders")).otherwise(0)
    facts = facts.withColumn("orders", named.cast("bigint"))
    return (facts.select(
        "region", "product_id", "product_name", "orders",
        M.pct(F.col("refunds"), F.col("orders")).alias("refund_rate"),
        M.money(F.col("revenue")).alias("generated_revenue"),
        M.ratio(F.col("revenue"), F.col("orders")).alias("revenue_per_order"))
        .orderBy("region", "product_id", "product_name"))


PRODUCT_BY_REGION_SQL = f"""
WITH {JOINED_STATUS_SQL}
SELECT region, product_id, product_name, CAST(count(product_id) AS BIGINT) AS orders,
       {Q.pct('sum(is_refunded)', 'count(product_id)')} AS refund_rate,
       {Q.money('sum(usd_price)')} AS generated_revenue,
       {Q.ratio('sum(usd_price)', 'count(product_id)')} AS revenue_per_order
FROM js GROUP BY 1, 2, 3
"""


# -- top_countries ------------------------------------------------------------------------

def top_countries(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue, ties by name; a top-n report."""
    facts = geo_facts(Model(spark, root), by=("country_name",))
    return (facts.select("country_name", "orders", M.money(F.col("revenue")).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("country_name").asc()).limit(n))


def _top_countries_sql(n: int) -> str:
    return f"""
WITH {JOINED_SQL}
SELECT country_name, CAST(count(order_id) AS BIGINT) AS orders, {Q.money('sum(usd_price)')} AS revenue
FROM j GROUP BY 1 ORDER BY revenue DESC, country_name LIMIT {n}
"""


TOP_COUNTRIES_SQL = _top_countries_sql(10)


# -- top_countries_per_region -------------------------------------------------------------

def top_countries_per_region(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Within each region, the ``n`` countries with the highest revenue, ties by name."""
    facts = geo_facts(Model(spark, root), by=("region", "country_name"))
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc(), F.col("country_name"))
    return (facts.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n)
            .select("region", "country_name", M.money(F.col("revenue")).alias("revenue"))
            .orderBy("region", F.col("revenue").desc(), "country_name"))


TOP_COUNTRIES_PER_REGION_SQL = f"""
WITH {JOINED_SQL},
r AS (SELECT region, country_name, sum(usd_price) AS revenue FROM j GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, country_name) AS pos FROM r)
SELECT region, country_name, {Q.money('revenue')} AS revenue FROM k WHERE pos <= 10
"""


# -- country_delivery_vs_revenue ----------------------------------------------------------

def country_delivery_vs_revenue(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Average delivery time beside revenue for the ``n`` countries with the highest revenue."""
    facts = geo_facts(Model(spark, root), by=("country_name",), status=True)
    return (facts.select("country_name",
                         M.ratio(F.col("days"), F.col("delivered")).alias("avg_delivery_time"),
                         M.money(F.col("revenue")).alias("revenue"))
            .orderBy(F.col("revenue").desc(), F.col("country_name").asc()).limit(n))


COUNTRY_DELIVERY_VS_REVENUE_SQL = f"""
WITH {JOINED_STATUS_SQL}
SELECT country_name, {Q.ratio('sum(days_till_delivery)', 'count(days_till_delivery)')} AS avg_delivery_time,
       {Q.money('sum(usd_price)')} AS revenue
FROM js GROUP BY 1 ORDER BY revenue DESC, country_name LIMIT 20
"""


# -- region_recovery ----------------------------------------------------------------------

def _recovery(m: Model, base: int, year: int) -> DataFrame:
    facts = geo_facts(m, "order_year", dated=True, years=(base, year))
    per = facts.groupBy("region").agg(
        F.sum(F.when(F.col("order_year") == year, F.col("revenue"))).alias("revenue"),
        F.sum(F.when(F.col("order_year") == base, F.col("revenue"))).alias("base_revenue"))
    return (per.where(F.col("revenue").isNotNull())
            .select("region", M.money(F.col("revenue")).alias("revenue"),
                    M.money(F.col("base_revenue")).alias("base_revenue"),
                    M.growth_dec(F.col("revenue"), F.col("base_revenue")).alias("recovery")))


def region_recovery(spark: SparkSession, root: str, base: int = 2024, year: int = 2025) -> DataFrame:
    """Each region's revenue in ``year`` against ``base``, with the growth rate."""
    rec = _recovery(Model(spark, root), base, year)
    return (rec.select("region", "revenue", "base_revenue",
                       F.col("recovery").cast("double").alias("recovery_rate")).orderBy("region"))


REGION_RECOVERY_SQL = f"""
WITH {JOINED_SQL},
r AS (SELECT region, sum(CASE WHEN year(order_ts) = 2025 THEN usd_price END) AS revenue,
             sum(CASE WHEN year(order_ts) = 2024 THEN usd_price END) AS base_revenue
      FROM j WHERE year(order_ts) IN (2024, 2025) GROUP BY 1)
SELECT region, {Q.money('revenue')} AS revenue, {Q.money('base_revenue')} AS base_revenue,
       {Q.growth('revenue', 'base_revenue')} AS recovery_rate
FROM r WHERE revenue IS NOT NULL
"""


# -- baseline_gap -------------------------------------------------------------------------

GEO_DIMENSIONS = ("region", "country_name")


def baseline_gap(spark: SparkSession, root: str, by: str = "region", baseline: int = 2022,
                 year: int = 2025) -> DataFrame:
    """Revenue and order gap of ``year`` against ``baseline`` per member of ``by``.

    ``by`` is ``region`` or ``country_name`` (through the customer's country) or a column of
    the orders such as ``product_name``; the orders are joined to customers and geography
    either way, so every dimension sees the same orders.
    """
    m = Model(spark, root)
    if by in GEO_DIMENSIONS:
        facts = geo_facts(m, "order_year", by=(by,), dated=True, years=(baseline, year))
    else:
        facts = geo_facts(m, "order_year", by, dated=True, years=(baseline, year))

    def side(col: str, y: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("order_year") == y, F.col(col))), F.lit(0))

    per = facts.groupBy(by).agg(
        M.money(side("revenue", baseline)).alias("baseline_revenue"),
        M.money(side("revenue", year)).alias("revenue"),
        side("orders", baseline).cast("bigint").alias("baseline_orders"),
        side("orders", year).cast("bigint").alias("orders"))
    return (per.select(
        by, "baseline_revenue", "revenue",
        M.money(F.col("revenue") - F.col("baseline_revenue")).alias("revenue_gap"),
        M.growth(F.col("revenue"), F.col("baseline_revenue")).alias("revenue_gap_pct"),
        "baseline_orders", "orders",
        (F.col("orders") - F.col("baseline_orders")).alias("orders_gap"),
        M.growth(F.col("orders"), F.col("baseline_orders")).alias("orders_gap_pct"))
        .orderBy(by))


BASELINE_GAP_SQL = f"""
WITH {JOINED_SQL},
r AS (SELECT region,
             coalesce(sum(CASE WHEN year(order_ts) = 2022 THEN usd_price END), 0) AS br,
             coalesce(sum(CASE WHEN year(order_ts) = 2025 THEN usd_price END), 0) AS r,
             count(CASE WHEN year(order_ts) = 2022 THEN order_id END) AS bo,
             count(CASE WHEN year(order_ts) = 2025 THEN order_id END) AS o
      FROM j WHERE year(order_ts) IN (2022, 2025) GROUP BY 1)
SELECT region, {Q.money('br')} AS baseline_revenue, {Q.money('r')} AS revenue,
       {Q.money('r - br')} AS revenue_gap, {Q.growth('r', 'br')} AS revenue_gap_pct,
       CAST(bo AS BIGINT) AS baseline_orders, CAST(o AS BIGINT) AS orders,
       CAST(o - bo AS BIGINT) AS orders_gap, {Q.growth('o', 'bo')} AS orders_gap_pct
FROM r
"""


# -- loyalty_adoption ---------------------------------------------------------------------

def _buyers(m: Model) -> DataFrame:
    """Distinct (customer, order year) pairs of dated orders with membership and region.

    Only distinct pairs matter, so raw order rows are grouped directly (no order-level
    de-duplication); map-side partial aggregation collapses the guest account per task.
    """
    customer = dict.fromkeys(["customer_id", *m.customer_keys()])
    pairs = (m.order_rows().where(F.col("order_ts").isNotNull())
             .select(*customer, F.year("order_ts").alias("order_year")).distinct())
    return m.by_customer_geo(pairs, "region", customer_cols=("is_loyalty_member",))


def _adoption(m: Model) -> DataFrame:
    """Per (year, region): buying customers, members among them and the exact adoption rate."""
    return (_buyers(m).groupBy("order_year", "region")
            .agg(F.count("customer_id").alias("customers"),
                 F.sum("is_loyalty_member").cast("bigint").alias("loyalty_members"))
            .withColumn("rate", M.pct_dec(F.col("loyalty_members"), F.col("customers"))))


def loyalty_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Share of a year's buying customers who are loyalty members, per region."""
    return (_adoption(Model(spark, root))
            .select("order_year", "region", "customers", "loyalty_members",
                    F.col("rate").cast("double").alias("loyalty_adoption_rate"))
            .orderBy("order_year", "region"))


ADOPTION_SQL = f"""
b AS (SELECT DISTINCT CAST(year(o.order_ts) AS INTEGER) AS order_year, {Q.region('g.region')} AS region,
             o.customer_id, c.is_loyalty_member
      FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.user_id
      JOIN geo_lookup g ON c.country_code = g.country_code WHERE o.order_ts IS NOT NULL),
a AS (SELECT order_year, region, count(*) AS customers, sum(is_loyalty_member) AS loyalty_members,
             {Q.pct_dec('sum(is_loyalty_member)', 'count(*)')} AS rate
      FROM b GROUP BY 1, 2)"""

LOYALTY_ADOPTION_SQL = f"""
WITH {ADOPTION_SQL}
SELECT order_year, region, CAST(customers AS BIGINT) AS customers,
       CAST(loyalty_members AS BIGINT) AS loyalty_members, CAST(rate AS DOUBLE) AS loyalty_adoption_rate
FROM a
"""


# -- approx_loyalty_adoption --------------------------------------------------------------

def approx_loyalty_adoption(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Loyalty adoption per year and region from HyperLogLog++ distinct-count sketches.

    No (customer, year) pairs are materialised: each dated order is joined to its customer
    (adaptive execution splits the guest account's skewed join partition) and every task
    folds its rows into fixed-size sketches per (year, region), so the final shuffle carries
    sketches rather than customers.  ``rsd`` is the sketch's relative standard deviation.
    """
    m = Model(spark, root)
    orders = (m.table("shop_orders").where(F.col("order_ts").isNotNull())
              .select("customer_id", F.year("order_ts").alias("order_year")))
    joined = m.by_customer_geo(orders, "region", customer_cols=("is_loyalty_member",))
    member_id = F.when(F.col("is_loyalty_member") == 1, F.col("customer_id"))
    est = joined.groupBy("order_year", "region").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct(member_id, rsd).alias("loyalty_members"))
    return (est.withColumn("loyalty_adoption_rate",
                           M.pct(F.col("loyalty_members"), F.col("customers")))
            .orderBy("order_year", "region"))


# -- adoption_gap -------------------------------------------------------------------------

def adoption_gap(spark: SparkSession, root: str, benchmark: str = "NA") -> DataFrame:
    """Points of loyalty adoption behind the ``benchmark`` region each year, and how much closed."""
    a = _adoption(Model(spark, root))
    per_year = Window.partitionBy("order_year")
    earliest = Window.partitionBy("region").orderBy("order_year")
    gaps = (a.withColumn("bench", F.max(F.when(F.col("region") == benchmark, F.col("rate")))
                         .over(per_year))
            .withColumn("gap", F.col("bench") - F.col("rate"))
            .withColumn("first_gap", F.first("gap").over(earliest)))
    return (gaps.select(
        "order_year", "region",
        F.col("rate").cast("double").alias("loyalty_adoption_rate"),
        F.col("bench").cast("double").alias("benchmark_rate"),
        F.col("gap").cast("double").alias("gap_points"),
        (F.col("first_gap") - F.col("gap")).cast("double").alias("gap_closed_points"))
        .orderBy("order_year", "region"))


ADOPTION_GAP_SQL = f"""
WITH {ADOPTION_SQL},
g AS (SELECT *, max(CASE WHEN region = 'NA' THEN rate END) OVER (PARTITION BY order_year) AS bench FROM a),
h AS (SELECT *, bench - rate AS gap FROM g),
f AS (SELECT *, first_value(gap) OVER (PARTITION BY region ORDER BY order_year) AS first_gap FROM h)
SELECT order_year, region, CAST(rate AS DOUBLE) AS loyalty_adoption_rate, CAST(bench AS DOUBLE) AS benchmark_rate,
       CAST(gap AS DOUBLE) AS gap_points, CAST(first_gap - gap AS DOUBLE) AS gap_closed_points
FROM f
"""


# -- delivery_gap -------------------------------------------------------------------------

def delivery_gap(spark: SparkSession, root: str, benchmark: str = "NA") -> DataFrame:
    """How much longer delivery takes in each region than in ``benchmark``, in days and percent."""
    d = _delivery(Model(spark, root))
    # One row per region: a window over all of them is a handful of rows.
    everywhere = Window.partitionBy()
    with_bench = d.withColumn(
        "bench", F.max(F.when(F.col("region") == benchmark, F.col("avg_days"))).over(everywhere))
    extra = F.col("avg_days") - F.col("bench")
    return (with_bench.select(
        "region",
        F.col("avg_days").cast("double").alias("avg_days_till_delivery"),
        F.col("bench").cast("double").alias("benchmark_days"),
        extra.cast("double").alias("extra_days"),
        M.pct(extra, F.col("bench")).alias("extra_pct"))
        .orderBy("region"))


DELIVERY_GAP_SQL = f"""
WITH {JOINED_STATUS_SQL},
d AS (SELECT region, {Q.ratio_dec('sum(days_till_delivery)', 'count(days_till_delivery)')} AS days
      FROM js WHERE days_till_delivery IS NOT NULL GROUP BY 1),
b AS (SELECT *, max(CASE WHEN region = 'NA' THEN days END) OVER () AS bench FROM d)
SELECT region, CAST(days AS DOUBLE) AS avg_days_till_delivery, CAST(bench AS DOUBLE) AS benchmark_days,
       CAST(days - bench AS DOUBLE) AS extra_days, {Q.pct('days - bench', 'bench')} AS extra_pct
FROM b
"""


# -- recovery_drivers ---------------------------------------------------------------------

def _rank(col: str, ascending: bool) -> Column:
    """Rank among non-NULL values (1 for the best, ties share a rank); NULL values get NULL."""
    order = F.col(col).asc() if ascending else F.col(col).desc()
    w = Window.partitionBy(F.col(col).isNull()).orderBy(order)
    return F.when(F.col(col).isNotNull(), F.rank().over(w)).cast("int")


def recovery_drivers(spark: SparkSession, root: str, base: int = 2024, year: int = 2025) -> DataFrame:
    """Regional recovery beside loyalty adoption and delivery time, each ranked; directional only.

    One pass over the orders: each order meets its status totals (days and delivered count,
    summed per order_id first), the orders are reduced to one row per customer with the
    base-year and later-year revenue, whether the customer bought in the later year, and the
    delivery sums, and only then meet customers and geography.
    """
    m = Model(spark, root)
    orders = m.orders("customer_id", "order_ts", "usd_price")
    status = m.status("days_till_delivery").groupBy("order_id").agg(
        F.sum("days_till_delivery").alias("days"),
        F.count("days_till_delivery").alias("delivered"))
    order_year = F.year("order_ts")
    per = orders.join(status, "order_id", "left").groupBy("customer_id").agg(
        F.sum(F.when(order_year == year, F.col("usd_price"))).alias("revenue"),
        F.sum(F.when(order_year == base, F.col("usd_price"))).alias("base_revenue"),
        F.max((order_year == year).cast("int")).alias("bought"),
        F.sum("days").alias("days"), F.sum("delivered").alias("delivered"))
    geo = m.by_customer_geo(per, "region", customer_cols=("is_loyalty_member",))
    bought = F.col("bought") == 1
    regions = geo.groupBy("region").agg(
        F.sum("revenue").alias("revenue"), F.sum("base_revenue").alias("base_revenue"),
        F.count_if(bought).alias("customers"),
        F.sum(F.when(bought, F.col("is_loyalty_member"))).cast("bigint").alias("members"),
        F.sum("days").alias("days"), F.coalesce(F.sum("delivered"), F.lit(0)).alias("delivered"))
    joined = regions.where(F.col("revenue").isNotNull()).select(
        "region",
        M.growth_dec(F.col("revenue"), F.col("base_revenue")).cast("double").alias("recovery_rate"),
        F.when(F.col("customers") > 0, M.pct_dec(F.col("members"), F.col("customers")))
        .cast("double").alias("adoption_rate"),
        F.when(F.col("delivered") > 0, M.ratio_dec(F.col("days"), F.col("delivered")))
        .cast("double").alias("avg_delivery_days"))
    return (joined.select(
        "region", "recovery_rate", "adoption_rate", "avg_delivery_days",
        _rank("recovery_rate", False).alias("recovery_rank"),
        _rank("adoption_rate", False).alias("adoption_rank"),
        _rank("avg_delivery_days", True).alias("delivery_rank"))
        .orderBy("region"))


RECOVERY_DRIVERS_SQL = f"""
WITH {JOINED_STATUS_SQL},
{ADOPTION_SQL},
r AS (SELECT region, sum(CASE WHEN year(order_ts) = 2025 THEN usd_price END) AS revenue,
             sum(CASE WHEN year(order_ts) = 2024 THEN usd_price END) AS base_revenue
      FROM j WHERE year(order_ts) IN (2024, 2025) GROUP BY 1),
rr AS (SELECT region, {Q.growth('revenue', 'base_revenue')} AS recovery_rate FROM r WHERE revenue IS NOT NULL),
d AS (SELECT region, {Q.ratio('sum(days_till_delivery)', 'count(days_till_delivery)')} AS avg_delivery_days
      FROM js WHERE days_till_delivery IS NOT NULL GROUP BY 1),
x AS (SELECT rr.region, rr.recovery_rate, CAST(a.rate AS DOUBLE) AS adoption_rate, d.avg_delivery_days
      FROM rr LEFT JOIN a ON rr.region IS NOT DISTINCT FROM a.region AND a.order_year = 2025
      LEFT JOIN d ON rr.region IS NOT DISTINCT FROM d.region)
SELECT region, recovery_rate, adoption_rate, avg_delivery_days,
       CAST(CASE WHEN recovery_rate IS NOT NULL THEN rank() OVER (PARTITION BY recovery_rate IS NULL ORDER BY recovery_rate DESC) END AS INTEGER) AS recovery_rank,
       CAST(CASE WHEN adoption_rate IS NOT NULL THEN rank() OVER (PARTITION BY adoption_rate IS NULL ORDER BY adoption_rate DESC) END AS INTEGER) AS adoption_rank,
       CAST(CASE WHEN avg_delivery_days IS NOT NULL THEN rank() OVER (PARTITION BY avg_delivery_days IS NULL ORDER BY avg_delivery_days) END AS INTEGER) AS delivery_rank
FROM x
"""


# -- delivery_sla_breaches -----------------------------------------------------------------

def delivery_sla_breaches(spark: SparkSession, root: str, default_target: int = 7,
                          targets: dict[str, int] | None = None) -> DataFrame:
    """Delivered orders and those later than the region's target, per month and region.

    ``targets`` maps a region (canonical spelling) to its target in days; other regions use
    ``default_target``.  Orders are counted per (customer, month, delivery days) before the
    geography is known, which keeps the guest account to a few rows per month; the targets
    are a caller-sized list joined by broadcast.
    """
    m = Model(spark, root)
    dated = m.dated("customer_id", status=("days_till_delivery",))
    delivered = dated.withColumn("order_month_start", F.trunc("order_ts", "month")).where(
        F.col("days_till_delivery").isNotNull())
    per = delivered.groupBy("customer_id", "order_month_start", "days_till_delivery").agg(
        F.count(F.lit(1)).alias("n"))
    geo = m.by_customer_geo(per, "region")
    goal = spark.createDataFrame(sorted((targets or {}).items()), "goal_region string, target int")
    joined = geo.join(F.broadcast(goal), geo["region"].eqNullSafe(goal["goal_region"]), "left")
    late = F.col("days_till_delivery") > F.coalesce(F.col("target"), F.lit(default_target))
    agg = joined.groupBy("order_month_start", "region").agg(
        F.sum("n").alias("delivered"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late"))
    return agg.select("order_month_start", "region", "delivered", "late",
                      M.pct(F.col("late"), F.col("delivered")).alias("late_pct")
                      ).orderBy("order_month_start", "region")


DELIVERY_SLA_BREACHES_SQL = f"""
WITH {JOINED_STATUS_SQL}
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month_start, region,
       CAST(count(*) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE days_till_delivery > 7) AS BIGINT) AS late,
       {Q.pct('count(*) FILTER (WHERE days_till_delivery > 7)', 'count(*)')} AS late_pct
FROM js WHERE order_ts IS NOT NULL AND days_till_delivery IS NOT NULL GROUP BY 1, 2
"""


# -- mobile_first_regions -----------------------------------------------------------------

def mobile_first_regions(spark: SparkSession, root: str, baseline: int = 2022) -> DataFrame:
    """Mobile share of orders per region and year beside the revenue gap to the baseline year.

    Shows where a mobile-first strategy pays.  The share counts orders with a known channel
    only; the gap is NULL for a region without revenue in the baseline year.
    """
    m = Model(spark, root)
    sums = ("orders", "mobile", "known", "revenue")
    per = m.dated("customer_id", "usd_price", "order_channel").groupBy("customer_id", "order_year").agg(
        F.count("order_id").alias("orders"), F.count_if(F.col("order_channel") == "mobile").alias("mobile"),
        F.count("order_channel").alias("known"), F.sum("usd_price").alias("revenue"))
    facts = (m.by_customer_geo(per, "region").groupBy("region", "order_year")
             .agg(*[F.sum(c).alias(c) for c in sums]))
    base = F.max(F.when(F.col("order_year") == baseline, F.col("revenue"))).over(Window.partitionBy("region"))
    return facts.withColumn("base", base).select(
        "region", "order_year", "orders",
        M.pct_dec(F.col("mobile"), F.col("known")).cast("double").alias("mobile_share_pct"),
        M.money(F.col("revenue")).alias("revenue"),
        M.pct_dec(F.col("revenue") - F.col("base"), F.col("base")).cast("double").alias("baseline_gap_pct")
    ).orderBy("region", "order_year")


MOBILE_FIRST_REGIONS_SQL = f"""
WITH {JOINED_SQL},
f AS (SELECT region, CAST(year(order_ts) AS INTEGER) AS order_year, count(order_id) AS orders,
             count(*) FILTER (WHERE order_channel = 'mobile') AS mobile, count(order_channel) AS known,
             sum(usd_price) AS revenue
      FROM j WHERE order_ts IS NOT NULL GROUP BY 1, 2)
SELECT f.region, f.order_year, CAST(f.orders AS BIGINT) AS orders,
       CAST({Q.pct_dec('f.mobile', 'f.known')} AS DOUBLE) AS mobile_share_pct,
       {Q.money('f.revenue')} AS revenue,
       CAST({Q.pct_dec('(f.revenue - b.revenue)', 'b.revenue')} AS DOUBLE) AS baseline_gap_pct
FROM f LEFT JOIN f b ON b.region IS NOT DISTINCT FROM f.region AND b.order_year = 2022
"""
