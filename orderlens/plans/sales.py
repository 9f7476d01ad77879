"""Sales trends: yearly, quarterly, monthly and seasonal KPIs, channel mix and KPI alerts.

Each function takes a session and the folder holding the tables, plus the parameters of the
analysis, and returns a lazy DataFrame.  Orders always count once per order_id.  Results that
are reduced to one row per period are small, so windows over them (previous period, mean over
all periods) run on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.operators.periods import add_previous, season
from orderlens.sources.model import Model

KPI_COLS = ("revenue", "orders", "aov")


def _kpis(df: DataFrame, *keys, exact_aov: bool = False) -> DataFrame:
    return df.groupBy(*keys).agg(
        M.money(F.sum("usd_price")).alias("revenue"),
        F.count("order_id").alias("orders"),
        (M.aov_dec() if exact_aov else M.aov()).alias("aov"))


# -- sales_by_year -----------------------------------------------------------------------

def sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and AOV per order year; undated orders form their own NULL-year row."""
    orders = Model(spark, root).orders("order_ts", "usd_price")
    return _kpis(orders.withColumn("year", F.year("order_ts")), "year").orderBy("year")


SALES_BY_YEAR_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS year, {Q.money('sum(usd_price)')} AS revenue,
       CAST(count(order_id) AS BIGINT) AS orders, {Q.aov()} AS aov
FROM so GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


# -- sales_by_quarter ---------------------------------------------------------------------

def sales_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per (year, quarter) over dated orders."""
    orders = Model(spark, root).dated("usd_price").withColumn("order_quarter",
                                                              F.quarter("order_ts"))
    return _kpis(orders, "order_year", "order_quarter").orderBy("order_year", "order_quarter")


SALES_BY_QUARTER_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(quarter(order_ts) AS INTEGER) AS order_quarter,
       {Q.money('sum(usd_price)')} AS revenue, CAST(count(order_id) AS BIGINT) AS orders, {Q.aov()} AS aov
FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


# -- sales_by_order_channel ---------------------------------------------------------------

def sales_by_order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per (year, order channel); a NULL channel is its own group."""
    orders = Model(spark, root).dated("usd_price", "order_channel")
    return (orders.groupBy("order_year", "order_channel")
            .agg(F.count("order_id").alias("orders"), M.money(F.sum("usd_price")).alias("revenue"))
            .orderBy("order_channel", "order_year"))


SALES_BY_ORDER_CHANNEL_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS order_year, order_channel,
       CAST(count(order_id) AS BIGINT) AS orders, {Q.money('sum(usd_price)')} AS revenue
FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2
"""


# -- sales_by_marketing_channel -------------------------------------------------------------

def sales_by_marketing_channel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per (year, customer marketing channel), without NULL or '' channels."""
    m = Model(spark, root)
    customer = m.customer_keys("marketing_channel")
    per_customer = (m.dated(*customer, "usd_price")
                    .groupBy(*customer, "order_year")
                    .agg(F.count("order_id").alias("orders"), F.sum("usd_price").alias("revenue")))
    joined = m.by_customer_geo(per_customer, customer_cols=("marketing_channel",))
    return (joined.where(F.col("marketing_channel") != "")
            .groupBy("order_year", "marketing_channel")
            .agg(F.sum("orders").alias("orders"), M.money(F.sum("revenue")).alias("revenue"))
            .orderBy("marketing_channel", "order_year"))


SALES_BY_MARKETING_CHANNEL_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, c.marketing_channel,
       CAST(count(o.order_id) AS BIGINT) AS orders, {Q.money('sum(o.usd_price)')} AS revenue
FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
WHERE o.order_ts IS NOT NULL AND c.marketing_channel <> ''
GROUP BY 1, 2
"""


# -- monthly_net_revenue ------------------------------------------------------------------

def monthly_net_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Gross, refunded and net revenue and the refund rate per month of one year.

    A refund is the whole price, booked in the month of the order.
    """
    m = Model(spark, root)
    orders = m.dated("usd_price", years=(year,), status=("is_refunded",))
    refunded = F.when(F.col("is_refunded") == 1, F.col("usd_price")).otherwise(F.lit(0))
    agg = (orders.groupBy(F.month("order_ts").alias("month_num"))
           .agg(F.date_format(F.min("order_ts"), "MMMM").alias("month"),
                F.sum("usd_price").alias("gross"),
                F.sum(refunded).alias("refunded"),
                F.sum("is_refunded").alias("refunds"),
                F.count("order_id").alias("orders")))
    return (agg.orderBy("month_num")
            .select("month", M.money(F.col("gross")).alias("gross_revenue"),
                    M.money(F.col("refunded")).alias("amount_refunded"),
                    M.money(F.col("gross") - F.col("refunded")).alias("net_revenue"),
                    M.pct(F.col("refunds"), F.col("orders")).alias("refund_rate")))


MONTHLY_NET_REVENUE_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT monthname(min(o.order_ts)) AS month,
       {Q.money('sum(o.usd_price)')} AS gross_revenue,
       {Q.money('sum(CASE WHEN s.is_refunded = 1 THEN o.usd_price ELSE 0 END)')} AS amount_refunded,
       {Q.money('sum(o.usd_price) - sum(CASE WHEN s.is_refunded = 1 THEN o.usd_price ELSE 0 END)')} AS net_revenue,
       {Q.pct('sum(s.is_refunded)', 'count(DISTINCT o.order_id)')} AS refund_rate
FROM so o JOIN order_status s ON o.order_id = s.order_id
WHERE year(o.order_ts) = 2024
GROUP BY month(o.order_ts) ORDER BY month(o.order_ts)
"""


# -- qoq_revenue_growth -------------------------------------------------------------------

def qoq_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly revenue against the previous quarter present, across year ends."""
    quarterly = (Model(spark, root).dated("usd_price")
                 .groupBy("order_year", F.quarter("order_ts").alias("order_quarter"))
                 .agg(M.money(F.sum("usd_price")).alias("revenue")))
    quarterly = add_previous(quarterly, ["revenue"], order=["order_year", "order_quarter"])
    return (quarterly.select("order_year", "order_quarter", "revenue",
                             F.col("prev_revenue").alias("previous_q_revenue"),
                             M.growth(F.col("revenue"), F.col("prev_revenue")).alias("qoq_growth_rate"))
            .orderBy("order_year", "order_quarter"))


QOQ_REVENUE_GROWTH_SQL = f"""
WITH {Q.ORDERS_ONCE},
q AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(quarter(order_ts) AS INTEGER) AS order_quarter,
             {Q.money('sum(usd_price)')} AS revenue
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER (ORDER BY order_year, order_quarter) AS previous_q_revenue FROM q)
SELECT order_year, order_quarter, revenue, previous_q_revenue,
       {Q.growth('revenue', 'previous_q_revenue')} AS qoq_growth_rate
FROM l ORDER BY 1, 2
"""


# -- volume_vs_aov ------------------------------------------------------------------------

def volume_vs_aov(spark: SparkSession, root: str) -> DataFrame:
    """Yearly order volume beside AOV, dated orders only."""
    orders = Model(spark, root).dated("usd_price")
    return (orders.groupBy("order_year")
            .agg(F.count("order_id").alias("order_volume"), M.aov().alias("aov"))
            .orderBy("order_year"))


VOLUME_VS_AOV_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(count(order_id) AS BIGINT) AS order_volume,
       {Q.aov()} AS aov
FROM so WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# -- dataset_summary ----------------------------------------------------------------------

def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-dataset totals, for all and for dated orders, with mean delivery days.

    One pass: orders are left-joined to their status (on the order_id partitioning the
    de-duplication produced), reduced per customer, then totalled; distinct customers come
    from the per-customer rows instead of a distinct aggregate.
    """
    m = Model(spark, root)
    orders = m.orders("customer_id", "order_ts", "usd_price")
    orders = orders.join(m.status("days_till_delivery"), "order_id", "left")
    dated = F.col("order_ts").isNotNull()
    per_customer = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("n"),
        F.sum("usd_price").alias("rev"),
        F.count(F.when(dated, F.col("order_id"))).alias("dated_n"),
        F.sum(F.when(dated, F.col("usd_price"))).alias("dated_rev"),
        F.sum("days_till_delivery").alias("days"),
        F.count("days_till_delivery").alias("days_n"))
    totals = per_customer.agg(
        F.sum("n").alias("total_orders"),
        F.count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("rev"), F.lit(0)).alias("total_revenue"),
        F.coalesce(F.sum("dated_n"), F.lit(0)).alias("dated_orders"),
        F.count_if(F.col("dated_n") > 0).alias("dated_customers"),
        F.coalesce(F.sum("dated_rev"), F.lit(0)).alias("dated_revenue"),
        F.sum("days").alias("days"), F.sum("days_n").alias("days_n"))
    return totals.select(
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_customers",
        M.money(F.col("total_revenue")).alias("total_revenue"),
        F.col("dated_orders").cast("bigint").alias("dated_orders"),
        "dated_customers",
        M.money(F.col("dated_revenue")).alias("dated_revenue"),
        (F.coalesce(F.col("total_orders"), F.lit(0)) - F.col("dated_orders")).cast("bigint")
        .alias("undated_orders"),
        M.money(F.col("total_revenue") - F.col("dated_revenue")).alias("undated_revenue"),
        M.ratio(F.col("days"), F.col("days_n")).alias("avg_delivery_days"))


DATASET_SUMMARY_SQL = f"""
WITH {Q.ORDERS_ONCE},
t AS (SELECT count(order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
             coalesce(sum(usd_price), 0) AS total_revenue,
             count(order_id) FILTER (WHERE order_ts IS NOT NULL) AS dated_orders,
             count(DISTINCT customer_id) FILTER (WHERE order_ts IS NOT NULL) AS dated_customers,
             coalesce(sum(usd_price) FILTER (WHERE order_ts IS NOT NULL), 0) AS dated_revenue
      FROM so),
d AS (SELECT sum(s.days_till_delivery) AS days, count(s.days_till_delivery) AS days_n
      FROM so o JOIN order_status s ON o.order_id = s.order_id)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(total_customers AS BIGINT) AS total_customers,
       {Q.money('total_revenue')} AS total_revenue, CAST(dated_orders AS BIGINT) AS dated_orders,
       CAST(dated_customers AS BIGINT) AS dated_customers, {Q.money('dated_revenue')} AS dated_revenue,
       CAST(total_orders - dated_orders AS BIGINT) AS undated_orders,
       {Q.money('total_revenue - dated_revenue')} AS undated_revenue,
       {Q.ratio('days', 'days_n')} AS avg_delivery_days
FROM t, d
"""


# -- monthly_kpis -------------------------------------------------------------------------

def _monthly(m: Model, exact_aov: bool = False) -> DataFrame:
    orders = m.dated("usd_price").withColumn("order_month_start", F.trunc("order_ts", "month"))
    return _kpis(orders, "order_month_start", exact_aov=exact_aov)


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and AOV per calendar month with orders."""
    return _monthly(Model(spark, root)).orderBy("order_month_start")


MONTHLY_KPIS_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS order_month_start, {Q.money('sum(usd_price)')} AS revenue,
       CAST(count(order_id) AS BIGINT) AS orders, {Q.aov()} AS aov
FROM so WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


# -- monthly_troughs ----------------------------------------------------------------------

def monthly_troughs(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI's lowest month against the plain mean of its monthly values."""
    monthly = _monthly(Model(spark, root), exact_aov=True)
    value = "decimal(38,2)"
    long = monthly.select(
        "order_month_start",
        *[F.col(k).cast(value).alias(k) for k in KPI_COLS]).unpivot(
        ["order_month_start"], list(KPI_COLS), "kpi", "value")
    agg = long.groupBy("kpi").agg(
        F.min(F.struct("value", "order_month_start")).alias("low"),
        M.ratio_dec(F.sum("value"), F.count("value")).alias("mean_value"))
    return agg.select(
        "kpi", F.col("low.order_month_start").alias("trough_month"),
        F.col("low.value").cast("double").alias("trough_value"),
        F.col("mean_value").cast("double").alias("mean_value"),
        M.growth(F.col("low.value"), F.col("mean_value")).alias("gap_pct"))


MONTHLY_TROUGHS_SQL = f"""
WITH {Q.ORDERS_ONCE},
mo AS (SELECT date_trunc('month', order_ts)::DATE AS m, CAST(sum(usd_price) AS DECIMAL(38,2)) AS revenue,
              CAST(count(order_id) AS DECIMAL(38,2)) AS orders, {Q.aov_dec()} AS aov
       FROM so WHERE order_ts IS NOT NULL GROUP BY 1),
lg AS (SELECT 'revenue' AS kpi, m, revenue AS v FROM mo UNION ALL
       SELECT 'orders', m, orders FROM mo UNION ALL SELECT 'aov', m, CAST(aov AS DECIMAL(38,2)) FROM mo),
ag AS (SELECT kpi, arg_min(m, (v, m)) AS trough_month, min(v) AS tv,
              {Q.ratio_dec('sum(v)', 'count(v)')} AS mv FROM lg GROUP BY kpi)
SELECT kpi, trough_month, CAST(tv AS DOUBLE) AS trough_value, CAST(mv AS DOUBLE) AS mean_value,
       {Q.growth('tv', 'mv')} AS gap_pct
FROM ag
"""


# -- yearly rows, yoy_kpi_growth, year_vs_average -----------------------------------------

def _yearly(m: Model) -> DataFrame:
    return _kpis(m.dated("usd_price"), "order_year", exact_aov=True)


def yoy_kpi_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly KPIs and their growth over the latest earlier year; flags years when all fell."""
    yearly = add_previous(_yearly(Model(spark, root)), list(KPI_COLS), order=["order_year"])
    growths = {f"{k}_growth": M.growth(F.col(k), F.col(f"prev_{k}")) for k in KPI_COLS}
    out = yearly.withColumns(growths)
    all_fell = F.coalesce(F.col("revenue_growth") < 0, F.lit(False)) & \
        F.coalesce(F.col("orders_growth") < 0, F.lit(False)) & \
        F.coalesce(F.col("aov_growth") < 0, F.lit(False))
    return (out.select("order_year", "revenue", "orders", F.col("aov").cast("double").alias("aov"),
                       *growths, all_fell.alias("all_fell"))
            .orderBy("order_year"))


def _yearly_sql() -> str:
    return f"""{Q.ORDERS_ONCE},
y AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year, {Q.money('sum(usd_price)')} AS revenue,
             CAST(count(order_id) AS BIGINT) AS orders, {Q.aov_dec()} AS aov
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1)"""


YOY_KPI_GROWTH_SQL = f"""
WITH {_yearly_sql()},
l AS (SELECT *, lag(revenue) OVER w AS pr, lag(orders) OVER w AS po, lag(aov) OVER w AS pa
      FROM y WINDOW w AS (ORDER BY order_year)),
g AS (SELECT order_year, revenue, orders, CAST(aov AS DOUBLE) AS aov,
             {Q.growth('revenue', 'pr')} AS revenue_growth, {Q.growth('orders', 'po')} AS orders_growth,
             {Q.growth('aov', 'pa')} AS aov_growth FROM l)
SELECT *, coalesce(revenue_growth < 0 AND orders_growth < 0 AND aov_growth < 0, false) AS all_fell
FROM g ORDER BY order_year
"""


def year_vs_average(spark: SparkSession, root: str) -> DataFrame:
    """Each year's KPIs against the plain mean of the yearly values over all years."""
    yearly = _yearly(Model(spark, root))
    every = Window.partitionBy()
    n = F.count("order_year").over(every)
    cols = {}
    for k in KPI_COLS:
        total = F.sum(k).over(every)
        cols[f"avg_{k}"] = M.ratio(total, n)
        # 100·(value − total/n)/(total/n) = 100·(n·value − total)/total, exactly.
        cols[f"{k}_vs_avg_pct"] = M.pct(F.col(k) * n - total, total)
    out = yearly.withColumns(cols)
    return (out.select("order_year", "revenue", "orders", F.col("aov").cast("double").alias("aov"),
                       "avg_revenue", "avg_orders", "avg_aov",
                       "revenue_vs_avg_pct", "orders_vs_avg_pct", "aov_vs_avg_pct")
            .orderBy("order_year"))


YEAR_VS_AVERAGE_SQL = f"""
WITH {_yearly_sql()},
t AS (SELECT *, count(*) OVER () AS n, sum(revenue) OVER () AS sr, sum(orders) OVER () AS so_,
             sum(aov) OVER () AS sa FROM y)
SELECT order_year, revenue, orders, CAST(aov AS DOUBLE) AS aov,
       {Q.ratio('sr', 'n')} AS avg_revenue, {Q.ratio('so_', 'n')} AS avg_orders, {Q.ratio('sa', 'n')} AS avg_aov,
       {Q.pct('revenue * n - sr', 'sr')} AS revenue_vs_avg_pct,
       {Q.pct('orders * n - so_', 'so_')} AS orders_vs_avg_pct,
       {Q.pct('aov * n - sa', 'sa')} AS aov_vs_avg_pct
FROM t ORDER BY order_year
"""


# -- contraction_breadth ------------------------------------------------------------------

def contraction_breadth(spark: SparkSession, root: str, base: int = 2023,
                        year: int = 2024) -> DataFrame:
    """KPI change per product, region and quarter between two years, and how many fell.

    The three dimensions share one de-duplicated scan (Spark reuses the exchange); the
    region dimension first reduces orders per customer, then joins customers and geography.
    """
    m = Model(spark, root)
    orders = m.dated("customer_id", "product_id", "usd_price", years=(base, year))
    is_base, is_new = F.col("order_year") == base, F.col("order_year") == year

    def measures(price: str, count: Column) -> list:
        return [F.sum(F.when(is_base, F.col(price)).otherwise(0)).alias("base_revenue"),
                F.sum(F.when(is_new, F.col(price)).otherwise(0)).alias("revenue"),
                F.sum(F.when(is_base, count).otherwise(0)).alias("base_orders"),
                F.sum(F.when(is_new, count).otherwise(0)).alias("orders")]

    product = (orders.groupBy(F.lit("product").alias("dimension"),
                              F.col("product_id").alias("member")).agg(*measures("usd_price", F.lit(1))))
    quarter = (orders.groupBy(F.lit("quarter").alias("dimension"),
                              F.quarter("order_ts").cast("string").alias("member"))
               .agg(*measures("usd_price", F.lit(1))))
    per_customer = (orders.groupBy("customer_id", "order_year")
                    .agg(F.sum("usd_price").alias("rev"), F.count("order_id").alias("n")))
    region = (m.by_customer_geo(per_customer, "region")
              .groupBy(F.lit("region").alias("dimension"), F.col("region").alias("member"))
              .agg(*measures("rev", F.col("n"))))
    cols = ["dimension", "member", "base_revenue", "revenue", "base_orders", "orders"]
    rows = product.select(*cols).unionByName(quarter.select(*cols)).unionByName(region.select(*cols))
    fell = F.col("revenue") < F.col("base_revenue")
    dim = Window.partitionBy("dimension")
    return (rows.select(
        "dimension", "member", M.money(F.col("base_revenue")).alias("base_revenue"),
        M.money(F.col("revenue")).alias("revenue"),
        M.growth(F.col("revenue"), F.col("base_revenue")).alias("revenue_change_pct"),
        F.col("base_orders").cast("bigint").alias("base_orders"),
        F.col("orders").cast("bigint").alias("orders"),
        M.growth(F.col("orders"), F.col("base_orders")).alias("orders_change_pct"),
        fell.alias("fell"),
        F.count_if(fell).over(dim).alias("members_fell"),
        F.count(F.lit(1)).over(dim).alias("members"))
        .orderBy("dimension", "member"))


def contraction_breadth_sql(base: int = 2023, year: int = 2024) -> str:
    measures = f"""sum(CASE WHEN y = {base} THEN usd_price ELSE 0 END) AS base_revenue,
        sum(CASE WHEN y = {year} THEN usd_price ELSE 0 END) AS revenue,
        count(CASE WHEN y = {base} THEN order_id END) AS base_orders,
        count(CASE WHEN y = {year} THEN order_id END) AS orders"""
    return f"""
WITH {Q.ORDERS_ONCE},
o AS (SELECT *, year(order_ts) AS y FROM so WHERE year(order_ts) IN ({base}, {year})),
r AS (SELECT 'product' AS dimension, product_id AS member, {measures} FROM o GROUP BY 2
      UNION ALL
      SELECT 'quarter', CAST(quarter(order_ts) AS VARCHAR), {measures} FROM o GROUP BY 2
      UNION ALL
      SELECT 'region', {Q.region('g.region')}, {measures}
      FROM o JOIN shop_customers c ON o.customer_id = c.user_id
             JOIN geo_lookup g ON c.country_code = g.country_code GROUP BY 2)
SELECT dimension, member, {Q.money('base_revenue')} AS base_revenue, {Q.money('revenue')} AS revenue,
       {Q.growth('revenue', 'base_revenue')} AS revenue_change_pct,
       CAST(base_orders AS BIGINT) AS base_orders, CAST(orders AS BIGINT) AS orders,
       {Q.growth('orders', 'base_orders')} AS orders_change_pct,
       revenue < base_revenue AS fell,
       CAST(count(*) FILTER (WHERE revenue < base_revenue) OVER (PARTITION BY dimension) AS BIGINT) AS members_fell,
       CAST(count(*) OVER (PARTITION BY dimension) AS BIGINT) AS members
FROM r
"""


CONTRACTION_BREADTH_SQL = contraction_breadth_sql()


# -- strongest_quarter_transitions ----------------------------------------------------------

def strongest_quarter_transitions(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The n largest quarter-on-quarter revenue jumps, earlier quarters first on a tie."""
    qoq = qoq_revenue_growth(spark, root)
    return (qoq.where(F.col("qoq_growth_rate").isNotNull())
            .orderBy(F.desc("qoq_growth_rate"), "order_year", "order_quarter").limit(n))


STRONGEST_QUARTER_TRANSITIONS_SQL = f"""
SELECT * FROM ({QOQ_REVENUE_GROWTH_SQL}) t WHERE qoq_growth_rate IS NOT NULL
ORDER BY qoq_growth_rate DESC, order_year, order_quarter LIMIT 1
"""


# -- mom_variation ------------------------------------------------------------------------

def mom_variation(spark: SparkSession, root: str, revenue_band: float = 3,
                  aov_band: float = 5) -> DataFrame:
    """Month-on-month change of revenue and AOV, flagged outside a noise band."""
    monthly = add_previous(_monthly(Model(spark, root), exact_aov=True), ["revenue", "aov"],
                           order=["order_month_start"])
    monthly = monthly.withColumns({
        "rev_pct": M.growth_dec(F.col("revenue"), F.col("prev_revenue")),
        "aov_pct": M.growth_dec(F.col("aov"), F.col("prev_aov"))})
    every = Window.partitionBy()
    not_jan = F.month("order_month_start") != 1

    def mean_abs(c: str):
        kept = F.when(not_jan, F.abs(F.col(c)))
        return M.ratio(F.sum(kept).over(every), F.count(kept).over(every))

    return (monthly.select(
        "order_month_start", "revenue", F.col("aov").cast("double").alias("aov"),
        F.col("rev_pct").cast("double").alias("revenue_mom_pct"),
        F.col("aov_pct").cast("double").alias("aov_mom_pct"),
        F.coalesce(F.abs(F.col("rev_pct")) > revenue_band, F.lit(False)).alias("revenue_outside"),
        F.coalesce(F.abs(F.col("aov_pct")) > aov_band, F.lit(False)).alias("aov_outside"),
        mean_abs("rev_pct").alias("mean_abs_revenue_change"),
        mean_abs("aov_pct").alias("mean_abs_aov_change"))
        .orderBy("order_month_start"))


MOM_VARIATION_SQL = f"""
WITH {Q.ORDERS_ONCE},
mo AS (SELECT date_trunc('month', order_ts)::DATE AS order_month_start, {Q.money('sum(usd_price)')} AS revenue,
              {Q.aov_dec()} AS aov
       FROM so WHERE order_ts IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(revenue) OVER w AS pr, lag(aov) OVER w AS pa FROM mo WINDOW w AS (ORDER BY order_month_start)),
g AS (SELECT *, {Q.growth_dec('revenue', 'pr')} AS rp, {Q.growth_dec('aov', 'pa')} AS ap FROM l)
SELECT order_month_start, revenue, CAST(aov AS DOUBLE) AS aov, CAST(rp AS DOUBLE) AS revenue_mom_pct,
       CAST(ap AS DOUBLE) AS aov_mom_pct, coalesce(abs(rp) > 3, false) AS revenue_outside,
       coalesce(abs(ap) > 5, false) AS aov_outside,
       {Q.ratio('sum(abs(rp)) FILTER (WHERE month(order_month_start) <> 1) OVER ()',
                'count(rp) FILTER (WHERE month(order_month_start) <> 1) OVER ()')} AS mean_abs_revenue_change,
       {Q.ratio('sum(abs(ap)) FILTER (WHERE month(order_month_start) <> 1) OVER ()',
                'count(ap) FILTER (WHERE month(order_month_start) <> 1) OVER ()')} AS mean_abs_aov_change
FROM g ORDER BY 1
"""


# -- january_indicator --------------------------------------------------------------------

def january_indicator(spark: SparkSession, root: str) -> DataFrame:
    """January's yearly KPI growth beside the full year's, and an alert when all January KPIs fall."""
    orders = Model(spark, root).dated("usd_price")
    jan = F.month("order_ts") == 1
    yearly = (orders.groupBy("order_year").agg(
        F.sum(F.when(jan, F.col("usd_price"))).alias("jan_revenue"),
        F.count(F.when(jan, F.col("order_id"))).alias("jan_orders"),
        M.ratio_dec(F.sum(F.when(jan, F.col("usd_price"))),
                    F.count(F.when(jan, F.col("usd_price")))).alias("jan_aov"),
        F.sum("usd_price").alias("year_revenue"))
        .where(F.col("jan_orders") > 0))
    cols = ["jan_revenue", "jan_orders", "jan_aov", "year_revenue"]
    yearly = add_previous(yearly, cols, order=["order_year"])
    g = {f"{c}_growth": M.growth(F.col(c), F.col(f"prev_{c}")) for c in cols}
    out = yearly.withColumns(g)
    return (out.select(
        "order_year", "jan_revenue_growth", "jan_orders_growth", "jan_aov_growth",
        "year_revenue_growth",
        (F.signum("jan_revenue_growth") == F.signum("year_revenue_growth")).alias("signs_agree"),
        F.coalesce((F.col("jan_revenue_growth") < 0) & (F.col("jan_orders_growth") < 0)
                   & (F.col("jan_aov_growth") < 0), F.lit(False)).alias("jan_alert"))
        .orderBy("order_year"))


JANUARY_INDICATOR_SQL = f"""
WITH {Q.ORDERS_ONCE},
y AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year,
             sum(usd_price) FILTER (WHERE month(order_ts) = 1) AS jr,
             count(order_id) FILTER (WHERE month(order_ts) = 1) AS jo,
             {Q.ratio_dec('sum(usd_price) FILTER (WHERE month(order_ts) = 1)',
                          'count(usd_price) FILTER (WHERE month(order_ts) = 1)')} AS ja,
             sum(usd_price) AS yr
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1 HAVING count(order_id) FILTER (WHERE month(order_ts) = 1) > 0),
l AS (SELECT *, lag(jr) OVER w AS pjr, lag(jo) OVER w AS pjo, lag(ja) OVER w AS pja, lag(yr) OVER w AS pyr
      FROM y WINDOW w AS (ORDER BY order_year)),
g AS (SELECT order_year, {Q.growth('jr', 'pjr')} AS jan_revenue_growth, {Q.growth('jo', 'pjo')} AS jan_orders_growth,
             {Q.growth('ja', 'pja')} AS jan_aov_growth, {Q.growth('yr', 'pyr')} AS year_revenue_growth FROM l)
SELECT *, sign(jan_revenue_growth) = sign(year_revenue_growth) AS signs_agree,
       coalesce(jan_revenue_growth < 0 AND jan_orders_growth < 0 AND jan_aov_growth < 0, false) AS jan_alert
FROM g ORDER BY 1
"""


# -- seasonal_kpis ------------------------------------------------------------------------

def seasonal_kpis(spark: SparkSession, root: str) -> DataFrame:
    """KPIs by year and northern-hemisphere season; December is its own year's Winter."""
    orders = Model(spark, root).dated("usd_price").withColumn("order_season",
                                                              season(F.col("order_ts")))
    return _kpis(orders, "order_year", "order_season").orderBy("order_year", "order_season")


SEASONAL_KPIS_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS order_year,
       CASE WHEN month(order_ts) IN (12, 1, 2) THEN 'Winter' WHEN month(order_ts) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_ts) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS order_season,
       {Q.money('sum(usd_price)')} AS revenue, CAST(count(order_id) AS BIGINT) AS orders, {Q.aov()} AS aov
FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2
"""


# -- order_channel_mix --------------------------------------------------------------------

def order_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Order channel share per year, the leading channel and whether the lead changed."""
    orders = Model(spark, root).dated("order_channel").where(F.col("order_channel").isNotNull())
    mix = orders.groupBy("order_year", "order_channel").agg(F.count("order_id").alias("orders"))
    year = Window.partitionBy("order_year")
    ranked = year.orderBy(F.desc("orders"), "order_channel")
    mix = mix.withColumns({
        "share_pct": M.pct(F.col("orders"), F.sum("orders").over(year)),
        "leader": F.first("order_channel").over(ranked.rowsBetween(Window.unboundedPreceding,
                                                                   Window.unboundedFollowing))})
    leaders = mix.select("order_year", "leader").distinct()
    leaders = add_previous(leaders, ["leader"], order=["order_year"])
    leaders = leaders.select("order_year", F.coalesce(F.col("leader") != F.col("prev_leader"),
                                                      F.lit(False)).alias("leader_changed"))
    return (mix.join(leaders, "order_year")
            .select("order_year", "order_channel", "orders", "share_pct", "leader", "leader_changed")
            .orderBy("order_year", "order_channel"))


ORDER_CHANNEL_MIX_SQL = f"""
WITH {Q.ORDERS_ONCE},
m AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year, order_channel, CAST(count(order_id) AS BIGINT) AS orders
      FROM so WHERE order_ts IS NOT NULL AND order_channel IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, {Q.pct('orders', 'sum(orders) OVER (PARTITION BY order_year)')} AS share_pct,
             first(order_channel) OVER (PARTITION BY order_year ORDER BY orders DESC, order_channel
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS leader FROM m),
ly AS (SELECT order_year, leader, lag(leader) OVER (ORDER BY order_year) AS pl
       FROM (SELECT DISTINCT order_year, leader FROM s) x)
SELECT s.order_year, s.order_channel, s.orders, s.share_pct, s.leader, coalesce(ly.leader <> ly.pl, false) AS leader_changed
FROM s JOIN ly ON s.order_year = ly.order_year ORDER BY 1, 2
"""


# -- marketing_channel_mix ----------------------------------------------------------------

def marketing_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Marketing channel share of a year's orders, over channels that are neither NULL nor ''."""
    rows = sales_by_marketing_channel(spark, root)
    year = Window.partitionBy("order_year")
    return (rows.withColumn("share_pct", M.pct(F.col("orders"), F.sum("orders").over(year)))
            .orderBy("order_year", "marketing_channel"))


MARKETING_CHANNEL_MIX_SQL = f"""
SELECT *, {Q.pct('orders', 'sum(orders) OVER (PARTITION BY order_year)')} AS share_pct
FROM ({SALES_BY_MARKETING_CHANNEL_SQL}) t
"""


# -- aov_floor_alert ----------------------------------------------------------------------

def aov_floor_alert(spark: SparkSession, root: str, floor: float = 589,
                    months: int = 2) -> DataFrame:
    """Flag runs of ``months`` consecutive calendar months with AOV below a floor.

    A calendar month without orders has no row, so it breaks the run: the range frame over a
    month index counts only months present.
    """
    monthly = _monthly(Model(spark, root))
    index = F.year("order_month_start") * 12 + F.month("order_month_start")
    frame = Window.orderBy("month_index").rangeBetween(1 - months, 0)
    below = F.col("aov") < F.lit(floor)
    return (monthly.withColumns({"month_index": index, "below_floor": below})
            .withColumn("alert", F.count_if(F.col("below_floor")).over(frame) == months)
            .select("order_month_start", "aov", "below_floor", "alert")
            .orderBy("order_month_start"))


AOV_FLOOR_ALERT_SQL = f"""
WITH {Q.ORDERS_ONCE},
mo AS (SELECT date_trunc('month', order_ts)::DATE AS order_month_start, {Q.aov()} AS aov
       FROM so WHERE order_ts IS NOT NULL GROUP BY 1),
f AS (SELECT *, aov < 589 AS below_floor, year(order_month_start) * 12 + month(order_month_start) AS mi FROM mo)
SELECT order_month_start, aov, below_floor,
       count(*) FILTER (WHERE below_floor) OVER (ORDER BY mi RANGE BETWEEN 1 PRECEDING AND CURRENT ROW) = 2 AS alert
FROM f ORDER BY 1
"""


# -- approx_price_quantiles ---------------------------------------------------------------

def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per product and year.

    ``percentile_approx`` keeps a bounded sketch per group (its rank error is 1/accuracy of
    the group), so a hot product never gathers its prices in one task.
    """
    orders = Model(spark, root).dated("product_id", "usd_price").where(
        F.col("usd_price").isNotNull())
    q = F.percentile_approx("usd_price", [0.5, 0.9], accuracy)
    return (orders.groupBy("product_id", "order_year")
            .agg(F.count("order_id").alias("orders"), q.alias("q"))
            .select("product_id", "order_year", "orders",
                    F.col("q")[0].cast("decimal(12,2)").alias("p50_price"),
                    F.col("q")[1].cast("decimal(12,2)").alias("p90_price"))
            .orderBy("product_id", "order_year"))
