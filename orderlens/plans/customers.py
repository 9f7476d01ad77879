"""Loyalty and retention: member versus non-member value, adoption, cohorts and lapsed buyers.

Membership is always the customer's current ``is_loyalty_member`` flag, applied to all of
their orders.  Orders are reduced to one row per customer (and period or product) before the
customer table is joined: the shared guest-checkout account holds a large share of all
orders, and after the per-customer aggregation it is a single row per group, so the join on
customer_id cannot pile its orders onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.operators.periods import add_previous
from orderlens.sources.model import Model, year_range



def _member() -> Column:
    return F.col("is_loyalty_member") == 1


def _non_member() -> Column:
    return F.col("is_loyalty_member") == 0


def per_customer(m: Model, *keys: str, dated: bool = True, years: tuple[int, ...] = ()) -> DataFrame:
    """Orders, revenue and priced orders per (customer, ``keys``), with the membership flag.

    Orders count once per order_id.  ``keys`` may name ``order_year`` (dated orders only)
    and any column of the orders.  Customers absent from the customer table drop out.  Those with
    equal values may share a row unless ``keys`` names ``customer_id``.
    """
    keys = tuple(dict.fromkeys([*m.customer_keys(), *keys]))
    cols = ["usd_price"] + [k for k in keys if k != "order_year"]
    orders = m.dated(*cols, years=years) if dated else m.orders(*cols)
    grouped = orders.groupBy(*keys).agg(
        F.count("order_id").alias("orders"),
        F.sum("usd_price").alias("revenue"),
        F.count("usd_price").alias("priced"))
    return m.by_customer_geo(grouped, customer_cols=("is_loyalty_member",))


def _side_sum(col: str, side: Column) -> Column:
    return F.sum(F.when(side, F.col(col)))


def _side_aov(side: Column) -> Column:
    return M.ratio_dec(_side_sum("revenue", side), _side_sum("priced", side))


def _aov_of_sums() -> Column:
    return M.ratio(F.sum("revenue"), F.sum("priced"))


# -- aov_by_loyalty -----------------------------------------------------------------------

def aov_by_loyalty(spark: SparkSession, root: str) -> DataFrame:
    """Average order value of members against non-members, undated orders included."""
    rows = per_customer(Model(spark, root), dated=False)
    return (rows.groupBy("is_loyalty_member").agg(_aov_of_sums().alias("aov"))
            .orderBy("is_loyalty_member"))


AOV_BY_LOYALTY_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT c.is_loyalty_member, {Q.aov('o.usd_price')} AS aov
FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
GROUP BY 1
"""


# -- aov_by_loyalty_year ------------------------------------------------------------------

def aov_by_loyalty_year(spark: SparkSession, root: str) -> DataFrame:
    """Average order value per order year and membership, dated orders only."""
    rows = per_customer(Model(spark, root), "order_year")
    return (rows.groupBy("order_year", "is_loyalty_member").agg(_aov_of_sums().alias("aov"))
            .orderBy("order_year", "is_loyalty_member"))


AOV_BY_LOYALTY_YEAR_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, c.is_loyalty_member,
       {Q.aov('o.usd_price')} AS aov
FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
WHERE o.order_ts IS NOT NULL
GROUP BY 1, 2
"""


# -- orders_per_customer ------------------------------------------------------------------

def orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customers, orders, AOV and orders per customer by membership; the guest account is one customer."""
    rows = per_customer(Model(spark, root), "customer_id", dated=False)
    return (rows.groupBy("is_loyalty_member")
            .agg(F.count("customer_id").alias("customers"),
                 F.sum("orders").alias("orders"),
                 _aov_of_sums().alias("aov"))
            .withColumn("orders_per_customer", M.ratio(F.col("orders"), F.col("customers")))
            .orderBy("is_loyalty_member"))


ORDERS_PER_CUSTOMER_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT c.is_loyalty_member, CAST(count(DISTINCT o.customer_id) AS BIGINT) AS customers,
       CAST(count(o.order_id) AS BIGINT) AS orders, {Q.aov('o.usd_price')} AS aov,
       {Q.ratio('count(o.order_id)', 'count(DISTINCT o.customer_id)')} AS orders_per_customer
FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
GROUP BY 1
"""


# -- loyalty_revenue_share ----------------------------------------------------------------

def loyalty_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue and the part of it, in money and percent, from loyalty members."""
    rows = per_customer(Model(spark, root), "order_year")
    return (rows.groupBy("order_year")
            .agg(M.money(F.sum("revenue")).alias("revenue"),
                 M.money(F.coalesce(_side_sum("revenue", _member()), F.lit(0)))
                 .alias("loyalty_member_revenue"))
            .withColumn("loyalty_member_revenue_contribution",
                        M.pct(F.col("loyalty_member_revenue"), F.col("revenue")))
            .orderBy("order_year"))


LOYALTY_REVENUE_SHARE_SQL = f"""
WITH {Q.ORDERS_ONCE},
y AS (
  SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, sum(o.usd_price) AS revenue,
         coalesce(sum(CASE WHEN c.is_loyalty_member = 1 THEN o.usd_price END), 0) AS lrev
  FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
  WHERE o.order_ts IS NOT NULL GROUP BY 1)
SELECT order_year, {Q.money('revenue')} AS revenue, {Q.money('lrev')} AS loyalty_member_revenue,
       {Q.pct('lrev', 'revenue')} AS loyalty_member_revenue_contribution
FROM y
"""


# -- product_loyalty_split ----------------------------------------------------------------

def product_loyalty_split(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per product split between members and others, with each side's share."""
    rows = per_customer(Model(spark, root), "product_name", dated=False)
    split = rows.groupBy("product_name").agg(
        F.coalesce(_side_sum("orders", _member()), F.lit(0)).alias("loyalty_orders"),
        F.coalesce(_side_sum("orders", _non_member()), F.lit(0)).alias("non_loyalty_orders"),
        M.money(_side_sum("revenue", _member())).alias("loyalty_revenue"),
        M.money(_side_sum("revenue", _non_member())).alias("non_loyalty_revenue"))
    total = F.col("loyalty_revenue") + F.col("non_loyalty_revenue")
    return (split.withColumns({
        "loyalty_contribution": M.pct(F.col("loyalty_revenue"), total),
        "non_loyalty_contribution": M.pct(F.col("non_loyalty_revenue"), total)})
        .orderBy("product_name"))


PRODUCT_LOYALTY_SPLIT_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (
  SELECT o.product_name,
         count(CASE WHEN c.is_loyalty_member = 1 THEN o.order_id END) AS lo,
         count(CASE WHEN c.is_loyalty_member = 0 THEN o.order_id END) AS no,
         sum(CASE WHEN c.is_loyalty_member = 1 THEN o.usd_price END) AS lr,
         sum(CASE WHEN c.is_loyalty_member = 0 THEN o.usd_price END) AS nr
  FROM so o JOIN shop_customers c ON o.customer_id = c.user_id GROUP BY 1)
SELECT product_name, CAST(lo AS BIGINT) AS loyalty_orders, CAST(no AS BIGINT) AS non_loyalty_orders,
       {Q.money('lr')} AS loyalty_revenue, {Q.money('nr')} AS non_loyalty_revenue,
       {Q.pct('lr', 'lr + nr')} AS loyalty_contribution,
       {Q.pct('nr', 'lr + nr')} AS non_loyalty_contribution
FROM p
"""


# -- loyalty_yoy_growth -------------------------------------------------------------------

def loyalty_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue by membership and year, with growth against that status's previous year."""
    rows = per_customer(Model(spark, root), "order_year")
    yearly = rows.groupBy("is_loyalty_member", "order_year").agg(
        F.sum("orders").alias("orders"), M.money(F.sum("revenue")).alias("revenue"))
    with_prev = add_previous(yearly, ["orders", "revenue"], ["order_year"], by=["is_loyalty_member"])
    return (with_prev.select(
        "is_loyalty_member", "order_year", "orders", "revenue",
        M.growth(F.col("orders"), F.col("prev_orders")).alias("orders_growth"),
        M.growth(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth"))
        .orderBy("is_loyalty_member", "order_year"))


LOYALTY_YOY_GROWTH_SQL = f"""
WITH {Q.ORDERS_ONCE},
y AS (
  SELECT c.is_loyalty_member, CAST(year(o.order_ts) AS INTEGER) AS order_year,
         count(o.order_id) AS orders, sum(o.usd_price) AS revenue
  FROM so o JOIN shop_customers c ON o.customer_id = c.user_id
  WHERE o.order_ts IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, lag(orders) OVER (PARTITION BY is_loyalty_member ORDER BY order_year) AS po,
            lag(revenue) OVER (PARTITION BY is_loyalty_member ORDER BY order_year) AS pr
  FROM y)
SELECT is_loyalty_member, order_year, CAST(orders AS BIGINT) AS orders, {Q.money('revenue')} AS revenue,
       {Q.growth('orders', 'po')} AS orders_growth, {Q.growth('revenue', 'pr')} AS revenue_growth
FROM w
"""


# -- loyalty_aov_premium ------------------------------------------------------------------

def loyalty_aov_premium(spark: SparkSession, root: str) -> DataFrame:
    """Member minus non-member AOV per year, plus an overall row with a NULL year."""
    rows = per_customer(Model(spark, root), "order_year")
    sides = rows.rollup("order_year").agg(_side_aov(_member()).alias("m"),
                                          _side_aov(_non_member()).alias("n"))
    return (sides.select(
        "order_year",
        F.col("m").cast("double").alias("member_aov"),
        F.col("n").cast("double").alias("non_member_aov"),
        (F.col("m") - F.col("n")).cast("double").alias("premium"))
        .orderBy(F.col("order_year").asc_nulls_last()))


def _aov_side_sql(flag: int) -> str:
    value = f"CASE WHEN is_loyalty_member = {flag} THEN usd_price END"
    return Q.ratio_dec(f"sum({value})", f"count({value})")


LOYALTY_AOV_PREMIUM_SQL = f"""
WITH {Q.ORDERS_ONCE},
j AS (
  SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, o.usd_price, c.is_loyalty_member
  FROM so o JOIN shop_customers c ON o.customer_id = c.user_id WHERE o.order_ts IS NOT NULL),
s AS (
  SELECT order_year, {_aov_side_sql(1)} AS m, {_aov_side_sql(0)} AS n
  FROM j GROUP BY ROLLUP (order_year))
SELECT order_year, CAST(m AS DOUBLE) AS member_aov, CAST(n AS DOUBLE) AS non_member_aov,
       CAST(m - n AS DOUBLE) AS premium
FROM s
"""


# -- cohort_retention ---------------------------------------------------------------------

def _cohort(m: Model, base: int, year: int) -> DataFrame:
    """One row per base-year buyer known to the customer table, flagged if they bought in ``year``.

    Only distinct (customer, year) pairs matter, so the raw order rows are grouped per
    customer directly; repeated rows and repeat orders cannot change the flags.
    """
    customer = dict.fromkeys(["customer_id", *m.customer_keys()])
    buyers = (m.order_rows().where(year_range(base, year))
              .select(*customer, F.year("order_ts").alias("y"))
              .groupBy(*customer)
              .agg(F.max((F.col("y") == base).cast("int")).alias("in_base"),
                   F.max((F.col("y") == year).cast("int")).alias("returned")))
    return m.by_customer_geo(buyers.where(F.col("in_base") == 1),
                             customer_cols=("is_loyalty_member",))


def _retention(m: Model, base: int, year: int) -> DataFrame:
    return (_cohort(m, base, year).groupBy("is_loyalty_member")
            .agg(F.count("customer_id").alias("cohort_customers"),
                 F.sum("returned").cast("bigint").alias("returned_customers")))


def cohort_retention(spark: SparkSession, root: str, base: int = 2024,
                     year: int = 2025) -> DataFrame:
    """Share of the base year's buyers who bought again in ``year``, by membership."""
    ret = _retention(Model(spark, root), base, year)
    return (ret.withColumn("retention_rate",
                           M.pct(F.col("returned_customers"), F.col("cohort_customers")))
            .orderBy("is_loyalty_member"))


def _cohort_sql(base: int, year: int) -> str:
    return f"""
cohort AS (
  SELECT DISTINCT o.customer_id, c.is_loyalty_member
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.user_id
  WHERE year(o.order_ts) = {base}),
back AS (SELECT DISTINCT customer_id FROM shop_orders WHERE year(order_ts) = {year}),
ret AS (
  SELECT k.is_loyalty_member, count(*) AS cohort_customers, count(b.customer_id) AS returned_customers
  FROM cohort k LEFT JOIN back b ON k.customer_id = b.customer_id GROUP BY 1)"""


COHORT_RETENTION_SQL = f"""
WITH {_cohort_sql(2024, 2025)}
SELECT is_loyalty_member, CAST(cohort_customers AS BIGINT) AS cohort_customers,
       CAST(returned_customers AS BIGINT) AS returned_customers,
       {Q.pct('returned_customers', 'cohort_customers')} AS retention_rate
FROM ret
"""


# -- lapsed_customers ---------------------------------------------------------------------

def lapsed_customers(spark: SparkSession, root: str, base: int = 2024,
                     year: int = 2025) -> DataFrame:
    """Customers who bought in the base year and not in ``year``, with their base-year value."""
    m = Model(spark, root)
    in_base = F.col("order_year") == base
    per = (m.dated("customer_id", "usd_price", years=(base, year))
           .groupBy("customer_id")
           .agg(F.count(F.when(in_base, F.col("order_id"))).alias("base_orders"),
                M.money(F.sum(F.when(in_base, F.col("usd_price")))).alias("base_revenue"),
                F.max((F.col("order_year") == year).cast("int")).alias("returned")))
    lapsed = per.where((F.col("base_orders") > 0) & (F.col("returned") == 0))
    joined = m.by_customer_geo(lapsed, customer_cols=("is_loyalty_member",))
    return joined.select(F.col("customer_id").alias("user_id"), "is_loyalty_member",
                         "base_orders", "base_revenue")


LAPSED_CUSTOMERS_SQL = f"""
WITH {Q.ORDERS_ONCE},
b AS (SELECT customer_id, count(DISTINCT order_id) AS base_orders, sum(usd_price) AS base_revenue
      FROM so WHERE year(order_ts) = 2024 GROUP BY 1)
SELECT c.user_id, c.is_loyalty_member, CAST(b.base_orders AS BIGINT) AS base_orders,
       {Q.money('b.base_revenue')} AS base_revenue
FROM b JOIN shop_customers c ON b.customer_id = c.user_id
WHERE b.customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE year(order_ts) = 2025)
"""


# -- winback_opportunity ------------------------------------------------------------------

def winback_opportunity(spark: SparkSession, root: str, base: int = 2024, year: int = 2025,
                        value: float = 872) -> DataFrame:
    """Member and non-member retention, the gap, lost non-members and their value at ``value`` each."""
    ret = _retention(Model(spark, root), base, year).withColumn(
        "rate", M.pct_dec(F.col("returned_customers"), F.col("cohort_customers")))
    one = ret.agg(
        F.max(F.when(_member(), F.col("rate"))).alias("m"),
        F.max(F.when(_non_member(), F.col("rate"))).alias("n"),
        F.coalesce(F.sum(F.when(_non_member(), F.col("cohort_customers") - F.col("returned_customers"))),
                   F.lit(0)).cast("bigint").alias("lost_non_members"))
    return one.select(
        F.col("m").cast("double").alias("member_retention_rate"),
        F.col("n").cast("double").alias("non_member_retention_rate"),
        (F.col("m") - F.col("n")).cast("double").alias("gap_points"),
        "lost_non_members",
        M.money(F.col("lost_non_members") * F.lit(value).cast("decimal(12,2)")).alias("opportunity"))


WINBACK_OPPORTUNITY_SQL = f"""
WITH {_cohort_sql(2024, 2025)},
r AS (SELECT *, {Q.pct_dec('returned_customers', 'cohort_customers')} AS rate FROM ret)
SELECT CAST(max(CASE WHEN is_loyalty_member = 1 THEN rate END) AS DOUBLE) AS member_retention_rate,
       CAST(max(CASE WHEN is_loyalty_member = 0 THEN rate END) AS DOUBLE) AS non_member_retention_rate,
       CAST(max(CASE WHEN is_loyalty_member = 1 THEN rate END)
            - max(CASE WHEN is_loyalty_member = 0 THEN rate END) AS DOUBLE) AS gap_points,
       CAST(coalesce(sum(CASE WHEN is_loyalty_member = 0 THEN cohort_customers - returned_customers END), 0)
            AS BIGINT) AS lost_non_members,
       CAST(coalesce(sum(CASE WHEN is_loyalty_member = 0 THEN cohort_customers - returned_customers END), 0)
            * 872 AS DECIMAL(22,2)) AS opportunity
FROM r
"""


# -- unknown_share ------------------------------------------------------------------------

UNKNOWN = "Unknown"


def unknown_share(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose customer's marketing channel or account creation method is exactly 'Unknown'."""
    m = Model(spark, root)
    per = m.orders("customer_id").groupBy("customer_id").agg(F.count("order_id").alias("orders"))
    joined = m.by_customer_geo(per, customer_cols=("marketing_channel", "account_creation_method"))
    attrs = ("marketing_channel", "account_creation_method")
    totals = joined.agg(F.sum("orders").alias("orders"), *[
        F.coalesce(F.sum(F.when(F.col(a) == UNKNOWN, F.col("orders"))), F.lit(0)).alias(a)
        for a in attrs])
    rows = totals.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col("orders").alias("orders"),
                 F.col(a).alias("unknown_orders")) for a in attrs])))
    return rows.withColumn("unknown_pct", M.pct(F.col("unknown_orders"), F.col("orders")))


UNKNOWN_SHARE_SQL = f"""
WITH {Q.ORDERS_ONCE},
j AS (SELECT c.marketing_channel AS mc, c.account_creation_method AS am
      FROM so o JOIN shop_customers c ON o.customer_id = c.user_id),
t AS (SELECT 'marketing_channel' AS column_name, count(*) AS orders,
             count(CASE WHEN mc = 'Unknown' THEN 1 END) AS unknown_orders FROM j
      UNION ALL
      SELECT 'account_creation_method', count(*), count(CASE WHEN am = 'Unknown' THEN 1 END) FROM j)
SELECT column_name, CAST(orders AS BIGINT) AS orders, CAST(unknown_orders AS BIGINT) AS unknown_orders,
       {Q.pct('unknown_orders', 'orders')} AS unknown_pct
FROM t
"""


# -- customer_value_by_region --------------------------------------------------------------

def customer_value_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Value of a buying customer per region, members against non-members.

    Per customer: revenue, orders and the active span (days from first to last dated
    order).  Per (region, membership): buying customers, revenue, revenue and orders per
    customer, and the mean active span over customers with a dated order.
    """
    m = Model(spark, root)
    per = m.orders("customer_id", "order_ts", "usd_price").groupBy("customer_id").agg(
        F.sum("usd_price").alias("revenue"), F.count("order_id").alias("orders"),
        F.datediff(F.max("order_ts"), F.min("order_ts")).alias("active_days"))
    joined = m.by_customer_geo(per, "region", customer_cols=("is_loyalty_member",))
    agg = joined.groupBy("region", "is_loyalty_member").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"), F.sum("active_days").alias("span"),
        F.count("active_days").alias("spans"))
    return agg.select(
        "region", "is_loyalty_member", "customers", M.money(F.col("revenue")).alias("revenue"),
        M.ratio(F.col("revenue"), F.col("customers")).alias("revenue_per_customer"),
        M.ratio(F.col("orders"), F.col("customers")).alias("orders_per_customer"),
        M.ratio(F.col("span"), F.col("spans")).alias("avg_active_days")
    ).orderBy("region", "is_loyalty_member")


CUSTOMER_VALUE_BY_REGION_SQL = f"""
WITH {Q.ORDERS_ONCE},
pc AS (SELECT customer_id, sum(usd_price) AS revenue, count(order_id) AS orders,
              date_diff('day', min(order_ts), max(order_ts)) AS active_days
       FROM so GROUP BY 1),
j AS (SELECT {Q.region('g.region')} AS region, c.is_loyalty_member, pc.*
      FROM pc JOIN shop_customers c ON pc.customer_id = c.user_id
      JOIN geo_lookup g ON c.country_code = g.country_code)
SELECT region, is_loyalty_member, CAST(count(*) AS BIGINT) AS customers,
       {Q.money('sum(revenue)')} AS revenue,
       {Q.ratio('sum(revenue)', 'count(*)')} AS revenue_per_customer,
       {Q.ratio('sum(orders)', 'count(*)')} AS orders_per_customer,
       {Q.ratio('sum(active_days)', 'count(active_days)')} AS avg_active_days
FROM j GROUP BY 1, 2
"""
