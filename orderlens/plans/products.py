"""Product mix, refunds by product and year, tiers and product-level alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.operators.lookups import unique_lookup
from orderlens.operators.periods import add_previous
from orderlens.sources.model import Model


def _refund_counts(df: DataFrame, *keys, count_col: str = "product_id") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(count_col).alias("orders"),
        F.sum("is_refunded").cast("bigint").alias("refunds"))


def _with_rate(df: DataFrame, refunds: str = "refunds") -> DataFrame:
    return df.withColumn("refund_rate", M.pct(F.col(refunds), F.col("orders")))


# -- refunds_by_product -------------------------------------------------------------------

def refunds_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders, refunds and refund rate per stored (product_name, product_id) pair."""
    m = Model(spark, root)
    orders = m.orders("product_id", "product_name", status=("is_refunded",))
    return _with_rate(_refund_counts(orders, "product_name", "product_id")).orderBy(
        "product_id", "product_name")


REFUNDS_BY_PRODUCT_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT o.product_name, o.product_id, CAST(count(o.product_id) AS BIGINT) AS orders,
       CAST(sum(s.is_refunded) AS BIGINT) AS refunds, {Q.pct('sum(s.is_refunded)', 'count(o.product_id)')} AS refund_rate
FROM so o JOIN order_status s ON o.order_id = s.order_id GROUP BY 1, 2
"""


# -- refunds_by_year ----------------------------------------------------------------------

def refunds_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders, refunds and refund rate per order year, dated orders only."""
    m = Model(spark, root)
    orders = m.dated(status=("is_refunded",))
    return _with_rate(_refund_counts(orders, "order_year", count_col="order_id")).orderBy(
        "order_year")


REFUNDS_BY_YEAR_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, CAST(count(o.order_id) AS BIGINT) AS orders,
       CAST(sum(s.is_refunded) AS BIGINT) AS refunds, {Q.pct('sum(s.is_refunded)', 'count(o.order_id)')} AS refund_rate
FROM so o JOIN order_status s ON o.order_id = s.order_id WHERE o.order_ts IS NOT NULL GROUP BY 1
"""


# -- refunds_by_product_year --------------------------------------------------------------

def _product_year_refunds(m: Model) -> DataFrame:
    orders = m.dated("product_id", "product_name", status=("is_refunded",))
    return _refund_counts(orders, "order_year", "product_id", "product_name")


def refunds_by_product_year(spark: SparkSession, root: str) -> DataFrame:
    """Orders, refunds and refund rate per (order year, product)."""
    return _with_rate(_product_year_refunds(Model(spark, root))).orderBy(
        "order_year", "product_id", "product_name")


REFUNDS_BY_PRODUCT_YEAR_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, o.product_id, o.product_name,
       CAST(count(o.product_id) AS BIGINT) AS orders, CAST(sum(s.is_refunded) AS BIGINT) AS refunds,
       {Q.pct('sum(s.is_refunded)', 'count(o.product_id)')} AS refund_rate
FROM so o JOIN order_status s ON o.order_id = s.order_id WHERE o.order_ts IS NOT NULL GROUP BY 1, 2, 3
"""


# -- product_share_by_year ----------------------------------------------------------------

def product_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its year's revenue and orders."""
    orders = Model(spark, root).dated("product_id", "product_name", "usd_price")
    per = orders.groupBy("order_year", "product_id", "product_name").agg(
        M.money(F.sum("usd_price")).alias("revenue_contribution"),
        F.count("order_id").alias("order_contribution"))
    year = Window.partitionBy("order_year")
    per = per.withColumns({"yearly_revenue": M.money(F.sum("revenue_contribution").over(year)),
                           "yearly_orders": F.sum("order_contribution").over(year)})
    return (per.select(
        "order_year", "product_id", "product_name", "revenue_contribution", "yearly_revenue",
        M.pct(F.col("revenue_contribution"), F.col("yearly_revenue")).alias("revenue_contribution_pct"),
        "order_contribution", F.col("yearly_orders").cast("bigint").alias("yearly_orders"),
        M.pct(F.col("order_contribution"), F.col("yearly_orders")).alias("order_share_pct"))
        .orderBy("order_year", "product_id", "product_name"))


PRODUCT_SHARE_BY_YEAR_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year, product_id, product_name,
             {Q.money('sum(usd_price)')} AS revenue_contribution, CAST(count(order_id) AS BIGINT) AS order_contribution
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT *, {Q.money('sum(revenue_contribution) OVER (PARTITION BY order_year)')} AS yearly_revenue,
             CAST(sum(order_contribution) OVER (PARTITION BY order_year) AS BIGINT) AS yearly_orders FROM p)
SELECT order_year, product_id, product_name, revenue_contribution, yearly_revenue,
       {Q.pct('revenue_contribution', 'yearly_revenue')} AS revenue_contribution_pct,
       order_contribution, yearly_orders, {Q.pct('order_contribution', 'yearly_orders')} AS order_share_pct
FROM t
"""


# -- product_quarterly_sales --------------------------------------------------------------

DEFAULT_PRODUCTS = ("Halden Book Air 13", "Corvo Phone S9")


def product_quarterly_sales(spark: SparkSession, root: str,
                            products: tuple[str, ...] = DEFAULT_PRODUCTS,
                            region: str | None = None) -> DataFrame:
    """Quarterly orders, revenue and AOV of chosen products (names matched ignoring case).

    With ``region``, orders are reduced per customer first and then joined to customers and
    geography, keeping those whose normalised region equals it.
    """
    m = Model(spark, root)
    wanted = [p.lower() for p in products]
    orders = (m.dated("customer_id", "product_id", "product_name", "usd_price")
              .where(F.lower("product_name").isin(wanted))
              .withColumn("order_quarter", F.quarter("order_ts")))
    keys = ["order_year", "order_quarter", "product_name"]
    if region is None:
        out = orders.groupBy(*keys).agg(
            F.count("product_id").alias("orders"), M.money(F.sum("usd_price")).alias("revenue"),
            M.aov().alias("aov"))
    else:
        per_customer = orders.groupBy("customer_id", *keys).agg(
            F.count("product_id").alias("n"), F.sum("usd_price").alias("rev"),
            F.count("usd_price").alias("priced"))
        joined = m.by_customer_geo(per_customer, "region").where(F.col("region") == region)
        out = joined.groupBy(*keys).agg(
            F.sum("n").alias("orders"), M.money(F.sum("rev")).alias("revenue"),
            M.ratio(F.sum("rev"), F.sum("priced")).alias("aov"))
    return out.orderBy(*keys)


PRODUCT_QUARTERLY_SALES_SQL = f"""
WITH {Q.ORDERS_ONCE}
SELECT CAST(year(order_ts) AS INTEGER) AS order_year, CAST(quarter(order_ts) AS INTEGER) AS order_quarter,
       product_name, CAST(count(product_id) AS BIGINT) AS orders, {Q.money('sum(usd_price)')} AS revenue,
       {Q.aov()} AS aov
FROM so WHERE order_ts IS NOT NULL AND lower(product_name) IN ('halden book air 13', 'corvo phone s9')
GROUP BY 1, 2, 3
"""


# -- high_refund_products -----------------------------------------------------------------

def high_refund_products(spark: SparkSession, root: str, year: int = 2024,
                         threshold: float = 0.1) -> DataFrame:
    """Products whose refund share in one year reaches ``threshold`` (inclusive, exact)."""
    m = Model(spark, root)
    orders = m.dated("product_id", "product_name", years=(year,), status=("is_refunded",))
    counts = _refund_counts(orders, "product_name", "product_id")
    limit = F.lit(Decimal(str(threshold)))
    kept = counts.where((F.col("orders") > 0) & (F.col("refunds") >= limit * F.col("orders")))
    return _with_rate(kept).orderBy(F.desc("refund_rate"), "product_name", "product_id")


HIGH_REFUND_PRODUCTS_SQL = f"""
WITH {Q.ORDERS_ONCE},
c AS (SELECT o.product_name, o.product_id, CAST(count(o.product_id) AS BIGINT) AS orders,
             CAST(sum(s.is_refunded) AS BIGINT) AS refunds
      FROM so o JOIN order_status s ON o.order_id = s.order_id WHERE year(o.order_ts) = 2024 GROUP BY 1, 2)
SELECT *, {Q.pct('refunds', 'orders')} AS refund_rate FROM c
WHERE orders > 0 AND CAST(refunds AS HUGEINT) * 10 >= CAST(orders AS HUGEINT)
"""


# -- refund_rate_change -------------------------------------------------------------------

def refund_rate_change(spark: SparkSession, root: str, base: int = 2022, year: int = 2024,
                       n: int = 10) -> DataFrame:
    """Products ranked by the relative change of their (rounded) refund rate between two years."""
    m = Model(spark, root)
    orders = m.dated("product_id", "product_name", years=(base, year), status=("is_refunded",))
    rates = (orders.groupBy("product_name", "order_year").agg(
        F.count("product_id").alias("orders"), F.sum("is_refunded").cast("bigint").alias("refunded"))
        .withColumn("rate", M.pct_dec(F.col("refunded"), F.col("orders"))))
    rates = add_previous(rates, ["rate"], order=["order_year"], by=["product_name"])
    out = rates.select(
        "order_year", "product_name", "orders", "refunded",
        F.col("rate").cast("double").alias("refund_rate"),
        F.col("prev_rate").cast("double").alias("base_refund_rate"),
        M.growth(F.col("rate"), F.col("prev_rate")).alias("pct_change"))
    return out.orderBy(F.desc_nulls_last("pct_change"), "product_name", "order_year").limit(n)


REFUND_RATE_CHANGE_SQL = f"""
WITH {Q.ORDERS_ONCE},
r AS (SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, o.product_name, CAST(count(o.product_id) AS BIGINT) AS orders,
             CAST(sum(s.is_refunded) AS BIGINT) AS refunded,
             {Q.pct_dec('sum(s.is_refunded)', 'count(o.product_id)')} AS rate
      FROM so o JOIN order_status s ON o.order_id = s.order_id
      WHERE year(o.order_ts) IN (2022, 2024) GROUP BY 1, 2),
l AS (SELECT *, lag(rate) OVER (PARTITION BY product_name ORDER BY order_year) AS pr FROM r)
SELECT order_year, product_name, orders, refunded, CAST(rate AS DOUBLE) AS refund_rate,
       CAST(pr AS DOUBLE) AS base_refund_rate, {Q.growth('rate', 'pr')} AS pct_change
FROM l ORDER BY pct_change DESC NULLS LAST, product_name, order_year LIMIT 10
"""


# -- product_recovery ---------------------------------------------------------------------

def product_recovery(spark: SparkSession, root: str, base: int = 2024,
                     year: int = 2025) -> DataFrame:
    """Each product's revenue in the recovery year against the base year."""
    orders = Model(spark, root).dated("product_name", "usd_price", years=(base, year))
    per = orders.groupBy("product_name").agg(
        F.sum(F.when(F.col("order_year") == year, F.col("usd_price"))).alias("revenue"),
        F.sum(F.when(F.col("order_year") == base, F.col("usd_price"))).alias("base_revenue"),
        F.count(F.when(F.col("order_year") == year, F.col("order_id"))).alias("n"))
    return (per.where(F.col("n") > 0).select(
        "product_name", M.money(F.col("revenue")).alias("revenue"),
        M.money(F.col("base_revenue")).alias("base_revenue"),
        M.growth(F.col("revenue"), F.col("base_revenue")).alias("recovery_rate"))
        .orderBy(F.desc_nulls_last("recovery_rate"), "product_name"))


PRODUCT_RECOVERY_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT product_name, sum(usd_price) FILTER (WHERE year(order_ts) = 2025) AS revenue,
             sum(usd_price) FILTER (WHERE year(order_ts) = 2024) AS base_revenue,
             count(order_id) FILTER (WHERE year(order_ts) = 2025) AS n
      FROM so WHERE year(order_ts) IN (2024, 2025) GROUP BY 1)
SELECT product_name, {Q.money('revenue')} AS revenue, {Q.money('base_revenue')} AS base_revenue,
       {Q.growth('revenue', 'base_revenue')} AS recovery_rate
FROM p WHERE n > 0
"""


# -- product_concentration ----------------------------------------------------------------

def product_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Each product's revenue share and rank within its region and year."""
    m = Model(spark, root)
    per_customer = (m.dated("customer_id", "product_id", "usd_price")
                    .groupBy("customer_id", "order_year", "product_id")
                    .agg(F.sum("usd_price").alias("rev")))
    per = (m.by_customer_geo(per_customer, "region")
           .groupBy("region", "order_year", "product_id")
           .agg(M.money(F.sum("rev")).alias("revenue")))
    cell = Window.partitionBy("region", "order_year")
    return (per.withColumns({
        "share_pct": M.pct(F.col("revenue"), F.sum("revenue").over(cell)),
        "revenue_rank": F.rank().over(cell.orderBy(F.desc("revenue")))})
        .orderBy("region", "order_year", "revenue_rank", "product_id"))


PRODUCT_CONCENTRATION_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT {Q.region('g.region')} AS region, CAST(year(o.order_ts) AS INTEGER) AS order_year, o.product_id,
             {Q.money('sum(o.usd_price)')} AS revenue
      FROM so o JOIN shop_customers c ON o.customer_id = c.user_id JOIN geo_lookup g ON c.country_code = g.country_code
      WHERE o.order_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, {Q.pct('revenue', 'sum(revenue) OVER (PARTITION BY region, order_year)')} AS share_pct,
       CAST(rank() OVER (PARTITION BY region, order_year ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
FROM p
"""


# -- tier_performance ---------------------------------------------------------------------

def product_tiers(m: Model) -> DataFrame:
    """product_id → tier, one row per id; an id with two tiers fails the job."""
    lookup = m.table("product_lookup")
    return unique_lookup(lookup, F.col("product_id"), {"tier": F.col("tier")}, "product tier")


def tier_performance(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per price tier and year with growth over the tier's previous year present."""
    m = Model(spark, root)
    tiers = product_tiers(m)
    orders = m.dated("product_id", "usd_price")
    per = (orders.groupBy("order_year", "product_id").agg(
        F.sum("usd_price").alias("rev"), F.count("order_id").alias("n"),
        F.count("usd_price").alias("priced")))
    per = per.join(tiers, per["product_id"] == tiers["key"], "left")
    yearly = per.groupBy("tier", "order_year").agg(
        M.money(F.sum("rev")).alias("revenue"), F.sum("n").alias("orders"),
        M.ratio_dec(F.sum("rev"), F.sum("priced")).alias("aov"))
    cols = ["revenue", "orders", "aov"]
    yearly = add_previous(yearly, cols, order=["order_year"], by=["tier"])
    return (yearly.select(
        "tier", "order_year", "revenue", "orders", F.col("aov").cast("double").alias("aov"),
        *[M.growth(F.col(c), F.col(f"prev_{c}")).alias(f"{c}_growth") for c in cols])
        .orderBy("tier", "order_year"))


TIER_PERFORMANCE_SQL = f"""
WITH {Q.ORDERS_ONCE},
t AS (SELECT DISTINCT product_id, tier FROM product_lookup),
y AS (SELECT t.tier, CAST(year(o.order_ts) AS INTEGER) AS order_year, {Q.money('sum(o.usd_price)')} AS revenue,
             CAST(count(o.order_id) AS BIGINT) AS orders, {Q.aov_dec('o.usd_price')} AS aov
      FROM so o LEFT JOIN t ON o.product_id = t.product_id WHERE o.order_ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, lag(revenue) OVER w AS pr, lag(orders) OVER w AS po, lag(aov) OVER w AS pa
      FROM y WINDOW w AS (PARTITION BY tier ORDER BY order_year))
SELECT tier, order_year, revenue, orders, CAST(aov AS DOUBLE) AS aov, {Q.growth('revenue', 'pr')} AS revenue_growth,
       {Q.growth('orders', 'po')} AS orders_growth, {Q.growth('aov', 'pa')} AS aov_growth
FROM l
"""


# -- product_aov_scaled -------------------------------------------------------------------

def product_aov_scaled(spark: SparkSession, root: str) -> DataFrame:
    """AOV per product and year, scaled 0–1 within the product's own range of yearly AOVs."""
    orders = Model(spark, root).dated("product_id", "usd_price")
    per = orders.groupBy("product_id", "order_year").agg(M.aov_dec().alias("aov"))
    product = Window.partitionBy("product_id")
    low, high = F.min("aov").over(product), F.max("aov").over(product)
    scaled = F.when(high != low, (F.col("aov") - low).cast("double") / (high - low).cast("double"))
    return (per.select("product_id", "order_year", F.col("aov").cast("double").alias("aov"),
                       scaled.alias("aov_scaled"))
            .orderBy("product_id", "order_year"))


PRODUCT_AOV_SCALED_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT product_id, CAST(year(order_ts) AS INTEGER) AS order_year, {Q.aov_dec()} AS aov
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, min(aov) OVER (PARTITION BY product_id) AS lo, max(aov) OVER (PARTITION BY product_id) AS hi FROM p)
SELECT product_id, order_year, CAST(aov AS DOUBLE) AS aov,
       CASE WHEN hi <> lo THEN CAST(aov - lo AS DOUBLE) / CAST(hi - lo AS DOUBLE) END AS aov_scaled
FROM r
"""


# -- countercyclical_products ---------------------------------------------------------------

def countercyclical_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose yearly revenue or AOV growth has the opposite sign of the catalogue's."""
    orders = Model(spark, root).dated("product_id", "usd_price")
    per = orders.groupBy("product_id", "order_year").agg(
        F.sum("usd_price").alias("revenue"), M.aov_dec().alias("aov"),
        F.count("usd_price").alias("priced"))
    per = add_previous(per, ["revenue", "aov"], order=["order_year"], by=["product_id"])
    per = per.select("product_id", "order_year",
                     M.growth(F.col("revenue"), F.col("prev_revenue")).alias("revenue_growth"),
                     M.growth(F.col("aov"), F.col("prev_aov")).alias("aov_growth"),
                     "revenue", "priced")
    catalog = per.groupBy("order_year").agg(
        F.sum("revenue").alias("revenue"),
        M.ratio_dec(F.sum("revenue"), F.sum("priced")).alias("aov"))
    catalog = add_previous(catalog, ["revenue", "aov"], order=["order_year"])
    catalog = catalog.select(
        "order_year",
        M.growth(F.col("revenue"), F.col("prev_revenue")).alias("catalog_revenue_growth"),
        M.growth(F.col("aov"), F.col("prev_aov")).alias("catalog_aov_growth"))

    def against(a: str, b: str):
        return F.coalesce((F.col(a) * F.col(b)) < 0, F.lit(False))

    return (per.where(F.col("revenue_growth").isNotNull()).join(catalog, "order_year")
            .select("product_id", "order_year", "revenue_growth", "aov_growth",
                    "catalog_revenue_growth", "catalog_aov_growth",
                    against("revenue_growth", "catalog_revenue_growth").alias("revenue_against"),
                    against("aov_growth", "catalog_aov_growth").alias("aov_against"))
            .orderBy("product_id", "order_year"))


COUNTERCYCLICAL_PRODUCTS_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT product_id, CAST(year(order_ts) AS INTEGER) AS order_year, sum(usd_price) AS revenue, {Q.aov_dec()} AS aov
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1, 2),
pl AS (SELECT *, {Q.growth('revenue', 'lag(revenue) OVER w')} AS revenue_growth,
              {Q.growth('aov', 'lag(aov) OVER w')} AS aov_growth
       FROM p WINDOW w AS (PARTITION BY product_id ORDER BY order_year)),
c AS (SELECT CAST(year(order_ts) AS INTEGER) AS order_year, sum(usd_price) AS revenue, {Q.aov_dec()} AS aov
      FROM so WHERE order_ts IS NOT NULL GROUP BY 1),
cl AS (SELECT order_year, {Q.growth('revenue', 'lag(revenue) OVER w')} AS catalog_revenue_growth,
              {Q.growth('aov', 'lag(aov) OVER w')} AS catalog_aov_growth FROM c WINDOW w AS (ORDER BY order_year))
SELECT pl.product_id, pl.order_year, revenue_growth, aov_growth, catalog_revenue_growth, catalog_aov_growth,
       coalesce(revenue_growth * catalog_revenue_growth < 0, false) AS revenue_against,
       coalesce(aov_growth * catalog_aov_growth < 0, false) AS aov_against
FROM pl JOIN cl ON pl.order_year = cl.order_year WHERE revenue_growth IS NOT NULL
"""


# -- refund_breach_alert ------------------------------------------------------------------

def refund_breach_alert(spark: SparkSession, root: str, threshold: float = 0.1,
                        min_products: int = 2) -> DataFrame:
    """Per year, products strictly above the refund threshold, flagging several or all."""
    counts = _product_year_refunds(Model(spark, root))
    limit = F.lit(Decimal(str(threshold)))
    sold = F.col("orders") > 0
    per_year = counts.groupBy("order_year").agg(
        F.count_if(sold).alias("products"),
        F.count_if(sold & (F.col("refunds") > limit * F.col("orders"))).alias("breaching"))
    return (per_year.select(
        "order_year", "products", "breaching",
        (F.col("breaching") >= min_products).alias("several"),
        (F.col("breaching") == F.col("products")).alias("all_breach"))
        .orderBy("order_year"))


REFUND_BREACH_ALERT_SQL = f"""
WITH {Q.ORDERS_ONCE},
c AS (SELECT CAST(year(o.order_ts) AS INTEGER) AS order_year, o.product_id, o.product_name,
             count(o.product_id) AS orders, sum(s.is_refunded) AS refunds
      FROM so o JOIN order_status s ON o.order_id = s.order_id WHERE o.order_ts IS NOT NULL GROUP BY 1, 2, 3),
y AS (SELECT order_year, CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS products,
             CAST(count(*) FILTER (WHERE orders > 0 AND CAST(refunds AS HUGEINT) * 10 > orders) AS BIGINT) AS breaching
      FROM c GROUP BY 1)
SELECT *, breaching >= 2 AS several, breaching = products AS all_breach FROM y
"""


# -- refund_spike_months ------------------------------------------------------------------

def refund_spike_months(spark: SparkSession, root: str, threshold: float = 0.15,
                        min_orders: int = 20) -> DataFrame:
    """Product months whose refund share reaches ``threshold`` (exact) on enough orders.

    An early warning between the yearly reviews: one row per (month, product) with at least
    ``min_orders`` orders that have a status, where refunds ≥ threshold · orders.
    """
    m = Model(spark, root)
    dated = m.dated("product_id", "product_name", status=("is_refunded",)).withColumn(
        "order_month_start", F.trunc("order_ts", "month"))
    counts = _refund_counts(dated, "order_month_start", "product_id", "product_name")
    limit = F.lit(Decimal(str(threshold)))
    kept = counts.where((F.col("orders") >= min_orders) &
                        (F.col("refunds") >= limit * F.col("orders")))
    return _with_rate(kept).orderBy("order_month_start", "product_id")


REFUND_SPIKE_MONTHS_SQL = f"""
WITH {Q.ORDERS_ONCE},
c AS (SELECT CAST(date_trunc('month', o.order_ts) AS DATE) AS order_month_start, o.product_id,
             o.product_name, CAST(count(o.product_id) AS BIGINT) AS orders,
             CAST(sum(s.is_refunded) AS BIGINT) AS refunds
      FROM so o JOIN order_status s ON o.order_id = s.order_id
      WHERE o.order_ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, {Q.pct('refunds', 'orders')} AS refund_rate FROM c
WHERE orders >= 20 AND CAST(refunds AS HUGEINT) * 100 >= CAST(orders AS HUGEINT) * 15
"""


# -- revenue_bridge ------------------------------------------------------------------------

def revenue_bridge(spark: SparkSession, root: str, base: int = 2023, year: int = 2024) -> DataFrame:
    """Each product's revenue change between two years, split into demand, product mix and price.

    Demand is what would have changed had all products' orders grown alike; the mix is what the
    product's own share of the orders added; the price is the rest. A product that is new in
    ``year`` counts as mix. The effects are exact fractions, rounded once.
    """
    orders = Model(spark, root).dated("product_id", "usd_price", years=(base, year))
    old, new = F.col("order_year") == base, F.col("order_year") == year
    cents = (F.col("usd_price") * 100).cast(M.INT)
    per_product = orders.groupBy("product_id").agg(
        F.count_if(old).cast(M.INT).alias("q0"), F.count_if(new).cast(M.INT).alias("q1"),
        F.coalesce(F.sum(F.when(old, cents)), F.lit(0)).cast(M.INT).alias("r0"),
        F.coalesce(F.sum(F.when(new, cents)), F.lit(0)).cast(M.INT).alias("r1"))
    everything = Window.partitionBy()
    n = per_product.withColumns({"n0": F.sum("q0").over(everything).cast(M.INT),
                                 "n1": F.sum("q1").over(everything).cast(M.INT)})
    q0, q1, r0, r1, n0, n1 = (F.col(c) for c in ("q0", "q1", "r0", "r1", "n0", "n1"))

    def effect(top: Column, bottom: Column, if_new: Column) -> Column:
        return F.when(q0 > 0, M.half_up_div(top, bottom)).otherwise(if_new).cast("double") / 100

    return n.select("product_id", M.money(r0 / 100).alias("base_revenue"), M.money(r1 / 100).alias("revenue"),
                    effect(r0 * (n1 - n0), n0, F.lit(0)).alias("volume_effect"),
                    effect(r0 * (q1 * n0 - q0 * n1), q0 * n0, r1).alias("mix_effect"),
                    effect(r1 * q0 - q1 * r0, q0, F.lit(0)).alias("price_effect"))


def _bridge_effect(top: str, bottom: str, if_new: str) -> str:
    """An effect in SQL; ``top`` and ``bottom`` are in whole cents and orders."""
    return f"CAST(CASE WHEN q0 > 0 THEN {Q.half_up(top, bottom)} ELSE {if_new} END AS DOUBLE) / 100"


REVENUE_BRIDGE_SQL = f"""
WITH {Q.ORDERS_ONCE},
p AS (SELECT product_id, CAST(count(*) FILTER (year(order_ts) = 2023) AS HUGEINT) AS q0,
             CAST(count(*) FILTER (year(order_ts) = 2024) AS HUGEINT) AS q1,
             CAST(coalesce(sum(usd_price) FILTER (year(order_ts) = 2023), 0) * 100 AS HUGEINT) AS r0,
             CAST(coalesce(sum(usd_price) FILTER (year(order_ts) = 2024), 0) * 100 AS HUGEINT) AS r1
      FROM so WHERE year(order_ts) IN (2023, 2024) GROUP BY 1),
n AS (SELECT *, CAST(sum(q0) OVER () AS HUGEINT) AS n0, CAST(sum(q1) OVER () AS HUGEINT) AS n1 FROM p)
SELECT product_id, {Q.money('r0 * 0.01')} AS base_revenue, {Q.money('r1 * 0.01')} AS revenue,
       {_bridge_effect('r0 * (n1 - n0)', 'n0', '0')} AS volume_effect,
       {_bridge_effect('r0 * (q1 * n0 - q0 * n1)', 'q0 * n0', 'r1')} AS mix_effect,
       {_bridge_effect('r1 * q0 - q1 * r0', 'q0', '0')} AS price_effect
FROM n
"""
