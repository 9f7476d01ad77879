"""Customers over time: their history, what they are worth since they were won, and whether they return.

Orders are reduced to one row per customer and period before anything else, so the shared guest
account is a few rows like any other customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import measures as M
from orderlens.functions import sqltext as Q
from orderlens.operators import cleaning as C
from orderlens.plans.mart import product_tiers
from orderlens.sources.folders import work_folder
from orderlens.sources.model import Model

# -- customer_history ----------------------------------------------------------------------

ATTRIBUTES = ["country_code", "is_loyalty_member", "marketing_channel", "account_creation_method"]


def customer_versions(m: Model) -> DataFrame:
    """Every version of each customer with the time from which it holds.

    The stored row comes first, without a start. Changes follow in the order of their time; of
    changes at the same time, the one of the latest batch counts. A version that changes nothing is
    left out, and each one ends where the next begins.
    """
    changes = C.standardize_country(m.table("landing_customers").where(F.col("user_id").isNotNull()),
                                    "country_code", C.country_codes(m.table("country_lookup")))
    last = F.max(F.struct("batch_id", F.col("is_loyalty_member").alias("member_first"), *ATTRIBUTES))
    changes = changes.groupBy("user_id", F.col("updated_at").alias("valid_from")).agg(last.alias("last"))
    stored = m.customers(*ATTRIBUTES).withColumn("valid_from", F.lit(None).cast("timestamp_ntz"))
    columns = ["user_id", *ATTRIBUTES, "valid_from"]
    versions = stored.select(*columns).unionByName(changes.select("user_id", "valid_from", "last.*").select(*columns))

    in_time = Window.partitionBy("user_id").orderBy(F.col("valid_from").asc_nulls_first())
    now = F.struct(*ATTRIBUTES)
    versions = versions.withColumns({"before": F.lag(now).over(in_time), "place": F.row_number().over(in_time)})
    new = versions.where((F.col("place") == 1) | ~now.eqNullSafe(F.col("before")))
    following = F.lead("valid_from").over(in_time)
    return new.select(*columns, following.alias("valid_to"), following.isNull().alias("is_current"))


def write_customer_history(spark: SparkSession, root: str, out: str) -> None:
    """Write the customer history to ``out``; a rerun with the same feed writes the same rows."""
    customer_versions(Model(spark, root)).write.mode("overwrite").parquet(out)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of every customer to a new folder and read it back."""
    out = work_folder(spark, "customer-history")
    write_customer_history(spark, root, out)
    return spark.read.parquet(out)


def customers_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The version of each customer that held at ``moment``; later customers are absent."""
    at = F.lit(moment).cast("timestamp_ntz")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


CUSTOMER_HISTORY_SQL = f"""
WITH cl AS (SELECT DISTINCT {Q.code_key('alpha3')} AS k, alpha2 FROM country_lookup),
f AS (SELECT lc.user_id, coalesce(cl.alpha2, {Q.code_key('lc.country_code')}) AS country_code,
             lc.is_loyalty_member, lc.marketing_channel, lc.account_creation_method, lc.updated_at, lc.batch_id
      FROM landing_customers lc LEFT JOIN cl ON {Q.code_key('lc.country_code')} = cl.k),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, updated_at ORDER BY batch_id DESC, is_loyalty_member DESC,
             country_code DESC, marketing_channel DESC, account_creation_method DESC) AS rn FROM f),
v AS (SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method,
             CAST(NULL AS TIMESTAMP) AS valid_from FROM shop_customers
      UNION ALL SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method, updated_at
      FROM r WHERE rn = 1),
b AS (SELECT *, lag({{'a': country_code, 'b': is_loyalty_member, 'c': marketing_channel, 'd': account_creation_method}})
             OVER w AS before, row_number() OVER w AS place
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)),
n AS (SELECT * FROM b WHERE place = 1 OR before.a IS DISTINCT FROM country_code OR before.b IS DISTINCT FROM is_loyalty_member
      OR before.c IS DISTINCT FROM marketing_channel OR before.d IS DISTINCT FROM account_creation_method)
SELECT user_id, country_code, is_loyalty_member, marketing_channel, account_creation_method, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM n WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
"""


# -- return_likelihood ---------------------------------------------------------------------

SIGNALS = ["recency", "frequency", "earlier", "spread", "spent", "member"]


def _buying_signals(years: DataFrame, customers: DataFrame, year: Column | int) -> DataFrame:
    """What is known at the start of ``year`` of the customers that ordered in the year before."""
    known = years.where(F.col("order_year") < year)
    last = F.col("order_year") == year - 1
    per_customer = known.groupBy("customer_id").agg(
        F.max("last_day").alias("last_day"),
        F.sum(F.when(last, F.col("orders"))).alias("orders"),
        F.sum(F.when(~last, F.col("orders"))).alias("before"),
        F.count("*").alias("years"), F.sum("revenue").alias("revenue")).where("orders > 0")
    days = F.date_diff(F.make_date(F.lit(year), F.lit(1), F.lit(1)), "last_day")
    return per_customer.join(customers, F.col("customer_id") == F.col("user_id")).select(
        "user_id", "is_loyalty_member", (days / 365).alias("recency"), F.log1p("orders").alias("frequency"),
        F.log1p(F.coalesce("before", F.lit(0))).alias("earlier"), F.col("years").cast("double").alias("spread"),
        F.log1p(F.col("revenue").cast("double")).alias("spent"),
        (F.col("is_loyalty_member") == 1).cast("double").alias("member"))


def return_likelihood(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """Last year's buyers with the likelihood that they order again in ``year``.

    A logistic regression learns from each earlier year how the buyers of the year before behaved and
    whether they returned. Orders of ``year`` or later are never read. Where no earlier year tells
    buyers who returned from buyers who didn't, all get the same score.
    """
    m = Model(spark, root)
    orders = m.orders("customer_id", "order_ts", "usd_price", where=F.col("order_ts") < F.lit(dt.date(year, 1, 1)))
    years = orders.groupBy("customer_id", F.year("order_ts").alias("order_year")).agg(
        F.count("order_id").alias("orders"), F.max("order_ts").alias("last_day"), F.sum("usd_price").alias("revenue"))
    path = work_folder(spark, "customer-years")
    years.write.parquet(path)
    years = spark.read.parquet(path)
    customers = m.customers("is_loyalty_member")

    first = years.agg(F.min("order_year")).first()[0]
    examples = None
    for past in range((first or year) + 1, year):
        returned = years.where(F.col("order_year") == past).select(F.col("customer_id").alias("user_id"), F.lit(1.0).alias("returned"))
        seen = _buying_signals(years, customers, past).join(returned, "user_id", "left").fillna(0.0, ["returned"])
        examples = seen if examples is None else examples.unionByName(seen)
    buyers = _buying_signals(years, customers, year)
    outcomes = 0 if examples is None else examples.select("returned").distinct().count()
    if outcomes < 2:
        return buyers.select("user_id", "is_loyalty_member", F.lit(0.5).alias("score"))
    assembler = VectorAssembler(inputCols=SIGNALS, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=0.001).fit(assembler.transform(examples))
    scored = model.transform(assembler.transform(buyers))
    return scored.select("user_id", "is_loyalty_member", vector_to_array("probability")[1].alias("score"))


# -- acquisition_value ---------------------------------------------------------------------

def acquisition_value(spark: SparkSession, root: str) -> DataFrame:
    """What the customers won in a quarter have brought in since, quarter by quarter, per marketing channel.

    Quarters without orders have rows too, up to the latest quarter with any.
    """
    m = Model(spark, root)
    quarter = (F.year("order_ts") * 4 + F.quarter("order_ts") - 1).alias("quarter")
    spent = m.dated("customer_id", "usd_price").groupBy("customer_id", quarter).agg(F.sum("usd_price").alias("revenue"))
    won = F.min("quarter").over(Window.partitionBy("customer_id")).alias("won")
    spent = spent.select("customer_id", "quarter", "revenue", won)
    spent = spent.join(m.customers("marketing_channel"), F.col("customer_id") == F.col("user_id"))
    active = spent.groupBy("marketing_channel", "won", "quarter").agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))

    # From here on there are only a few rows per channel and quarter.
    latest = active.withColumn("latest", F.max("quarter").over(Window.partitionBy()))
    quiet = latest.where("quarter = won").select(
        "marketing_channel", "won", F.explode(F.sequence("won", "latest")).alias("quarter"),
        F.lit(0).cast("long").alias("active_customers"), F.lit(0).cast("decimal(22,2)").alias("revenue"))
    grid = quiet.unionByName(active).groupBy("marketing_channel", "won", "quarter").agg(
        F.sum("active_customers").alias("active_customers"), M.money(F.sum("revenue")).alias("revenue"))
    cohort = Window.partitionBy("marketing_channel", "won").orderBy("quarter")
    grid = grid.withColumns({"cohort_customers": F.first("active_customers").over(cohort),
                             "so_far": M.money(F.sum("revenue").over(cohort))})
    first_day = F.make_date(F.floor(F.col("won") / 4).cast("int"), F.col("won") % 4 * 3 + 1, F.lit(1))
    return grid.select("marketing_channel", first_day.alias("cohort_quarter"),
                       (F.col("quarter") - F.col("won")).alias("quarters_since"), "cohort_customers", "active_customers",
                       "revenue", M.ratio(F.col("so_far"), F.col("cohort_customers")).alias("cumulative_value"))


ACQUISITION_VALUE_SQL = f"""
WITH {Q.ORDERS_ONCE},
o AS (SELECT c.user_id, c.marketing_channel, so.usd_price, CAST(date_trunc('quarter', so.order_ts) AS DATE) AS q
      FROM so JOIN shop_customers c ON c.user_id = so.customer_id WHERE so.order_ts IS NOT NULL),
w AS (SELECT *, min(q) OVER (PARTITION BY user_id) AS won FROM o),
coh AS (SELECT marketing_channel, won, count(DISTINCT user_id) AS n FROM w GROUP BY 1, 2),
grid AS (SELECT coh.*, k, CAST(won + to_months(CAST(3 * k AS INT)) AS DATE) AS q
         FROM coh, range(0, 400) t(k) WHERE won + to_months(CAST(3 * k AS INT)) <= (SELECT max(q) FROM o)),
a AS (SELECT marketing_channel, won, q, count(DISTINCT user_id) AS active, sum(usd_price) AS revenue FROM w GROUP BY 1, 2, 3),
j AS (SELECT g.*, coalesce(a.active, 0) AS active, coalesce(a.revenue, 0) AS revenue
      FROM grid g LEFT JOIN a ON a.marketing_channel IS NOT DISTINCT FROM g.marketing_channel AND a.won = g.won AND a.q = g.q),
s AS (SELECT *, {Q.money('sum(revenue) OVER (PARTITION BY marketing_channel, won ORDER BY q)')} AS so_far FROM j)
SELECT marketing_channel, won AS cohort_quarter, CAST(k AS INT) AS quarters_since, CAST(n AS BIGINT) AS cohort_customers,
       CAST(active AS BIGINT) AS active_customers, {Q.money('revenue')} AS revenue, {Q.ratio('so_far', 'n')} AS cumulative_value
FROM s
"""


# -- tier_migration ------------------------------------------------------------------------

def tier_migration(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of a price tier buy in which tier the year after, or not at all.

    A customer's tier in a year is the one that they spent most on.
    """
    m = Model(spark, root)
    tiers = product_tiers(m.table("product_lookup"))
    orders = m.dated("customer_id", "product_id", "usd_price")
    spent = orders.groupBy("customer_id", "order_year", "product_id").agg(F.sum("usd_price").alias("revenue"))
    spent = spent.join(tiers, F.col("product_id") == F.col("key"))
    spent = spent.groupBy("customer_id", "order_year", "tier").agg(F.sum("revenue").alias("revenue"))
    most = F.min(F.struct((-F.col("revenue")).alias("less"), "tier"))
    yearly = spent.groupBy("customer_id", "order_year").agg(most.alias("most"))
    yearly = yearly.select("customer_id", "order_year", F.col("most.tier").alias("tier"))
    later = F.lead(F.struct("order_year", "tier")).over(Window.partitionBy("customer_id").orderBy("order_year"))
    moves = yearly.withColumn("later", later)
    next_tier = F.when(F.col("later.order_year") == F.col("order_year") + 1, F.col("later.tier"))
    counts = moves.groupBy("order_year", "tier", next_tier.alias("next_tier")).agg(F.count("*").alias("customers"))
    counts = counts.withColumns({"latest": F.max("order_year").over(Window.partitionBy()),
                                 "all": F.sum("customers").over(Window.partitionBy("order_year", "tier"))})
    share = M.pct(F.col("customers"), F.col("all")).alias("share_pct")
    return counts.where("order_year < latest").select("order_year", "tier", "next_tier", "customers", share)


TIER_MIGRATION_SQL = f"""
WITH {Q.ORDERS_ONCE}, tiers AS (SELECT DISTINCT product_id, tier FROM product_lookup),
s AS (SELECT so.customer_id, CAST(year(so.order_ts) AS INT) AS y, t.tier, sum(so.usd_price) AS revenue
      FROM so JOIN tiers t USING (product_id) WHERE so.order_ts IS NOT NULL GROUP BY 1, 2, 3),
b AS (SELECT customer_id, y, tier FROM s QUALIFY row_number() OVER (PARTITION BY customer_id, y ORDER BY revenue DESC, tier) = 1),
c AS (SELECT b.y, b.tier, n.tier AS next_tier, count(*) AS customers
      FROM b LEFT JOIN b n ON n.customer_id = b.customer_id AND n.y = b.y + 1
      WHERE b.y < (SELECT max(y) FROM b) GROUP BY 1, 2, 3)
SELECT y AS order_year, tier, next_tier, CAST(customers AS BIGINT) AS customers,
       {Q.pct('customers', 'sum(customers) OVER (PARTITION BY y, tier)')} AS share_pct
FROM c
"""
