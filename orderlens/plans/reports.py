"""The two report sets: nineteen exploratory analyses and twelve ad hoc business questions.

``write_report`` runs every analysis of a set over the model under ``root`` and writes each
result as its own Parquet table under ``out/<analysis>``, replacing what an earlier run
wrote.  All analyses read orders that were reduced to one row each beforehand.  Each
result is small (one row per period, product, region or country), so writing them is
cheap next to computing them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import customers, products, regions, sales
from orderlens.plans.mart import write_orders_once
from orderlens.sources.folders import work_folder
from orderlens.sources.model import ModelFolder

Analysis = Callable[[SparkSession, str], DataFrame]

# The exploratory set: overall, regional, product, loyalty and channel breakdowns.
EDA: dict[str, Analysis] = {
    "sales_by_year": sales.sales_by_year,
    "sales_by_region": regions.sales_by_region,
    "refunds_by_product": products.refunds_by_product,
    "refunds_by_year": products.refunds_by_year,
    "revenue_by_region": regions.revenue_by_region,
    "aov_by_loyalty": customers.aov_by_loyalty,
    "aov_by_loyalty_year": customers.aov_by_loyalty_year,
    "delivery_by_region": regions.delivery_by_region,
    "sales_by_quarter": sales.sales_by_quarter,
    "refunds_by_product_year": products.refunds_by_product_year,
    "product_share_by_year": products.product_share_by_year,
    "loyalty_adoption": regions.loyalty_adoption,
    "orders_per_customer": customers.orders_per_customer,
    "top_countries": regions.top_countries,
    "top_countries_per_region": regions.top_countries_per_region,
    "product_by_region": regions.product_by_region,
    "refunds_by_region_year": regions.refunds_by_region_year,
    "sales_by_marketing_channel": sales.sales_by_marketing_channel,
    "sales_by_order_channel": sales.sales_by_order_channel,
}

# The ad hoc set: refunds, growth and recovery, loyalty value and retention, delivery.
ADHOC: dict[str, Analysis] = {
    "monthly_net_revenue": sales.monthly_net_revenue,
    "qoq_revenue_growth": sales.qoq_revenue_growth,
    "volume_vs_aov": sales.volume_vs_aov,
    "product_quarterly_sales": products.product_quarterly_sales,
    "high_refund_products": products.high_refund_products,
    "refund_rate_change": products.refund_rate_change,
    "product_recovery": products.product_recovery,
    "loyalty_revenue_share": customers.loyalty_revenue_share,
    "cohort_retention": customers.cohort_retention,
    "region_recovery": regions.region_recovery,
    "country_delivery_vs_revenue": regions.country_delivery_vs_revenue,
    "product_loyalty_split": customers.product_loyalty_split,
}


def _index(results: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("analysis"), "rows") for name, df in results.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_report(spark: SparkSession, root: str, out: str,
                 analyses: dict[str, Analysis]) -> DataFrame:
    """Write each analysis to ``out/<name>``; returns the row count of every written table.

    Repeated orders are removed once, into a table of the run's own, unless ``root`` already names
    such a table.
    """
    if not isinstance(root, ModelFolder):
        once = work_folder(spark, "orders-once")
        write_orders_once(spark, root, once)
        root = ModelFolder(root, once)
    for name, analysis in analyses.items():
        analysis(spark, root).write.mode("overwrite").parquet(os.path.join(out, name))
    return _index({name: spark.read.parquet(os.path.join(out, name)) for name in analyses})


def eda_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the exploratory report to a new folder; returns each table's name and rows."""
    return write_report(spark, root, work_folder(spark, "eda-report"), EDA)


def adhoc_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the ad hoc report to a new folder; returns each table's name and rows."""
    return write_report(spark, root, work_folder(spark, "adhoc-report"), ADHOC)
