"""The order and status feeds as Structured Streaming jobs.

A stream reads a folder of feed files as they arrive.  Each micro-batch goes through the
same row rules as the batch ingest (:mod:`orderlens.plans.feeds`) inside ``foreachBatch``
and is written to two folders named after the micro-batch id:

* ``versions/stream_batch=<id>``: the valid rows, every version as sent;
* ``quarantine/stream_batch=<id>``: the rejected rows with their reason (the side output).

Writing a micro-batch replaces that micro-batch's folders, and the checkpoint records which
micro-batches committed, so a job stopped part way resumes where it was: a micro-batch that
ran but did not commit runs again and overwrites its own output.  Nothing is lost and no row
is written twice.  The current table is the latest version per key over ``versions``, so an
older state that arrives after a newer one never replaces it, and late orders are kept.

With ``daily``, the order stream also recomputes the days that a micro-batch touches from the version
log and overwrites those day partitions (a day left without orders is written with zero orders and
dropped when read).  :mod:`orderlens.streaming.totals` keeps such totals without reading the log.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions import measures as M
from orderlens.plans import feeds
from orderlens.sources.model import SCHEMAS

BATCH_COL = "stream_batch"


def _write_batch(df: DataFrame, out: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(out, part, f"{BATCH_COL}={batch_id}"))


VERSION_SCHEMAS = {
    "orders": "order_id string, customer_id string, order_ts date, product_id string, "
              "product_name string, usd_price decimal(12,2), order_channel string, "
              "batch_id bigint, ingested_at timestamp_ntz",
    "status": "order_id string, ship_ts date, delivery_ts date, refund_ts date, "
              "is_refunded int, updated_at timestamp_ntz, batch_id bigint",
}


def _log(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Every valid version streamed so far; empty when no micro-batch has run yet."""
    try:
        return spark.read.parquet(os.path.join(out, "versions"))
    except AnalysisException:
        return spark.createDataFrame([], VERSION_SCHEMAS[kind])


# -- orders ----------------------------------------------------------------------------------

def _day_totals(log: DataFrame, days: DataFrame) -> DataFrame:
    """Orders and revenue of ``days``, each order in its latest version over ``log``."""
    on_days = log.join(days, log["order_ts"] == days["order_day"], "left_semi")
    candidates = log.join(on_days.select("order_id").distinct(), "order_id", "left_semi")
    current = feeds.latest(candidates, "order_id", ["ingested_at", "batch_id"],
                           feeds.INGESTED_ORDER_COLS)
    totals = (current.join(days, current["order_ts"] == days["order_day"], "left_semi")
              .groupBy(F.col("order_ts").alias("order_day"))
              .agg(F.count("order_id").alias("orders"),
                   M.money(F.sum("usd_price")).alias("revenue")))
    return (days.join(totals, "order_day", "left")
            .select("order_day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")))


def _orders_sink(out: str, product_lookup: DataFrame, daily: bool):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = feeds.check_orders(batch, product_lookup).persist()
        try:
            _write_batch(checked.where(F.col("reason").isNotNull()), out, "quarantine", batch_id)
            _write_batch(checked.where(F.col("reason").isNull())
                         .select(*feeds.INGESTED_ORDER_COLS), out, "versions", batch_id)
        finally:
            checked.unpersist()
        if not daily:
            return
        log = spark.read.parquet(os.path.join(out, "versions"))
        ids = log.where(F.col(BATCH_COL) == batch_id).select("order_id").distinct()
        days = (log.join(ids, "order_id", "left_semi").where(F.col("order_ts").isNotNull())
                .select(F.col("order_ts").alias("order_day")).distinct())
        (_day_totals(log.drop(BATCH_COL), days).repartition("order_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("order_day")
         .parquet(os.path.join(out, "daily")))
    return handle


def start_order_stream(spark: SparkSession, source: str, product_lookup: DataFrame, out: str,
                       daily: bool = True, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Stream the order feed files under ``source`` into ``out`` (checkpoint in ``out``).

    ``daily`` also maintains the per-day totals.  With ``available_now`` the query reads
    what is there, in as many micro-batches as ``max_files_per_trigger`` asks for, and
    stops; otherwise it keeps running.
    """
    reader = spark.readStream.schema(SCHEMAS["landing_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = _orders_sink(out, product_lookup, daily)
    writer = (reader.parquet(source).writeStream.foreachBatch(sink)
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_orders(spark: SparkSession, out: str) -> DataFrame:
    """One row per order_id: its latest valid version among everything streamed so far."""
    log = _log(spark, out, "orders").select(
        *feeds.INGESTED_ORDER_COLS)
    return feeds.latest(log, "order_id", ["ingested_at", "batch_id"],
                        feeds.INGESTED_ORDER_COLS).select(*feeds.INGESTED_ORDER_COLS)


def daily_sales(spark: SparkSession, out: str) -> DataFrame:
    """Orders and revenue per order day as the stream has maintained them."""
    try:
        daily = spark.read.parquet(os.path.join(out, "daily"))
    except AnalysisException:
        return spark.createDataFrame([], "order_day date, orders bigint, revenue decimal(22,2)")
    return daily.where(F.col("orders") > 0).select("order_day", "orders", "revenue")


def catch_up_orders(spark: SparkSession, source: str, product_lookup: DataFrame,
                    out: str, daily: bool = True,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every order file that has arrived under ``source`` since the last run."""
    start_order_stream(spark, source, product_lookup, out, daily=daily,
                       max_files_per_trigger=max_files_per_trigger).awaitTermination()


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Rows the stream rejected, as sent, with their reason and micro-batch id."""
    return spark.read.parquet(os.path.join(out, "quarantine"))


# -- status ----------------------------------------------------------------------------------

def _status_sink(out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = feeds.check_status(batch).persist()
        try:
            rejected = batch.withColumn("reason", feeds.status_reason()).where(
                F.col("reason").isNotNull())
            _write_batch(rejected, out, "quarantine", batch_id)
            _write_batch(checked.where(F.col("reason").isNull())
                         .select(*feeds.INGESTED_STATUS_COLS), out, "versions", batch_id)
        finally:
            checked.unpersist()
    return handle


def start_status_stream(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Stream the status feed files under ``source`` into ``out`` (checkpoint in ``out``)."""
    reader = spark.readStream.schema(SCHEMAS["landing_status"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_status_sink(out))
              .option("checkpointLocation", os.path.join(out, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_status(spark: SparkSession, out: str) -> DataFrame:
    """One row per order_id: its latest, furthest-along status among everything streamed."""
    log = _log(spark, out, "status").select(*feeds.INGESTED_STATUS_COLS)
    return feeds.latest(log, "order_id", feeds.status_order(),
                        feeds.INGESTED_STATUS_COLS).select(*feeds.INGESTED_STATUS_COLS)


def catch_up_status(spark: SparkSession, source: str, out: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Process every status file that has arrived under ``source`` since the last run."""
    start_status_stream(spark, source, out,
                        max_files_per_trigger=max_files_per_trigger).awaitTermination()
