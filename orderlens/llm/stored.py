"""Intermediate results as Parquet tables in the folder that all executors share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.folders import work_folder

#: Where this run has written the tables that are still in use.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """`df` written to a new table and read back from it.

    That cuts the lineage, so a lost executor repeats only what came after. Spark knows the size of
    a stored table, so it broadcasts a small one in a join and shuffles a large one.
    """
    spark = df.sparkSession
    path = work_folder(spark, "intermediate")
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Removes the files of a `stored` table that nothing reads any more."""
    jvm, spark = table.sparkSession._jvm, table.sparkSession
    path = jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def sent_whole(table: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """A stored `table` for the small side of a join: sent to every task if its files hold up to `limit` bytes.

    Beyond that, Spark shuffles both sides.
    """
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(table) if int(str(size)) <= limit else table
