"""Connected components of a link table, and lineage cuts that survive lost executors."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint folder that all executors share, and read from there.

    The folder is the one that spark.checkpoint.dir names. A local session without one gets a
    temporary folder; a cluster session without one fails.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-checkpoints-"))
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of each node of `links` (columns a and b), named by its smallest node.

    Returns node and component for every linked node. Each pass links the neighbours of a node
    to the smallest of them, first the larger ones and then the smaller ones, until every node
    hangs on the smallest of its component; that takes few passes however long the chains are.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = cut_lineage(edges.distinct())
    while True:
        # Done when each node names one root, and each root itself.
        named = edges.select("low", F.explode(F.array("high", "low")).alias("node"))
        named = cut_lineage(named.groupBy("node").agg(F.min("low").alias("component"), F.max("low").alias("other")))
        if named.where("component != other").isEmpty():
            return named.select("node", "component")
        ends = edges.select("low", F.explode(F.array("high", "low")).alias("end"))
        least = ends.groupBy("end").agg(F.min("low").alias("m")).withColumnRenamed("end", "low")
        edges = edges.join(least, "low").select("high", F.col("m").alias("low")).distinct()
        least = edges.groupBy("high").agg(F.min("low").alias("m"))
        edges = edges.join(least, "high").select("m", F.explode(F.array("high", "low")).alias("high"))
        edges = cut_lineage(edges.where("high != m").select("high", F.col("m").alias("low")).distinct())
