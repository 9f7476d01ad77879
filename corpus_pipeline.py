"""Prepares a text corpus for language-model training, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps, with their columns; the
last returns their tokens. `root` is the folder that holds the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.columns import table
from orderlens.llm.decontamination import drop_leaking_documents
from orderlens.llm.graph import cut_lineage
from orderlens.llm.merge_automaton import encode_texts
from orderlens.llm.order_minhash import keep_one_per_group
from orderlens.llm.passages import cut_repeated_passages
from orderlens.llm.quality_rules import keep_good_documents


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that do not read like prose of their language."""
    return keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves each repeated passage only in the first document that has it."""
    return cut_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    return drop_leaking_documents(docs, table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_shared_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each result is written before the next stage reads it."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root))
    return STAGES[-1][1](spark, docs, root)
