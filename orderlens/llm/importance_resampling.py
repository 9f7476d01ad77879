"""Draws the documents that look most like a target text collection.

Every run of one to three words falls into one of 10,000 buckets. What a bucket is worth is the log
ratio of its share in the target to its share in the corpus, and a document's weight is the sum over
its runs, looked up in one array. Random Gumbel noise on top turns "the highest scores" into a sample
without replacement in which each document counts by its weight.

The corpus is never sorted to find the highest scores. A quantile sketch gives two scores that should
lie around the cutoff, and exact counts outside them tell whether they do. If not, they are moved apart;
if so, only what lies between them is sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import table, text_or_empty
from orderlens.llm.hashed_ngrams import ngram_buckets
from orderlens.llm.stored import stored

BUCKETS = 10_000
LONGEST_RUN = 3
#: Characters of text that are hashed together; a longer text is hashed by itself.
GROUP_CHARACTERS = 500_000
#: Rows between the two bracketing scores up to which they are sorted at once.
SORTED_ROWS = 200_000
#: Drawn rows that are ranked in one task.
RANKED_ROWS = 200_000


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch in groups of limited size, each with the row that it starts at."""
    group, size, start = [], 0, 0
    for i, text in enumerate(batch["text"].to_pylist()):
        if group and size + len(text) > GROUP_CHARACTERS:
            yield start, group
            group, size, start = [], 0, i
        group.append(text)
        size += len(text)
    if group:
        yield start, group


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket; only these counts reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for _, group in _groups(batch):
                counts += np.bincount(ngram_buckets(group, LONGEST_RUN, BUCKETS)[0], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])

    parts = texts.select(text_or_empty(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in the target over its share in the corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows (id, n_features, n_words, weight) of rows (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, group in _groups(batch):
                found, owner, words = ngram_buckets(group, LONGEST_RUN, BUCKETS)
                features = np.bincount(owner, minlength=len(group))
                # Whole numbers this small are exact as doubles.
                weight = np.bincount(owner, weights=gains[found], minlength=len(group)).astype(np.int64)
                columns = [pa.array(x.astype(np.int64)) for x in (features, words, weight)]
                ids = batch["id"].slice(start, len(group))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "n_features", "n_words", "weight"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_features long, n_words long, weight long")


def _cutoff(scored: DataFrame, wanted: int, rows: int) -> tuple[int, object]:
    """Score and id of the last of the `wanted` highest scores among `rows` rows (id, score).

    Equal scores are in order of their ids.
    """
    low, high = None, None
    margin, above, inside = 0.001, 0, rows
    while inside > SORTED_ROWS and low != high:
        # The place of the cutoff within the rows of the last bracket, counted from the lowest score.
        place = 1 - (wanted - above) / inside
        between = scored if low is None else scored.where(F.col("score").between(low, high))
        while True:
            ends = [max(0.0, place - margin), min(1.0, place + margin)]
            sketch = between.agg(F.percentile_approx("score", ends, 10_000).alias("ends")).first()["ends"]
            counts = scored.agg(F.count_if(F.col("score") > sketch[1]), F.count_if(F.col("score") >= sketch[0])).first()
            if counts[0] < wanted <= counts[1]:
                break
            margin *= 4
        if counts[1] - counts[0] == inside:
            break
        (low, high), above, inside = sketch, counts[0], counts[1] - counts[0]
    bracket = scored if low is None else scored.where(F.col("score").between(low, high))
    place = F.row_number().over(Window.orderBy(F.desc("score"), F.asc_nulls_first("id")))
    last = bracket.withColumn("place", place).where(F.col("place") == wanted - above).first()
    return last["score"], last["id"]


def _ranked(drawn: DataFrame, rows: int) -> DataFrame:
    """Adds `rank` to the drawn rows: 1 for the highest score, ties in order of their ids.

    Scores are cut into ranges that a quantile sketch makes about equal. A row's rank is its place in
    its range after all rows of the higher ranges.
    """
    parts = -(-rows // RANKED_ROWS)
    inner = [i / parts for i in range(1, parts)]
    found = drawn.agg(F.percentile_approx("score", inner, 10_000).alias("at")).first()["at"] if inner else []
    splits = [-math.inf, *sorted({float(x) for x in found}), math.inf]
    order = [F.desc("score"), F.asc_nulls_first("id")]
    if len(splits) > 2:
        drawn = Bucketizer(splits=splits, inputCol="as_double", outputCol="part").transform(
            drawn.withColumn("as_double", F.col("score").cast("double"))
        )
        counts = {int(r["part"]): r["count"] for r in drawn.groupBy("part").count().collect()}
    else:
        drawn, counts = drawn.withColumn("part", F.lit(0.0)), {0: rows}
    before = [sum(n for other, n in counts.items() if other > part) for part in range(len(splits) - 1)]
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ahead = F.array(*(F.lit(n).cast("long") for n in before))[F.col("part").cast("int")]
    return drawn.withColumn("rank", (place + ahead).cast("long")).drop("as_double", "part")


def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Scores every document by its likeness to the `target` texts and draws the highest scores.

    Returns `id_col`, n_features (its word runs), weight, score and rank, one row per input row. Of the
    documents with `min_words` words or more, `percent` percent are drawn, rounded down; their ranks
    count from 1 and the others have none. The noise depends on `seed` and the id alone, so a rerun draws
    the same documents.

    A NULL text counts as empty and has weight 0. Rows with a NULL id get the noise of an empty id and
    come first among equal scores; rows equal in id and score are ranked in any order. Other columns are ignored; an empty table gives an empty
    result, and an empty target makes all runs count by their rarity.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = stored(_weighed(texts, gains).withColumn("score", (F.col("weight") + noise).cast("long")))

    eligible = scored.where(F.col("n_words") >= min_words)
    rows = eligible.count()
    wanted = rows * percent // 100
    result = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    score, last = _cutoff(eligible.select("id", "score"), wanted, rows)
    at_cutoff = F.col("id").isNull() if last is None else F.col("id").isNull() | (F.col("id") <= F.lit(last))
    chosen = (F.col("n_words") >= min_words) & (
        (F.col("score") > score) | ((F.col("score") == score) & at_cutoff)
    )
    ranked = _ranked(scored.where(chosen), wanted)
    # Repeated ids at the cutoff can be more than are left to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    others = scored.where(~chosen).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(*result, "rank")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents scored by their likeness to the benchmark texts, with the top 5% drawn."""
    return resample_by_importance(table(spark, root, "documents"), table(spark, root, "benchmark"))
