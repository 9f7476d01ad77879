"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text is the sequence of its five-word shingles; equal shingles are told apart by their
occurrence. A sketch takes the three shingles with the smallest hashes and keeps them in text
order, so two texts share it only if they agree on these shingles and on their order. Texts that
share one of several sketches are candidates. They are verified by aligning their shingles in
order, within the band of shifts that the required similarity leaves room for.

Equal texts are grouped first and sketched once. Each text is then compared with one pivot of its
buckets. What that leaves apart is compared with two new pivots of every bucket, and pair by pair in
small buckets. The texts of large buckets that are still apart are settled by an exact join on their
rarest shingles, which finds every similar pair. A group is a connected component of links.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import table
from orderlens.llm.copies import distinct_texts
from orderlens.llm.graph import connected_components, cut_lineage
from orderlens.llm.shingles import labelled, mix, shingles, word_hashes
from orderlens.llm.stored import discard, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches per text, and shingles that each keeps. Texts of similarity 0.8 share none of the
#: sketches with a probability of about (1 - 0.8^3)^16, or one in 100,000.
SKETCHES = 16
KEPT = 3
#: Texts up to which all pairs of a bucket are compared.
SMALL_BUCKET = 16
_SEEDS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def text_shingles(text: str) -> np.ndarray:
    """The occurrence-labelled shingles of a text, in order."""
    return labelled(shingles(word_hashes(text), SHINGLE_WORDS)) if text.strip() else np.zeros(0, np.uint64)


def order_sketches(values: np.ndarray) -> np.ndarray:
    """The sketches of a text's labelled shingles, as signed 64-bit keys."""
    kept = np.zeros((KEPT, SKETCHES), dtype=np.uint64)
    for i, seed in enumerate(_SEEDS):
        if len(values) > KEPT:
            at = np.sort(np.argpartition(mix(values * seed), KEPT)[:KEPT])
            kept[:, i] = values[at]
        else:
            kept[: len(values), i] = values
    keys = _SEEDS
    for row in kept:
        keys = mix(keys * _SEEDS + row)
    return keys.view(np.int64)


def aligned_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Shingles that two texts share in the same order, as a share of all their shingles.

    Shingles count as aligned only within the band of shifts that texts of the required
    similarity can have.
    """
    total = len(left) + len(right)
    if not len(left) or not len(right) or min(len(left), len(right)) < SIMILARITY * max(len(left), len(right)):
        return 0.0
    band = total * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    _, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    order = np.argsort(i[near])
    path = j[near][order]
    if len(path) and not (np.diff(path) > 0).all():
        tails: list[int] = []  # the longest increasing run of places
        for place in path.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        return len(tails) / (total - len(tails))
    return len(path) / (total - len(path))


def _sketch(texts: DataFrame) -> DataFrame:
    """One row (key, id, size) for each sketch of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [text_shingles(t.as_py()) for t in part["text"]]
                full = [i for i, x in enumerate(found) if len(x)]
                at = np.repeat(np.array(full, dtype=np.int64), SKETCHES)
                flat = pa.array(np.concatenate([np.zeros(0, np.int64), *(order_sketches(found[i]) for i in full)]))
                size = pa.array([len(found[i]) for i in at], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [flat, part["id"].take(pa.array(at)), size], names=["key", "id", "size"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"key long, id {kind}, size int")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = texts.join(wanted, "id", "left_semi")
    sides = pairs.join(found.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    sides = sides.join(found.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [
                aligned_similarity(text_shingles(x.as_py()), text_shingles(y.as_py())) >= SIMILARITY
                for x, y in zip(batch["left"], batch["right"], strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    kind = texts.schema["id"].dataType.simpleString()
    return sides.select("a", "b", "left", "right").mapInArrow(run, f"a {kind}, b {kind}")


def _candidates(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) to compare, of texts that share a sketch and are not yet in the same part.

    Pivots are drawn anew each turn, but alike in all buckets, so that texts with many common
    sketches meet the same few pivots. In the first turn each text is compared with one pivot of
    its buckets, which joins most of a large group at one comparison a text. The second turn
    compares what is still apart with two pivots of every bucket, and small buckets pair by pair,
    which settles them.
    """
    members = members.withColumn("h", F.xxhash64("id", F.lit(turn)))
    member = F.struct("h", "id", "size", "part")
    buckets = members.groupBy("key").agg(
        F.min(member).alias("low"),
        F.max(member).alias("high"),
        F.min("part").alias("x"),
        F.max("part").alias("y"),
        F.count("*").alias("n"),
    )
    buckets = buckets.where("x != y").select("key", "n", F.array("low", "high").alias("pivots"))
    met = members.join(buckets, "key")
    pairs = met.select("id", "size", "part", F.explode("pivots").alias("p"))
    if turn == 1:
        small = met.where(F.col("n") <= SMALL_BUCKET)
        all_of = small.groupBy("key").agg(F.collect_list(member).alias("all"))
        pairs = pairs.unionAll(small.join(all_of, "key").select("id", "size", "part", F.explode("all")))
    alike = F.least("size", "p.size") >= SIMILARITY * F.greatest("size", "p.size")
    pairs = pairs.where(alike & (F.col("part") != F.col("p.part")))
    if turn == 0:
        pairs = pairs.groupBy("id").agg(F.min("p").alias("p"))
    return pairs.select(F.least("id", "p.id").alias("a"), F.greatest("id", "p.id").alias("b")).distinct()


def _unsettled_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of the large buckets that can be similar and are not yet in the same part.

    Shingles are put in one order, the rarest first. Two similar texts have so many shingles in
    common that the first common one is near the start of both.
    """
    buckets = members.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y"), F.count("*").alias("n"))
    buckets = buckets.where((F.col("n") > SMALL_BUCKET) & (F.col("x") != F.col("y"))).select("key")
    open_texts = members.join(buckets, "key").select("id", "part").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [text_shingles(t.as_py()) for t in part["text"]]
                sizes = np.array([len(x) for x in found], dtype=np.int32)
                at = pa.array(np.repeat(np.arange(len(found)), sizes))
                flat = pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))
                columns = [part["id"].take(at), part["part"].take(at), pa.array(np.repeat(sizes, sizes)), flat]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "size", "shingle"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.join(open_texts, "id").select("id", "part", "text")
    # A row for each shingle is much more than the texts, and small only in a compressed table.
    found = stored(found.mapInArrow(run, f"id {kind}, part {kind}, size int, shingle long"))
    common = found.groupBy("shingle").agg(F.count("*").alias("n"))
    order = Window.partitionBy("id").orderBy("n", "shingle")
    ranked = found.join(common, "shingle").withColumn("place", F.row_number().over(order))
    # The 1e-9 keeps rounding from cutting a place off.
    reach = F.col("size") * (1 - SIMILARITY) + 1e-9
    ranked = stored(ranked.where((F.col("n") > 1) & (F.col("place") <= F.floor(reach) + 1)).drop("n"))
    discard(found)
    # The smaller text of a pair needs fewer places.
    short = ranked.where(F.col("place") <= F.floor(reach / (1 + SIMILARITY) + 1e-9) + 1)
    short = short.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("id", "part", "size", "place")))
    pairs = short.join(ranked, "shingle").where(
        (F.struct("size_a", "id_a") < F.struct("size", "id"))
        & (F.col("part_a") != F.col("part"))
        & (F.col("size_a") >= SIMILARITY * F.col("size") - 1e-9)
    )
    still = 1 + F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    pairs = pairs.where(still >= (F.col("size_a") + F.col("size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    pairs = cut_lineage(pairs.select(F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct())
    discard(ranked)
    return pairs


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document: `id_col` and group_id, the smallest id in the group.

    Documents with equal texts are in one group, NULL counting as the empty text, and so are
    documents joined by a chain of similar texts. A document without near-duplicates is a group
    of its own. One row per input row; ids should be unique. Rows with a NULL id get the group of
    their text if another row of that text has an id, else NULL. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows, first, texts = distinct_texts(docs, id_col, text_col)
    sketched = stored(_sketch(texts))
    several = sketched.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y")).where("x != y").select("key")
    shared = cut_lineage(sketched.join(several, "key"))
    discard(sketched)
    # Only texts that share a sketch are read again, so no turn moves the others.
    texts = cut_lineage(texts.join(shared.select("id").distinct(), "id", "left_semi"))
    links = cut_lineage(_verified(cut_lineage(_candidates(shared.withColumn("part", F.col("id")), 0)), texts))
    for turn in (1, 2):
        named = connected_components(links).withColumnRenamed("node", "id")
        parts = shared.join(named, "id", "left").withColumn("part", F.coalesce("component", "id"))
        pairs = cut_lineage(_candidates(parts, turn)) if turn == 1 else _unsettled_pairs(parts, texts)
        links = links.unionAll(cut_lineage(_verified(pairs, texts)))
    components = connected_components(links)

    groups = first.join(components.withColumnRenamed("node", "first"), "first", "left")
    groups = groups.select("digest", F.coalesce("component", "first").alias("group_id"))
    return rows.select("id", "digest").join(groups, "digest").select(F.col("id").alias(id_col), "group_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicate_groups(table(spark, root, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The first document (by id) of each near-duplicate group; rows with a NULL id stay."""
    copies = near_duplicate_groups(docs).where("doc_id != group_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
