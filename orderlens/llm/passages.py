"""Passages that repeat across documents, with small changes allowed, found by collinear chaining.

Each text gives seeds: the smallest five-word hash of every window of sixteen, so any sixteen
windows in a row that two texts share give a shared seed. A seed links each document that has it
to the first and to the last such document, which costs two links per occurrence however common
the passage is. Four seeds in a row are looked up in the same way. So documents that share a passage
made of common lines meet too, although each line by itself links them to other documents. A link by a
single seed needs similar words around it, and each place of a document is compared in the earlier
document that shares most seeds with it.

A second pass takes what no found passage covers. It compares those places in all other linked documents,
and looks up each of their runs of 51 words in the first document that has the same run. So a passage that
is repeated word for word is always found, however common its parts are and whichever documents share it.

The seeds that two documents share are chained: a chain rises in both texts, each seed adds to its
score, and the words skipped between two seeds cost. The best earlier seed is the largest value in a
prefix, which a Fenwick tree gives in logarithmic time. Each chain is extended in both directions over
replaced, inserted and missing words, and then aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import table, words
from orderlens.llm.copies import distinct_texts
from orderlens.llm.shingles import long_runs, shingles, word_hashes, word_spans
from orderlens.llm.stored import discard, sent_whole, stored

SEED_WORDS = 5
DOUBLINGS = 4  # a window holds 2^4 seeds
#: A passage has more words than this, and at least this share of them is equal in both texts.
MIN_WORDS = 50
MIN_EQUAL = 0.8
#: What a seed adds to a chain and what each skipped word costs in either text.
SEED_GAIN = 12.0
GAP_COST = 0.2
#: Words that the ends of a passage may skip at once in either text.
SKIPPED = 4
#: Seeds in a row that are also looked up as one.
RUN_SEEDS = 4
#: Words on either side of a seed that are sketched, and bits in which similar sides may differ.
NEAR_WORDS = 24
NEAR_BITS = 11
#: The shortest passage. One that is repeated word for word has a seed in its first SLACK + 1 words, so
#: at least AHEAD words from that seed on are repeated too.
RUN_WORDS = MIN_WORDS + 1
SLACK = (1 << DOUBLINGS) - 1
AHEAD = RUN_WORDS - SLACK


def select_seeds(hashes: np.ndarray) -> np.ndarray:
    """Places of the hashes that are the smallest of some window."""
    least = hashes
    for i in range(DOUBLINGS):
        if len(least) > 1 << i:
            least = np.minimum(least[: -(1 << i)], least[1 << i :])
    # A place is chosen if the largest of the minima of its windows is its own hash.
    pad = len(hashes) - len(least)
    most = np.concatenate([np.zeros(pad, np.uint64), least, np.zeros(pad, np.uint64)])
    width = pad + 1
    top = most[: len(most)]
    step = 1
    while step < width:
        hop = min(step, width - step)
        top = np.maximum(top[:-hop], top[hop:])
        step += hop
    return np.flatnonzero(top == hashes)


def chain_seeds(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Chains of seeds at word x of one text and word y of another, as index arrays."""
    order = np.lexsort((-y, x))
    rank = np.unique(y, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(0.0, -1)] * (int(rank.max(initial=0)) + 1)
    score, before = np.zeros(len(x)), np.full(len(x), -1)
    for i in order.tolist():
        place, at, best = GAP_COST * float(x[i] + y[i]), int(rank[i]) - 1, (float("-inf"), -1)
        while at > 0:
            if tree[at][1] >= 0 and tree[at] > best:
                best = tree[at]
            at &= at - 1
        score[i] = SEED_GAIN
        if best[0] - place > 0:
            score[i] += best[0] - place
            before[i] = best[1]
        entry, at = (score[i] + place, i), int(rank[i])
        while at < len(tree):
            if tree[at][1] < 0 or entry > tree[at]:
                tree[at] = entry
            at += at & -at
    used, chains = np.zeros(len(x), dtype=bool), []
    for end in np.argsort(-score, kind="stable").tolist():
        chain, i = [], end
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = int(before[i])
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def equal_words(left: list[int], right: list[int]) -> int:
    """Words in the best alignment of two texts (their longest common subsequence)."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        here = row & places.get(word, 0)
        row = (row + here | row - here) & full
    return len(left) - row.bit_count()


def agreement(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How many words of each text agree from their start, over short gaps.

    After a difference, the nearest two words in a row that are equal again are looked for, up to
    SKIPPED words on in either text. So replaced, inserted and missing words are all bridged.
    """
    i = j = 0
    while n := min(len(left) - i, len(right) - j, 4096):
        unequal = np.flatnonzero(left[i : i + n] != right[j : j + n])
        run = int(unequal[0]) if len(unequal) else n
        i, j = i + run, j + run
        if run == n:
            continue
        a, b = left[i : i + SKIPPED + 2].tolist(), right[j : j + SKIPPED + 2].tolist()
        gaps = [
            (x + y, x, y)
            for x in range(len(a) - 1)
            for y in range(len(b) - 1)
            if a[x] == b[y] and a[x + 1] == b[y + 1]
        ]
        if not gaps:
            break
        i, j = i + min(gaps)[1], j + min(gaps)[2]
    return i, j


def align_chain(left: np.ndarray, right: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int] | None:
    """First word and number of words of the passage around a chain, in the left and the right text."""
    back = agreement(left[: x[0]][::-1], right[: y[0]][::-1])
    ahead = agreement(left[x[-1] :], right[y[-1] :])
    x0, y0, x1, y1 = int(x[0]) - back[0], int(y[0]) - back[1], int(x[-1]) + ahead[0], int(y[-1]) + ahead[1]
    longest = max(x1 - x0, y1 - y0)
    if longest <= MIN_WORDS:
        return None
    if equal_words(left[x0:x1].tolist(), right[y0:y1].tolist()) < MIN_EQUAL * longest:
        return None
    return x0, x1 - x0, y0, y1 - y0


def surroundings(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A sketch of the words before and after each seed: 32 bits for either side.

    Each bit is the majority vote of the words' own bits. So sides with mostly equal words differ in few
    bits, wherever a word was replaced or inserted.
    """
    bits = np.unpackbits(words.astype(np.uint32)[:, None].view(np.uint8), axis=1)
    # Sums may wrap around: the votes are differences of at most NEAR_WORDS.
    sums = np.zeros((len(words) + 1, 32), dtype=np.int16)
    np.cumsum(2 * bits.astype(np.int16) - 1, axis=0, dtype=np.int16, out=sums[1:])
    after = np.minimum(places + SEED_WORDS, len(words))
    spans = (np.maximum(places - NEAR_WORDS, 0), places), (after, np.minimum(after + NEAR_WORDS, len(words)))
    before, behind = (
        np.packbits(sums[end] - sums[start] > 0, axis=1).view(np.uint32)[:, 0].astype(np.uint64) for start, end in spans
    )
    return (before << np.uint64(32) | behind).view(np.int64)


def _alike(one: Column, other: Column) -> Column:
    """Whether two seeds have much the same words before or after them."""
    differ = one.bitwiseXOR(other)
    sides = F.bit_count(F.shiftrightunsigned(differ, 32)), F.bit_count(differ.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.least(*sides) <= NEAR_BITS


def _seeds(texts: DataFrame) -> DataFrame:
    """One row (key, id, at, near, ahead) for each seed of each text, and for each run of seeds.

    `ahead` is the hash of the AHEAD words from the seed on: 0 for a run of seeds, and near the end of a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words = [word_hashes(t.as_py()) for t in part["text"]]
                hashes = [shingles(w, SEED_WORDS) for w in words]
                places = [select_seeds(h) for h in hashes]
                keys = [h[p] for h, p in zip(hashes, places, strict=True)]
                runs = [shingles(k, RUN_SEEDS)[: max(0, len(k) - RUN_SEEDS + 1)] for k in keys]
                near = [surroundings(w, p) if len(p) else p for w, p in zip(words, places, strict=True)]
                # Four equal seeds in a row need no similar words around them.
                near = [np.concatenate([x, np.zeros(len(r), np.int64)]) for x, r in zip(near, runs, strict=True)]
                places = [np.concatenate([p, p[: len(r)]]) for p, r in zip(places, runs, strict=True)]
                keys = [np.concatenate(x).view(np.int64) for x in zip(keys, runs, strict=True)]
                ahead = [np.zeros(len(p), np.uint64) for p in places]
                for found, w, p, r in zip(ahead, words, places, runs, strict=True):
                    long = long_runs(w, AHEAD)
                    inside = np.flatnonzero(p[: len(p) - len(r)] < len(long))
                    found[inside] = long[p[inside]]
                rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys)),
                        part["id"].take(pa.array(rows)),
                        pa.array(np.concatenate(places).astype(np.int32)),
                        pa.array(np.concatenate(near).astype(np.int64)),
                        pa.array(np.concatenate(ahead).view(np.int64)),
                    ],
                    names=["key", "id", "at", "near", "ahead"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"key long, id {kind}, at int, near long, ahead long")


def _aligned(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The passages (a, b, x, n, y, m) around the seeds of each pair: n words at x of text a, m at y of text b."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = texts.join(sent_whole(wanted), "id", "left_semi")
    sides = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    sides = sides.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, earlier, right = [], None, None
            offsets, seeds = batch["seeds"].offsets.to_numpy(), batch["seeds"].values
            xs, ys = seeds.field("x").to_numpy(), seeds.field("y").to_numpy()
            for i in range(batch.num_rows):
                x, y = (at[offsets[i] : offsets[i + 1]] for at in (xs, ys))
                if batch["b"][i] != earlier:  # the join leaves the pairs of an earlier document together
                    earlier, right = batch["b"][i], word_hashes(batch["right"][i].as_py())
                words = word_hashes(batch["left"][i].as_py()), right
                found: list[tuple[int, int, int, int]] = []
                for chain in chain_seeds(x, y):
                    first = x[chain[0]], y[chain[0]]
                    if any(0 <= first[0] - f[0] < f[1] and 0 <= first[1] - f[2] < f[3] for f in found):
                        continue  # within a passage that another chain has led to
                    if passage := align_chain(*words, x[chain], y[chain]):
                        found.append(passage)
                out += [(i, *passage) for passage in found]
            at, *spans = np.array(sorted(set(out)), dtype=np.int32).reshape(-1, 5).T
            keys = [batch[c].take(pa.array(at)) for c in ("a", "b")]
            yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, spans)], names=["a", "b", "x", "n", "y", "m"])

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"a {kind}, b {kind}, x int, n int, y int, m int"
    return sides.select("a", "b", "seeds", "left", "right").mapInArrow(run, schema)


def _outside(start: Column, end: Column) -> Column:
    """Whether no passage of `spans`, which may be NULL, covers the words from `start` to `end`."""
    return ~F.coalesce(F.exists("spans", lambda span: (span.x <= start) & (span.x + span.n >= end)), F.lit(False))


def _word_runs(texts: DataFrame) -> DataFrame:
    """One row (run, id, at) for each run of RUN_WORDS words that starts up to SLACK words before one of `places`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                runs = long_runs(word_hashes(batch["text"][i].as_py()), RUN_WORDS)
                places = np.array(batch["places"][i].as_py())
                at = np.unique(places[:, None] - np.arange(SLACK + 1))
                at = at[(at >= 0) & (at < len(runs))]
                ids = batch["id"].take(pa.array(np.full(len(at), i)))
                columns = [pa.array(runs[at].view(np.int64)), ids, pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["run", "id", "at"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text", "places").mapInArrow(run, f"run long, id {kind}, at int")


def _equal_runs(spots: DataFrame, spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b, seeds) for the runs of RUN_WORDS words outside `spans` that an earlier text has too.

    `spots` (ahead, id, at, first) are the seeds from which AHEAD words are repeated, with the first text that
    has these words. Each run leads to the first text that has the same run.
    """
    left = spots.where("id != first").join(spans, "id", "left")
    left = left.where(_outside(F.greatest(F.col("at") - SLACK, F.lit(0)), F.col("at") + RUN_WORDS))
    places = spots.join(sent_whole(stored(left.select("ahead").distinct())), "ahead", "left_semi")
    places = stored(places.groupBy("id").agg(F.collect_set("at").alias("places")))
    runs = stored(_word_runs(texts.join(sent_whole(places), "id")))
    lows = runs.groupBy("run").agg(F.min(F.struct("id", "at")).alias("low"), F.max("id").alias("last"))
    lows = stored(lows.where("low.id != last").select("run", "low"))
    again = runs.join(sent_whole(lows), "run").where("id != low.id").join(spans, "id", "left")
    again = again.where(_outside(F.col("at"), F.col("at") + RUN_WORDS))
    seed = F.struct(F.col("at").alias("x"), F.col("low.at").alias("y"))
    return again.groupBy(F.col("id").alias("a"), F.col("low.id").alias("b")).agg(F.collect_set(seed).alias("seeds"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of more than 50 words that a document shares with an earlier one (by id).

    Returns `id_col`, source_id (the earlier document), first_word, n_words, source_first_word
    and source_n_words. A document whose whole text is a copy has one row that names the first
    such document. Passages repeated only within one document are not reported. NULL texts and
    rows with a NULL id have no passages; ids should be unique. Other columns are ignored; an
    empty table gives an empty result.
    """
    rows, first, _ = distinct_texts(docs, id_col, text_col)
    texts = rows.select("id", "text").where("id IS NOT NULL")
    every_seed = stored(_seeds(texts))
    # Most seeds occur in one document only. They and the copies of a text go before anything else is done.
    ids = every_seed.groupBy("key").agg(F.min("id").alias("x"), F.max("id").alias("y"))
    seeds = every_seed.join(sent_whole(stored(ids.where("x != y").select("key"))), "key", "left_semi")
    seeds = stored(seeds.join(sent_whole(first.select(F.col("first").alias("id"))), "id", "left_semi"))
    discard(every_seed)
    place = F.struct("id", "at", "near")
    ends = seeds.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"))
    ends = stored(ends.where("low.id != high.id"))  # written, so that the join can split frequent seeds
    met = seeds.join(ends, "key").select(place.alias("one"), F.explode(F.array("low", "high")).alias("other"))
    met = met.where("one.id != other.id").select(F.greatest("one", "other").alias("x"), F.least("one", "other").alias("y"))
    alike = _alike(F.col("x.near"), F.col("y.near"))
    pairs = met.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(
        F.collect_set(F.struct(F.col("x.at").alias("x"), F.col("y.at").alias("y"))).alias("seeds"), F.max(alike).alias("alike")
    )
    # Several seeds in a row can span a passage. A single one must have similar words around it.
    reach = F.array_max("seeds.x") - F.array_min("seeds.x")
    linked = stored(pairs.where(F.col("alike") | (reach > MIN_WORDS // 3)).drop("alike"))
    # Words that are repeated from a seed on, for the second pass.
    ahead = seeds.where("ahead != 0").groupBy("ahead").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    ahead = stored(ahead.where("first != last").drop("last"))
    spots = stored(seeds.join(sent_whole(ahead), "ahead").select("ahead", "id", "at", "first"))
    discard(seeds)
    # Each place of a document is compared in the earlier document that shares most seeds.
    places = linked.select("a", "b", F.size("seeds").alias("n"), F.explode("seeds.x").alias("at"))
    best = places.groupBy("a", "at").agg(F.min(F.struct((-F.col("n")).alias("less"), "b")).alias("best"))
    pairs = stored(linked.join(best.select("a", F.col("best.b").alias("b")).distinct(), ["a", "b"], "left_semi"))
    found = stored(_aligned(pairs, texts))

    # What these passages leave is compared in all other linked documents, and by its equal runs of words.
    spans = stored(found.groupBy(F.col("a").alias("id")).agg(F.collect_set(F.struct("x", "n")).alias("spans")))
    others = linked.join(pairs.select("a", "b"), ["a", "b"], "left_anti")
    others = others.join(spans.withColumnRenamed("id", "a"), "a", "left")
    others = others.where(F.exists("seeds", lambda seed: _outside(seed.x, seed.x + SEED_WORDS))).select("a", "b", "seeds")
    rest = others.unionByName(_equal_runs(spots, spans, texts)).groupBy("a", "b")
    rest = stored(rest.agg(F.array_distinct(F.flatten(F.collect_list("seeds"))).alias("seeds")))
    discard(linked)
    discard(spots)
    names = [id_col, "source_id", "first_word", "n_words", "source_first_word", "source_n_words"]
    shared = found.unionAll(_aligned(rest, texts)).toDF(*names)

    copies = rows.join(sent_whole(first), "digest").where("id != first").withColumn("n", F.size(words(F.col("text"))))
    zero = F.lit(0)
    return shared.unionAll(copies.where(F.col("n") > MIN_WORDS).select("id", "first", zero, "n", zero, "n"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of the stored documents."""
    return repeated_passages(table(spark, root, "documents"))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the words of `spans` (first word and number of words)."""
    data, starts, ends = word_spans(text)
    kept, at = [], 0
    for first, count in sorted(spans):
        begin, end = int(starts[first]), int(ends[first + count - 1])
        if begin > at:
            kept.append(data[at:begin].tobytes())
        at = max(at, end)
    kept.append(data[at:].tobytes())
    return b"".join(kept).decode("utf-8", "surrogatepass")


def cut_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with each repeated passage left only where it first occurs.

    Columns stay as they are; n_chars, if there is one, follows the shortened text. A document
    of which no word is left is dropped.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("spans"))
    spans = stored(spans.withColumnRenamed("doc_id", "cut_id"))

    @F.udf("string", useArrow=True)
    def cut(text: str, spans: list | None) -> str:
        return text if spans is None else cut_words(text, [(s[0], s[1]) for s in spans])

    # The document is carried as one column, so that its columns can have any names.
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"))
    joined = whole.join(spans, F.col("id") == F.col("cut_id"), "left")
    joined = joined.select("document", "spans", cut("document.text", "spans").alias("left"))
    some = F.length(F.trim(F.regexp_replace("left", "[\\x09-\\x0D]", " "))) > 0
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    columns = [
        F.when(F.col("spans").isNull(), F.col("document")[c]).otherwise(new.get(c, F.col("document")[c])).alias(c)
        for c in docs.columns
    ]
    return joined.where(F.col("spans").isNull() | some).select(columns)
