"""Scores texts with a byte model learnt by context-tree weighting, beside a plain word model.

The byte model reads the running text, white space included, and then an end mark. A byte is coded
as eight binary decisions. For each decision, every context of zero to six preceding bytes has a
Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all depths by how well
each has coded the training text. Every byte is coded exactly once, so the probabilities of all
texts add up to one.

The corpus is gathered into a table of byte runs: a byte and the six before it. Runs whose last
three context bytes agree are dealt to the same task, which works out all longer contexts. What is
left are contexts of up to two bytes, whose number does not grow with the corpus; all tasks get
them. The texts then look their runs and words up: the most frequent ones in small tables that all
tasks get, the others by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import table, text_or_empty
from orderlens.llm.graph import cut_lineage

DEPTH = 6
#: Context bytes that the runs of one task share, and contexts that are worked out for all tasks.
SHARED_DEPTH = 3
#: Words and byte runs that every task can look up by itself.
FREQUENT_WORDS = 150_000
FREQUENT_RUNS = 2_000_000
#: Distinct words, and bytes of text, that a task holds before it hands its counts on.
HELD_WORDS = 400_000
HELD_BYTES = 8_000_000
#: Runs that a task works out at once.
TREE_RUNS = 200_000
#: The key of the word table that counts texts; no word has a space.
END = b" end"
#: Stands before and after each text; no UTF-8 text has this byte.
EDGE = b"\xff"


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after a shift by six that makes it exact to 1e-9."""
    y = x + 6
    shifted = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shifted


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end mark, with the six bytes before it in one integer.

    Returns the runs and the number of the text that each belongs to. The byte itself is lowest and
    the one just before it highest, so runs with the same nearest context are neighbours in order.
    """
    data = np.frombuffer(b"".join(EDGE * DEPTH + t + EDGE for t in texts), dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    runs = np.zeros(max(len(data) - DEPTH, 0), dtype=np.int64)
    for i in (*range(DEPTH - 1, -1, -1), DEPTH):
        runs = runs << 8 | data[i : i + len(runs)]
    owner = np.repeat(np.arange(len(texts)), lengths)
    return runs[np.arange(len(owner)) + DEPTH * owner], owner


class Level(NamedTuple):
    """The contexts of one depth; each array has a row per binary decision of a byte."""

    at: np.ndarray  # place of each run of the deepest level
    ones: np.ndarray
    weights: np.ndarray
    seen: np.ndarray


class Counts(NamedTuple):
    """Byte runs in order, their training counts, and how well longer contexts code their decisions."""

    runs: np.ndarray
    n: np.ndarray
    coded: np.ndarray


def shorten(found: Counts) -> tuple[Counts, np.ndarray]:
    """The counts of the contexts without their farthest byte, and the place of each run there."""
    runs, at = np.unique(found.runs >> 16 << 8 | found.runs & 255, return_inverse=True)
    coded = np.array([np.bincount(at, c, len(runs)) for c in found.coded])
    return Counts(runs, np.bincount(at, found.n, len(runs)), coded), at


def weigh(found: Counts, depths: range) -> tuple[list[Level], Counts]:
    """Estimates and mixing weights of the contexts of `depths`, and the counts for the next depth."""
    levels, at = [], np.arange(len(found.runs))
    for depth in depths:
        runs, n, coded = found
        ones, weights, whole = (np.zeros((8, len(runs))) for _ in range(3))
        seen = np.zeros((8, len(runs)), dtype=bool)
        for bit in range(8):
            node = runs >> 8 - bit
            first = np.concatenate(([True], node[1:] != node[:-1]))[: len(node)]
            group = np.cumsum(first) - 1
            total = np.bincount(group, n)
            one = np.bincount(group, n * (runs >> 7 - bit & 1))
            own = _log_gamma(total - one + 0.5) + _log_gamma(one + 0.5) - _log_gamma(total + 1) - np.log(np.pi)
            weight, mixed = np.ones(len(total)), own
            if depth < DEPTH:
                deeper = np.bincount(group, coded[bit])
                weight = 1 / (1 + np.exp(np.clip(deeper - own, -700, 700)))
                mixed = np.logaddexp(own, deeper) - np.log(2)
            ones[bit], weights[bit] = ((one + 0.5) / (total + 1))[group], weight[group]
            seen[bit] = (total > 0)[group]
            whole[bit, first] = mixed
        levels.append(Level(at, ones, weights, seen))
        found = Counts(runs, n, whole)
        if depth:
            found, up = shorten(found)
            at = up[at]
    return levels, found


def log10_runs(runs: np.ndarray, levels: list[Level], upper: list[Level], place: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each run; `place` is that of each run in `upper`."""
    total = np.zeros(len(runs))
    for bit in range(8):
        chance, seen = np.full(len(runs), 0.5), np.zeros(len(runs), dtype=bool)
        for level, at in [*((x, x.at) for x in levels), *((x, x.at[place]) for x in upper)]:
            # The deepest context that was seen counts whole; each shorter one is mixed in.
            found = level.seen[bit][at]
            share = np.where(seen, level.weights[bit][at], 1.0)
            chance = np.where(found, share * level.ones[bit][at] + (1 - share) * chance, chance)
            seen |= found
        total += np.log10(np.where(runs >> 7 - bit & 1 == 1, chance, 1 - chance))
    return total


def _encoded(text: pa.Scalar) -> bytes:
    return text.as_py().encode("utf-8", "surrogatepass").lower()


def _count_runs(docs: DataFrame) -> DataFrame:
    """Training counts of the byte runs of the texts, dealt by their nearest context and in order.

    A run has a row for each task that met it; runs that only held-out texts have count 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: tuple[list[bytes], list[bytes]] = ([], [])
        size = 0

        def out() -> Iterator[pa.RecordBatch]:
            for held, some in enumerate(texts):
                runs, n = np.unique(byte_runs(some)[0], return_counts=True)
                some.clear()
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n * (1 - held))], names=["run", "n"])

        for batch in batches:
            for text, held in zip(batch["text"], batch["held_out"].to_pylist(), strict=True):
                texts[held].append(_encoded(text))
                size += len(texts[held][-1])
                if size > HELD_BYTES:
                    yield from out()
                    size = 0
        yield from out()

    counted = docs.select("text", "held_out").mapInArrow(run, "run long, n long")
    near = F.shiftright("run", 8 * (DEPTH + 1 - SHARED_DEPTH))
    return cut_lineage(counted.repartition(near).sortWithinPartitions("run"))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
    """The counts of a task's runs, in parts that hold all runs of their nearest contexts."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def out(runs: np.ndarray, n: np.ndarray) -> Counts:
        distinct, at = np.unique(runs, return_inverse=True)
        return Counts(distinct, np.bincount(at, n, len(distinct)), np.zeros((8, len(distinct))))

    for batch in batches:
        held.append((batch["run"].to_numpy(), batch["n"].to_numpy()))
        if sum(len(runs) for runs, _ in held) >= TREE_RUNS:
            runs, n = map(np.concatenate, zip(*held, strict=True))
            near = runs >> 8 * (DEPTH + 1 - SHARED_DEPTH)
            cut = int(np.searchsorted(near, near[-1]))
            if cut:
                yield out(runs[:cut], n[:cut])
            held = [(runs[cut:], n[cut:])]
    if held:
        yield out(*map(np.concatenate, zip(*held, strict=True)))


def _score_runs(counted: DataFrame) -> DataFrame:
    """Every byte run with its training count and the log10 probability of its last byte."""
    sums = [f"c{bit}" for bit in range(8)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _trees(batches):
            _, (runs, n, coded) = weigh(found, range(DEPTH, SHARED_DEPTH - 1, -1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (runs, n, *coded)], names=["run", "n", *sums])

    short = counted.mapInArrow(learn, "run long, n double, " + ", ".join(f"{c} double" for c in sums))
    short = short.groupBy("run").agg(*(F.sum(c).alias(c) for c in ("n", *sums))).toArrow().sort_by("run")
    runs, n, *coded = (short[c].to_numpy() for c in ("run", "n", *sums))
    upper, _ = weigh(Counts(runs, n, np.array(coded)), range(SHARED_DEPTH - 1, -1, -1))
    shared = counted.sparkSession.sparkContext.broadcast((runs, upper))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short, upper = shared.value
        for found in _trees(batches):
            levels, _ = weigh(found, range(DEPTH, SHARED_DEPTH - 1, -1))
            place = np.searchsorted(short, found.runs >> 8 * (DEPTH + 2 - SHARED_DEPTH) << 8 | found.runs & 255)
            logs = log10_runs(found.runs, levels, upper, place)
            columns = [pa.array(found.runs), pa.array(found.n.astype(np.int64)), pa.array(logs)]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "n", "log"])

    return cut_lineage(counted.mapInArrow(score, "run long, n long, log double"))


def _split_runs(scored: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], DataFrame]:
    """The most frequent byte runs, in order, with their log10 probabilities, and the other runs."""
    sizes = scored.groupBy(F.floor(F.log2(F.col("n") + 1)).cast("int").alias("power")).count().collect()
    least = rows = 0
    for power, count in sorted(sizes, reverse=True):
        rows += count
        if rows > FREQUENT_RUNS:
            least = (1 << power + 1) - 1
            break
    found = scored.where(F.col("n") >= least).select("run", "log").toArrow().sort_by("run")
    return (found["run"].to_numpy(), found["log"].to_numpy()), scored.where(F.col("n") < least)


def run_keys(runs: np.ndarray) -> pa.Array:
    """Byte runs as keys of the word table; they start with a space, as no word does."""
    data = (runs | ord(" ") << 8 * (DEPTH + 1)).astype(">i8").tobytes()
    return pa.Array.from_buffers(pa.binary(8), len(runs), [None, pa.py_buffer(data)]).cast(pa.binary())


def _count_words(docs: DataFrame) -> DataFrame:
    """Training count of every word of the texts; 0 for words that only held-out texts have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
            )
            counts.clear()
            return rows

        for batch in batches:
            for text, held in zip(batch["text"], batch["held_out"].to_pylist(), strict=True):
                words = _encoded(text).split()
                if held:
                    counts.update(dict.fromkeys(words, 0))
                else:
                    counts.update(words)
                    counts[END] += 1
                if len(counts) > HELD_WORDS:
                    yield out()
        yield out()

    partial = docs.select("text", "held_out").mapInArrow(run, "word binary, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int = 10, smoothing: float = 0.1
) -> DataFrame:
    """log10 probability of every whole text under the byte model and under a word model.

    The models learn from the texts whose crc32 of the id is not divisible by `parts`; the others
    are held out. A-Z are read as lower case. Returns `id_col`, held_out, n_tokens (words and one
    end), n_known (tokens with a training count), train_tokens, base_score (the word model with
    additive smoothing), score (the byte model) and bits_per_byte, one row per input row. A NULL
    text counts as empty, a row with a NULL id is held out, repeated rows are scored each, other
    columns are ignored, and an empty table gives an empty result.
    """
    held = F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"), held.alias("held_out"))
    context = docs.sparkSession.sparkContext
    counted = cut_lineage(_count_words(texts))
    is_word = F.col("word") != bytearray(END)
    ends = counted.where(~is_word).agg(F.sum("n")).first()[0] or 0
    counted = counted.where(is_word)
    sums = counted.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    n_train, kinds = (sums["n"] or 0) + ends, sums["kinds"] + (ends > 0)
    top = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    places = {w: i for i, w in enumerate(top["word"].to_pylist())}
    frequent, rare_runs = _split_runs(_score_runs(_count_runs(texts)))
    shared = context.broadcast((places, top["n"].to_numpy(), *frequent))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = run_keys(batch["run"].to_numpy())
            yield pa.RecordBatch.from_arrays([keys, batch["log"]], names=["word", "word_log"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, known, logs = shared.value
        # The last place stands for words and runs that are not in the tables.
        counts, known, logs = np.append(counts, 0), np.append(known, -1), np.append(logs, 0.0)
        base = np.append(np.log10(counts[:-1] + smoothing), 0.0)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                data = [_encoded(text) for text in part["text"]]
                rows, rare, sums = [], [], []
                for i, words in enumerate(map(bytes.split, data)):
                    at = np.fromiter(map(places.get, words, repeat(len(places))), dtype=np.int64, count=len(words))
                    others = [words[j] for j in np.flatnonzero(at == len(places))]
                    rows += [i] * len(others)
                    rare += others
                    sums.append((len(words) + 1, int((counts[at] > 0).sum()), float(base[at].sum())))
                runs, owner = byte_runs(data)
                order = np.argsort(runs)
                runs, owner = runs[order], owner[order]
                at = np.searchsorted(known[:-1], runs)
                at[known[at] != runs] = len(known) - 1
                log = np.bincount(owner, logs[at], len(data))
                others = at == len(known) - 1
                # Each text has one row with its sums, and one for each rare word and run.
                n = len(rows) + int(others.sum())
                taken = pa.array(np.concatenate((np.arange(len(data)), np.array(rows, np.int64), owner[others])))
                zeros = np.zeros(n, np.int64)
                n_tokens, n_known, base_sum = zip(*sums, strict=True) if sums else [()] * 3
                no_word = pa.nulls(len(data), pa.binary())
                numbers = (n_tokens, n_known, [len(d) for d in data])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part[c].take(taken) for c in ("row", "id", "held_out")),
                        pa.concat_arrays([no_word, pa.array(rare, pa.binary()), run_keys(runs[others])]),
                        *(pa.array(np.concatenate((np.array(x, np.int64), zeros))) for x in numbers),
                        *(pa.array(np.concatenate((np.array(x, float), zeros))) for x in (base_sum, log)),
                    ],
                    names=names,
                )

    names = ["row", "id", "held_out", "word", "n_tokens", "n_known", "size", "base", "log"]
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "id", "held_out", "text")
    found = found.mapInArrow(
        look_up,
        f"row long, id {kind}, held_out boolean, word binary, n_tokens long, n_known long, size long,"
        " base double, log double",
    )
    rare = counted.select("word", F.col("n").alias("word_n"), F.lit(0.0).alias("word_log"))
    runs = rare_runs.mapInArrow(keyed, "word binary, word_log double")
    rare = rare.unionAll(runs.select("word", F.lit(None).cast("long"), "word_log"))
    found = found.join(rare, "word", "left")
    word_base = F.coalesce(F.log10(F.col("word_n") + smoothing), F.lit(0.0))
    scored = found.groupBy("row", "id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if(F.col("word_n") > 0) + int(ends > 0)).alias("n_known"),
        F.sum(F.col("base") + word_base).alias("base"),
        F.sum(F.col("log") + F.coalesce("word_log", F.lit(0.0))).alias("score"),
        F.sum("size").alias("size"),
    )
    scale = float(np.log10(n_train + smoothing * (kinds + 1)))
    return scored.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + float(np.log10(ends + smoothing)) - scale * F.col("n_tokens")).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("size", F.lit(1))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every stored document."""
    return score_texts(table(spark, root, "documents"))
