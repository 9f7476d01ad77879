"""Finds runs in which a text repeats the same words over and over, and collapses them.

A run is a stretch of words that equals itself when moved by its period, here at least four periods
long. Crawled menus, broken templates and stuck generators leave such runs.

Texts are cut into blocks of 2, 4, 8, ... words. A run is so long that, at the scale near its period, it
holds a whole block which occurs again one period later. For all distances in a block's window at once,
the sum of squared differences between the block and the words there is a convolution. It is computed
exactly, by a number-theoretic transform. A sum of zero is an occurrence, its distance a period, and
comparing words outwards from there gives the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import text_or_empty

#: Runs are at least this many words and this many periods long.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: The transforms count modulo this prime, which has roots of unity for 2^23 places.
PRIME = 998_244_353
ROOT = 3
#: Bytes of text that are searched together; a longer text is searched by itself.
GROUP_BYTES = 500_000
#: Numbers that one transform call holds.
TRANSFORM_NUMBERS = 1 << 20


@cache
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first `half` powers of a root of unity of order 2 * half."""
    step = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
    step = pow(step, -1, PRIME) if inverse else step
    powers = np.ones(1, dtype=np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(step, len(powers), PRIME) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(left + right) % PRIME, (left - right) * _roots(half, False) % PRIME], axis=2)
        half //= 2
    return rows.reshape(count, size)


def _inverse(rows: np.ndarray) -> np.ndarray:
    """The rows whose transforms are given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.stack([(left + right) % PRIME, (left - right) % PRIME], axis=2)
        half *= 2
    return rows.reshape(count, size) * pow(size, -1, PRIME) % PRIME


def periods_at_scale(block: int) -> tuple[int, int]:
    """The first period that blocks of this many words look for, and the first one that they leave.

    A run of four periods holds a whole aligned block that is followed by one more period if
    2 * block - 1 words fit into three periods. Each period belongs to the largest such block.
    """
    return -(-(2 * block - 1) // 3), -(-(4 * block - 1) // 3)


def block_occurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again at a distance that their scale looks for: (start, distance) pairs.

    `words` holds whole numbers above 0 below the prime. All equal stretches are found; a pair that is
    not one would need a sum of squared differences divisible by the prime.
    """
    first, end = periods_at_scale(block)
    distances, size = np.arange(first, end), 2 * block
    padded = np.concatenate([words, np.zeros(2 * size, dtype=np.int64)])
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME)])
    found_at, found_by = [], []
    for i in range(0, len(starts), max(1, TRANSFORM_NUMBERS // size)):
        at = starts[i : i + max(1, TRANSFORM_NUMBERS // size)]
        pattern = np.zeros((len(at), size), dtype=np.int64)
        pattern[:, :block] = padded[at[:, None] + np.arange(block - 1, -1, -1)]
        window = np.zeros((len(at), size), dtype=np.int64)
        reach = block + len(distances) - 1
        window[:, :reach] = padded[at[:, None] + first + np.arange(reach)]
        products = _inverse(_transform(pattern) * _transform(window) % PRIME)[:, block - 1 : reach]
        there = at[:, None] + distances
        both = (squares[at + block] - squares[at])[:, None] + squares[there + block] - squares[there]
        row, column = np.nonzero((both - 2 * products) % PRIME == 0)
        found_at.append(at[row])
        found_by.append(distances[column])
    return np.concatenate([starts[:0], *found_at]), np.concatenate([distances[:0], *found_by])


def _equal_ahead(words: np.ndarray, at: int, period: int) -> int:
    """How many words from `at` on equal the ones a period later."""
    done, step = 0, 64
    while True:
        later = words[at + done + period : at + done + period + step]
        different = np.flatnonzero(words[at + done : at + done + len(later)] != later)
        if len(different):
            return done + int(different[0])
        done += len(later)
        if len(later) < step:
            return done
        step *= 2


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in texts that lie one after the other in `words`.

    The texts, of the given sizes, come longest first. Between two texts stands a number that occurs
    nowhere else, so no run crosses texts.
    """
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    returns = np.full(len(words), len(words) + 1)
    returns[order[:-1][same]] = np.diff(order)[same]
    backwards = words[::-1]

    periods: dict[tuple[int, int], int] = {}
    owner = np.zeros(len(words), dtype=np.int64)  # the run that a word lies in, counted from 1
    known = [(0, 0, 1)]
    ends = np.cumsum(sizes + 1)
    block = 2
    while True:
        first, end = periods_at_scale(block)
        deep = int(np.searchsorted(-sizes, -max(LEAST_WORDS, LEAST_PERIODS * first), side="right"))
        blocks = int(ends[deep - 1]) // block if deep else 0
        if not blocks:
            return sorted((start, stop - start, period) for (start, stop), period in periods.items())
        # A block can only occur again in its window if each of its words comes back that soon.
        soon = returns[: blocks * block].reshape(blocks, block).max(axis=1) < end
        at, by = block_occurrences(words, np.flatnonzero(soon) * block, block)
        turn = np.lexsort((at, by))
        for start, period in zip(at[turn].tolist(), by[turn].tolist(), strict=True):
            left, right, shorter = known[owner[start]]
            if period % shorter == 0 and left <= start and start + block + period <= right:
                continue  # the same run, seen at a multiple of its period
            left = start - _equal_ahead(backwards, len(words) - start - period, period)
            right = start + _equal_ahead(words, start, period) + period
            if right - left >= max(LEAST_WORDS, LEAST_PERIODS * period) and (left, right) not in periods:
                periods[left, right] = period
                known.append((left, right, period))
                owner[left:right] = len(known) - 1
        block *= 2


def _searched(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text, its runs and its words without the repetitions, joined by one space."""
    split = [t.split() for t in texts]  # bytes are split at ASCII white space
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    names: dict[bytes, int] = {}
    numbers: list[int] = []
    total = sum(map(len, split)) + 1
    for place, i in enumerate(order):
        numbers += [names.setdefault(w, len(names) + 1) for w in split[i]]
        numbers.append(total + place)
    sizes = np.array([len(split[i]) for i in order], dtype=np.int64)
    runs = find_runs(np.array(numbers, dtype=np.int64), sizes) if numbers else []

    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    of_text: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in runs:
        place = int(np.searchsorted(starts, start, side="right")) - 1
        of_text.setdefault(order[place], []).append((start - int(starts[place]), length, period))
    for i, words in enumerate(split):
        found = sorted((start, period, length) for start, length, period in of_text.get(i, []))
        kept = np.ones(len(words), dtype=bool)
        for start, period, length in found:
            kept[start + period : start + length] = False
        left = words if kept.all() else [words[j] for j in np.flatnonzero(kept)]
        yield [(start, length, period) for start, period, length in found], b" ".join(left)


def collapse_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every whole text, and the text without their repetitions.

    Returns `id_col`, runs and collapsed, one row per input row. `runs` lists start (the number of the
    first word, from 0), length and period, all in words, by start and then period. `collapsed` has the
    words that are left when each run keeps only its first period, joined by one space. Words lie between
    ASCII white space and are compared exactly; the period is the smallest one, and no run can be
    extended.

    A NULL text counts as empty: no runs, an empty text. NULL ids and repeated rows are kept, other
    columns are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            start = 0
            while start < len(texts):
                end, size = start + 1, len(texts[start])
                while end < len(texts) and size + len(texts[end]) <= GROUP_BYTES:
                    size += len(texts[end])
                    end += 1
                found = list(_searched(texts[start:end]))
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in x] for x, _ in found]
                columns = [pa.array(runs, kind), pa.array([x.decode("utf-8", "replace") for _, x in found], pa.string())]
                ids = batch["id"].slice(start, end - start)
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "runs", "collapsed"])
                start = end

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).cast("binary").alias("text"))
    of_id = texts.schema["id"].dataType.simpleString()
    spans = "array<struct<start:bigint,length:bigint,period:bigint>>"
    found = texts.mapInArrow(run, f"id {of_id}, runs {spans}, collapsed string")
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Collapsed texts as one line each: their longest run, and digests of all runs and of the text.

    Returns `id_col`, n_runs, start, length, period and exponent_milli (thousandths of a period, rounded
    down) of the longest run, the first of equal ones, or NULLs; runs_sha256 over a line
    `start,length,period` per run; and collapsed_sha256.
    """
    longest = F.array_min(
        F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = found.withColumn("longest", longest)
    length = -F.col("longest.less")
    return top.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
