"""Finds passages of benchmark items in documents, tolerating replaced words.

A spaced seed is a fixed mask over word positions. Its hash covers the words that the mask shows
and ignores the others, so a passage still collides with its copy when the replaced words fall
into the gaps of one of the masks. The hashes of all benchmark positions are joined with those of
all document positions inside the tasks, and around each hit the two word sequences are compared
along their common diagonal.

The benchmark is read in blocks of a bounded size. Each block is sent to the tasks and matched
against all documents, so neither side is ever shuffled or gathered whole.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlens.llm.columns import table, text_or_empty

#: Word positions that each mask shows.
LONG_MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 6, 8, 11), (0, 2, 3, 7, 9, 10), (0, 1, 4, 5, 9, 12), (0, 3, 4, 7, 8, 11))
#: Masks for items shorter than an overlap. One of them fits wherever a fifth of the item's words is replaced.
SHORT_MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4))
MASKS = LONG_MASKS + SHORT_MASKS
#: Words that an overlap must have, or the whole item if it is shorter, and how many are equal.
MIN_OVERLAP = 13
EQUAL_PERCENT = 80
#: Items with fewer words than this are no evidence of a leak and are left out.
SHORTEST_ITEM = 6
#: Benchmark text in one block.
BLOCK_BYTES = 8_000_000

#: First words of the Unicode names of characters whose scripts put no spaces between words.
UNSPACED = frozenset("CJK HIRAGANA KATAKANA THAI LAO KHMER MYANMAR".split())


class _Plain(dict):
    """What each character becomes: letters in lower case, marks and symbols a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char)[0] not in "LMN":
            plain = " "
        elif unicodedata.name(char, "").partition(" ")[0] in UNSPACED:
            plain = f" {char} "
        else:
            plain = char.lower()
        self[code] = plain
        return plain


PLAIN = _Plain()


def plain_words(text: str) -> list[str]:
    """The words of a text without case and marks; one per character in scripts without spaces."""
    return unicodedata.normalize("NFC", text).translate(PLAIN).split()


def _seed(ids: np.ndarray, starts: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    value = np.zeros(len(starts), dtype=np.uint64)
    for offset in mask:
        value = value * np.uint64(0x9E3779B97F4A7C15) + ids[starts + offset]
        value ^= value >> np.uint64(29)
    return value


class SeedIndex:
    """The seeds of one block of benchmark items."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.word_ids: dict[str, int] = {}
        self.keys: list[object] = []
        self.items: list[np.ndarray] = []
        self.places: tuple[dict[int, list[tuple[int, int]]], ...] = tuple(defaultdict(list) for _ in MASKS)
        for key, text in items:
            words = plain_words(text or "")
            if len(words) < SHORTEST_ITEM:
                continue
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], dtype=np.uint64)
            masks = MASKS if len(ids) < MIN_OVERLAP else LONG_MASKS
            for mask, places in zip(masks, self.places, strict=False):
                starts = np.arange(max(len(ids) - mask[-1], 0))
                for at, seed in enumerate(_seed(ids, starts, mask).tolist()):
                    places[seed].append((len(self.items), at))
            self.keys.append(key)
            self.items.append(ids)
        self.seeds = [np.sort(np.fromiter(p, dtype=np.uint64, count=len(p))) for p in self.places]

    def find(self, text: str) -> list[tuple[object, int, int, int]]:
        """Key of each item found, with the overlap's first word, length and equal words."""
        words = plain_words(text)
        ids = np.fromiter(map(self.word_ids.get, words, repeat(0)), dtype=np.uint64, count=len(words))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        diagonals: set[tuple[int, int]] = set()
        for mask, places, seeds in zip(MASKS, self.places, self.seeds, strict=True):
            n = len(ids) - mask[-1]
            if n <= 0 or not len(seeds):
                continue
            # Only a window with enough benchmark words can show nothing but benchmark words.
            starts = np.flatnonzero(known[mask[-1] + 1 :] - known[:n] >= len(mask))
            for offset in mask:
                starts = starts[ids[starts + offset] > 0]
            if len(starts):
                found = _seed(ids, starts, mask)
                at = np.minimum(np.searchsorted(seeds, found), len(seeds) - 1)
                for i in np.flatnonzero(seeds[at] == found):
                    diagonals.update((item, int(starts[i]) - q) for item, q in places[int(found[i])])
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in diagonals:
            overlap = self._overlap(ids, self.items[item], shift)
            if overlap and overlap[2] > best.get(item, (0, 0, 0))[2]:
                best[item] = overlap
        return [(self.keys[item], *overlap) for item, overlap in sorted(best.items())]

    def _overlap(self, ids: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
        """The longest stretch of the diagonal with enough equal words, from its first equal word to its last.

        Replaced words at the edges count for the length that an overlap must have.
        """
        low, high = max(0, -shift), min(len(item), len(ids) - shift)
        equal = ids[low + shift : high + shift] == item[low:high]
        # A stretch has enough equal words if its gain does not fall from its start to its end.
        gain = np.concatenate(([0], np.cumsum(np.where(equal, 100 - EQUAL_PERCENT, -EQUAL_PERCENT))))
        starts = np.searchsorted(-np.minimum.accumulate(gain), -gain)
        lengths = np.arange(len(gain)) - starts
        end = int(np.argmax(lengths))
        if lengths[end] < min(MIN_OVERLAP, len(item)):
            return None
        same = np.flatnonzero(equal[starts[end] : end]) + int(starts[end])
        return low + shift + int(same[0]), int(same[-1] - same[0]) + 1, len(same)


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for key, text in benchmark.select(item_col, text_or_empty(text_col)).toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((key, text))
        size += len(text)
    yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every pair of a document and a benchmark item of which it holds a passage.

    Returns `id_col`, `item_col`, first_word, n_words and n_equal of the longest such passage.
    Items of fewer than `SHORTEST_ITEM` words are not looked for; those shorter than an overlap must
    be there whole, up to the share of replaced words. NULL and empty texts match nothing, NULL ids
    are kept, and repeated documents or items each have their rows. `id_col` may also be a struct.
    Other columns are ignored; an empty table on either side gives an empty result.
    """
    chosen = docs.select(F.col(id_col), text_or_empty(text_col).alias("searched_text"))
    schema = T.StructType(
        [
            chosen.schema[id_col],
            T.StructField(item_col, benchmark.schema[item_col].dataType),
            *(T.StructField(c, T.IntegerType()) for c in ("first_word", "n_words", "n_equal")),
        ]
    )
    out = to_arrow_schema(schema)

    def matched(items: list[tuple[object, str]]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex(items))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                found = [(i, *leak) for i, t in enumerate(batch["searched_text"]) for leak in index.find(t.as_py())]
                at, *rest = zip(*found, strict=True) if found else [()] * 5
                keys = batch[id_col].take(pa.array(at, pa.int64()))
                others = [pa.array(x, f.type) for x, f in zip(rest, list(out)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([keys, *others], schema=out)

        return chosen.mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(matched, _blocks(benchmark, item_col, item_text_col)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages; rows with a NULL id are judged as one document."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaking_id")).distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["leaking_id"]), "left_anti")
