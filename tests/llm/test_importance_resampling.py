"""Importance resampling against a plain statement of its scores and of the drawn documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from orderlens.llm import importance_resampling as resampling
from orderlens.llm.hashed_ngrams import ngram_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text: str | None) -> tuple[int, list[int]]:
    """The words of a text, and the bucket of each run of one to three of them."""
    words = WORD.findall((text or "").translate(CAPITALS))
    found = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in found]


def plain_result(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    corpus = Counter(b for _, text in docs for b in runs(text)[1])
    wanted = Counter(b for text in target for b in runs(text)[1])
    whole, all_wanted = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for i, text in docs:
        n_words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * all_wanted))) for b in found)
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((i, len(found), weight, weight + noise, n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[: len(able) * 5 // 100], 1)}
    return [(*r[:4], ranks.get(r[0])) for r in rows]


def made_up_texts() -> list[tuple]:
    draw = random.Random(8)
    names = [a + b for a in ("ka", "LO", "mé", "7", "日本") for b in ("x", "Yz", "")]
    texts = [None, "", "...", "A-b_c", "x" * 5000, "lang " * 20_000, "\x7f\x80ÿ", *["same text of twenty words " * 5] * 40]
    texts += [draw.choice([" ", ", ", "\n"]).join(draw.choices(names, k=draw.randint(1, 90))) for _ in range(900)]
    return list(enumerate(texts))


@pytest.mark.parametrize("rows", [200_000, 20])
def test_equals_the_plain_statement(spark, monkeypatch, rows):
    """With few rows per task, the cutoff takes several brackets and the ranks several ranges."""
    monkeypatch.setattr(resampling, "SORTED_ROWS", rows)
    monkeypatch.setattr(resampling, "RANKED_ROWS", rows)
    docs, target = made_up_texts(), [None, "kax LOYz kax", "mé 7 日本"]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, weight int, id int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample_by_importance(table.repartition(5), wanted).collect()
    assert sorted(map(tuple, found)) == plain_result(docs, target)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "w " * 30)] * 50 + [(1, "w " * 30)] * 50, "doc_id long, text string")
    target = docs.select("text").limit(0)
    found = resampling.resample_by_importance(docs, target).collect()
    assert len(found) == 100 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert resampling.resample_by_importance(docs.limit(0), target).count() == 0


def test_checksums_of_long_runs():
    words = ["a" * n for n in (1, 63, 64, 65, 700, 2)]
    buckets, _, _ = ngram_buckets([" ".join(words)], 6, 2**31)
    expected = [zlib.crc32(" ".join(words[i : i + n]).encode()) % 2**31 for n in range(1, 7) for i in range(7 - n)]
    assert buckets.tolist() == expected
