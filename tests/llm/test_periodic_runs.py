"""Periodic runs against a search that tries every period at every place."""

import random

from orderlens.llm.periodic_runs import collapse_periodic_runs, run_digests


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repetitions(words: list[str]) -> str:
    gone = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts() -> list[str | None]:
    """Texts that repeat stretches of a few words, with runs side by side and inside each other."""
    draw = random.Random(11)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "ab ab\tab\nab ab  ab b", "\xa0 " * 9, "é " * 3000]
    for _ in range(600):
        words: list[str] = []
        while draw.random() < 0.75:
            letters = "abcdefghijklmnopqrst"[: draw.choice([1, 2, 3, 20])]
            part = draw.choices(letters, k=draw.randint(1, draw.choice([3, 10, 60])))
            words += part * draw.randint(1, 9) + part[: draw.randint(0, len(part))]
        texts.append(" ".join(words))
    return texts


def test_equals_the_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, id int").repartition(6)
    found = {r["doc_id"]: r for r in collapse_periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        assert [tuple(r) for r in found[i]["runs"]] == plain_runs(words)
        assert found[i]["collapsed"] == without_repetitions(words)


def test_long_texts_and_empty_tables(spark):
    numbers = [f"{i} " for i in range(50_000)]
    texts = ["a " * 100_000, "".join(numbers[:10_000]) * 5, "".join(numbers)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    found = sorted(tuple(r["runs"]) for r in collapse_periodic_runs(docs).collect())
    assert found == [(), ((0, 50_000, 10_000),), ((0, 100_000, 1),)]
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_longest_run_of_equal_ones_is_the_first(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8), (2, "x y")], "doc_id long, text string")
    first, none = run_digests(collapse_periodic_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 8, 2, 4000)
    assert tuple(none)[1:6] == (0, None, None, None, None) and len(none["runs_sha256"]) == 64
