"""The mix reaches each source's target, repeats nothing too often and gives the same rows again."""

import random

import pytest

from orderlens.llm import source_mix

DOCS = "doc_id long, text string, source string, size string, rank int"


def filled_targets(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """Targets by the plain rule: share out by weight, stop full sources, share their excess out again."""
    left, open_, full = share * sum(sizes.values()), set(sizes), {}
    while True:
        unit = left / sum(weights[s] for s in open_) if open_ else 0
        above = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not above:
            return full | {s: unit * weights[s] for s in open_}
        full |= {s: most * sizes[s] for s in above}
        left -= sum(full[s] for s in above)
        open_ -= above


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up documents: one source holds a third of them; extra columns clash with names used inside."""
    draw = random.Random(3)
    rows = [(None, None, None, "x", 0), (None, "two words", None, "x", 0), (1, " \n", "b", "x", 0), (1, "", "empty", "x", 0)]
    for i in range(2, 1200):
        source = "a" if i % 3 == 0 else draw.choice(["b", "c", "é", "z", None])
        words = 5000 if i == 9 else draw.randint(1, 60)
        rows.append((i, "w " * words, source, "x", i % 2))
    rows += rows[-5:]
    return spark.createDataFrame(rows, DOCS).repartition(7), rows


def test_sources_reach_their_targets(corpus):
    docs, rows = corpus
    weights = source_mix.cyclic_weights(docs, (3, 1, 2))
    found = source_mix.mix_sources(docs, weights, share=1.5).collect()
    again = source_mix.mix_sources(docs.repartition(3), weights, share=1.5).collect()
    assert sorted(map(str, found)) == sorted(map(str, again)) and len(found) == len(rows)

    sizes: dict = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    by_size = {n: s for s, n in sizes.items()}
    assert len(by_size) == len(sizes)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        source = by_size[row["source_size"]]
        assert row["target"] == pytest.approx(expected[source])
        assert row["taken"] == row["copies"] * row["size"] and 0 <= row["copies"] <= 2
        taken[source] += row["taken"]
    for source, words in taken.items():
        assert words == pytest.approx(expected[source], abs=60)


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(i, "w " * 10, "s", 9.0 if i % 2 else None) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixed = source_mix.mix_sources(docs, weights, share=0.5, preference_col="liked").where("copies > 0")
    ids = [r["doc_id"] for r in mixed.collect()]
    assert len(ids) == 1000
    # With odds 9 to 1 and half of all documents taken, the shares are 3/4 and 1/4.
    assert sum(i % 2 for i in ids) == pytest.approx(750, abs=60)


def test_sources_without_weight_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "s"), (2, "c", "t")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    found = {r["doc_id"]: r for r in source_mix.mix_sources(docs, weights).collect()}
    assert (found[1]["taken"], found[2]["taken"], found[2]["target"]) == (2, 0, None)
    assert source_mix.mix_sources(docs.limit(0), weights).count() == 0
