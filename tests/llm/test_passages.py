"""Repeated passages are found when words were changed, and when each of their lines is common."""

import random

import pytest

from orderlens.llm.passages import cut_repeated_passages, repeated_passages

DRAW = random.Random(4)
WORDS = [f"w{i}" for i in range(3000)]


def pair_of_texts(words: int, replaced: int, inserted: int) -> list[str]:
    """Two made-up texts that share a passage, changed in the second one."""
    passage = DRAW.choices(WORDS, k=words)
    changed = list(passage)
    for at in DRAW.sample(range(words), replaced):
        changed[at] = f"z{DRAW.random()}"
    for _ in range(inserted):
        changed.insert(DRAW.randrange(1, words), "zz")
    around = [DRAW.choices(WORDS, k=DRAW.randint(0, 200)) for _ in range(4)]
    return [" ".join(around[0] + passage + around[1]), " ".join(around[2] + changed + around[3])]


def share_found(spark, pairs: list[list[str]], others: list[str]) -> float:
    rows = [(i, text) for i, text in enumerate([*sum(pairs, []), *others])]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    return len({r["doc_id"] for r in found if r["doc_id"] % 2 and r["doc_id"] < 2 * len(pairs)}) / len(pairs)


@pytest.mark.parametrize("changes, least", [((60, 0, 0), 1.0), ((60, 3, 1), 0.95), ((80, 8, 0), 0.9), ((120, 12, 2), 0.95)])
def test_changed_passages_are_found(spark, changes, least):
    unrelated = [" ".join(DRAW.choices(WORDS, k=100)) for _ in range(50)]
    assert share_found(spark, [pair_of_texts(*changes) for _ in range(100)], unrelated) >= least


def test_passages_of_common_lines_are_found(spark):
    lines = [" ".join(DRAW.choices(WORDS, k=20)) for _ in range(12)]

    def text(*middle: str) -> str:
        return "\n".join([" ".join(DRAW.choices(WORDS, k=60)), *middle, " ".join(DRAW.choices(WORDS, k=60))])

    pairs = []
    for _ in range(60):
        shared = DRAW.sample(lines, 3)
        pairs.append([text(*shared), text(*shared)])
    assert share_found(spark, pairs, [text(DRAW.choice(lines)) for _ in range(400)]) >= 0.8


def test_a_passage_between_other_holders_of_its_parts_is_found(spark):
    """Two documents share 60 words. Many others before and after them hold one half of those, or the other."""
    halves = [DRAW.choices(WORDS, k=30) for _ in range(2)]

    def text(*middle: list[str]) -> str:
        return " ".join(sum(middle, DRAW.choices(WORDS, k=40)) + DRAW.choices(WORDS, k=40))

    around = [text(half) for half in halves * 10]
    # The first and the last holder share 45 of the 60 words, so every run of seeds leads to them.
    outer = [text(halves[0] + halves[1][:15]), text(halves[0][15:] + halves[1])]
    texts = [*outer, *around, text(*halves), text(*halves), *(text(half) for half in halves * 10), *(text(m) for m in (halves[0] + halves[1][:15], halves[0][15:] + halves[1]))]
    rows = list(enumerate(texts))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 23").collect()
    assert [(r["source_id"], r["first_word"], r["n_words"]) for r in found] == [(22, 40, 60)]


def test_columns_may_have_any_names(spark):
    passage = " ".join(WORDS[:80])
    names = "doc_id long, text string, spans int, cut_id int, document string, `left` int, n_chars long"
    rows = [(1, passage + " one", 1, 2, "d", 3, 0), (2, "two " + passage, 1, 2, "d", 3, 0), (3, None, 1, 2, "d", 3, 0), (4, passage + " one", 1, 2, "d", 3, 0)]
    kept = {r["doc_id"]: r for r in cut_repeated_passages(spark.createDataFrame(rows, names)).collect()}
    assert set(kept) == {1, 2, 3} and kept[2]["text"].strip() == "two" and kept[1]["text"] == passage + " one"
    assert kept[2]["n_chars"] == len(kept[2]["text"]) and tuple(kept[3])[1:] == (None, 1, 2, "d", 3, 0)
