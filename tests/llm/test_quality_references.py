"""References learnt from the documents tell prose from word lists. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from orderlens.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, common string, judged_text int"
SYLLABLES = {"en": "ka lo mi ne pu ra so ti vu xe".split(), "de": "bö de fi go hu jä ke la ßu ze".split()}
#: Two hundred words per language; the first are by far the most frequent.
LEXICON = {lang: [a + b + c for a in s for b in s for c in ("", "n")] for lang, s in SYLLABLES.items()}


def prose(lang: str, seed: int, n: int) -> str:
    weights = [1 / (i + 1) for i in range(200)]
    found = random.Random(seed).choices(LEXICON[lang], weights, k=n)
    return " ".join(w.capitalize() + "," if i % 12 == 0 else w for i, w in enumerate(found))


def rare_words(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abdefgiklmnoprstuvz", k=7)) for _ in range(n))


def documents(spark, texts: list[tuple[str | None, str | None]]):
    return spark.createDataFrame([(i, text, lang, "x", 1) for i, (lang, text) in enumerate(texts)], SCHEMA)


def test_rare_words_go_and_prose_of_each_language_stays(spark):
    clean = [(lang, prose(lang, i, 60 + 20 * i)) for lang in SYLLABLES for i in range(40)]
    copies = [("en", rare_words(1, 200))] * 40  # a third of all rows
    lists = [(lang, rare_words(i, 200)) for i in (2, 3) for lang in SYLLABLES]
    docs = documents(spark, clean + copies + lists)
    kept = {r["doc_id"] for r in quality_rules.judge_quality(docs).where("kept").collect()}
    assert kept == set(range(len(clean)))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns


def test_distances_equal_their_definition(spark):
    texts = [prose("en", i, 150) for i in range(30)]
    docs = documents(spark, [("en", t) for t in texts])
    [reference] = quality_rules.learn_references(docs).collect()
    shares = {c["word"]: c["share"] for c in reference["common"] if c}
    assert 90 <= len(shares) <= quality_rules.COMMON_WORDS
    assert reference["common_share"] == pytest.approx(min(1, sum(shares.values())))
    other = 1 - reference["common_share"]
    for row in quality_rules.judge_quality(docs).collect():
        words = texts[row["doc_id"]].lower().replace(",", "").split()
        counts = Counter(w if w in shares else None for w in words)
        classes = [(counts[w] / len(words), q) for w, q in [*shares.items(), (None, other)]]
        total = sum(x * math.log2(2 * x / (p + q)) / 2 for p, q in classes for x in (p, q) if x > 0)
        assert row["word_distance"] == pytest.approx(math.sqrt(total), abs=0.02)


def test_little_text_and_odd_rows(spark):
    odd = [(None, prose("en", 1, 200)), ("xx", prose("de", 1, 200)), ("xx", None), (None, ""), ("en", " "), ("en", "1" * 100_000)]
    docs = documents(spark, odd)
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(docs).collect()}
    assert len(found) == len(odd) and [i for i, r in found.items() if r["kept"]] == [0, 1]
    assert found[0]["word_distance"] is None and found[2]["character_distance"] is None
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0
