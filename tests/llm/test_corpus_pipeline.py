"""All stages of the corpus pipeline in order, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in "ka lo mi ne pu ra".split() for b in "so ti vu xe ba".split() for c in ("", "n", "r")]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=n)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    texts = {i: " ".join(prose(i, 150)) for i in range(40)}
    clean, item, shared = dict(texts), prose(900, 25), prose(901, 70)
    texts[100] = texts[3]  # a copy
    texts[101] = " | ".join(prose(902, 100))  # a table
    texts[102] = " ".join(prose(903, 80) + item + prose(904, 80))  # a benchmark item
    texts[103] = " ".join(prose(905, 90) + shared)
    texts[104] = " ".join(prose(906, 90) + shared)
    texts |= {105: "", 106: None}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {r["doc_id"]: r["decoded"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == set(clean) | {103, 104}

    def letters(decoded: str) -> str:
        """The decoded text without spaces and the tokenizer's marks of word ends, which it writes out."""
        return decoded.replace("</w>", "").replace(" ", "")

    expected = {i: texts[i] for i in [*clean, 103]} | {104: " ".join(prose(906, 90))}
    assert {i: letters(t) for i, t in left.items()} == {i: t.replace(" ", "") for i, t in expected.items()}


def test_a_passage_is_cut_though_others_hold_its_parts(spark):
    draw = random.Random(7)

    def some(n: int) -> list[str]:
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    one, two = some(30), some(30)
    parts = [one + two[:15], one[15:] + two, *[one, two] * 8]
    middles = [*parts, one + two, one + two, *reversed(parts)]
    own = [(some(40), some(40)) for _ in middles]
    rows = [(i, " ".join(a + m + b), 0) for i, ((a, b), m) in enumerate(zip(own, middles, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r["doc_id"]: r["text"].split() for r in corpus_pipeline.cut_shared_passages(spark, docs, "").collect()}
    again = len(parts) + 1
    assert left == {i: own[i][0] + own[i][1] if i == again else text.split() for i, text, _ in rows}
