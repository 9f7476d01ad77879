"""Each corpus operator against a plain statement of its result, on small rows made up for the tests."""

import math
import random
import re
import zlib
from array import array
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import context_tree, decontamination, main_text, merge_automaton, order_minhash
from orderlens.llm import passages, quality_rules, token_counts, url_filter
from orderlens.llm.tokenizer_files import read_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, digest int"
VOCABULARY = [a + b for a in "ka lo mi ne pu ra so ti vu xe".split() for b in "ba de fi go hu ja ke la".split()]


def prose(seed: int, n: int) -> list[str]:
    """Made-up words; equal seeds give equal texts."""
    return random.Random(seed).choices(VOCABULARY, k=n)


def documents(spark, texts: dict):
    """Documents with extra columns whose names clash with names that operators use inside."""
    rows = [(k, t, "en", None, len(t or ""), "x", 7) for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS)


ODD_TEXTS = [
    "", " ", "a", "Hello  World\n\n\tit's 123!!", "<|endoftext|>x<|startoftext|> <|endoftext", "\x1c!\x1f\x85\xa0z",
    "ΑΣ ΟΔΟΣ İstanbul ß é é", "中文 한국 😀", "՘ Ᲊ\U00010940", "aaaaaaa abababab " * 5, "x" * 3000,
]  # made up to strain the tokenizers


def test_tokens_equal_the_library(spark):
    docs = documents(spark, dict(enumerate([None, *ODD_TEXTS, *ODD_TEXTS])))
    counts = {r["doc_id"]: r for r in token_counts.count_tokens(docs).collect()}
    codes = {r["doc_id"]: r for r in merge_automaton.encode_texts(docs).collect()}
    by_bytes = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    by_words = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    for i, text in enumerate(["", *ODD_TEXTS, *ODD_TEXTS]):
        assert counts[i]["n_bytes"] == len(text.encode())
        assert counts[i]["n_tokens"] == len(by_bytes.encode(text, add_special_tokens=False).ids)
        ids = by_words.encode(text, add_special_tokens=False).ids
        assert array("I", codes[i]["token_ids"]).tolist() == ids
        assert codes[i]["decoded"] == by_words.decode(ids, skip_special_tokens=False)
    assert token_counts.count_tokens(docs.limit(0)).count() == merge_automaton.encode_texts(docs.limit(0)).count() == 0


def test_automaton_follows_merge_order():
    vocab = {t: i for i, t in enumerate(["a", "b", "ab", "aa", "aab", "ba"])}
    merges = [["a", "b"], ["a", "a"], ["a", "ab"], ["b", "a"]]

    def merged(word: str) -> list[str]:
        tokens = list(word)
        while found := [m for m in merges if tuple(m) in set(zip(tokens, tokens[1:]))]:
            i, out = 0, []
            while i < len(tokens):
                pair = tokens[i : i + 2] == found[0]
                out.append("".join(tokens[i : i + 1 + pair]))
                i += 1 + pair
            tokens = out
        return tokens

    automaton, names = merge_automaton.MergeAutomaton(vocab, merges), list(vocab)
    for n in range(1, 9):
        for code in range(2**n):
            word = "".join("ab"[code >> i & 1] for i in range(n))
            assert [names[i] for i in automaton.encode(word)] == merged(word)


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
<nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies, fine?</div><div class=sidebar><p>Side, text.</div>
<div class="content"><h1>Title</h1><p>First, a&nbsp;paragraph &amp; more<br>text.<p>Second one, <a href=x>link</a>.
<form><input><label>Mail</label></form><ul><li>one<li>two</ul></div>
<section class="comments"><p>Nice, post, I, like, it, a, lot, indeed, very, much.</section><footer>End</footer>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "<p>a &lt; b", None), (4, "<a", "")],
                                  "page_id long, html string, text string")
    found = {r["page_id"]: r for r in main_text.extract_main_text(pages).collect()}
    assert found[1]["text"] == "Title\nFirst, a paragraph & more text.\nSecond one, link.\none\ntwo"
    assert [found[i]["text"] for i in (2, 3, 4)] == ["", "a < b", ""]
    assert found[1]["n_chars"] == len(found[1]["text"])


def test_url_rules_and_model(spark):
    urls = {
        "http://EXAMPLE.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1?x=/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.com/x#y": ("a.com", "/x", "com/", "allow"),
        "http://telecom/x": ("telecom", "/x", None, None),
        "http://b.net/fr/://z": ("b.net", "/fr/://z", "net/fr/", "block"),
        "http://b.com": ("b.com", "", None, None),
        "no scheme": ("", "", None, None),
        None: ("", "", None, None),
    }
    good = [f"https://good{i}.com/story/{i}" for i in range(60)]
    bad = [f"https://spam{i}.net/es/casino-{i}" for i in range(60)]
    new = ["https://good.org/story/5", "https://spam.org/casino-5"]
    rows = [(i, u, "x") for i, u in enumerate([*urls, *good, *bad, *new])]
    frame = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.filter_urls(frame).collect()}
    assert len(found) == len(rows)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert verdict is None or found[i]["verdict"] == verdict
    assert [found[len(rows) - 2 + i]["verdict"] for i in (0, 1)] == ["allow", "block"]
    assert url_filter.filter_urls(frame.limit(0)).count() == 0


def test_quality_counts_and_verdicts(spark):
    clean = " ".join(w if i % 3 else ("the", "of", "and", "to", "a")[i // 3 % 5] for i, w in enumerate(prose(1, 300)))
    texts = {
        1: clean, 2: clean.upper().replace(" ", "!! "), 3: " | ".join(prose(2, 200)), 4: "a b c " * 60,
        5: None, 6: "", 7: "short text", 8: "x\ny\nx\n\n x\n\tx\nx", 9: "a b c a b c d a b",
    }  # made up: prose, shouting, a table, repetition and edge cases
    found = {r["doc_id"]: r for r in quality_rules.judge_quality(documents(spark, texts)).collect()}
    for key, text in texts.items():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({i + j for i, w in enumerate(windows) if w in twice for j in range(3)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[key]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), repeated)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert [k for k, r in found.items() if r["kept"]] == [1]
    kept = quality_rules.keep_good_documents(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_benchmark_leaks(spark):
    item, other = prose(10, 30), prose(11, 30)
    changed = [*item]
    changed[7], changed[16], changed[23] = "zzz", "yyy", "xxx"
    texts = {
        1: " ".join(prose(12, 100) + item + prose(13, 50)), 2: " ".join(prose(14, 10) + changed + prose(15, 9)),
        3: " ".join(prose(16, 200)), 4: None, 5: " ".join(item[:9] + prose(17, 80)), 6: " ".join(item).upper() + "!",
    }
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None)], "item_id int, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_leaks(docs, tests).collect()}
    assert set(found) == {(1, 1), (2, 1), (6, 1)}
    assert found[1, 1]["first_word"] == 100 and found[1, 1]["n_words"] == 30 and found[2, 1]["n_equal"] == 27
    kept = decontamination.drop_leaking_documents(docs, tests)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5]


@pytest.mark.parametrize("length", [13, 15, 20])
def test_a_replaced_word_hides_no_benchmark_item(length):
    item = prose(5, length)
    index = decontamination.SeedIndex([("q", " ".join(item))])
    for at in range(length):
        copy = [*item[:at], "other", *item[at + 1 :]]
        [(key, first, n_words, n_equal)] = index.find(" ".join(["before"] * 9 + copy + ["after"] * 9))
        assert (key, n_equal) == ("q", length - 1)
        assert (first, n_words) == (9 + (at == 0), length - (at in (0, length - 1)))


def test_near_duplicates_equal_brute_force(spark):
    texts, key = {}, 0
    for seed in range(12):
        base = prose(seed, 60 + 25 * seed)
        for copy in range(6):
            words, chance = [*base], random.Random(100 * seed + copy)
            for _ in range(copy * seed // 6):
                words[chance.randrange(len(words))] = chance.choice(VOCABULARY)
            texts[key] = " ".join(words)
            key += 1
    texts |= {100: None, 101: "", 102: "one two", 103: "one two", 104: "one"}
    grams = {}
    for k, t in texts.items():
        w = (t or "").split()
        grams[k] = Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            both = (grams[a] & grams[b]).total()
            if a < b and both >= 0.8 * (grams[a].total() + grams[b].total() - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = documents(spark, texts)
    assert {r["doc_id"]: r["group_id"] for r in order_minhash.near_duplicate_groups(docs).collect()} == group
    kept = order_minhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert order_minhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_inside_a_large_family_are_found(spark):
    """All texts share sketches, but only those with one new word each, at neighbouring places, are similar."""
    changes, places = [], range(5, 53, 4)
    for family in range(3):
        changes += [(family, [at]) for place in places for at in (place, place + 1)]
    similar = len(changes)
    changes += [(family, [x, y]) for family in range(3) for x in places for y in places if x < y]
    texts = {}
    for i, (family, changed) in enumerate(changes):
        texts[i] = " ".join(f"new{i}" if at in changed else w for at, w in enumerate(prose(300 + family, 60)))
    groups = {r["doc_id"]: r["group_id"] for r in order_minhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert groups == {i: i - i % 2 if i < similar else i for i in texts}


def test_repeated_passages(spark):
    shared, changed = prose(50, 80), prose(50, 80)
    changed[20], changed[45] = "zzz", "yyy"
    del changed[60]
    texts = {i: " ".join(prose(60 + i, 70) + shared + prose(90 + i, 40)) for i in range(5)}
    texts |= {5: " ".join(prose(70, 90) + changed + prose(71, 30)), 6: " ".join(prose(72, 40) + shared[:30]), 7: None,
              8: " ".join(shared), 9: " ".join(shared), 10: " ".join(prose(99, 300))}
    docs = documents(spark, texts)
    found = passages.repeated_passages(docs)
    assert {r["doc_id"] for r in found.collect()} == {1, 2, 3, 4, 5, 8, 9}
    assert {(r["first_word"], r["n_words"]) for r in found.where("doc_id in (1, 2)").collect()} == {(70, 80)}
    cut = passages.cut_repeated_passages(docs)
    left = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert cut.columns == docs.columns and set(left) == set(texts) - {8, 9}
    assert left[0] == texts[0] and left[10] == texts[10] and left[1].split() == prose(61, 70) + prose(91, 40)
    assert cut.where("n_chars != length(text)").count() == 0
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_word_model_and_byte_model(spark):
    texts = {i: " ".join(prose(i, 40)) + ("\n" if i % 2 else "  THE end") for i in range(60)} | {60: None, 61: ""}
    split = {k: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for k, t in texts.items()}
    counts = Counter(w for k, ws in split.items() if zlib.crc32(str(k).encode()) % 10 for w in ws)
    n = counts.total()
    for row in context_tree.score_texts(documents(spark, texts)).collect():
        words = split[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), n)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in words)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    held = context_tree.score_texts(documents(spark, texts)).where("held_out and n_tokens > 9")
    assert held.agg(F.avg("bits_per_byte")).first()[0] < 3  # eight without a model
    assert context_tree.score_texts(documents(spark, texts).limit(0)).count() == 0


def test_byte_model_reads_across_words(spark):
    texts = {i: " ".join(["ka lo", "mi ne", "pu ra"][j] for j in random.Random(i).choices(range(3), k=30)) for i in range(40)}
    texts |= {100: "ka lo mi ne pu ra", 101: "lo ka ne mi ra pu"}
    score = {r["doc_id"]: r["score"] for r in context_tree.score_texts(documents(spark, texts), parts=10**9).collect()}
    assert score[100] > score[101] + 3  # the same words, in an order that the texts seldom have


def test_table_of_frequent_runs_does_not_change_scores(spark, monkeypatch):
    docs = documents(spark, {i: " ".join(prose(i, 40)) for i in range(30)})
    whole = {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs).collect()}
    monkeypatch.setattr(context_tree, "FREQUENT_RUNS", 50)
    monkeypatch.setattr(context_tree, "FREQUENT_WORDS", 5)
    assert {r["doc_id"]: r["score"] for r in context_tree.score_texts(docs).collect()} == pytest.approx(whole)


def test_next_byte_probabilities_add_up_to_one():
    import numpy as np

    trained, _ = context_tree.byte_runs([w.encode() for w in VOCABULARY])
    contexts = [b"      ", b"    ka", b"zzzzzz", context_tree.EDGE * 6]
    asked = np.concatenate([np.arange(256) + (int.from_bytes(c[::-1], "big") << 8) for c in contexts])
    runs, at = np.unique(np.concatenate((trained, asked)), return_inverse=True)
    n = np.bincount(at[: len(trained)], minlength=len(runs))
    counts = context_tree.Counts(runs, n, np.zeros((8, len(runs))))
    levels, short = context_tree.weigh(counts, range(context_tree.DEPTH, context_tree.SHARED_DEPTH - 1, -1))
    upper, _ = context_tree.weigh(short, range(context_tree.SHARED_DEPTH - 1, -1, -1))
    place = np.searchsorted(short.runs, runs >> 40 << 8 | runs & 255)
    logs = context_tree.log10_runs(runs, levels, upper, place)[at[len(trained) :]]
    assert (10 ** logs.reshape(-1, 256)).sum(axis=1) == pytest.approx(1)
