"""Document quality rules: simple counts, and how far a document's histograms are from its language.

Running prose of one language spreads its characters over letters, digits, marks and symbols in
much the same way from text to text, and its common words make up a steady share of it. Tables,
shouted text, word lists and symbol noise do not. Two histograms of each document, one of character
classes and one of common words, are compared with the references of its language by the
Jensen-Shannon distance (0: the same, 1: nothing shared).

The references are learnt from the documents themselves. The share of a character class is the
median over the language's documents. For words, texts are dealt into a few parts by a hash of the
text, and a count is the median of the parts, so a text with very many copies, all of which lie in
one part, does not shape its language. Only counts are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import SPACE, let, table, text_or_empty, words
from orderlens.llm.stored import sent_whole, stored

#: Shares of lower-case and caseless letters, capitals, digits, marks and symbols in prose of any language.
CHARACTER_SHARES = (0.94, 0.03, 0.005, 0.0245, 0.0005)
#: Common words in the reference of a language.
COMMON_WORDS = 100
#: Places of the table that words are looked up in by their hash. Of words with the same place, only the
#: most frequent is in the reference.
PLACES = 4096
#: Parts that texts are dealt into; a language needs text in more than half of them for a reference.
PARTS = 5


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def js_distance(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance, base 2, of two arrays of shares that each add up to 1."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(_total(terms), F.lit(0.0)))


def _only(text: Column, characters: str) -> Column:
    """How many characters of `text` belong to a class of the regular expression syntax."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _repeated_words(all_words: Column) -> Column:
    """Words that lie in a window of three words which the text has at least twice."""
    n = F.size(all_words)
    hashes = F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(all_words[i], all_words[i + 1], all_words[i + 2])
    )

    def covered(windows: Column) -> Column:
        # In sorted order equal windows are neighbours.
        twice = let(
            F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
            lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
        )
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered")),
            lambda seen, at: F.struct(
                at.alias("last"), (seen["covered"] + F.least(F.lit(3), at - seen["last"])).alias("covered")
            ),
            lambda seen: seen["covered"],
        )

    # A text whose windows are all distinct needs no sort.
    found = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(n >= 3, found).otherwise(0)


def _plain_words(text: Column) -> Column:
    """The words of a text in lower case, without marks and digits."""
    return F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{M}]+"), "")


def _rare_characters(text: Column) -> Column:
    """A text without white space and all letters but capitals: a small part of prose."""
    return F.regexp_replace(text, "[\\p{L}\\p{M}\\x20\\x09-\\x0D&&[^\\p{Lu}]]+", "")


def _character_shares(word_chars: Column, rare: Column) -> Column:
    """The share of each class of `CHARACTER_SHARES`, from the length without white space and the rare characters."""
    classes = F.array(*(_only(rare, c) for c in ("\\p{Lu}", "\\p{N}", ".,;:!?'\"()\\-")))
    counts = let(
        classes,
        lambda n: F.concat(F.array(word_chars - F.length(rare)), n, F.array(F.length(rare) - n[0] - n[1] - n[2])),
    )
    return _shares(counts)


def _shares(counts: Column) -> Column:
    """The values of an array as shares of their sum; NULL if that is 0."""
    return let(counts, lambda x: let(_total(x), lambda n: F.when(n > 0, F.transform(x, lambda c: c / n))))


def _place(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(PLACES))


def _median_of_parts(part: Column, value: Column) -> Column:
    """The sum of `value` in the middle one of the parts, ordered by that sum."""
    sums = F.array(*(F.sum(F.when(part == i, value).otherwise(0)) for i in range(PARTS)))
    return F.sort_array(sums)[PARTS // 2]


def learn_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The reference histograms of each language, learnt from all whole texts.

    Returns lang, character_shares, common (a word and its share of all words at the word's place,
    NULL at free places) and common_share (of all these words). NULL is a language of its own. A
    language with text in half of the parts or fewer has no row.
    """
    text = text_or_empty(text_col)
    dealt = docs.select(F.col(lang_col).alias("lang"), F.pmod(F.xxhash64(text), F.lit(PARTS)).alias("part"), text.alias("text"))
    part = F.col("part")
    word_chars = F.length(F.regexp_replace(F.col("text"), SPACE, ""))
    counted = dealt.select(
        "lang",
        "part",
        let(_rare_characters(F.col("text")), lambda rare: _character_shares(word_chars, rare)).alias("shares"),
        F.size(_plain_words(F.col("text"))).alias("n"),
    )
    totals = counted.groupBy("lang").agg(
        F.array(*(F.percentile_approx(F.col("shares")[i], 0.5, 1000) for i in range(len(CHARACTER_SHARES)))).alias("medians"),
        _median_of_parts(part, F.col("n")).alias("n_words"),
    )
    frequent = (
        dealt.select("lang", "part", F.explode(_plain_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .agg(_median_of_parts(part, F.lit(1)).alias("n"))
        .where("n > 0")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
        .where(F.col("rank") <= COMMON_WORDS)
        .groupBy("lang", _place(F.col("word")).alias("place"))
        .agg(F.min(F.struct("rank", "word", "n")).alias("first"))
        .groupBy(F.col("lang").alias("word_lang"))
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "first"))).alias("at"))
    )
    common = F.transform(
        F.sequence(F.lit(0), F.lit(PLACES - 1)),
        lambda place: let(
            F.try_element_at("at", place),
            lambda x: F.when(x.isNotNull(), F.struct(x["word"].alias("word"), (x["n"] / F.col("n_words")).alias("share"))),
        ),
    )
    found = totals.where("n_words > 0").join(frequent, F.col("lang").eqNullSafe(F.col("word_lang")))
    return found.select("lang", _shares(F.col("medians")).alias("character_shares"), common.alias("common")).withColumn(
        "common_share", F.least(_total(F.filter("common.share", lambda x: x.isNotNull())), F.lit(1.0))
    )


def _word_distance(plain: Column, common: Column, common_share: Column) -> Column:
    """Distance of a text's common words, and of the rest of it as one more class, from the reference."""
    n = F.size(plain)
    places = F.transform(plain, lambda w: F.when(F.get(common, _place(w))["word"] == w, _place(w)).otherwise(-1))

    def histograms(s: Column) -> Column:
        # In sorted order each common word is one stretch of equal places; these are the indexes of their ends.
        ends = F.filter(F.sequence(F.lit(0), F.size(s)), lambda i: F.get(s, i) != F.coalesce(F.get(s, i + 1), F.lit(-1)))
        return let(
            ends,
            lambda e: F.struct(
                F.transform(e, lambda end, i: (end - F.coalesce(F.get(e, i - 1), F.lit(-1))) / n).alias("found"),
                F.transform(e, lambda end: F.get(common, F.get(s, end))["share"]).alias("expected"),
            ),
        )

    def distance(h: Column) -> Column:
        # All common words that the text lacks can be one class: each adds half of its share.
        missing = F.greatest(common_share - _total(h["expected"]), F.lit(0.0))
        return js_distance(
            F.concat(h["found"], F.array(F.greatest(1 - _total(h["found"]), F.lit(0.0)), F.lit(0.0))),
            F.concat(h["expected"], F.array(1 - common_share, missing)),
        )

    return F.when(n > 0, let(let(F.sort_array(F.array_remove(places, -1)), histograms), distance))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_words: int = 50,
    max_repeated_percent: int = 50,
    max_character_distance: float = 0.15,
    max_word_distance: float = 0.2,
    min_compared_words: int = 100,
) -> DataFrame:
    """The counts, distances and verdict of every whole text.

    Returns `id_col`, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    character_distance, word_distance, base_failed and kept, one row per input row. A text
    fails outright below `min_words` words, or when more than `max_repeated_percent` of its
    words lie in repeated windows of three. It is also dropped when a histogram is further from
    its reference than allowed; common words are compared from `min_compared_words` words on,
    since they say little about a short text. A NULL text counts as empty: all counts are 0,
    the distances NULL, and it fails. NULL is a language of its own. Documents of a language with
    too little text for a reference are held against the characters of prose in general, and their
    word_distance is NULL. Other columns are ignored; an empty table gives an empty result.
    """
    references = sent_whole(stored(learn_references(docs, text_col, lang_col)))
    text = F.col("judged_text")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    chosen = docs.select(F.col(id_col), text_or_empty(text_col).alias("judged_text"), F.col(lang_col).alias("judged_lang"))
    read = chosen.join(references, F.col("judged_lang").eqNullSafe(references["lang"]), "left").select(
        F.col(id_col),
        let(
            F.struct(F.length(F.regexp_replace(text, SPACE, "")).alias("n"), _rare_characters(text).alias("rare")),
            lambda x: F.struct(
                x["n"].alias("word_chars"),
                _only(x["rare"], "#*$%&|<>").alias("n_symbols"),
                _character_shares(x["n"], x["rare"]).alias("shares"),
            ),
        ).alias("of_characters"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        let(words(text), lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))).alias("of_words"),
        F.coalesce("character_shares", F.array(*map(F.lit, CHARACTER_SHARES))).alias("expected_shares"),
        F.when(
            F.col("common").isNotNull(),
            let(_plain_words(text), lambda w: _word_distance(w, F.col("common"), F.col("common_share"))),
        ).alias("word_distance"),
    )
    counted = read.select(
        id_col,
        *(F.col(f"of_words.{c}").cast("long").alias(c) for c in ("n_words", "n_repeat_words")),
        *(F.col(f"of_characters.{c}").cast("long").alias(c) for c in ("word_chars", "n_symbols")),
        F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
        F.when(
            F.col("of_characters.shares").isNotNull(), js_distance(F.col("of_characters.shares"), F.col("expected_shares"))
        ).alias("character_distance"),
        "word_distance",
    )
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    judged = counted.withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
    # A short text strays from its reference by chance, which shrinks with the root of its length.
    characters = F.col("character_distance") <= max_character_distance + 1.5 / F.sqrt(F.col("word_chars"))
    common = F.col("word_distance") <= max_word_distance + 3.2 / F.sqrt(F.col("n_words"))
    like_prose = characters & ((F.col("n_words") < min_compared_words) | F.coalesce(common, F.lit(True)))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(like_prose, F.lit(False)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(table(spark, root, "documents"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, each row with its columns as they are."""
    whole = docs.select(F.struct("*").alias("document"), "text", "lang")
    return judge_quality(whole, id_col="document").where("kept").select("document.*")
