"""URL filter: host and path rules first, then a character language-model ratio for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs, give the probability
of each character after the ones before it. A character's estimate after three characters is
smoothed with that after two, and so on down to none, by as much as the longer context is new
(Witten-Bell). A URL's score is the difference of the two log-likelihoods per character. It is
accepted above a limit half-way between the mean scores of accepted and of rejected URLs that
the models were not trained on.

Characters are folded to 33 symbols, so the model table has at most 33^4 rows however many URLs
there are; that bound makes it safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.llm.columns import let, table

#: (host, path start, verdict); a rule holds for the host and all its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ORDER = 3
SYMBOLS = 33
CLASSES = ("allow", "block")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty for NULL or without `://`."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""

    def fits(rule_host: str, rule_path: str) -> Column:
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)

    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(
        *(
            F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in longest_first
        )
    )


def _grams(host: Column, path: Column) -> Column:
    """Every character of a URL with the three before it, as strings of four folded symbols."""
    plain = F.translate(F.concat(host, path), UPPER + "0123456789", LOWER + "0" * 10)
    folded = F.concat(F.lit("^" * ORDER), F.regexp_replace(plain, "[^a-z0./-]", "_"), F.lit("$"))
    return let(
        F.filter(F.split(folded, ""), lambda c: c != ""),
        lambda c: F.transform(
            F.sequence(F.lit(ORDER), F.size(c) - 1),
            lambda i: F.concat(*(c[i - back] for back in range(ORDER, -1, -1))),
        ),
    )


def character_model(labelled: DataFrame, seen: DataFrame) -> DataFrame:
    """The log-likelihood difference of each gram.

    `labelled` has gram and verdict, one row per occurrence in the training URLs; `seen` has the
    distinct grams that need an answer. Returns gram and gain, where gain > 0 speaks for allow.
    """
    counts = labelled.groupBy("gram").pivot("verdict", list(CLASSES)).count()
    counts = seen.join(counts, "gram", "left").na.fill(0, list(CLASSES))
    lower = None
    for order in range(ORDER + 1):
        key = F.substring("gram", ORDER + 1 - order, order + 1)
        level = counts.groupBy(key.alias("key")).agg(*(F.sum(c).alias(c) for c in CLASSES))
        after = Window.partitionBy(F.substring("key", 1, order))
        level = level.select(
            "key",
            F.substring("key", 2, order).alias("shorter"),
            *(c for c in CLASSES),
            *(F.sum(c).over(after).alias(f"{c}_total") for c in CLASSES),
            *(F.sum((F.col(c) > 0).cast("long")).over(after).alias(f"{c}_kinds") for c in CLASSES),
        )
        if lower is not None:
            level = level.join(lower, "shorter")

        def estimate(c: str, first: bool = lower is None) -> Column:
            before = F.lit(1 / SYMBOLS) if first else F.col(f"{c}_before")
            weight = F.greatest(F.col(f"{c}_kinds"), F.lit(1))
            return (F.col(c) + weight * before) / (F.col(f"{c}_total") + weight)

        lower = level.select(F.col("key").alias("shorter"), *(estimate(c).alias(f"{c}_before") for c in CLASSES))
    gain = F.ln("allow_before") - F.ln("block_before")
    return lower.select(F.col("shorter").alias("gram"), gain.alias("gain"))


def filter_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES, folds: int = 5
) -> DataFrame:
    """Host, path, rule, score and verdict of every URL.

    URLs that a rule decides also train the models, except one of `folds` parts (by the URL's
    hash), which sets the limit. Without rejected or accepted URLs to learn from, a URL that no
    rule fits is allowed. Returns `id_col`, host, path, rule, verdict and score, one row per
    input row, NULL ids and repeated rows included. A NULL URL, or one without `://`, has an
    empty host and path. Other columns are ignored; an empty table gives an empty result.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules))
    grams = _grams(F.col("host"), F.col("path"))
    held = F.pmod(F.xxhash64("host", "path"), F.lit(folds)) == 0
    labelled = urls.where(F.col("decided").isNotNull())
    training = labelled.where(~held).select(F.explode(grams).alias("gram"), F.col("decided.verdict").alias("verdict"))
    model = F.broadcast(character_model(training, urls.select(F.explode(grams).alias("gram")).distinct()))

    def scored(some: DataFrame) -> DataFrame:
        # The row number keeps equal rows apart; all grams of a row are summed where they are.
        rows = some.withColumn("row", F.monotonically_increasing_id())
        spread = rows.withColumn("gram", F.explode(grams)).join(model, "gram")
        return spread.groupBy("row", id_col, "host", "path", "decided").agg(F.avg("gain").alias("score"))

    means = scored(labelled.where(held)).groupBy("decided.verdict").agg(F.avg("score").alias("mean")).collect()
    mean = {r["verdict"]: r["mean"] for r in means}
    limit = reduce(lambda a, b: a + b, mean.values()) / 2 if len(mean) == 2 else float("-inf")
    by_model = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return scored(urls).select(
        id_col,
        "host",
        "path",
        F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", by_model).alias("verdict"),
        "score",
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every stored page's URL."""
    return filter_urls(table(spark, root, "pages"))
