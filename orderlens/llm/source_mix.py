"""Mixes the sources of a corpus to target weights by Pareto order sampling.

A source's target is a number of words, up to a limit of copies of everything it holds. Divided by
the source's size, it gives the copies that each document should appear in on average. The whole part
is certain: every document is taken that often. What is left is a chance of one more copy, and a
sample settles it. Each document draws a random number; its odds, divided by the odds of the chance,
are its rank. The lowest ranks are taken until the words of the target are reached, so the size of the
sample is fixed, while documents with a higher chance still come first more often. A document that is
too long for what is left is passed over.

No source is ever sorted. Ranks are cut into ranges, whose words are added up per source, and only the
range that holds the cutoff is cut again. So a source with most of the corpus costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import table, text_or_empty, words
from orderlens.llm.stored import stored

#: A rank is a whole number of two digits to the base 2^RANK_BITS; each turn settles one digit.
RANK_BITS = 14
RANK_DIGITS = 2
#: How often the ranking goes on after a document that no longer fits.
STEPS = 3


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weights (source, weight) dealt in turn to the distinct sources in code point order, NULL last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(cycle)
    found = sources.select(F.col(source_col).alias("source")).distinct()
    return found.select("source", F.array(*map(F.lit, cycle))[place].cast("double").alias("weight"))


def source_targets(sizes: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Adds `target` to rows (source, source_size, weight): the words that the mix takes of each source.

    The targets add up to `share` times all words and stand in proportion to the weights. None is above
    `max_copies` times its source's size; the excess goes to the others by weight. That is one common
    number of words per unit of weight: the largest that any source allows when those which fill up
    earlier are counted as full.
    """
    limit = F.col("source_size") * max_copies
    by_fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * share
    left = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    level = sizes.withColumn("level", left)
    target = F.least(limit.cast("double"), F.max("level").over(everything) * F.col("weight"))
    return level.withColumn("target", target).drop("level")


def _rank(chance: Column, preference: Column, seed: int) -> Column:
    """The Pareto rank of a document as a whole number: random odds divided by the odds of its chance."""
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "digest"), 12) + 0.5) / F.lit(float(2**52))
    odds = drawn / (1 - drawn) * (1 - chance) / (chance * preference)
    # odds / (1 + odds) keeps the order and lies between 0 and 1.
    return F.floor(odds / (1 + odds) * (2 ** (RANK_BITS * RANK_DIGITS) - 1)).cast("long")


def _next_step(ranked: DataFrame, open_sources: DataFrame) -> DataFrame:
    """Takes documents in rank order from `start` on, as far as the words `gap` of their source allow.

    Documents with more words than the gap are passed over. Adds a step (start, end, limit) to `steps`: the
    ranks that were taken and the words that a document could have at most. The next step starts after
    the documents that no longer fitted; those of equal rank are taken together or not at all.
    """
    cuts = open_sources.withColumns({"limit": F.col("gap"), "cut": F.lit(0).cast("long")})
    state = ["source", "steps", "start", "limit"]
    for digit in reversed(range(RANK_DIGITS)):
        unit = 2 ** (RANK_BITS * digit)
        end = F.col("cut") + unit * 2**RANK_BITS
        within = ranked.join(cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        within = within.where("rank >= start AND size <= limit").where((F.col("rank") >= F.col("cut")) & (F.col("rank") < end))
        part = F.floor(F.col("rank") / unit).cast("long") * unit
        sums = within.groupBy("source", part.alias("part")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
        sums = sums.select(F.col("source").alias("s"), "part", so_far.alias("so_far"))
        met = cuts.join(sums, F.col("source").eqNullSafe(F.col("s")), "left")
        fits = F.col("so_far") <= F.col("gap")
        found = met.groupBy(*state, "cut", "gap").agg(
            F.min(F.when(~fits, F.col("part"))).alias("over"), F.max(F.when(fits, F.col("so_far"))).alias("taken")
        )
        left = F.col("gap") - F.coalesce("taken", F.lit(0))
        cuts = stored(found.select(*state, F.coalesce("over", end).alias("cut"), left.alias("gap")))
    step = F.struct("start", F.col("cut").alias("end"), "limit")
    return cuts.select("source", F.concat("steps", F.array(step)).alias("steps"), (F.col("cut") + 1).alias("start"), "gap")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    preference_col: str | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often each document appears in a mix of `share` times all words.

    `weights` has one row (source, weight above 0) per source. Returns `id_col`, size (words of the
    text), source_size, target (the words that the mix should take of the source), copies and taken
    (copies times size), one row per input row. A source's taken words stay below its target by less than
    a document. No document appears more than `max_copies`
    times. With `preference_col`, a positive number, documents with a higher one have better odds of
    their source's last copies; NULL counts as 1.

    The same rows give the same mix. A NULL text has size 0 and a NULL source is a source of its own;
    sources without a weight are not taken and have a NULL target. Rows equal in id and text are taken
    alike. Other columns are ignored; an empty table gives an empty result.
    """
    preference = F.lit(1.0) if preference_col is None else F.coalesce(F.col(preference_col).cast("double"), F.lit(1.0))
    text = text_or_empty(text_col)
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.size(words(text)).cast("long").alias("size"),
            F.xxhash64(text).alias("digest"),
            preference.alias("preference"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sizes.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s")))
    targets = source_targets(weighted.drop("s"), share, max_copies)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    plan = targets.withColumn("whole", copies).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size")
    )
    plan = stored(plan.drop("weight"))
    chance = F.when(F.col("extra") > 0, F.col("extra") / F.col("source_size"))
    planned = plan.select(F.col("source").alias("s"), "source_size", "target", "whole", chance.alias("chance"))
    of_source = F.col("source").eqNullSafe(F.col("s"))
    ranked = sized.where("size > 0").join(planned.where("chance > 0"), of_source)
    rank = _rank(F.col("chance"), F.col("preference"), seed)
    ranked = ranked.select("source", "size", rank.alias("rank"))
    none = F.array().cast("array<struct<start:bigint,end:bigint,limit:double>>")
    steps = plan.where("extra > 0").select(
        "source", none.alias("steps"), F.lit(0).cast("long").alias("start"), F.col("extra").alias("gap")
    )
    for _ in range(STEPS):
        steps = _next_step(ranked, steps)

    steps = steps.select(F.col("source").alias("t"), "steps")
    settled = stored(planned.join(steps, F.col("s").eqNullSafe(F.col("t")), "left").drop("t"))
    mixed = sized.join(settled, of_source, "left").withColumn("rank", rank)
    once_more = F.exists(
        "steps",
        lambda x: (F.col("rank") >= x["start"]) & (F.col("rank") < x["end"]) & (F.col("size") <= x["limit"]),
    )
    copies = F.coalesce("whole", F.lit(0)) + F.coalesce(once_more, F.lit(False)).cast("long")
    return mixed.select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """A mix of half as many words again as the documents hold, sources weighing 3, 1, 2 in turn."""
    docs = table(spark, root, "documents")
    return mix_sources(docs, cyclic_weights(docs, (3, 1, 2)), share=1.5, seed=1)
