"""Row-level cleaning rules for the raw feeds, shared by the batch, merge and stream jobs.

Every rule is a column expression or a join with a small checked lookup, so it runs inside
whole-stage code generation on the executors.  The lookups are reduced to one row per key
first (``unique_lookup``); a key with two different values fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import code_key, name_key, trim_space
from orderlens.operators.lookups import unique_lookup

# The two order channels a cleaned order may carry; anything else becomes NULL.
CHANNELS = ("mobile", "desktop")

MONEY = "decimal(12,2)"
PRICE_TEXT = "^([0-9]+([.][0-9]{1,2}0*)?|[.][0-9]{1,2}0*)$"


def country_codes(country_lookup: DataFrame) -> DataFrame:
    """alpha-3 code (trimmed, upper-cased) to its alpha-2 code, one row per alpha-3."""
    return unique_lookup(country_lookup, code_key(F.col("alpha3")),
                         {"alpha2": F.col("alpha2")}, "country")


def product_names(product_lookup: DataFrame) -> DataFrame:
    """Spelling key to canonical product name, one row per key."""
    return unique_lookup(product_lookup, name_key(F.col("raw_name")),
                         {"canonical_name": F.col("product_name")}, "product name")


def product_spellings(product_lookup: DataFrame) -> DataFrame:
    """Spelling key to canonical name and product id, one row per key."""
    return unique_lookup(product_lookup, name_key(F.col("raw_name")),
                         {"canonical_name": F.col("product_name"),
                          "canonical_id": F.col("product_id")}, "product spelling")


def product_ids(product_lookup: DataFrame) -> DataFrame:
    """Canonical product name to its product id, one row per name."""
    return unique_lookup(product_lookup, F.col("product_name"),
                         {"canonical_id": F.col("product_id")}, "product id")


def standardize_country(df: DataFrame, col: str, codes: DataFrame) -> DataFrame:
    """Replace ``col`` by the trimmed upper-cased code, with alpha-3 codes mapped to alpha-2."""
    key = code_key(F.col(col))
    joined = df.withColumn("_code", key).join(
        codes, F.col("_code") == codes["key"], "left")
    return joined.withColumn(col, F.coalesce(F.col("alpha2"), F.col("_code"))).drop(
        "_code", "key", "alpha2")


def canonical_names(df: DataFrame, col: str, names: DataFrame) -> DataFrame:
    """Replace ``col`` by the canonical name of its spelling; unmatched text stays as sent."""
    joined = df.join(names, name_key(df[col]) == names["key"], "left")
    return joined.withColumn(col, F.coalesce(F.col("canonical_name"), F.col(col))).drop(
        "key", "canonical_name")


def price(raw: Column) -> tuple[Column, Column]:
    """(amount, valid) of a raw price text.

    ``$`` and ``,`` are dropped; the price is valid when the rest is a number of at least
    zero with at most two decimals (zeros after them aside) that fits the money type. The
    decimals are checked on the text, before a cast could round them.
    """
    text = trim_space(F.regexp_replace(raw, r"[$,]", ""))
    amount = F.when(text.rlike(PRICE_TEXT), text.try_cast(MONEY))
    return amount, amount.isNotNull()


def channel(raw: Column) -> Column:
    """Order channel trimmed and lower-cased; only ``mobile`` and ``desktop`` survive."""
    clean = F.lower(trim_space(raw))
    return F.when(clean.isin(*CHANNELS), clean)


def differs(clean: Column, raw: Column) -> Column:
    """True when the clean value differs from the raw one, with NULL equal only to NULL."""
    return ~clean.eqNullSafe(raw)
