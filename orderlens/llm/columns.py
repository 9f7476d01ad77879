"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = "[\\x20\\x09-\\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table `name` under the folder `root`."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once per row however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def text_or_empty(name: str) -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: the runs of characters between ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")
