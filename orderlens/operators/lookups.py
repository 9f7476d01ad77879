"""Small lookup tables joined onto large ones.

A lookup with a repeated key would multiply the rows it is joined to, so every lookup is
reduced to one row per key before use.  Rows repeated exactly count once; a key leading to
two different values is an error in the data, and the job fails rather than guess.  The
failure is part of the plan (``raise_error``), so it fires when the lookup is evaluated and
costs no extra pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_lookup(df: DataFrame, key: Column, values: dict[str, Column], what: str) -> DataFrame:
    """One row per key with its single value set; fails the job on a conflicting key.

    ``key`` and ``values`` are expressions over ``df``; the result has the columns ``key``
    and the names of ``values``. Spark broadcasts it by its size in bytes.
    """
    pairs = df.select(key.alias("key"), *[v.alias(n) for n, v in values.items()]).distinct()
    names = list(values)
    agg = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.first(n).alias(n) for n in names])
    message = F.concat(F.lit(f"conflicting {what} lookup key: "), F.col("key").cast("string"))
    checked = agg.select(
        "key", *[F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.col(n)).alias(n)
                 for n in names])
    return checked
