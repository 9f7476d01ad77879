"""Documents with equal texts, so that costly work is done once per text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import text_or_empty
from orderlens.llm.stored import stored


def distinct_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All rows (id, text, digest), the smallest id (digest, first) and the text (id, text) of each distinct text.

    A NULL text counts as empty. Texts that only rows without an id have are not in the third result.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    first = stored(rows.groupBy("digest").agg(F.min("id").alias("first")))
    texts = rows.select("id", "text").join(first.select(F.col("first").alias("id")), "id", "left_semi")
    return rows, first, texts
