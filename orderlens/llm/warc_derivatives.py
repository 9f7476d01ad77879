"""Derivative WARC records of web responses: one metadata and one plain-text conversion record each.

Both records refer to the response they come from by its record id and name its address. The
metadata record keeps the response's HTTP headers and digest; the conversion record holds the text.
Ids are derived from the response and dates are the response's own, so a repeated run or task gives
the same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.columns import table, text_or_empty
from orderlens.llm.main_text import extract_main_text

HEAD = "(?s)^(HTTP/[0-9.]+ .*?)\\r?\\n\\r?\\n"
#: The first digest in a Digest header, as algorithm=value.
DIGEST = "(?im)^Digest:[ \\t]*([a-z0-9-]+=[^\\s,]+)"


def record_uuid(*parts: Column) -> Column:
    """A WARC record id made from a digest of `parts`, in the form of a name-based UUID."""
    h = F.sha1(F.concat_ws("\n", *parts))
    cut = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), cut[0], F.lit("-"), cut[1], F.lit("-5"), cut[2], F.lit("-8"), cut[3], F.lit("-"), cut[4],
        F.lit(">"),
    )


def derive_records(
    responses: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    body_col: str = "html",
    date_col: str = "fetched_at",
    record_id_col: str | None = None,
    digest_col: str | None = None,
) -> DataFrame:
    """The metadata and the conversion record of each response.

    A body may start with its HTTP status line and headers; these are kept in the metadata and
    are not part of the payload. `date_col` is the time of the response, which both records carry;
    NULL gives the start of 1970. `record_id_col` names the responses' own record ids; without it an
    id is derived from id, address and body. The payload digest is that of `digest_col`, or else of
    the response's Digest header, or else computed. Returns `id_col`, record_type, record_id,
    refers_to, target_uri, payload_digest (of the response), content_length and record (the whole
    WARC record): two rows per input row. NULL addresses and bodies count as empty, repeated rows
    give equal records, other columns are ignored, and an empty table gives an empty result.
    """
    body = text_or_empty(body_col)
    own_id = F.col(record_id_col) if record_id_col else record_uuid(F.col(id_col).cast("string"), text_or_empty(url_col), body)
    source = responses.select(
        F.col(id_col),
        own_id.alias("refers_to"),
        F.regexp_replace(text_or_empty(url_col), "[\\r\\n]+", " ").alias("target_uri"),
        F.date_format(
            F.to_utc_timestamp(F.coalesce(F.col(date_col), F.timestamp_seconds(F.lit(0))), F.current_timezone()),
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ).alias("date"),
        (F.col(digest_col) if digest_col else F.lit(None)).cast("string").alias("own_digest"),
        F.regexp_extract(body, HEAD, 1).alias("headers"),
        F.regexp_replace(body, HEAD, "").alias("html"),
    )
    sent = F.regexp_replace(F.regexp_extract("headers", DIGEST, 1), "^([^=]+)=", "$1:")
    digest = F.coalesce("own_digest", F.when(sent != "", sent), F.concat(F.lit("sha1:"), F.sha1("html")))
    source = extract_main_text(source).withColumn("payload_digest", digest)
    fields = F.concat(
        F.lit("source-payload-digest: "), "payload_digest",
        F.lit("\r\nsource-payload-length: "), F.octet_length("html").cast("string"), F.lit("\r\n"),
        F.when(F.col("headers") != "", F.concat(F.regexp_replace("headers", "\\r?\\n", "\r\n"), F.lit("\r\n"))).otherwise(""),
    )
    kinds = F.array(
        F.struct(F.lit("metadata").alias("type"), F.lit("application/warc-fields").alias("mime"), fields.alias("block")),
        F.struct(F.lit("conversion").alias("type"), F.lit("text/plain; charset=utf-8").alias("mime"), F.col("text").alias("block")),
    )
    rows = source.select(id_col, "refers_to", "target_uri", "date", "payload_digest", F.explode(kinds).alias("k"))
    rows = rows.withColumn("record_id", record_uuid(F.col("refers_to"), F.col("k.type")))
    rows = rows.withColumn("content_length", F.octet_length("k.block").cast("long"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "k.type", F.lit("\r\nWARC-Record-ID: "), "record_id",
        F.lit("\r\nWARC-Date: "), "date",
        F.lit("\r\nWARC-Refers-To: "), "refers_to",
        F.lit("\r\nWARC-Target-URI: "), "target_uri",
        F.lit("\r\nWARC-Block-Digest: sha1:"), F.sha1("k.block"), F.lit("\r\nContent-Type: "), "k.mime",
        F.lit("\r\nContent-Length: "), F.col("content_length").cast("string"), F.lit("\r\n\r\n"), "k.block",
        F.lit("\r\n\r\n"),
    )
    return rows.select(
        id_col, F.col("k.type").alias("record_type"), "record_id", "refers_to", "target_uri", "payload_digest",
        "content_length", record.alias("record"),
    )


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Derivative records of every stored page, dated by when the page's file was written."""
    stored_at = F.col("_metadata.file_modification_time").alias("fetched_at")
    return derive_records(table(spark, root, "pages").select("page_id", "url", "html", stored_at))
