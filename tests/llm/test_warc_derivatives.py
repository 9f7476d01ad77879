"""Derivative records link to their response and can be read back."""

import hashlib
from datetime import UTC, datetime

from orderlens.llm.warc_derivatives import derive_records

SCHEMA = "page_id long, url string, html string, text string, fetched_at timestamp"


def test_records_link_to_their_response(spark):
    # Made-up responses: one with HTTP headers, one without, one empty.
    page = "<p>Caf&eacute;, twice</p>"
    at = datetime(2024, 2, 29, 12, 30, tzinfo=UTC)
    rows = [
        (1, "http://a.example/x", f"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n{page}", "t", at),
        (2, "u", page, "t", at),
        (3, None, None, None, None),
    ]
    responses = spark.createDataFrame(rows, SCHEMA)
    found = derive_records(responses).collect()
    assert sorted(found) == sorted(derive_records(responses).collect())
    assert len(found) == 6 and len({r["record_id"] for r in found}) == 6
    records = {(r["page_id"], r["record_type"]): r for r in found}
    for row in found:
        head, block = row["record"].encode()[:-4].split(b"\r\n\r\n", 1)
        assert len(block) == row["content_length"] and f"WARC-Refers-To: {row['refers_to']}".encode() in head
    assert records[1, "conversion"]["record"].endswith("\r\n\r\nCafé, twice\r\n\r\n")
    assert "Server: test" in records[1, "metadata"]["record"]
    digest = "sha1:" + hashlib.sha1(page.encode()).hexdigest()
    assert records[1, "metadata"]["payload_digest"] == records[2, "metadata"]["payload_digest"] == digest
    assert records[1, "metadata"]["refers_to"] == records[1, "conversion"]["refers_to"]
    assert "WARC-Date: 2024-02-29T12:30:00Z\r\n" in records[2, "metadata"]["record"]
    assert "WARC-Date: 1970-01-01T00:00:00Z\r\n" in records[3, "conversion"]["record"]
    assert derive_records(responses.limit(0)).count() == 0


def test_the_digest_of_the_source_is_kept(spark):
    # Made-up digests: one in the HTTP headers, one in a column of its own.
    body = "HTTP/1.1 200 OK\r\nDigest: sha-256=abc=,md5=x\r\n\r\n<p>a</p>"
    rows = [(1, "u", body, None, None), (2, "u", body, "sha1:own", None)]
    found = derive_records(spark.createDataFrame(rows, SCHEMA), digest_col="text").collect()
    assert {(r["page_id"], r["payload_digest"]) for r in found} == {(1, "sha-256:abc="), (2, "sha1:own")}
    assert all("source-payload-digest: " + r["payload_digest"] in r["record"] for r in found if r["record_type"] == "metadata")
