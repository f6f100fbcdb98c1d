"""Test WARC I/O and the records derived from responses. All pages and archives are synthetic."""

import gzip
import json
import zlib

import pytest
from pyspark.errors import PythonException

from candlemill.llm.derivatives import (
    derive_records,
    read_derivatives,
    write_derivatives,
)
from candlemill.llm.warc import RECORD_SCHEMA, digest, read_warc, write_warc
from candlemill.llm.web_pages import parse_html, parse_response, read_page
from tests.llm.corpora import with_colliding_columns

PAGE_HTML = """<!DOCTYPE html><html><head><meta name=author content='A &amp; B'><title>Tea
time</title><script>var t = "</p>";</script></head><body><!-- <p>unseen</p> -->
<h1>Caf&eacute;</h1><p>One <b>bo</b>ld <A title="1 > 0" HREF="/x?a=1&amp;b=2">link</A><br>1 < 2"""
PAGE_TEXT = "Tea time\nCafé\nOne bold link\n1 < 2"


def make_http_response(payload, *headers):
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def make_warc_record(record_type, name, block, *headers):
    lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: <urn:test:{name}>",
        *headers,
    ]
    lines += [
        f"WARC-Target-URI: http://example.org/{name}",
        "WARC-Date: 2020-02-02T00:00:00Z",
    ]
    header_text = "\r\n".join([*lines, f"content-length: {len(block)}"])
    return b"\r\n\r\n".join([header_text.encode(), block, b""])


def test_extracts_text_title_meta_tags_and_links():
    page = parse_html(PAGE_HTML)
    assert (page.text, page.title) == (PAGE_TEXT, "Tea time")
    assert page.metas == [{"name": "author", "content": "A & B"}]
    assert page.links == [{"path": "A@/href", "url": "/x?a=1&b=2", "text": "link"}]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "<", "&#" + "9" * 5_000]
)
def test_parses_large_malformed_html_without_hanging(piece):
    assert parse_html("start " + piece * (1_000_000 // len(piece))).text.startswith(
        "start"
    )


@pytest.mark.parametrize(
    "block, text",
    [
        (
            make_http_response(
                b"<p>caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"
            ),
            "café",
        ),
        (make_http_response(b"<meta charset=latin-1>caf\xe9"), "café"),
        (
            make_http_response(
                b"caf\xe9", "Content-Type: text/html; charset=unheard-of"
            ),
            "caf\ufffd",
        ),
        (
            make_http_response(
                b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
            ),
            "abc",
        ),
        (
            make_http_response(b"face\nvalue", "Transfer-Encoding: chunked"),
            "face value",
        ),
        (
            make_http_response(gzip.compress(b"<p>packed"), "Content-Encoding: gzip"),
            "packed",
        ),
        (make_http_response(b"<p>as it is", "Content-Type: text/plain"), "<p>as it is"),
        (make_http_response(b"not packed", "Content-Encoding: gzip"), None),
        (make_http_response(b"\x89PNG", "Content-Type: image/png"), None),
        (b"HTTP/1.1 204", ""),
    ],
)
def test_decodes_payload_according_to_headers(block, text):
    page = read_page(parse_response(block))
    assert (page and page.text) == text


def test_digest_is_base32_encoded_sha1():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derived_records_reference_source_responses(spark, tmp_path):
    block = make_http_response(
        PAGE_HTML.encode(), "Content-Type: text/html", "Vary: a", "Vary: b,", "\tc"
    )
    page_record = make_warc_record(
        "response", "page", block, f"WARC-Payload-Digest: {digest(PAGE_HTML.encode())}"
    )
    image_response = make_http_response(
        b"\r\n\r\nWARC/1.0\r\n", "Content-Type: image/png"
    )
    bad_digest_record = make_warc_record(
        "response", "altered", image_response, f"WARC-Block-Digest: {digest(b'other')}"
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(bad_digest_record) + gzip.compress(page_record)
    )
    (tmp_path / "b.warc").write_bytes(
        make_warc_record("request", "request", b"GET / HTTP/1.1")
    )
    output_dir = tmp_path / "out [1] %41"
    write_derivatives(read_warc(spark, str(tmp_path)), str(output_dir))

    rows = {
        (r.refers_to, r.record_type): r
        for r in read_derivatives(spark, str(output_dir)).collect()
    }
    assert len({row.record_id for row in rows.values()}) == 3
    assert all(
        row.block_digest == digest(row.content.encode()) for row in rows.values()
    )
    text_record = rows["<urn:test:page>", "conversion"]
    assert (text_record.url, text_record.date) == (
        "http://example.org/page",
        "2020-02-02T00:00:00Z",
    )
    assert text_record.content == PAGE_TEXT
    envelope = json.loads(rows["<urn:test:page>", "metadata"].content)["Envelope"]
    payload_metadata = envelope["Payload-Metadata"]
    assert envelope["WARC-Header-Metadata"]["WARC-Payload-Digest"] == digest(
        PAGE_HTML.encode()
    )
    assert (payload_metadata["Block-Digest"], payload_metadata["Digests-Match"]) == (
        digest(block),
        True,
    )
    assert payload_metadata["HTTP-Response-Metadata"]["Headers"]["Vary"] == [
        "a",
        "b, c",
    ]
    assert '"Digests-Match": false' in rows["<urn:test:altered>", "metadata"].content
    assert PAGE_TEXT.encode() in gzip.decompress(
        next(output_dir.glob("*.wet.gz")).read_bytes()
    )


def test_records_round_trip_as_separate_gzip_members(spark, tmp_path):
    blocks = [b"", bytes(range(256)) * 40_000, b"\r\n"]
    headers = [("Note", "é\r\nInjected: no"), ("Content-Length", "1")]
    records = [(headers, block) for block in blocks]
    write_warc(
        spark.createDataFrame(records, RECORD_SCHEMA).coalesce(1), str(tmp_path / "out")
    )
    rows = read_warc(spark, str(tmp_path / "out")).collect()
    assert [row.block for row in rows] == blocks
    assert rows[0].headers == [("Note", "é  Injected: no"), ("Content-Length", "0")]
    first_member = zlib.decompressobj(31).decompress(
        next(tmp_path.glob("*/*.gz")).read_bytes()
    )
    assert first_member.endswith(b"Content-Length: 0\r\n\r\n\r\n\r\n")


def test_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("response", "page", b"0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_null_fields_and_duplicate_records(spark):
    minimal_record = [("warc-type", "response"), None, (None, None)], None
    records_df = spark.createDataFrame(
        [minimal_record, minimal_record, (None, b"no headers")], RECORD_SCHEMA
    ).coalesce(1)
    rows = derive_records(with_colliding_columns(records_df)).collect()
    assert rows[:2] == rows[2:] and rows[1].block == b""


def test_handles_empty_input(spark, tmp_path):
    write_derivatives(
        spark.createDataFrame([], RECORD_SCHEMA).limit(0), str(tmp_path / "out")
    )
    assert read_derivatives(spark, str(tmp_path / "out")).count() == 0
