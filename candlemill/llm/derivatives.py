"""Derive metadata (WAT) and plain-text (WET) records from the responses in a web archive.

Each derived record references its source in ``WARC-Refers-To`` and inherits its URI and date. Its
id is derived deterministically from the source id, so a retried task writes identical bytes.
"""

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.llm.batches import Batches
from candlemill.llm.warc import (
    RECORD_SCHEMA,
    Headers,
    Record,
    records_to_batches,
    digest,
    get_header,
    read_warc,
    batches_to_records,
    write_warc,
)
from candlemill.llm.web_pages import Page, Response, parse_response, read_page

_INHERITED_HEADERS = ("WARC-Target-URI", "WARC-Date")


def derive_records(records: DataFrame) -> DataFrame:
    """Return a ``metadata`` record per response, plus a ``conversion`` record for HTML or text.

    The metadata is JSON containing all of the source's WARC and HTTP headers, the computed digests
    and whether they match the declared ones, and the page's title and links.

    Non-response records are skipped. A null block is treated as an empty page, a response without
    an id is assigned one from its content, and duplicate responses produce duplicate records.
    Extra columns are ignored, and empty input produces empty output.
    """
    return records.select("headers", "block").mapInArrow(_derive_batches, RECORD_SCHEMA)


def write_derivatives(records: DataFrame, output_dir: str) -> None:
    """Write derived records to a new directory as ``.warc.wat.gz`` and ``.warc.wet.gz`` files."""
    write_warc(records, output_dir, _derive_from_response)


def read_derivatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read WAT and WET records, with columns for their main headers and their ``content``."""
    return read_warc(spark, input_dir, "*.warc.w[ae]t.gz").select(
        get_header("WARC-Type").alias("record_type"),
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Refers-To").alias("refers_to"),
        get_header("WARC-Target-URI").alias("url"),
        get_header("WARC-Date").alias("date"),
        get_header("WARC-Block-Digest").alias("block_digest"),
        col("block").cast("string").alias("content"),
    )


def _derive_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    sources = batches_to_records(batches)
    return records_to_batches(
        derived for source in sources for _, derived in _derive_from_response(source)
    )


def _derive_from_response(source: Record) -> Iterator[tuple[str, Record]]:
    """Yield an (output file suffix, record) pair for each record derived from a response."""
    source_headers = {name.lower(): value for name, value in source.headers}
    if source_headers.get("warc-type") != "response":
        return
    source_id = source_headers.get("warc-record-id") or _make_record_id(
        repr(tuple(source))
    )
    inherited = [
        (name, source_headers[name.lower()])
        for name in _INHERITED_HEADERS
        if name.lower() in source_headers
    ]

    def build_record(record_type: str, content_type: str, content: str) -> Record:
        block = content.encode(errors="replace")
        headers = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", _make_record_id(f"{source_id}#{record_type}")),
            ("WARC-Refers-To", source_id),
            *inherited,
            ("WARC-Block-Digest", digest(block)),
            ("Content-Type", content_type),
        ]
        return Record(headers, block)

    response = parse_response(source.block)
    page = read_page(response)
    envelope = _build_envelope(source, source_headers, response, page)
    yield "warc.wat", build_record(
        "metadata", "application/json", json.dumps({"Envelope": envelope})
    )
    if page is not None:
        yield "warc.wet", build_record(
            "conversion", "text/plain; charset=utf-8", page.text
        )


def _build_envelope(
    source: Record,
    source_headers: dict[str, str],
    response: Response,
    page: Page | None,
) -> dict:
    digests = {"block": digest(source.block), "payload": digest(response.payload)}
    digest_pairs = [
        (source_headers.get(f"warc-{part}-digest", ""), actual)
        for part, actual in digests.items()
    ]
    # Digests that use another algorithm or encoding differ in length and can't be verified.
    matches = [
        declared.upper() == actual.upper()
        for declared, actual in digest_pairs
        if len(declared) == len(actual)
    ]
    status = dict(
        zip(("Version", "Status", "Reason"), response.status_line.split(maxsplit=2))
    )
    http_metadata = {
        "Response-Message": status,
        "Headers": _headers_to_dict(response.headers),
        "Entity-Length": len(response.payload),
        "Entity-Digest": digests["payload"],
    }
    if page is not None:
        head = {"Title": page.title, "Metas": page.metas}
        http_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return {
        "Format": "WARC",
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.block),
            "Block-Digest": digests["block"],
            "Digests-Match": all(matches) if matches else None,
            "HTTP-Response-Metadata": http_metadata,
        },
    }


def _headers_to_dict(headers: Headers) -> dict[str, str | list[str]]:
    """Convert headers to a JSON-serialisable dict, mapping repeated names to a list of values."""
    if len(dict(headers)) == len(headers):
        return dict(headers)
    values_by_name = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }


def _make_record_id(name: str) -> str:
    """Return a deterministic, name-based version 8 UUID as a URN."""
    sha256 = hashlib.sha256(name.encode()).hexdigest()
    return f"<urn:uuid:{sha256[:8]}-{sha256[8:12]}-8{sha256[13:16]}-8{sha256[17:20]}-{sha256[20:32]}>"
