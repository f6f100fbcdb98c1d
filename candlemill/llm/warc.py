"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record has ``headers``, an ordered list of ``name`` and ``value`` pairs, and a ``block``.
Files are streamed, so a task never buffers more than a few megabytes or one record.
"""

import hashlib
import io
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise, product
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, get

from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    rebatch_by_size,
    lengths_to_offsets,
)
from candlemill.llm.files import list_files, open_file, publish
from candlemill.sources.filesystem import create_new_folder

RECORD_SCHEMA = "headers array<struct<name: string, value: string>>, block binary"

Headers = list[tuple[str, str]]

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BASE32_PAIRS = ["".join(pair) for pair in product(BASE32, repeat=2)]
_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH_HEADER = "content-length"


class Record(NamedTuple):
    """In-memory representation of a WARC record within a task."""

    headers: Headers
    block: bytes


OutputMapper = Callable[[Record], Iterable[tuple[str, Record]]]


def read_warc(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read records from plain or gzipped WARC files, failing on truncated or malformed input."""
    return list_files(spark, path, pattern).mapInArrow(_read_files, RECORD_SCHEMA)


def write_warc(
    records: DataFrame,
    folder: str,
    outputs: OutputMapper = lambda record: [("warc", record)],
) -> None:
    """Write ``part-<task>.<suffix>.gz`` files to a new folder, then list them in ``_manifest``.

    ``outputs`` maps each input record to the ``(suffix, record)`` pairs to write. Each record is a
    separate gzip member, so that an index can point into the file. ``Content-Length`` is computed
    from the block; a null block is treated as empty.
    """
    folder = create_new_folder(records.sparkSession, folder)
    write_partition = partial(_write_files, folder, outputs)
    manifest = records.select("headers", "block").mapInArrow(
        write_partition, "file string"
    )
    manifest.write.parquet(f"{folder}/_manifest")


def get_header(name: str) -> Column:
    """Return the value of a record's first header with this case-sensitive name, or null."""
    position = array_position("headers.name", name).cast("int")
    return get("headers", position - 1)["value"]


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the WARC ``sha1:<base32>`` format."""
    number = int.from_bytes(hashlib.sha1(data).digest())
    return "sha1:" + "".join(
        [_BASE32_PAIRS[number >> shift & 1023] for shift in range(150, -1, -10)]
    )


def parse_headers(lines: Iterable[str]) -> Headers:
    """Parse WARC or HTTP headers, unfolding continuation lines that start with a space or tab."""
    headers = []
    for line in lines:
        name, colon, value = line.partition(":")
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif colon:
            headers.append((name.strip(), value.strip()))
    return headers


def batches_to_records(batches: Batches) -> Iterator[Record]:
    """Convert Arrow batches to records, replacing nulls with empty values."""
    for batch in rebatch_by_size(batches, "block", _BATCH_BYTES):
        fields = batch["headers"].flatten().flatten()
        pairs = list(
            zip(
                *(
                    field.fill_null("").to_numpy(zero_copy_only=False)
                    for field in fields
                )
            )
        )
        offsets = lengths_to_offsets(
            batch["headers"].value_lengths().fill_null(0).to_numpy()
        )
        for (start, end), block in zip(
            pairwise(offsets.tolist()), to_bytes_list(batch["block"])
        ):
            yield Record(pairs[start:end], block or b"")


def records_to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Convert records to Arrow batches of bounded size; the inverse of ``batches_to_records``."""
    headers_type = pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
    row_type = pa.struct({"headers": headers_type, "block": pa.binary()})
    pending, size = [], 0
    for record in records:
        pending.append(record)
        size += len(record.block) + 100 * len(record.headers)
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(pending, row_type))
            pending, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(pending, row_type))


def _read_files(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with io.BufferedReader(open_file(path), 1 << 20) as stream:
                yield from records_to_batches(_parse_records(stream, path))


def _parse_records(stream: BinaryIO, path: str) -> Iterator[Record]:
    for version_line in stream:
        if version_line.isspace():
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line.decode(errors="replace"))
        headers = parse_headers(lines)
        length = next(
            (
                value
                for name, value in headers
                if name.lower() == _CONTENT_LENGTH_HEADER
            ),
            "",
        )
        if not (version_line.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(f"{path} has no WARC record at {version_line[:40]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError(f"{path} ends inside a record")
        yield Record(headers, block)


def _write_files(
    folder: str, outputs: OutputMapper, batches: Batches
) -> Iterator[pa.RecordBatch]:
    streams = {}
    prefix = f"part-{TaskContext.get().partitionId():08d}"
    with ExitStack() as open_files:
        for suffix, record in chain.from_iterable(
            map(outputs, batches_to_records(batches))
        ):
            if (name := f"{prefix}.{suffix}.gz") not in streams:
                streams[name] = open_files.enter_context(publish(folder, name))
            # Most records are short, and a low memLevel reduces the per-record setup cost.
            compressor = zlib.compressobj(level=1, wbits=31, memLevel=5)
            streams[name].write(
                compressor.compress(_serialise_record(record)) + compressor.flush()
            )
    yield pa.record_batch({"file": pa.array(list(streams), pa.string())})


def _serialise_record(record: Record) -> bytes:
    lines = [
        f"{name}: {value}"
        for name, value in record.headers
        if name.lower() != _CONTENT_LENGTH_HEADER
    ]
    if not "".join(lines).isprintable():
        # Replace line breaks in values to prevent header injection.
        lines = [line.replace("\r", " ").replace("\n", " ") for line in lines]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(record.block)}"])
    return b"\r\n\r\n".join([head.encode(), record.block, b""])
