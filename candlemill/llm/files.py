"""Streaming file I/O between tasks and shared storage, for formats that Spark has no writer for."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import without_wildcards


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``path`` of each non-hidden file, partitioned by file size. No content is read."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    return reader.load(without_wildcards(path)).select("path")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential reading, decompressing it if its name ends in ``.gz``."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(path, buffer_size=1 << 20)


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    if local_match:
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
