"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# This library writes _COMMITTED. Hadoop's _SUCCESS marker is equivalent, but can be disabled.
COMMIT_MARKERS = ("_COMMITTED", "_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as required by other libraries."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Write a commit marker to record that a write to the folder has completed."""
    write_text(spark, f"{folder}/{COMMIT_MARKERS[0]}", "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a commit marker from a completed write."""
    return any(exists(spark, f"{folder}/{marker}") for marker in COMMIT_MARKERS)


def list_committed_folders(spark: SparkSession, parent: str) -> set[str]:
    """Return the names of the subfolders of ``parent`` that contain a commit marker."""
    marker_glob = "{" + ",".join(COMMIT_MARKERS) + "}"
    fs, pattern = _get_filesystem_and_path(
        spark, f"{without_wildcards(parent)}/*/{marker_glob}"
    )
    return {
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    }


def read_parquet_folders(reader: DataFrameReader, *folders: str) -> DataFrame:
    """Read Parquet folders by literal path; Spark would otherwise treat brackets as globs."""
    return reader.parquet(*map(without_wildcards, folders))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_new_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its qualified URI; raise ``FileExistsError`` if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def make_transient_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, create_new_folder(spark, path))
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new folder and delete it when the context exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, create_new_folder(spark, path))
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that the path matches only itself."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
