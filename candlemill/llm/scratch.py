"""Temporary Parquet tables for intermediate results, stored in the shared folder.

In total, a corpus job shuffles several times its input size. Once a step is materialised, Spark no
longer needs its shuffle files to recover from executor loss, so they are cleaned up immediately.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import read_parquet_folders, temporary_folder
from candlemill.sources.workspace import new_scratch_path

Materialiser = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that materialises a DataFrame as a Parquet table, deleted on exit."""
    table_ids = count()

    def materialise(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(table_ids)}"
        options = {
            "parquet.block.size": 16 << 20,
            "parquet.compression.codec.zstd.level": 1,
        }
        df.write.options(**options).parquet(path, compression="zstd")
        return read_parquet_folders(spark.read.schema(df.schema), path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_folder(spark, new_scratch_path(spark, "scratch")) as folder:
            yield materialise
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
