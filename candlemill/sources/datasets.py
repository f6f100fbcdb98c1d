"""Write Parquet datasets for BI tools and audit them by reading them back."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.functions.formulas import with_derived_columns
from candlemill.sources.filesystem import mark_committed, exists, read_parquet_folders
from candlemill.sources.workspace import checkpoint_result

_STATUS = "CASE WHEN row_count > 0 THEN 'ok' WHEN row_count = 0 THEN 'empty' ELSE 'missing' END"


def to_single_partition(rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
    """Repartition to write one optionally sorted file. This uses one task, so keep inputs small."""
    rows = rows.repartition(1)
    return rows.sortWithinPartitions(*sort_by) if sort_by else rows


def write_dataset(rows: DataFrame, path: str, sort_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Snappy Parquet dataset and return a DataFrame that reads it back."""
    if sort_by:
        rows = rows.orderBy(*sort_by)
    rows.write.parquet(path, mode="overwrite", compression="snappy")
    mark_committed(rows.sparkSession, path)
    return read_parquet_folders(rows.sparkSession.read.schema(rows.schema), path)


def overwrite_year_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite only the year partitions present in ``rows`` and return the full table."""
    writer = rows.hint("rebalance", "year").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="year", compression="snappy")
    return read_parquet_folders(
        rows.sparkSession.read.schema(rows.schema), path
    ).select(*rows.columns)


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and the sum of row hashes."""
    return rows.selectExpr("count(*) || ':' || coalesce(sum(hash(*)), 0)").first()[0]


def audit_datasets(
    spark: SparkSession, folder: str, dataset_names: Iterable[str]
) -> DataFrame:
    """Return each dataset's current row count and status: ``ok``, ``empty`` or ``missing``."""
    count_dfs = (
        _count_rows(spark, f"{folder}/{name}").select(
            lit(name).alias("dataset"), "row_count"
        )
        for name in dataset_names
    )
    return checkpoint_result(
        with_derived_columns(reduce(DataFrame.union, count_dfs), status=_STATUS)
    )


def _count_rows(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        return spark.sql("SELECT bigint(NULL) AS row_count")
    # Counting reads no columns, and a placeholder schema lets a folder with no files read as empty.
    return read_parquet_folders(spark.read.schema("unread int"), path).selectExpr(
        "count(*) AS row_count"
    )
