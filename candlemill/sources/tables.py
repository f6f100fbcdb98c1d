"""Input table schemas and readers. Each table is a Parquet file or folder, ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_BAR_FIELDS_DDL = (
    "epoch double, open double, high double, low double, close double, volume double"
)

SCHEMAS = {
    "bars": f"bar_id bigint, symbol string, {_BAR_FIELDS_DDL}, received_at timestamp",
    "bar_csv_lines": "file_name string, line_no bigint, line_text string",
    "bar_revisions": (
        f"revision_id bigint, change_kind string, symbol string, {_BAR_FIELDS_DDL}, "
        "issued_at timestamp, reason string"
    ),
    "trades": (
        "trade_id bigint, symbol string, traded_at timestamp, price double, quantity double, "
        "taker_side string, reported_at timestamp"
    ),
    "instruments": (
        "symbol string, peer_group_id bigint, bar_seconds int, time_zone string, description string"
    ),
    "bar_reviews": "review_id bigint, bar_id bigint, is_bad boolean",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
