"""Read price history from CSV files with headers, or from an archive table of their lines.

The six fields are mapped by position, regardless of header names, and extra fields are ignored.
A missing or unparsable field becomes null without affecting the others, so malformed lines don't
fail a read. Every reader returns ``file_name`` and the six fields.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline
from pyspark.sql.streaming import DataStreamReader

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.lookup import join_lookup
from candlemill.sources.tables import SCHEMAS

CSV_FIELDS = ("epoch", *OHLCV_COLUMNS)
CSV_SCHEMA = ", ".join(f"{field} double" for field in CSV_FIELDS)

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    # Even PERMISSIVE mode fails on a line with more fields than this limit (default 20,480).
    "maxColumns": "1000000",
}

# A source is a single file, or a "file_name=<name>" partition of part files, each with a header.
# The partition folder's name is escaped twice: as a partition value and as part of a URI.
_PARTITION_FILE_NAME = (
    "regexp_extract(_metadata.file_path, '/file_name=([^/]+)/[^/]+$')"
)
_SOURCE_FILE_NAME = f"""CASE {_PARTITION_FILE_NAME}
    WHEN '' THEN _metadata.file_name
    WHEN '__HIVE_DEFAULT_PARTITION__' THEN ''
    ELSE url_decode(url_decode(replace({_PARTITION_FILE_NAME}, '+', '%252B')))
END"""


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a line archive if the path ends in ``.parquet``, and CSV files otherwise."""
    if path.rstrip("/").endswith(".parquet"):
        lines = spark.read.schema(SCHEMAS["bar_csv_lines"]).parquet(path)
        return parse_lines(mark_data_lines(lines).filter("is_data")).select(
            "file_name", *CSV_FIELDS
        )
    return read_csv_files(spark, path)


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a single CSV file or all CSV files in a folder."""
    return _read_files(spark.read.schema(CSV_SCHEMA), path)


def stream_csv_files(
    spark: SparkSession, folder: str, **source_options: str
) -> DataFrame:
    """Stream CSV files from a folder, capturing corrupt records in ``malformed_line``."""
    reader = spark.readStream.schema(f"{CSV_SCHEMA}, malformed_line string")
    reader = reader.options(
        columnNameOfCorruptRecord="malformed_line", **source_options
    )
    return _read_files(reader, folder)


def mark_data_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_data`` to archived lines: false for blank lines and for each file's header."""
    headers_df = aggregate_by(lines, ["file_name"], header_no="min(line_no)")
    lines = join_lookup(lines, headers_df, ["file_name"], spread_by="line_no")
    return with_derived_columns(
        lines, is_data="line_no > header_no AND trim(line_text) != ''"
    ).drop("header_no")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each archived line and add its six fields as columns."""
    fields = from_csv("line_text", CSV_SCHEMA, _PARSE_OPTIONS)
    # A generator blocks predicate pushdown. With a projection, each filter would reparse the line.
    return lines.select("*", inline(array(fields)))


def unpack_archive(lines: DataFrame, folder: str) -> None:
    """Write archived files to a folder as CSV; a large file is split into several part files."""
    data_lines_df = mark_data_lines(lines).filter("is_data")
    header = ",".join(CSV_FIELDS)
    # Each line is written verbatim as one field, so use a separator that never occurs in the text.
    data_lines_df.select("file_name", col("line_text").alias(header)).write.partitionBy(
        "file_name"
    ).csv(folder, mode="overwrite", header=True, sep="\x1f", quote="")


def _read_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    df = reader.options(
        header="true", recursiveFileLookup="true", **_PARSE_OPTIONS
    ).csv(path)
    return df.selectExpr(f"{_SOURCE_FILE_NAME} AS file_name", "*")
