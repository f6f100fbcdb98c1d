"""Corpus table reader and shared input/output helpers for document operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    struct,
    transform,
    when,
    xxhash64,
)

from candlemill.sources.tables import get_table_path

# The hash distinguishes different texts that share a doc_id.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns.

    Rows with a null id are dropped, and null text is replaced with an empty string.
    """
    doc_id = col("doc_id").cast("long")
    text = coalesce("text", lit(""))
    return docs.filter(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *extra_columns
    )


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Apply ``select_texts`` and add ``text_hash`` to complete the ``DOCUMENT_KEY``."""
    return select_texts(docs, *extra_columns).withColumn("text_hash", xxhash64("text"))


def pack_other_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into an ``others`` struct to avoid name collisions."""
    return struct(
        *(_quote_identifier(name) for name in docs.columns if name != "text")
    ).alias("others")


def restore_document_schema(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Rebuild the columns of ``original_df`` from ``text``, ``new_text`` and ``others``."""
    columns = {
        name: col(f"others.{_quote_identifier(name)}") for name in original_df.columns
    }
    columns["text"] = col("new_text")
    if "n_chars" in columns:
        length = F.length("new_text").cast(original_df.schema["n_chars"].dataType)
        is_changed = col("new_text") != col("text")
        columns["n_chars"] = when(is_changed, length).otherwise(columns["n_chars"])
    return df.select(*(column.alias(name) for name, column in columns.items()))


def collect_most_frequent(counts_df: DataFrame, key: str, limit: int) -> pa.Table:
    """Collect the top ``limit`` rows by ``n`` descending, breaking ties by ``key`` ascending.

    The input should be a materialised table and can be of any size. It is pre-filtered using a
    log2 histogram of ``n``, so that each task doesn't have to return ``limit`` candidate rows.
    """
    bucket = floor(log2("n"))
    min_bucket = 0
    cumulative_rows = 0
    for min_bucket, bucket_size in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows >= limit:
            break
    return (
        counts_df.filter(bucket >= min_bucket)
        .orderBy(desc("n"), key)
        .limit(limit)
        .toArrow()
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Otherwise Catalyst would inline the expression and re-evaluate it on every loop iteration.
    """
    return transform(array(value), lambda x: func(x))[0]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
