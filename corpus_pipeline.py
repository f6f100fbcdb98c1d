"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet and read back by the next stage, so losing an
executor recomputes at most part of one stage. All stages except the last return documents with
every input column preserved and ``n_chars`` updated.

Every stage accepts full texts of any length, treats null text as empty, drops rows with a null id,
and returns an empty table for empty input. Ties are broken by the lowest id. Duplicate rows are
preserved, except in near-duplicate removal, which keeps one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, octet_length, regexp_count

from candlemill.llm import line_dedup, near_duplicates, packing, quality, repeated_spans
from candlemill.llm.corpus import read_corpus_table
from candlemill.llm.queries import BYTE_TOKENIZER
from candlemill.llm.scratch import scratch
from candlemill.llm.tokenizing import tokenize, get_tokenizer_path
from candlemill.sources.workspace import stage_as_parquet

COMMON_LINE_MIN_DOCUMENTS = 10

# A repeated span counts as a passage if it meets either threshold. The minimum match length is low
# enough to find even fifty short words.
PASSAGE_WORDS, PASSAGE_BYTES = 50, 400
MIN_REPEAT_BYTES = 200


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and filter out documents that fail the quality rules."""
    return quality.clean_documents(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines shared by many documents. Drops no documents."""
    return line_dedup.drop_common_lines(
        docs, COMMON_LINE_MIN_DOCUMENTS, keep_first=True
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that are still duplicated. Drops no documents."""
    return repeated_spans.drop_repeated_spans(docs, MIN_REPEAT_BYTES, only=_is_passage)


def _is_passage(repeat: Column) -> Column:
    word_count = regexp_count(repeat, lit(r"\S+"))
    return (octet_length(repeat) >= PASSAGE_BYTES) | (word_count >= PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 2,048-token sequences."""
    tokens_df = tokenize(docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=1)
    return packing.pack_documents(
        tokens_df, packing.estimate_shard_count(docs)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", drop_common_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stage_as_parquet(final_stage(spark, docs, sf_dir))
