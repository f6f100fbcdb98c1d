"""Predefined corpus queries on a data directory. Long texts and id lists are reported as hashes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from candlemill.llm import (
    class_model,
    line_dedup,
    near_duplicates,
    neighbours,
    packing,
    piece_coding,
    quality,
    repeated_spans,
    token_files,
)
from candlemill.llm.corpus import DOCUMENT_KEY, read_corpus_table
from candlemill.llm.tokenizing import tokenize, get_tokenizer_path
from candlemill.sources.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 1"


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class bigram model trained on an 80% split of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    model = class_model.fit_class_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    return class_model.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all repeated spans of at least 400 bytes.

    Repeats of 50 words often fall below that threshold, so they are also counted, removed or not.
    """
    docs = read_corpus_table(spark, data_dir)
    deduplicated = repeated_spans.remove_spans(
        docs, repeated_spans.find_repeated_spans(docs, 400)
    )
    passages = repeated_spans.find_repeated_passages(docs, 50)
    return deduplicated.join(
        passages.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(kept_bytes)) AS n_removed",
        "n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "coalesce(aggregate(passages, 0L, (n, p) -> n + p.end - p.start), 0) AS n_passage_words",
        "bigint(coalesce(array_size(passages), 0)) AS n_passages",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 2,048-token training sequences."""
    docs = read_corpus_table(spark, data_dir)
    tokens = tokenize(docs, get_tokenizer_path(BYTE_TOKENIZER), end_id=1)
    return packing.pack_documents(
        tokens, packing.estimate_shard_count(docs)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    docs = read_corpus_table(spark, data_dir)
    return piece_coding.encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


def token_file_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to binary files and return a summary of their contents."""
    export_dir = output_dir or new_scratch_path(spark, "tokens")
    tokens = tokenize(
        read_corpus_table(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER), end_id=2
    )
    token_files.write_token_files(tokens, export_dir)
    stored_tokens = token_files.read_token_files(spark, export_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts and filter result."""
    metrics = quality.assess_quality(read_corpus_table(spark, data_dir))
    return metrics.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "clean_text"
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of dropping lines that occur in ten or more documents."""
    docs = read_corpus_table(spark, data_dir)
    bitmaps = line_dedup.build_keep_bitmaps(docs, min_documents=10, keep_first=False)
    return line_dedup.apply_bitmaps(docs, bitmaps).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(new_text, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether it is kept as the representative."""
    classes = near_duplicates.find_duplicate_classes(read_corpus_table(spark, data_dir))
    return classes.withColumn("kept", expr("doc_id = class_id"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.find_nearest_neighbours(
        index, vectors.filter("vec_id % 20 = 0"), k=20
    )
