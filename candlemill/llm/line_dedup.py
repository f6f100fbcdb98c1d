"""Line-level deduplication across documents, comparing lines by hash only.

Line occurrences are range-partitioned by hash and document key, so a very frequent line is spread
over many tasks, and sorted by hash, document and position. Each task scans its partition and counts
a line once per document. Only the first few documents of a partition's first and last lines need a
second pass.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_distinct,
    flatten,
    sort_array,
    split,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    rebatch_by_size,
    parent_indices,
    concat_ranges,
    run_starts,
)
from candlemill.llm.corpus import (
    DOCUMENT_KEY,
    restore_document_schema,
    select_keyed_texts,
    evaluate_once,
    pack_other_columns,
)
from candlemill.llm.scratch import Materialiser, scratch
from candlemill.sources.workspace import stage_as_parquet

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SORT_COLUMNS = [*_HASH_COLUMNS, *DOCUMENT_KEY, "position"]
_OCCURRENCE_SCHEMA = (
    "hash_high long, hash_low long, doc_id long, text_hash long, position long"
)


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return each document's keep bitmap: its key, ``n_lines``, ``n_dropped`` and ``keep_runs``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` characters that occurs in ``min_documents`` or more documents is dropped from all
    of them; ``keep_first`` preserves its first occurrence in the document with the smallest id. An
    empty text is one empty line. Duplicate rows count as one document.

    The bitmap is run-length encoded: ``keep_runs`` has the ``start`` and ``length`` of each run of
    kept lines.

    Null texts are treated as empty, rows with a null id are excluded, other columns are ignored,
    and an empty input returns no rows.
    """
    hash_lines = partial(_hash_lines, min_length)
    with scratch(docs.sparkSession) as materialise:
        lines = materialise(
            select_keyed_texts(docs).mapInArrow(
                hash_lines, f"{_OCCURRENCE_SCHEMA}, counts boolean"
            )
        )
        partitioned = (
            lines.filter("counts")
            .select(*_SORT_COLUMNS)
            .repartitionByRange(*_HASH_COLUMNS, *DOCUMENT_KEY)
        )
        scan_partition = partial(_scan_range_partition, min_documents, keep_first)
        candidates = materialise(
            partitioned.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
                scan_partition, f"{_OCCURRENCE_SCHEMA}, open boolean"
            )
        )
        boundary_drops = _resolve_boundary_occurrences(
            candidates.filter("open"), min_documents, keep_first, materialise
        )
        dropped = (
            candidates.filter("NOT open").select(*_SORT_COLUMNS).union(boundary_drops)
        )
        return stage_as_parquet(_encode_bitmaps(lines, dropped))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join each row to its bitmap and add ``new_text``, which holds only the kept lines."""

    def concat_kept_lines(lines: Column) -> Column:
        runs = transform(
            "keep_runs", lambda run: F.slice(lines, run.start + 1, run.length)
        )
        return array_join(flatten(runs), "\n")

    joined = select_keyed_texts(docs, pack_other_columns(docs)).join(
        bitmaps.hint("shuffle_hash"), DOCUMENT_KEY
    )
    return joined.withColumn(
        "new_text", evaluate_once(split("text", "\n"), concat_kept_lines)
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` drops. Documents left empty are retained."""
    return restore_document_schema(
        apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first)), docs
    )


def _hash_lines(min_length: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    def meets_min_length(key: bytes) -> bool:
        return (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        )

    for batch in rebatch_by_size(batches, "text", 4 << 20):
        doc_lines = [text.lower().split(b"\n") for text in to_bytes_list(batch["text"])]
        line_counts = np.array([len(lines) for lines in doc_lines])
        keys = [line.strip() for lines in doc_lines for line in lines]
        hashes = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.int64).reshape(
            -1, 2
        )
        doc_keys = batch.select(DOCUMENT_KEY).take(parent_indices(line_counts))
        columns = [
            *hashes.T,
            *doc_keys.columns,
            concat_ranges(0, line_counts),
            list(map(meets_min_length, keys)),
        ]
        yield pa.record_batch(columns, [*_SORT_COLUMNS, "counts"])


def _scan_range_partition(
    min_documents: int, keep_first: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, plus those flagged ``open`` that depend on an adjacent partition."""
    carryover, in_first_line = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        hash_high, hash_low, doc_id, text_hash, position = (
            column.to_numpy() for column in rows.columns
        )
        is_new_line = run_starts(hash_high, hash_low)
        is_new_doc = is_new_line | run_starts(doc_id, text_hash)
        line_group = np.cumsum(is_new_line) - 1
        running_doc_count = np.cumsum(is_new_doc)
        doc_rank = running_doc_count - running_doc_count[is_new_line][line_group]

        is_dropped = np.bincount(line_group, is_new_doc)[line_group] >= min_documents
        if keep_first:
            is_dropped &= (doc_rank > 0) | (
                position > position[is_new_line][line_group]
            )
        is_leading_doc = doc_rank < min_documents
        is_deferred = is_leading_doc & (line_group == line_group[-1])
        is_unresolved = is_leading_doc & (line_group == 0) & in_first_line
        yield rows.append_column("open", pa.array(is_unresolved)).filter(
            (is_dropped | is_unresolved) & ~is_deferred
        )
        carryover = [rows.filter(is_deferred)]
        in_first_line = in_first_line and line_group[-1] == 0
    for rows in carryover:
        yield rows.append_column("open", pa.repeat(True, len(rows)))


def _resolve_boundary_occurrences(
    boundary_rows: DataFrame,
    min_documents: int,
    keep_first: bool,
    materialise: Materialiser,
) -> DataFrame:
    """Return the ``open`` rows to drop, given a line's first ``min_documents`` documents per partition."""
    location = struct(*DOCUMENT_KEY, "position")
    line_stats = boundary_rows.groupBy(*_HASH_COLUMNS).agg(
        count_distinct(*DOCUMENT_KEY).alias("documents"), F.min(location).alias("first")
    )
    duplicates = boundary_rows.join(
        materialise(line_stats.filter(col("documents") >= min_documents)), _HASH_COLUMNS
    )
    return (
        duplicates.filter(location != col("first")) if keep_first else duplicates
    ).select(*_SORT_COLUMNS)


def _encode_bitmaps(lines: DataFrame, dropped: DataFrame) -> DataFrame:
    positions = lines.selectExpr(*DOCUMENT_KEY, "position", "NULL AS dropped").union(
        dropped.selectExpr(*DOCUMENT_KEY, "position", "int(position)")
    )
    documents = positions.groupBy(*DOCUMENT_KEY).agg(
        (F.max("position") + 1).alias("n_lines"),
        sort_array(collect_set("dropped")).alias("dropped"),
    )
    runs_expr = """zip_with(array(-1) || dropped, dropped || array(int(n_lines)),
        (last, next) -> named_struct('start', last + 1, 'length', next - last - 1))"""
    return documents.selectExpr(
        *DOCUMENT_KEY,
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        f"filter({runs_expr}, run -> run.length > 0) AS keep_runs",
    )
