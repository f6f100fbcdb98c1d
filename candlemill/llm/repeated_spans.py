"""Exact substring deduplication of long passages, using a bucketed suffix array.

1. Assign each suffix to a bucket as part of a stretch of consecutive suffixes (see ``stretches``).
2. Skip buckets with a single stretch, which can't contain a repeat. For the rest, fetch the text
   once per distinct stretch.
3. Sort the suffixes in each bucket (see ``suffix_sort``). Suffixes of equal rank start a repeat.
4. Join the repeats back to every occurrence of their stretch and merge them per document.

Word-level repeats are found in the same way, with each word replaced by its 64-bit hash.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from candlemill.llm.batches import (
    Batches,
    to_bytes_list,
    to_binary_array,
    rebatch_by_size,
    flat,
    parent_indices,
    concat_ranges,
    run_bounds,
    run_starts,
    rebatch_by_group,
    split_words,
)
from candlemill.llm.corpus import (
    DOCUMENT_KEY,
    restore_document_schema,
    select_keyed_texts,
    evaluate_once,
    collect_most_frequent,
    pack_other_columns,
)
from candlemill.llm.scratch import Materialiser, scratch
from candlemill.llm.stretches import StretchPartitioner
from candlemill.llm.suffix_sort import rank_suffixes
from candlemill.sources.workspace import stage_as_parquet

SpanPredicate = Callable[[Column], Column]

_STRETCH_KEY = ["bucket", "content"]
_OCCURRENCE_COLUMNS = [
    *_STRETCH_KEY,
    *DOCUMENT_KEY,
    "start",
    "suffixes",
    "lead",
    "copies",
]

# Sampling finds the skewed buckets to split. This only affects load balancing, never the result.
_SAMPLED_ONE_IN = 32
_CROWDED_IN_SAMPLE = 6
_MAX_SKEWED_BUCKETS = 100_000

_BUCKETING_BATCH_BYTES = 128 << 10
_SORT_BATCH_BYTES = 1 << 20
_HASH_BATCH_BYTES = 1 << 20
_WORD_BYTES = 8


def find_repeated_spans(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return the key and ``spans`` (``start``, ``end``) of each document containing repeated text.

    A UTF-8 byte belongs to a span if it is part of a ``min_bytes``-byte substring that also occurs
    at another position in any document. Spans are maximal and ``end`` is exclusive. Duplicate rows
    count as one document, not as repeats of each other.

    Null texts are treated as empty, rows with a null id are dropped, extra columns are ignored, and
    empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    return _find_repeats(docs, min_bytes, by_words=False)


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Like ``find_repeated_spans``, but return ``passages`` with ``start`` and ``end`` in words.

    A word belongs to a passage if it is part of a run of ``min_words`` words that also occurs at
    another position, regardless of byte length. Words are split on ASCII whitespace and compared
    after lowercasing A-Z.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    spans = _find_repeats(docs, min_words * _WORD_BYTES, by_words=True)
    # Hashes of different words can share a few bytes, so only count complete hashes.
    word_spans_sql = f"""transform(spans, span -> named_struct(
        'start', (span.start + {_WORD_BYTES - 1}) DIV {_WORD_BYTES},
        'end', span.end DIV {_WORD_BYTES}))"""
    return spans.selectExpr(*DOCUMENT_KEY, f"{word_spans_sql} AS passages")


def remove_spans(
    docs: DataFrame, spans: DataFrame, only: SpanPredicate | None = None
) -> DataFrame:
    """Remove spans from each row and count them in ``n_spans``. ``only`` filters spans by text.

    ``kept_bytes`` holds the exact remaining bytes. ``new_text`` also drops any partial characters.
    """
    rows = select_keyed_texts(docs, pack_other_columns(docs))
    rows = rows.join(spans.hint("shuffle_hash"), DOCUMENT_KEY, "left")
    text_bytes = col("text").cast("binary")
    doc_spans = coalesce("spans", array())

    def select_spans(data: Column) -> Column:
        if only is None:
            return doc_spans
        return F.filter(
            doc_spans, lambda span: only(_slice_bytes(data, span.start, span.end))
        )

    def remove_span_bytes(data: Column) -> Column:
        return _concat_outside_spans(
            data, select_spans(data).start, select_spans(data).end
        ).cast("binary")

    def remove_span_chars(data: Column) -> Column:
        starts = transform(
            select_spans(data).start, lambda pos: _align_to_char_boundary(data, pos, -1)
        )
        ends = transform(
            select_spans(data).end, lambda pos: _align_to_char_boundary(data, pos, 1)
        )
        return _concat_outside_spans(data, starts, ends)

    return rows.withColumns(
        {
            "n_spans": size(evaluate_once(text_bytes, select_spans)).cast("long"),
            "kept_bytes": evaluate_once(text_bytes, remove_span_bytes),
            "new_text": evaluate_once(text_bytes, remove_span_chars),
        }
    )


def drop_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, only: SpanPredicate | None = None
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans``, keeping documents that become empty."""
    return restore_document_schema(
        remove_spans(docs, find_repeated_spans(docs, min_bytes), only), docs
    )


def _find_repeats(docs: DataFrame, window: int, by_words: bool) -> DataFrame:
    """Find the spans covered by repeated windows of text bytes or word hashes."""
    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession) as materialise:
        assign_buckets = partial(
            _bucket_stretches,
            window,
            by_words,
            _find_skewed_buckets(texts, window, by_words, materialise),
        )
        occurrences = materialise(
            texts.mapInArrow(
                assign_buckets,
                ", ".join(f"{name} long" for name in _OCCURRENCE_COLUMNS),
            )
        )
        bucket_sizes = occurrences.groupBy("bucket").agg(F.sum("copies").alias("size"))
        candidates = materialise(
            occurrences.join(
                materialise(bucket_sizes.filter("size > 1")), "bucket", "semi"
            )
        )
        stretches = _deduplicate_stretches(
            candidates, texts, window, by_words
        ).repartition("bucket")
        repeats = stretches.sortWithinPartitions("bucket").mapInArrow(
            partial(_sort_buckets, window),
            "bucket long, content long, first long, last long",
        )
        spans = candidates.join(materialise(repeats), _STRETCH_KEY).selectExpr(
            *DOCUMENT_KEY,
            "start + first AS start",
            f"start + (copies - 1) * suffixes + last + {window} AS end",
        )
        return stage_as_parquet(_merge_overlapping_spans(spans))


def _as_word_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``text`` with the concatenated hashes of its words."""
    for batch in rebatch_by_size(batches, "text", _HASH_BATCH_BYTES):
        words, offsets = split_words(batch["text"])
        hashes = np.fromiter(
            map(xxh3_64_intdigest, to_bytes_list(words.dictionary)), "<u8"
        )
        hashed_texts = to_binary_array(hashes[words.indices.to_numpy()], offsets)
        yield batch.set_column(
            batch.schema.get_field_index("text"), "text", hashed_texts
        )


def _find_skewed_buckets(
    texts: DataFrame, window: int, by_words: bool, materialise: Materialiser
) -> np.ndarray:
    """Return the buckets with the most distinct stretches in a sample of the texts."""

    def bucket_at_all_levels(batches: Batches) -> Iterator[pa.RecordBatch]:
        partitioner = StretchPartitioner(window)
        for _, data, offsets in _iter_segments(batches, window, by_words):
            for columns in partitioner.at_every_level(data, offsets.clip(0, len(data))):
                yield pa.record_batch(list(columns), _STRETCH_KEY)

    sample = texts.filter(col("text_hash") % _SAMPLED_ONE_IN == 0).select("text")
    stretches = sample.mapInArrow(
        bucket_at_all_levels, "bucket long, content long"
    ).distinct()
    bucket_sizes = stretches.groupBy("bucket").agg(F.count("*").alias("n"))
    skewed_buckets = materialise(bucket_sizes.filter(col("n") >= _CROWDED_IN_SAMPLE))
    return np.sort(
        collect_most_frequent(skewed_buckets, "bucket", _MAX_SKEWED_BUCKETS)["bucket"]
    )


def _iter_segments(batches: Batches, window: int, by_words: bool) -> Iterator[tuple]:
    """Yield batches with size-bounded segments of flattened text, covering each window once."""
    for batch in rebatch_by_size(
        _as_word_hashes(batches) if by_words else batches,
        "text",
        _BUCKETING_BATCH_BYTES,
    ):
        data, offsets = flat(batch["text"])
        for start in range(0, max(len(data), 1), 2 * _BUCKETING_BATCH_BYTES):
            yield batch, data[
                start : start + 2 * _BUCKETING_BATCH_BYTES + window - 1
            ], offsets - start


def _bucket_stretches(
    window: int, by_words: bool, crowded: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    partitioner = StretchPartitioner(window)
    for batch in rebatch_by_size(batches, "text", 64 * _BUCKETING_BATCH_BYTES):
        segments = _iter_segments([batch], window, by_words)
        occurrences = (
            _emit_occurrences(partitioner, crowded, *segment) for segment in segments
        )
        yield pa.concat_batches(list(chain.from_iterable(occurrences)))


def _emit_occurrences(
    partitioner: StretchPartitioner,
    crowded: np.ndarray,
    batch: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per stretch, run-length encoding consecutive repeats as ``copies``."""
    keys = [batch[name].to_numpy() for name in DOCUMENT_KEY]
    stretches = partitioner.deal(data, offsets.clip(0, len(data)), crowded)
    for (start, count, anchor), buckets, contents in stretches:
        row = np.searchsorted(offsets, start, "right") - 1
        skipped = start + count - np.cumsum(count)
        bounds = run_bounds(buckets, contents, row, skipped)
        location = [
            *(key[row] for key in keys),
            start - offsets[row],
            count,
            anchor - start,
        ]
        columns = [column[bounds[:-1]] for column in (buckets, contents, *location)]
        yield pa.record_batch([*columns, np.diff(bounds)], _OCCURRENCE_COLUMNS)


def _deduplicate_stretches(
    occurrences: DataFrame, texts: DataFrame, window: int, by_words: bool
) -> DataFrame:
    """Return distinct stretches with their ``bytes``. ``copied`` flags those repeated in full."""
    location = struct(*DOCUMENT_KEY, "start", "suffixes", "lead")
    stretches = occurrences.groupBy(*_STRETCH_KEY).agg(
        F.min(location).alias("place"),
        ((F.min(location) != F.max(location)) | (F.max("copies") > 1)).alias("copied"),
    )
    stretch_list = collect_list(
        struct(*_STRETCH_KEY, "lead", "copied", "start", "suffixes")
    )
    stretches_by_doc = (
        stretches.select("*", "place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(stretch_list.alias("wanted"))
    )

    def attach_bytes(data: Column, stretch: Column) -> Column:
        stretch_bytes = substring(
            data, stretch.start + 1, stretch.suffixes + window - 1
        )
        return stretch.withField("bytes", stretch_bytes).dropFields("start", "suffixes")

    stretches_with_bytes = evaluate_once(
        col("text").cast("binary"),
        lambda data: transform("wanted", lambda stretch: attach_bytes(data, stretch)),
    )
    source_docs = texts.join(stretches_by_doc.hint("shuffle_hash"), DOCUMENT_KEY)
    if by_words:
        source_docs = source_docs.select(col("text").cast("binary"), "wanted")
        source_docs = source_docs.mapInArrow(_as_word_hashes, source_docs.schema)
    return source_docs.select(inline(stretches_with_bytes))


def _sort_buckets(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the ``first`` and ``last`` offsets of each run of repeated windows in a stretch."""
    for batch in rebatch_by_group(
        rebatch_by_size(batches, "bytes", _SORT_BATCH_BYTES), "bucket"
    ):
        # Deduplicate, since duplicate input rows emit the same stretch more than once.
        batch = batch.sort_by([(name, "ascending") for name in _STRETCH_KEY])
        batch = batch.filter(
            run_starts(*(batch[name].to_numpy() for name in _STRETCH_KEY))
        )
        text, offsets = flat(batch["bytes"])
        counts = np.diff(offsets) - window + 1
        stretch_ids = parent_indices(counts)
        positions = concat_ranges(0, counts)
        # Equal windows have the same anchor offset (lead), so each offset forms its own sub-bucket.
        buckets = np.cumsum(run_starts(batch["bucket"].to_numpy()))
        anchor_keys = buckets * window + batch["lead"].to_numpy()
        ranks = rank_suffixes(
            text,
            offsets[stretch_ids] + positions,
            anchor_keys[stretch_ids] - positions,
            window,
        )
        weights = 1 + batch["copied"].to_numpy(zero_copy_only=False)
        is_repeated = np.bincount(ranks, weights[stretch_ids])[ranks] > 1
        bounds = run_bounds(stretch_ids, is_repeated)
        first_indices, last_indices = (
            edge[is_repeated[bounds[:-1]]] for edge in (bounds[:-1], bounds[1:] - 1)
        )
        key_columns = (
            batch.select(_STRETCH_KEY).take(stretch_ids[first_indices]).columns
        )
        yield pa.record_batch(
            [*key_columns, positions[first_indices], positions[last_indices]],
            [*_STRETCH_KEY, "first", "last"],
        )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    With starts and ends sorted separately, there is a gap wherever a start exceeds the previous end.
    """
    bounds_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        *(sort_array(collect_list(name)).alias(f"{name}s") for name in ("start", "end"))
    )
    merged_spans_sql = """zip_with(
        filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1)),
        filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1)),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    return bounds_by_doc.selectExpr(*DOCUMENT_KEY, f"{merged_spans_sql} AS spans")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start).cast("string")


def _concat_outside_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Concatenate the bytes before, between and after the spans into a string."""
    segments = zip_with(
        array_prepend(ends, lit(0).cast("long")),
        array_append(starts, length(data).cast("long")),
        lambda start, end: _slice_bytes(data, start, end),
    )
    return array_join(segments, "")


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in the given direction."""
    boundaries = F.filter(
        sequence(offset, offset + 3 * direction),
        lambda pos: ~substring(data, pos + 1, 1).between(lit(b"\x80"), lit(b"\xbf")),
    )
    return coalesce(get(boundaries, 0), offset)
