"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

A level array counts the open sequences at each fill level. Each incoming piece is assigned to the
level that minimises the sum of squared counts, which keeps a range of gap sizes available. The
algorithm is online, so each task can stream its shard of documents.

Gaps left at the end of a shard would become padding, so its last few documents are split to fill
them. Other documents are split only if they exceed the sequence length.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, pmod, sort_array, struct, xxhash64

from candlemill.llm.batches import Batches, to_bytes_list, rebatch_by_size

DOCUMENTS_PER_SHARD = 8_000

_ID_BYTES = 4
_NO_SEQUENCE = 1 << 30
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)


class LevelArray:
    """The open sequences of one shard, indexed by fill level (token count)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.spare_tokens = 0
        self._opened = 0
        self._sequences: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a sequence leaves or enters each level. Empty and full
        # sequences are excluded from the sum.
        self._leaving = np.array([0] + [_NO_SEQUENCE] * capacity, np.int32)
        self._entering = np.array([1] * capacity + [0], np.int32)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence and offset. Ties go to the fullest level."""
        deltas = self._leaving[: self.capacity + 1 - length] + self._entering[length:]
        level = len(deltas) - 1 - int(deltas[::-1].argmin())
        if level:
            sequence = self._sequences[level].pop()
            self._recount(level)
        else:
            sequence = self._opened
            self._opened += 1
            self.spare_tokens += self.capacity
        self.spare_tokens -= length
        if level + length < self.capacity:
            self._sequences[level + length].append(sequence)
            self._recount(level + length)
        return sequence, level

    def widest_gap(self) -> int:
        """Return the largest remaining capacity of any open sequence, in tokens."""
        levels = np.flatnonzero(self._leaving < 0)
        return self.capacity - int(levels[0]) if len(levels) else 0

    def _recount(self, level: int) -> None:
        count = len(self._sequences[level])
        self._leaving[level] = 1 - 2 * count if count else _NO_SEQUENCE
        self._entering[level] = 1 + 2 * count


class _Piece(NamedTuple):
    doc_id: int
    start: int
    length: int
    all_ids: bytes


def estimate_shard_count(docs: DataFrame) -> int:
    """Return the number of shards needed for about ``DOCUMENTS_PER_SHARD`` documents per task."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_SHARD))


def pack_documents(
    tokens: DataFrame, shards: int, capacity: int = 2048, least_gap: int = 16
) -> DataFrame:
    """Pack the output of ``tokenize`` into sequences, returning one row per document piece.

    Each row has the piece's ``doc_id``, its ``start`` within the document's ``doc_tokens``, its
    ``length`` and ``ids``, and its ``offset`` in sequence ``sequence_id``. Documents are processed
    in order of their id's hash, regardless of input partitioning, and are never split to fill a gap
    smaller than ``least_gap``.

    Duplicate rows are packed separately, an empty text yields a piece containing only its end id,
    extra columns are ignored, and empty input returns no rows.
    """
    doc_hash = xxhash64("doc_id")
    shard = pmod(doc_hash, lit(shards)).cast("int")
    sharded = tokens.select("doc_id", "ids").repartitionById(shards, shard)
    return sharded.sortWithinPartitions(doc_hash, "ids").mapInArrow(
        partial(_pack_shard, shards, capacity, least_gap),
        f"{' long, '.join(_PLACEMENT_COLUMNS)} long, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``offsets``, ``n_tokens``, padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    padding = f"unhex(repeat('{pad_hex}', {capacity} - n_tokens))"
    ids = (
        f"reduce(pieces.ids, X'', (before, next) -> before || next) || {padding} AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", "pieces.offset AS offsets", "n_tokens", ids
    )


def _pack_shard(
    shards: int, capacity: int, least_gap: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    levels = LevelArray(capacity)

    def place_piece(piece: _Piece) -> tuple:
        doc_id, start, length, all_ids = piece
        sequence, offset = levels.place(length)
        ids = all_ids[_ID_BYTES * start : _ID_BYTES * (start + length)]
        doc_tokens = len(all_ids) // _ID_BYTES
        sequence_id = sequence * shards + shard
        return doc_id, start, length, doc_tokens, sequence_id, offset, ids

    pieces = _split_tail_to_fill_gaps(
        _iter_pieces(batches, capacity), levels, max(least_gap, 1)
    )
    for rows in batched(map(place_piece, pieces), 1_000):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), [*_PLACEMENT_COLUMNS, "ids"]
        )


def _iter_pieces(batches: Batches, capacity: int) -> Iterator[_Piece]:
    for batch in rebatch_by_size(batches, "ids", 4 << 20):
        for doc_id, ids in zip(
            batch["doc_id"].to_numpy().tolist(), to_bytes_list(batch["ids"])
        ):
            n_tokens = len(ids) // _ID_BYTES
            for start in range(0, n_tokens, capacity):
                yield _Piece(doc_id, start, min(capacity, n_tokens - start), ids)


def _split_tail_to_fill_gaps(
    pieces: Iterable[_Piece], levels: LevelArray, least_gap: int
) -> Iterator[_Piece]:
    """Yield pieces for placement, buffering enough to split across the gaps left at the end."""
    buffer, buffered_tokens = deque(), 0
    for piece in pieces:
        buffer.append(piece)
        buffered_tokens += piece.length
        while (
            buffer
            and buffered_tokens - buffer[0].length
            >= levels.spare_tokens + levels.capacity
        ):
            buffered_tokens -= buffer[0].length
            yield buffer.popleft()
    for piece in buffer:
        while least_gap <= (gap := levels.widest_gap()) < piece.length:
            yield piece._replace(length=gap)
            piece = piece._replace(start=piece.start + gap, length=piece.length - gap)
        yield piece
