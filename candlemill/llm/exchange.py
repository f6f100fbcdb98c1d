"""Exchange clustering of words for a class bigram model (Kneser and Ney, 1993).

Each word is reassigned to the class that maximises the likelihood of the training text. As in
Uszkoreit and Brants (2008), the bigram counts stay distributed, and in each round tasks evaluate
moves for a fraction of the words in parallel. Only the class assignments and the class bigram
counts are sent between the driver and the executors.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from candlemill.llm.batches import Batches, to_binary_array, flat, run_bounds

# A context packs an adjacent word's id and its side (left or right) into 16 bits.
MAX_WORDS = 1 << 15
CONTEXT_SCHEMA = "word int, contexts binary, counts binary"

_MAX_PENDING_PAIRS = 3_000_000
_TOKENS_PER_SHARE = 1_000 * _MAX_PENDING_PAIRS
_INITIAL_MOVE_FRACTION = 0.7


class Clustering(NamedTuple):
    """Word-to-class assignments and the resulting class bigram counts."""

    classes: np.ndarray
    bigrams: np.ndarray

    def likelihood(self) -> float:
        """Return the text's log-likelihood, omitting terms that don't depend on the clustering."""
        return (
            _x_log_x(self.bigrams).sum() - 2 * _x_log_x(self.bigrams.sum(axis=1)).sum()
        )


def count_contexts(sequences: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count each word's contexts in circular sequences of word ids. Runs inside a task."""
    pending = []
    for words in sequences:
        words = words.astype(np.uint32)
        prev_words = np.roll(words, 1)
        pending += [prev_words << 16 | words << 1, words << 16 | prev_words << 1 | 1]
        if sum(map(len, pending)) >= 2 * _MAX_PENDING_PAIRS:
            yield _flush_pair_counts(pending)
    if pending:
        yield _flush_pair_counts(pending)


def merge_contexts(counts: DataFrame, n_tokens: int) -> DataFrame:
    """Aggregate the partial counts from ``count_contexts`` into one row per word.

    A frequent word has a row from every task, so large inputs are salted and pre-aggregated.
    """
    max_salts = n_tokens // _TOKENS_PER_SHARE + 1
    count_type = "<u4"
    for n_salts in sorted({max_salts, 1}, reverse=True):
        salted = counts.withColumn("share", spark_partition_id() % n_salts)
        by_word = salted.repartition("word", "share").sortWithinPartitions("word")
        counts = by_word.mapInArrow(
            partial(_merge_context_batches, count_type), CONTEXT_SCHEMA
        )
        count_type = "<i8"
    return counts


def cluster_words(
    contexts: DataFrame, n_words: int, n_classes: int, rounds: int
) -> Clustering:
    """Cluster words whose ids are assigned in descending order of frequency.

    Moves that each improve the likelihood can reduce it when applied together. Such a round is
    rolled back, and the fraction of words allowed to move is halved.
    """
    best = _build_clustering(contexts, np.arange(n_words) % n_classes, n_classes)
    move_fraction = _INITIAL_MOVE_FRACTION
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        choose_classes = partial(
            _choose_classes, best, rng.random(n_words) < move_fraction
        )
        moves = contexts.mapInArrow(choose_classes, "word long, class long").collect()
        classes = best.classes.copy()
        classes[[move["word"] for move in moves]] = [move["class"] for move in moves]
        candidate = _build_clustering(contexts, classes, n_classes)
        if candidate.likelihood() >= best.likelihood():
            best = candidate
        else:
            move_fraction /= 2
    return best


def compute_move_gains(
    bigrams: np.ndarray,
    current_class: int,
    context_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word, removed from ``current_class``, to each class.

    ``context_counts`` counts, per class, the other words that follow and precede it; ``self_count``
    is how often it follows itself.
    """
    following, preceding = context_counts.T
    remaining = bigrams.copy()
    class_counts = bigrams.sum(axis=1)
    word_count = following.sum() + self_count
    class_counts[current_class] -= word_count
    remaining[current_class, :] -= following
    remaining[:, current_class] -= preceding
    remaining[current_class, current_class] -= self_count
    cells = np.hstack([remaining[:, following > 0], remaining.T[:, preceding > 0]])
    increments = context_counts.T[context_counts.T > 0]
    diagonal = remaining.diagonal()
    # A class's diagonal cell receives all three counts together, rather than each independently.
    diagonal_correction = _x_log_x_delta(
        diagonal + following, preceding + self_count
    ) - _x_log_x_delta(diagonal, preceding)
    return (
        _x_log_x_delta(cells, increments).sum(axis=1)
        + diagonal_correction
        - 2 * _x_log_x_delta(class_counts, word_count)
    )


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _flush_pair_counts(pending: list[np.ndarray]) -> pa.RecordBatch:
    """Count the buffered (word, context) pairs and clear the buffer."""
    pairs = np.concatenate(pending)
    pending.clear()
    pairs.sort()
    bounds = run_bounds(pairs)
    pairs = pairs[bounds[:-1]]
    counts = np.diff(bounds).astype("<u4")
    words = (pairs >> 16).astype(np.int32)
    bounds = run_bounds(words)
    columns = [
        words[bounds[:-1]],
        to_binary_array(pairs.astype("<u2"), bounds),
        to_binary_array(counts, bounds),
    ]
    return pa.record_batch(columns, ["word", "contexts", "counts"])


def _rows(
    batches: Batches, count_type: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        contexts, offsets = flat(batch["contexts"], "<u2")
        counts, _ = flat(batch["counts"], count_type)
        for word, (start, end) in zip(
            batch["word"].to_pylist(), pairwise(offsets.tolist())
        ):
            yield word, contexts[start:end], counts[start:end]


def _merge_context_batches(
    count_type: str, batches: Batches
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"word": pa.int32(), "contexts": pa.binary(), "counts": pa.binary()}
    )
    merged = []
    for word, partial_rows in groupby(_rows(batches, count_type), itemgetter(0)):
        totals = np.zeros(2 * MAX_WORDS, "<i8")
        for _, contexts, counts in partial_rows:
            totals[contexts] += counts
        seen_contexts = np.flatnonzero(totals > 0).astype("<u2")
        merged.append(
            {
                "word": word,
                "contexts": seen_contexts.tobytes(),
                "counts": totals[seen_contexts].tobytes(),
            }
        )
        if len(merged) == 100:
            yield pa.RecordBatch.from_pylist(merged, schema)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, schema)


def _count_contexts_by_class(
    classes: np.ndarray, n_classes: int, contexts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Count how often each class follows the word and how often it precedes it."""
    return np.bincount(
        2 * classes[contexts >> 1] + (contexts & 1), counts, 2 * n_classes
    ).reshape(-1, 2)


def _build_clustering(
    contexts: DataFrame, classes: np.ndarray, n_classes: int
) -> Clustering:
    def count_class_bigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros((n_classes, n_classes))
        for word, *context_arrays in _rows(batches, "<i8"):
            partial_counts[classes[word]] += _count_contexts_by_class(
                classes, n_classes, *context_arrays
            )[:, 0]
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_counts),
                "n": partial_counts[partial_counts > 0],
            }
        )

    cells = (
        contexts.mapInArrow(count_class_bigrams, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .collect()
    )
    bigrams = np.zeros((n_classes, n_classes))
    bigrams.flat[[cell for cell, _ in cells]] = [n for _, n in cells]
    return Clustering(classes, bigrams)


def _choose_classes(now: Clustering, moving: np.ndarray, batches: Batches) -> Batches:
    moves = []
    for word, contexts, counts in _rows(batches, "<i8"):
        if moving[word]:
            current_class = now.classes[word]
            self_count = counts[contexts == 2 * word].sum()
            context_counts = _count_contexts_by_class(
                now.classes, len(now.bigrams), contexts, counts
            )
            context_counts[current_class] -= self_count
            moves.append(
                (
                    word,
                    compute_move_gains(
                        now.bigrams, current_class, context_counts, self_count
                    ).argmax(),
                )
            )
    yield pa.record_batch(
        list(np.array(moves, np.int64).reshape(-1, 2).T), ["word", "class"]
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
