"""A class-based bigram language model (Brown et al., 1992) for scoring documents by perplexity.

P(word | previous) = P(class | previous class) * P(word | class), both with additive smoothing.
Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.

Word counts are exact, and classes are assigned by exchange clustering. Frequent words are
clustered individually. Rare words have too few contexts to cluster reliably, so they are bucketed
by suffix and clustered per bucket, which also assigns a class to out-of-vocabulary words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    log10,
    monotonically_increasing_id,
)

from candlemill.llm.batches import (
    Batches,
    rebatch_by_size,
    flat,
    mix64,
    lengths_to_offsets,
    split_words,
)
from candlemill.llm.corpus import collect_most_frequent, select_texts
from candlemill.llm.exchange import (
    CONTEXT_SCHEMA,
    MAX_WORDS,
    cluster_words,
    count_contexts,
    merge_contexts,
)
from candlemill.llm.scratch import scratch
from candlemill.sources.workspace import stage_as_parquet

SMOOTHING_COUNT = 0.5

_END_TOKEN = b""
_SUFFIX_BUCKETS = 2_048
_SUFFIX_BYTES = 3
_MAX_BROADCAST_WORD_LENGTH = 32
_BATCH_BYTES = 6 << 20


class Lexicon(NamedTuple):
    """The most frequent words and their counts.

    Each of the first ``clustered`` words is its own clustering unit.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's clustering unit and count. Words not in the lexicon have count 0."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        has_own_unit = (ranks >= 0) & (ranks < self.clustered)
        units = np.where(has_own_unit, ranks, self.clustered + _hash_suffixes(words))
        return units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``vocabulary`` is a table of every training ``word`` and its count ``n``."""

    vocabulary: DataFrame
    lexicon: Broadcast
    classes: np.ndarray
    transitions: np.ndarray
    class_weights: np.ndarray
    n_tokens: int
    n_words: int


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    rounds: int = 8,
    clustered_words: int = 8_192,
    broadcast_words: int = 250_000,
) -> ClassModel:
    """Fit the model on all tokens of all rows, including duplicate rows.

    Ties in word frequency are broken lexicographically. ``broadcast_words`` limits how many word
    counts are broadcast to tasks; the rest are looked up with a join.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs)
    n_units = clustered_words + _SUFFIX_BUCKETS
    if n_units > MAX_WORDS or clustered_words > broadcast_words:
        raise ValueError("clustered_words is too large")
    with scratch(spark) as materialize:
        counts_df = texts_df.mapInArrow(_count_words, "word binary, n long")
        vocabulary_df = stage_as_parquet(
            counts_df.groupBy("word").agg(F.sum("n").alias("n"))
        )
        n_tokens, n_words = vocabulary_df.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        short_words_df = vocabulary_df.filter(
            length("word") <= _MAX_BROADCAST_WORD_LENGTH
        )
        top_words = collect_most_frequent(short_words_df, "word", broadcast_words)
        lexicon = spark.sparkContext.broadcast(
            (
                top_words["word"].combine_chunks(),
                top_words["n"].to_numpy(),
                clustered_words,
            )
        )
        contexts_df = texts_df.mapInArrow(
            partial(_count_contexts, lexicon), CONTEXT_SCHEMA
        )
        contexts_df = materialize(merge_contexts(contexts_df, n_tokens))
        classes, bigrams = cluster_words(contexts_df, n_units, n_classes, rounds)

    words_per_unit = _count_words_per_unit(vocabulary_df, lexicon, n_units)
    # Each suffix bucket reserves one extra entry for out-of-vocabulary words.
    unit_vocab_sizes = words_per_unit + (np.arange(n_units) >= clustered_words)
    weights = bigrams.sum(axis=1) + SMOOTHING_COUNT * np.bincount(
        classes, unit_vocab_sizes, n_classes
    )
    smoothed = bigrams + n_classes * weights / weights.sum()
    transitions = smoothed / smoothed.sum(axis=1, keepdims=True)
    return ClassModel(
        vocabulary_df, lexicon, classes, transitions, weights, n_tokens, n_words
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``score`` and ``perplexity`` for each row.

    ``score`` is the text's log10 probability. ``base_score`` is a baseline from a unigram model
    with the same smoothing. Empty text consists of the end-of-text token only, and duplicate rows
    are scored separately.

    Null text is treated as empty, rows with a null id are dropped, extra columns are ignored, and
    empty input produces empty output.
    """
    schema = (
        "doc_id long, n_tokens long, n_known long, of_classes double, of_words double"
    )
    class_factors = model.transitions / np.maximum(model.class_weights, SMOOTHING_COUNT)
    score_fn = partial(_score_batches, model.lexicon, model.classes, class_factors)
    with scratch(docs.sparkSession) as materialize:
        scored_df = select_texts(docs).mapInArrow(
            score_fn, f"{schema}, rare array<binary>"
        )
        scored_df = materialize(
            scored_df.withColumn("row", monotonically_increasing_id())
        )
        # Words missing from the broadcast lexicon were scored as out-of-vocabulary. Each word's
        # count is an independent factor in the probability, so it can be corrected with a join.
        rare_words_df = scored_df.selectExpr("row", "explode(rare) AS word")
        corrections_df = rare_words_df.join(
            model.vocabulary.hint("shuffle_hash"), "word"
        ).groupBy("row")
        corrections_df = corrections_df.agg(
            count("*").alias("n_rare"),
            F.sum(log10(1 + col("n") / SMOOTHING_COUNT)).alias("gain"),
        )
        joined_df = stage_as_parquet(
            scored_df.drop("rare").join(corrections_df, "row", "left").fillna(0)
        )
    word_score = col("of_words") + col("gain")
    log_normalizer = math.log10(model.n_tokens + SMOOTHING_COUNT * (model.n_words + 1))
    return joined_df.select(
        "doc_id",
        "n_tokens",
        expr("n_known + n_rare AS n_known"),
        (word_score - col("n_tokens") * log_normalizer).alias("base_score"),
        (word_score + col("of_classes")).alias("score"),
    ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flat(words)
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(words), np.uint64)
    for from_end in range(1, _SUFFIX_BYTES + 1):
        has_byte = lengths >= from_end
        suffixes[has_byte] = (
            suffixes[has_byte] << 8 | data[offsets[1:][has_byte] - from_end]
        )
    return (mix64(suffixes) % _SUFFIX_BUCKETS).view(np.int64)


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's token dictionary, its concatenated token ids and per-text token counts."""
    words, offsets = split_words(batch["text"])
    token_ids = np.insert(words.indices.to_numpy(), offsets[1:], len(words.dictionary))
    return (
        pa.concat_arrays([words.dictionary, pa.array([_END_TOKEN])]),
        token_ids,
        np.diff(offsets) + 1,
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for dictionary, token_ids, _ in map(
        _tokenize_batch, rebatch_by_size(batches, "text", _BATCH_BYTES)
    ):
        yield pa.record_batch({"word": dictionary, "n": np.bincount(token_ids)})


def _count_contexts(shared: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(*shared.value)
    tokenized = map(_tokenize_batch, rebatch_by_size(batches, "text", _BATCH_BYTES))
    return count_contexts(
        lexicon.look_up(dictionary)[0][token_ids]
        for dictionary, token_ids, _ in tokenized
    )


def _count_words_per_unit(
    vocabulary_df: DataFrame, shared: Broadcast, n_units: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_units, np.int64)
        words, frequencies, n_clustered = shared.value
        lexicon = Lexicon(words[:n_clustered], frequencies[:n_clustered], n_clustered)
        for batch in batches:
            counts += np.bincount(lexicon.look_up(batch["word"])[0], minlength=n_units)
        yield pa.record_batch({"unit": np.arange(n_units), "n": counts})

    partial_counts_df = vocabulary_df.select("word").mapInArrow(
        count_partition, "unit long, n long"
    )
    totals = partial_counts_df.groupBy("unit").sum("n").toArrow()
    return np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=n_units
    )


def _score_batches(
    shared: Broadcast, class_of_unit: np.ndarray, steps: np.ndarray, batches: Batches
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(*shared.value)
    end_class = class_of_unit[lexicon.look_up(pa.array([_END_TOKEN]))[0]]
    for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
        dictionary, token_ids, lengths = _tokenize_batch(batch)
        units, counts = lexicon.look_up(dictionary)
        classes = class_of_unit[units][token_ids]
        offsets = lengths_to_offsets(lengths)
        class_scores = np.log10(steps[np.append(end_class, classes[:-1]), classes])
        word_scores = np.log10(counts + SMOOTHING_COUNT)[token_ids]
        rare_idx = np.flatnonzero((counts == 0)[token_ids])
        rare_offsets = np.searchsorted(rare_idx, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_known": lengths - np.diff(rare_offsets),
                "of_classes": np.add.reduceat(class_scores, offsets[:-1]),
                "of_words": np.add.reduceat(word_scores, offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, dictionary.take(token_ids[rare_idx])
                ),
            }
        )
