"""Test exchange clustering and the class model against reference calculations and held-out text."""

import random
import zlib
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm import queries
from candlemill.llm.class_model import Lexicon, fit_class_model, score_documents
from candlemill.llm.exchange import Clustering, compute_move_gains
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_prose,
    load_sample_texts,
)

PARTS_OF_SPEECH = (
    ["the", "a", "my"],
    ["cat", "dog", "owl", "fox", "hen"],
    ["ran", "sat", "hid"],
)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(0)
    texts = [" ".join(map(rng.choice, PARTS_OF_SPEECH * 12)) for _ in range(100)]
    return [*texts, *EDGE_CASE_TEXTS, "w" * 100]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    docs = make_numbered_documents(spark, training_texts)
    with patch("candlemill.llm.exchange._TOKENS_PER_SHARE", 1_000):
        return fit_class_model(
            docs, n_classes=5, rounds=6, clustered_words=12, broadcast_words=15
        )


def get_word_classes(model, words):
    return model.classes[Lexicon(*model.lexicon.value).look_up(pa.array(words))[0]]


def test_move_gains_match_likelihood_deltas():
    rng = np.random.default_rng(0)
    word_ids = rng.integers(0, 9, 500)
    classes = np.arange(9) % 4
    word_bigrams = np.zeros((9, 9))
    np.add.at(word_bigrams, (np.roll(word_ids, 1), word_ids), 1)

    def make_clustering(first_word_class):
        membership = np.eye(4)[[first_word_class, *classes[1:]]]
        return Clustering(classes, membership.T @ word_bigrams @ membership)

    neighbor_counts = (
        np.eye(4)[classes[1:]].T @ np.c_[word_bigrams[0, 1:], word_bigrams[1:, 0]]
    )
    gains = compute_move_gains(
        make_clustering(0).bigrams, 0, neighbor_counts, word_bigrams[0, 0]
    )
    likelihoods = np.array(
        [make_clustering(class_id).likelihood() for class_id in range(4)]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_no_class_mixes_parts_of_speech(model):
    class_sets = [
        set(get_word_classes(model, [word.encode() for word in words]))
        for words in PARTS_OF_SPEECH
    ]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_scores_match_count_based_reference(spark, model, training_texts):
    train_tokens = [token for text in training_texts for token in tokens_of(text)]
    counts = Counter(train_tokens)
    n_classes = len(model.class_weights)
    bigrams = np.zeros((n_classes, n_classes))
    np.add.at(
        bigrams,
        (
            np.roll(get_word_classes(model, train_tokens), 1),
            get_word_classes(model, train_tokens),
        ),
        1,
    )
    weights = np.bincount(
        get_word_classes(model, list(counts)),
        [n + 0.5 for n in counts.values()],
        n_classes,
    )
    weights += 0.5 * np.bincount(model.classes[12:], minlength=n_classes)
    transition_probs = (bigrams + n_classes * weights / weights.sum()) / (
        bigrams.sum(axis=1)[:, None] + n_classes
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "The CAT sat",
        "sat cat the",
        "w" * 100,
        "words " + generate_prose(0, 30_000),
    ]
    rows = collect_sorted_by_id(
        score_documents(make_numbered_documents(spark, texts), model)
    )
    for row, tokens in zip(rows, map(tokens_of, texts), strict=True):
        transitions = zip(pairwise(get_word_classes(model, [b"", *tokens])), tokens)
        token_probs = [
            transition_probs[a, b] * (counts[token] + 0.5) / weights[b]
            for (a, b), token in transitions
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.score == pytest.approx(np.log10(token_probs).sum())
    assert 10 * rows[-4].perplexity < rows[-3].perplexity


def test_scores_each_duplicate_row(spark, model):
    first, second = score_documents(
        make_documents(spark, [(1, "two words")] * 2), model
    ).collect()
    assert first == second and first.n_known == 3


def test_outperforms_unigram_baseline_on_held_out_documents(spark, sample_corpus):
    tokenized_docs = [tokens_of(text) for text in load_sample_texts(sample_corpus)]
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in range(len(tokenized_docs))
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = collect_sorted_by_id(queries.class_model_scores(spark, sample_corpus))
    for row, tokens, is_held_out in zip(
        rows, tokenized_docs, held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        token_probs = [(counts[token] + 0.5) / smoothed_total for token in tokens]
        assert row.base_score == pytest.approx(np.log10(token_probs).sum(), rel=1e-12)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_handles_empty_training_data(spark):
    model = fit_class_model(make_documents(spark, []), rounds=1)
    assert score_documents(make_documents(spark, []), model).count() == 0
    row = score_documents(make_numbered_documents(spark, ["new words"]), model).first()
    assert (row.n_tokens, row.n_known) == (3, 0) and -100 < row.score < 0
