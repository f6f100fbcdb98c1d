"""Test suffix sorting and repeated-span removal against naive sorting and n-gram counting."""

import hashlib
import random
from bisect import bisect_left
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries, repeated_spans
from candlemill.llm.batches import lengths_to_offsets
from candlemill.llm.repeated_spans import remove_spans, drop_repeated_spans
from candlemill.llm.stretches import StretchPartitioner
from candlemill.llm.suffix_sort import rank_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_prose,
    load_sample_texts,
)


def reference_span_removal(texts, length):
    """Yield the remaining bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    ngram_hashes = [
        [hash(b[pos : pos + length]) for pos in range(len(b) - length + 1)]
        for b in encoded
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for data, doc_hashes in zip(encoded, ngram_hashes):
        is_repeated = np.zeros(len(data), bool)
        for pos in [
            pos for pos, ngram_hash in enumerate(doc_hashes) if counts[ngram_hash] > 1
        ]:
            is_repeated[pos : pos + length] = True
        yield np.frombuffer(data, np.uint8)[~is_repeated].tobytes(), (
            np.diff(is_repeated, prepend=0) == 1
        ).sum()


def reference_passages(texts, length):
    """Yield the repeated passages of each text as (start, end) word offsets."""
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    ngram_hashes = [
        [hash(w[pos : pos + length]) for pos in range(len(w) - length + 1)]
        for w in tokenized
    ]
    counts = Counter(
        ngram_hash for doc_hashes in ngram_hashes for ngram_hash in doc_hashes
    )
    for words, doc_hashes in zip(tokenized, ngram_hashes):
        is_repeated = np.zeros(len(words), bool)
        for pos in [
            pos for pos, ngram_hash in enumerate(doc_hashes) if counts[ngram_hash] > 1
        ]:
            is_repeated[pos : pos + length] = True
        yield list(
            batched(
                np.flatnonzero(np.diff(is_repeated, prepend=0, append=0)).tolist(), 2
            )
        )


def run_span_removal(spark, texts, length):
    docs = make_numbered_documents(spark, texts)
    rows = collect_sorted_by_id(
        remove_spans(docs, repeated_spans.find_repeated_spans(docs, length))
    )
    return [(row.kept_bytes, row.n_spans) for row in rows]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 12, b"a" * 30]), max_size=25
    ),
    st.integers(1, 70),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(fragments, depth, n_buckets):
    text = b"".join(fragments)
    starts = np.arange(max(len(text) - depth + 1, 0))
    keys = [(pos % n_buckets, text[pos : pos + depth]) for pos in starts]
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8), starts, starts % n_buckets, depth
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_removes_repeats_of_at_least_400_bytes_within_document_boundaries(spark):
    rng = random.Random(0)
    at_threshold, below_threshold, cross_doc = (
        "".join(rng.choices("abcdef", k=n)) for n in (400, 399, 500)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        cross_doc[:250],
        cross_doc[250:],
        cross_doc,
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "z" * 300_000,
        "tick tock " * 500,
        generate_prose(1, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_prose(2, 35_000)} and more",
        f"more and {generate_prose(2, 35_000)}",
    ]
    actual = run_span_removal(spark, texts, 400)
    assert actual == list(reference_span_removal(texts, 400))
    assert [n_spans for _, n_spans in actual[:9]] == [1, 1, 0, 0, 0, 0, 0, 0, 1]


@pytest.mark.parametrize("length", [1, 9, 60])
def test_splitting_skewed_buckets_preserves_results(
    spark, in_small_pieces, monkeypatch, length
):
    monkeypatch.setattr(repeated_spans, "_SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(repeated_spans, "_CROWDED_IN_SAMPLE", 2)
    rng = random.Random(length)
    passage = generate_prose(0, 15)
    fragments = [passage, passage[:70], "é", "a", "b", "ab" * 20, "c" * 35]
    texts = [
        "".join(rng.choices(fragments, k=4)) + generate_prose(n % 50, 8)
        for n in range(80)
    ]
    assert run_span_removal(spark, texts, length) == list(
        reference_span_removal(texts, length)
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    texts = [
        f"{generate_prose(n, 60)} {generate_prose(-1, 90)} {generate_prose(n + 500, 60)}".encode()
        for n in range(300)
    ]
    batch = np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )

    def get_bucket_sizes(levels):
        return Counter(
            bucket for bucket, _ in {pair for *_, b, c in levels for pair in zip(b, c)}
        )

    initial_sizes = get_bucket_sizes(StretchPartitioner(400).at_every_level(*batch))
    skewed_buckets = np.array(
        [bucket for bucket, size in initial_sizes.items() if size > 10]
    )
    assert max(initial_sizes.values()) > 250
    assert (
        max(
            get_bucket_sizes(
                StretchPartitioner(400).deal(*batch, np.sort(skewed_buckets))
            ).values()
        )
        <= 10
    )


def test_removal_respects_utf8_boundaries_and_ignores_duplicate_rows(spark):
    rows = [(1, "aé repeat éb"), (2, "cĩ repeat èd"), *[(3, "only in one row")] * 2]
    expected = make_documents(spark, [(1, "ab"), (2, "cd"), *rows[2:]])
    assert collect_sorted_by_id(
        drop_repeated_spans(make_documents(spark, rows), 8)
    ) == collect_sorted_by_id(expected)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_repeated_passages_match_reference(spark, in_small_pieces, monkeypatch, length):
    monkeypatch.setattr(repeated_spans, "_SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(repeated_spans, "_CROWDED_IN_SAMPLE", 2)
    at_threshold = generate_prose(-2, length)
    below_threshold = generate_prose(-3, length - 1)
    texts = [
        f"a{n} {at_threshold} b{n} {below_threshold} c{n} {generate_prose(n % 250, 9)}"
        for n in range(300)
    ]
    texts += [
        "x " * length,
        "y " * (length + 1),
        *EDGE_CASE_TEXTS,
        generate_prose(-4, 40_000),
        generate_prose(-4, 35_000),
    ]
    docs = make_documents(
        spark, [*enumerate(texts), (60, texts[60]), (None, texts[61])]
    )
    rows = collect_sorted_by_id(repeated_spans.find_repeated_passages(docs, length))
    assert [(row.doc_id, row.passages) for row in rows] == [
        (doc_id, spans)
        for doc_id, spans in enumerate(reference_passages(texts, length))
        if spans
    ]


def test_report_counts_passages_below_removal_threshold(spark, tmp_path):
    letters = random.Random(0).choices("abcdef", k=99)
    at_threshold = " ".join(letters[:50])
    below_threshold = " ".join(letters[50:])
    above_threshold = " ".join(f"w{n}" for n in range(60))
    shared_passages = [
        at_threshold,
        at_threshold.upper().replace(" ", "\n "),
        above_threshold,
        f"{at_threshold} and {above_threshold}",
    ]
    shared_passages += [below_threshold, below_threshold]
    texts = [
        f"{generate_prose(n, 30)} {text} {generate_prose(n + 10, 30)}"
        for n, text in enumerate(shared_passages)
    ]
    make_numbered_documents(spark, [*texts, None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_by_id(queries.repeated_span_report(spark, str(tmp_path)))
    assert [(row.n_removed, row.n_spans) for row in rows] == [(0, 0)] * 7
    assert [row.n_passage_words for row in rows] == [50, 50, 60, 110, 0, 0, 0]
    assert [row.n_passages for row in rows] == [1, 1, 1, 2, 0, 0, 0]


def test_sample_corpus_report_matches_reference(spark, sample_corpus):
    texts = load_sample_texts(sample_corpus)
    sizes = [len(text.encode()) for text in texts]
    passages = list(reference_passages(texts, 50))
    assert collect_sorted_by_id(queries.repeated_span_report(spark, sample_corpus)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        + (sum(end - start for start, end in passages[doc_id]), len(passages[doc_id]))
        for doc_id, (kept_bytes, n_spans) in enumerate(
            reference_span_removal(texts, 400)
        )
    ]


def test_handles_empty_input(spark):
    assert drop_repeated_spans(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_empty_or_blank_input_has_no_passages(spark, texts):
    assert (
        repeated_spans.find_repeated_passages(
            make_documents(spark, enumerate(texts))
        ).count()
        == 0
    )
