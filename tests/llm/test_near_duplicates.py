"""Test BagMinHash estimates and near-duplicate clustering against a brute-force pairwise reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from candlemill.llm import near_duplicates, queries
from candlemill.llm.bag_minhash import compute_signatures
from candlemill.llm.near_duplicates import drop_near_duplicates, find_duplicate_classes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    make_numbered_documents,
    generate_prose,
    load_sample_texts,
)


def reference_clusters(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    bags = [
        Counter(
            tuple(doc_words[pos : pos + 5]) for pos in range(max(len(doc_words) - 4, 1))
        )
        for doc_words in words
    ]
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    cluster_ids = np.arange(len(texts))
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        overlap = sum(
            min(bags[a][key], bags[b][key]) for key in bags[a].keys() & bags[b].keys()
        )
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            cluster_ids[cluster_ids == cluster_ids[[a, b]].max()] = cluster_ids[
                [a, b]
            ].min()
    return cluster_ids.tolist()


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def signed(bags, signature_length):
    elements = np.array([element for bag in bags for element in bag], np.uint64)
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return compute_signatures(
        elements, weights, np.array([len(bag) for bag in bags]), signature_length
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ({1: 1}, {1: 3}),
        ({1: 5, 2: 7}, {1: 6, 2: 2, 3: 1}),
        ({1: 1_000_000, 2: 3}, {1: 700_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    jaccard = (Counter(first) & Counter(second)).total() / (
        Counter(first) | Counter(second)
    ).total()
    match_rate = np.equal(*signed([first, second], 8_192)).mean()
    assert abs(match_rate - jaccard) <= 4 * (jaccard * (1 - jaccard) / 8_192) ** 0.5


def test_union_signature_is_elementwise_min_across_weight_scales():
    bags = [{element: 1 + element**3} for element in range(40)]
    union = {element: weight for bag in bags for element, weight in bag.items()}
    assert np.array_equal(signed(bags, 64).min(axis=0), signed([union], 64)[0])


def test_clusters_match_reference_with_skewed_buckets(spark, in_small_pieces):
    chain = [generate_prose(1, 120)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], step, 2))
    variants_without_original = [
        apply_random_edits(generate_prose(2, 150), seed, 2) for seed in range(40)
    ]
    templated = [
        f"{generate_prose(3, 80)} {generate_prose(100 + n, 6 + n % 20)}"
        for n in range(40)
    ]
    texts = [
        *chain,
        *variants_without_original,
        *templated,
        *[generate_prose(4, 30)] * 30,
    ]
    random.Random(0).shuffle(texts)
    rows = collect_sorted_by_id(
        find_duplicate_classes(make_numbered_documents(spark, texts), tile_side=8)
    )
    assert [row.class_id for row in rows] == reference_clusters(texts)


def test_templated_pages_skip_pairwise_comparison(spark):
    texts = [f"{generate_prose(0, 170)} {generate_prose(n, 30)}" for n in range(1, 300)]
    original_fn = near_duplicates._outsider_tiles
    with patch.object(
        near_duplicates, "_outsider_tiles", wraps=original_fn
    ) as second_pass_spy:
        rows = collect_sorted_by_id(
            find_duplicate_classes(make_numbered_documents(spark, texts))
        )
    assert [row.class_id for row in rows] == list(range(len(texts)))
    assert second_pass_spy.call_args.args[0].isEmpty()


def test_clustering_handles_edge_cases_weights_and_threshold_boundary(spark):
    words = generate_prose(1, 104).split()
    long_text = generate_prose(2, 60_000)
    boundary_texts = [" ".join(words), " ".join(words[:84]), " ".join(words[-83:])]
    texts = [*boundary_texts, "la " * 100, "LA " * 90, "la " * 50]
    texts += [long_text, apply_random_edits(long_text, 0, 9), *EDGE_CASE_TEXTS]
    actual = [
        row.class_id
        for row in collect_sorted_by_id(
            find_duplicate_classes(make_numbered_documents(spark, texts))
        )
    ]
    assert actual == reference_clusters(texts)
    assert actual[:12] == [0, 0, 2, 3, 3, 5, 6, 6, 8, 8, 8, 8]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    docs = make_documents(
        spark,
        [
            (5, apply_random_edits(text, 0, 1)),
            (3, text),
            (9, other_text),
            (9, other_text),
            (4, text),
        ],
    )
    expected = make_documents(spark, [(3, text), (9, other_text)])
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == collect_sorted_by_id(
        expected
    )


def test_sample_corpus_clusters_match_reference(spark, sample_corpus):
    rows = collect_sorted_by_id(queries.near_duplicate_classes(spark, sample_corpus))
    assert [row.class_id for row in rows] == reference_clusters(
        load_sample_texts(sample_corpus)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
