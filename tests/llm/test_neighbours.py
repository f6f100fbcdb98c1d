"""Test multi-index hashing and nearest-neighbour search against a brute-force scan."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from candlemill.llm import queries
from candlemill.llm.multi_index import MultiIndex, learn_rotation
from candlemill.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.corpora import with_colliding_columns


def make_embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return with_colliding_columns(df.coalesce(2))


def brute_force_neighbours(vectors, k):
    for query_id in range(0, len(vectors), 20):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        )


def compute_recall(results, vectors):
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, 20)
    }
    assert len(results) == len(expected)
    return len({(row.query_id, row.vec_id) for row in results} & expected) / len(
        expected
    )


def test_probing_returns_exactly_the_codes_within_hamming_radius():
    rng = np.random.default_rng(0)
    codes = np.packbits(rng.random((3_000, 128)) < rng.random((3_000, 1)), axis=1)
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    retrieved = []
    for radius, row_indices in MultiIndex(codes).rings(codes[0]):
        retrieved += row_indices.tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
    assert len(retrieved) == len(codes)


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(8, 64)).repeat(50, axis=0) + 0.1 * rng.normal(
        size=(400, 64)
    )
    learned = learn_rotation(sample, 64)
    baseline = learn_rotation(sample[:0], 64)
    assert learned @ learned.T == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(sample @ learned).sum() > 1.1 * np.abs(sample @ baseline).sum()


def test_recall_on_sample_embeddings(spark, sample_corpus):
    table = pq.read_table(f"{sample_corpus}/embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_embeddings(spark, sample_corpus).collect()
    assert compute_recall(results, np.stack(table["embedding"].to_numpy())) >= 0.95


def test_sharded_search_handles_unnormalized_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 24)) + rng.normal(1, 1, (10, 24)).repeat(
        300, axis=0
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (3_000, 1))).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, sample_size=500)
    query_df = embeddings_df.filter("vec_id % 20 = 0")
    shard_options = {"shard_rows": 1_000, "block_queries": 80}
    assert (
        compute_recall(
            find_nearest_neighbours(index, query_df, **shard_options).collect(), vectors
        )
        >= 0.95
    )
    exact_results = sorted(
        find_nearest_neighbours(
            index, query_df, slack=math.inf, **shard_options
        ).collect()
    )
    assert np.array(exact_results) == pytest.approx(
        np.array(list(brute_force_neighbours(vectors, 20))), rel=1e-12
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 1.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    embeddings_df = make_embeddings(
        spark,
        [*valid_rows, *zip(range(20, 200, 20), invalid_vectors), (None, [9.0, 9.0])],
    )
    results = find_nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
    ).collect()
    assert sorted(results) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


def test_handles_empty_input(spark):
    embeddings_df = make_embeddings(spark, [])
    assert (
        find_nearest_neighbours(build_index(embeddings_df), embeddings_df).count() == 0
    )
