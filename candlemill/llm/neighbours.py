"""Approximate maximum inner product search, using multi-index hashing of binary codes.

Rows are sharded by a hash of their id, so duplicate vectors cause no skew, and every block of
queries is searched against every shard. Within a shard, a query's Hamming radius is expanded and the
candidates are scored on the original vectors, until a better match is unlikely to lie further out.
The radius thus adapts to the data: small when there are close neighbours, large when there are none.

Vectors that are null, zero, or contain a null or non-finite component are excluded, as are rows with
a null id and vectors whose dimension isn't the most common one. Duplicate ids are resolved by
keeping the smallest embedding. Other columns are ignored, and an empty input returns no rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.llm.batches import Batches, to_binary_array, flat
from candlemill.llm.multi_index import (
    SUBSTRING_BITS,
    MultiIndex,
    compute_binary_codes,
    learn_rotation,
)
from candlemill.operators.kernels import list_column_to_matrix
from candlemill.sources.workspace import stage_as_parquet

_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` valid vectors; ``rows`` has their ``vec_id``, ``embedding`` and ``code``."""

    rows: DataFrame
    rotation: np.ndarray
    size: int


def build_index(
    vectors: DataFrame, bits: int = 128, sample_size: int = 10_000
) -> VectorIndex:
    """Compute each valid vector's binary code, learning the rotation from at most ``sample_size`` rows."""
    if bits <= 0 or bits % 64:
        raise ValueError("bits must be a multiple of 64")
    valid_vectors = stage_as_parquet(_select_valid_vectors(vectors))
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimensions, n_vectors = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)
    sample_key = pmod(xxhash64("vec_id"), lit(n_vectors + 1))
    sample = (
        valid_vectors.filter(sample_key < sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    rotation = learn_rotation(_to_embedding_matrix(sample, dimensions), bits)
    return VectorIndex(
        stage_as_parquet(_with_binary_codes(valid_vectors, rotation)),
        rotation,
        n_vectors,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    slack: float = 0.5,
    shard_rows: int = 1 << SUBSTRING_BITS,
    block_queries: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The row with the query's own id is excluded. Scores are exact, in double precision, and ties go
    to the smaller id. The search stops ``slack`` standard deviations beyond the Hamming distance
    expected from the angle of the k-th best hit; an infinite slack makes the search exact.
    """
    queries = _select_valid_vectors(queries).filter(
        F.size("embedding") == len(index.rotation)
    )
    queries = stage_as_parquet(_with_binary_codes(queries, index.rotation))
    n_shards = max(1, math.ceil(index.size / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_queries))

    def hash_bucket_expr(n_buckets: int) -> str:
        return f"int(pmod(xxhash64(vec_id), {n_buckets}))"

    def all_buckets_expr(n_buckets: int) -> str:
        return f"explode(sequence(0, {n_buckets - 1}))"

    grouped_index = with_derived_columns(
        index.rows, shard=hash_bucket_expr(n_shards), block=all_buckets_expr(n_blocks)
    ).groupBy("shard", "block")
    grouped_queries = with_derived_columns(
        queries, shard=all_buckets_expr(n_shards), block=hash_bucket_expr(n_blocks)
    ).groupBy("shard", "block")
    hits = grouped_index.cogroup(grouped_queries).applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, k, slack),
        "query_id long, vec_id long, score double",
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    top_k = with_derived_columns(hits, rank=rank_expr).filter(f"rank <= {k}")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        _IS_VALID_VECTOR
    )
    return aggregate_by(rows, ["vec_id"], embedding="min(embedding)")


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    return list_column_to_matrix(rows["embedding"], dimensions).astype(np.float64)


def _with_binary_codes(rows: DataFrame, rotation: np.ndarray) -> DataFrame:
    schema = rows.withColumn("code", lit(b"")).schema
    return rows.mapInArrow(partial(_encode_batches, rotation), schema)


def _encode_batches(rotation: np.ndarray, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = compute_binary_codes(
            _to_embedding_matrix(batch, len(rotation)), rotation
        )
        offsets = np.arange(len(batch) + 1) * codes.shape[1]
        yield batch.append_column("code", to_binary_array(codes.ravel(), offsets))


def _unpack_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = flat(rows["code"].combine_chunks())[0].reshape(len(rows), -1)
    return (
        rows["vec_id"].to_numpy(),
        list_column_to_matrix(rows["embedding"], len(rows["embedding"][0])),
        codes,
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, slack: float
) -> pa.Table:
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(query_block):
        ids, vectors, codes = _unpack_vectors(shard)
        multi_index = MultiIndex(codes)
        bits = 8 * codes.shape[1]
        max_norm = math.sqrt(
            np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64).max()
        )
        for query_id, query, code in zip(*_unpack_vectors(query_block)):
            query, (_, top_ids, scores) = query.astype(np.float64), hits[0]
            score_upper_bound = max_norm * np.linalg.norm(query)
            for radius, rows in multi_index.rings(code):
                rows = rows[ids[rows] != query_id]
                top_ids = np.append(top_ids, ids[rows])
                candidate_vectors = vectors.take(rows, axis=0).astype(np.float64)
                scores = np.append(
                    scores, np.einsum("ij,j->i", candidate_vectors, query)
                )
                top_ids, scores = _select_top_k(top_ids, scores, k)
                if len(top_ids) == k and radius >= _reach(
                    scores[-1] / score_upper_bound, bits, slack
                ):
                    break
            hits.append((np.full(len(top_ids), query_id), top_ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        keep_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[keep_mask], scores[keep_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _reach(cosine: float, bits: int, slack: float) -> float:
    """Return the Hamming radius likely to cover every vector with at least this cosine similarity."""
    flip_prob = math.acos(max(-1.0, min(cosine, 1.0))) / math.pi
    return bits * flip_prob + slack * math.sqrt(
        max(bits * flip_prob * (1 - flip_prob), 1)
    )
