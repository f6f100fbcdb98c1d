"""Correlations of daily returns within peer groups, and the clusters derived from them.

Each group is split into tiles of instruments, and each tile pair is correlated using matrix
products. This spreads a large group over many tasks and avoids materializing a row per pair and day.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.components import connected_components
from candlemill.operators.daily import daily_returns
from candlemill.operators.kernels import register_pickle_by_value
from candlemill.operators.lookup import join_lookup
from candlemill.sources.workspace import checkpoint_result

register_pickle_by_value(__name__)

MIN_COMMON_DAYS = 30
TILE_SIZE = 256

# Below this fraction of the sum of squares, a one-pass variance loses too much precision.
_UNSTABLE_VARIANCE_THRESHOLD = 1e-4


class _CorrelatedPairs(NamedTuple):
    """Instrument pairs, stored as indices into ``symbols``, which is sorted in byte order."""

    symbols: pa.ChunkedArray
    first: np.ndarray
    second: np.ndarray
    day_count: np.ndarray
    correlation: np.ndarray


def peer_correlations(
    bars: DataFrame,
    instruments: DataFrame,
    fewest_days: int = MIN_COMMON_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of each peer pair over the days both have a return."""

    def build_correlation_table(
        group_id: pa.Scalar, pairs: _CorrelatedPairs
    ) -> pa.Table:
        return pa.table(
            {
                "symbol_a": pairs.symbols.take(pairs.first),
                "symbol_b": pairs.symbols.take(pairs.second),
                "peer_group_id": pa.repeat(group_id, len(pairs.first)),
                "day_count": pairs.day_count.astype(np.int64),
                "correlation": pa.array(pairs.correlation, from_pandas=True),
            }
        )

    schema = (
        "symbol_a string, symbol_b string, peer_group_id bigint, day_count bigint, "
        "correlation double"
    )
    return _correlate_peer_tiles(
        bars, instruments, fewest_days, tile_size, build_correlation_table, schema
    )


def correlation_clusters(
    bars: DataFrame,
    instruments: DataFrame,
    threshold: float = 0.5,
    fewest_days: int = MIN_COMMON_DAYS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster instruments into connected components of peers correlated above ``threshold``.

    Each tile pair emits one edge per instrument rather than one per correlated pair.
    """

    def build_edge_table(_group_id: pa.Scalar, pairs: _CorrelatedPairs) -> pa.Table:
        is_edge = pairs.correlation > threshold
        roots = _find_component_roots(
            len(pairs.symbols), pairs.first[is_edge], pairs.second[is_edge]
        )
        return pa.table({"node": pairs.symbols, "other": pairs.symbols.take(roots)})

    schema = "node string, other string"
    edges = _correlate_peer_tiles(
        bars, instruments, fewest_days, tile_size, build_edge_table, schema
    )
    roots = connected_components(edges).withColumnRenamed("node", "symbol")
    members = instruments.join(roots, "symbol", "left")
    members = checkpoint_result(
        members.selectExpr("symbol", "coalesce(root, symbol) AS cluster_symbol")
    )
    cluster_sizes = aggregate_by(members, ["cluster_symbol"], cluster_size="count(*)")
    return join_lookup(members, cluster_sizes, ["cluster_symbol"], spread_by="symbol")


def _correlate_peer_tiles(
    bars: DataFrame,
    instruments: DataFrame,
    fewest_days: int,
    tile_size: int,
    build_output: Callable[[pa.Scalar, _CorrelatedPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Correlate every tile pair in each peer group and pass the results to ``build_output``."""
    peers = instruments.where("peer_group_id IS NOT NULL").select(
        "symbol", "peer_group_id"
    )
    tile_counts = aggregate_by(
        peers, ["peer_group_id"], tiles=f"int(ceil(count(*) / {tile_size}))"
    )
    peers = join_lookup(peers, tile_counts, ["peer_group_id"], spread_by="symbol")
    histories = aggregate_by(
        daily_returns(bars),
        ["symbol"],
        returns="collect_list(struct(unix_date(bar_date) AS day, day_return))",
    ).where(f"size(returns) >= {fewest_days}")
    tiled = with_derived_columns(
        histories.join(peers, "symbol"), tile="pmod(hash(symbol), tiles)"
    )
    tiled = with_derived_columns(tiled, partner="explode(sequence(0, tiles - 1))")
    tiled = with_derived_columns(
        tiled, low_tile="least(tile, partner)", high_tile="greatest(tile, partner)"
    )

    def correlate_tile_pair(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        group_id, low_tile, high_tile = key
        members = members.sort_by("symbol")
        tile_ids = members["tile"].to_numpy()
        left, right = (
            np.flatnonzero(tile_ids == tile.as_py()) for tile in (low_tile, high_tile)
        )
        pair_stats = _correlate(
            _build_return_matrix(members["returns"]), left, right, fewest_days
        )
        return build_output(group_id, _CorrelatedPairs(members["symbol"], *pair_stats))

    return tiled.groupBy("peer_group_id", "low_tile", "high_tile").applyInArrow(
        correlate_tile_pair, schema
    )


def _build_return_matrix(histories: pa.ChunkedArray) -> np.ndarray:
    """Build an instrument-by-day matrix of returns, with NaN for missing values."""
    return_lists = histories.combine_chunks()
    entries = return_lists.flatten()
    days, day_indices = np.unique(entries.field("day").to_numpy(), return_inverse=True)
    matrix = np.full((len(return_lists), len(days)), np.nan)
    matrix[return_lists.value_parent_indices().to_numpy(), day_indices] = entries.field(
        "day_return"
    )
    return matrix


def _correlate(
    returns: np.ndarray, left: np.ndarray, right: np.ndarray, fewest_days: int
) -> tuple[np.ndarray, ...]:
    """Return indices, day counts and correlations of left/right pairs with enough common days."""
    has_return = (~np.isnan(returns)).astype(float)
    values = np.nan_to_num(returns)
    common_days = has_return[left] @ has_return[right].T
    pair_mask = common_days >= fewest_days
    if np.array_equal(left, right):
        pair_mask = np.triu(pair_mask, k=1)

    def sum_products(left_values: np.ndarray, right_values: np.ndarray) -> np.ndarray:
        return (left_values[left] @ right_values[right].T)[pair_mask]

    day_counts = common_days[pair_mask]
    sum_x = sum_products(values, has_return)
    sum_y = sum_products(has_return, values)
    sum_xx = sum_products(values**2, has_return)
    sum_yy = sum_products(has_return, values**2)
    sq_dev_x = sum_xx - sum_x**2 / day_counts
    sq_dev_y = sum_yy - sum_y**2 / day_counts
    with np.errstate(divide="ignore", invalid="ignore"):
        covariance = sum_products(values, values) - sum_x * sum_y / day_counts
        correlation = covariance / np.sqrt(sq_dev_x * sq_dev_y)

    rows, columns = np.nonzero(pair_mask)
    x, y = left[rows], right[columns]
    is_unstable = (sq_dev_x <= _UNSTABLE_VARIANCE_THRESHOLD * sum_xx) | (
        sq_dev_y <= _UNSTABLE_VARIANCE_THRESHOLD * sum_yy
    )
    for i in np.flatnonzero(is_unstable):
        correlation[i] = _stable_correlation(returns[[x[i], y[i]]])
    return np.minimum(x, y), np.maximum(x, y), day_counts, correlation


def _stable_correlation(pair_returns: np.ndarray) -> float:
    common_returns = pair_returns[:, ~np.isnan(pair_returns).any(axis=0)]
    return (
        np.corrcoef(common_returns)[0, 1]
        if np.ptp(common_returns, axis=1).all()
        else np.nan
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots
