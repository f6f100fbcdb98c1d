"""Tests for tiled peer correlations and connected components."""

import random

import numpy as np
import pytest

from candlemill.operators import peers
from candlemill.operators.components import connected_components
from candlemill.queries import market_sql
from candlemill.queries.inputs import read_valid_bars
from candlemill.sources.tables import read_table
from tests.awkward_market import write_tables
from tests.builders import DAY, make_market
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def chained_market(tmp_path_factory):
    """Write one large peer group where each instrument correlates only with its nearest neighbours."""
    rng = np.random.default_rng(5)
    shocks = rng.normal(0, 0.01, (40, 200))
    symbol_ids = rng.permutation(36)
    closes = {
        f"S{symbol_id}": np.exp(shocks[i : i + 3].sum(0).cumsum())
        for i, symbol_id in enumerate(symbol_ids)
    }
    closes |= {
        "flat": [3.0] * 200,
        "doubling": 2.0 ** np.arange(200),
        "brief": [1, 2, 3],
    }
    bars = [row for row in make_market(closes, DAY) if rng.random() > 0.1]
    market_dir = tmp_path_factory.mktemp("chained-market")
    instruments = [
        {"symbol": symbol, "peer_group_id": 1} for symbol in [*closes, "unlisted"]
    ]
    write_tables(market_dir, bars=bars, instruments=instruments)
    return str(market_dir)


@pytest.mark.parametrize(
    ("operator", "statement"),
    [
        (peers.peer_correlations, market_sql.PEER_CORRELATIONS),
        (peers.correlation_clusters, market_sql.CORRELATION_CLUSTERS),
    ],
    ids=["correlations", "clusters"],
)
def test_tiling_peer_group_preserves_all_pairs(
    spark, chained_market, operator, statement
):
    bars = read_valid_bars(spark, chained_market)
    result = operator(
        bars, read_table(spark, chained_market, "instruments"), tile_size=4
    )
    assert_same_rows(result, run_sql(chained_market, statement))


def test_connected_components_map_chain_and_star_graphs_to_min_node(spark):
    chain = random.Random(1).sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    roots = connected_components(spark.createDataFrame(edges, "node long, other long"))
    expected = dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
    assert sorted(map(tuple, roots.collect())) == sorted(expected.items())
