"""Test market states, GARCH, regimes and pattern search against brute force or ground truth."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.models.market_states import market_states
from candlemill.models.patterns import find_similar_patterns
from candlemill.models.volatility_regimes import detect_volatility_regimes
from candlemill.queries import inputs_sql, models
from candlemill.queries.inputs import read_valid_bars
from tests.builders import DAY, MONDAY, make_valid_bars_df, make_market, make_series
from tests.comparison import to_pandas, split_by_series, run_sql


def test_market_state_clusters_are_compact_and_converged(spark, sample_market):
    states_pdf = to_pandas(models.market_regime_clusters(spark, sample_market))
    points = states_pdf[["momentum", "range_position", "volume_level"]]
    centroids = points.groupby(states_pdf.regime).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == states_pdf.regime).mean() > 0.97
    inertia = squared_distances[np.arange(len(states_pdf)), states_pdf.regime].sum()
    assert inertia < 0.35 * ((points - points.mean()) ** 2).to_numpy().sum()


def test_market_state_features_match_pandas_reference(spark, awkward_market):
    bars_df = read_valid_bars(spark, awkward_market)
    states_pdf = to_pandas(market_states(bars_df, starts=1)).set_index("bar_id")
    for series_pdf in split_by_series(bars_df):
        change = series_pdf.close.diff().fillna(0)
        close_window = series_pdf.close.rolling(20, 1)
        moves = change.clip(lower=0), -change.clip(upper=0)
        gains, losses = (side.rolling(14, 1).apply(np.sum) for side in moves)
        expected = [
            (gains / (gains + losses)).fillna(1),
            (
                (series_pdf.close - close_window.min())
                / (close_window.max() - close_window.min())
            ).fillna(0.5),
            series_pdf.volume
            / (series_pdf.volume + series_pdf.volume.rolling(20, 1).mean()),
        ]
        actual = states_pdf.loc[
            series_pdf.bar_id, ["momentum", "range_position", "volume_level"]
        ]
        np.testing.assert_allclose(actual, np.transpose(expected), atol=1e-9)


def reference_garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    loss = 0.0
    for value in returns:
        loss += np.log(variance) + value**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return loss / len(returns), variance**0.5


@pytest.mark.parametrize("data", ["sample_market", "awkward_market"])
def test_garch_fit_is_at_least_as_good_as_grid_search(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_pdf = to_pandas(
        run_sql(data_dir, f"FROM {inputs_sql.DAILY_RETURNS} ORDER BY bar_date")
    )
    returns = {
        symbol: daily_pdf.day_return[daily_pdf.symbol.isin([symbol])]
        for symbol in daily_pdf.symbol.unique()
    }
    eligible_symbols = {
        symbol
        for symbol, values in returns.items()
        if len(values) >= 100 and values.any()
    }
    grid = (
        np.array([pair for pair in product(range(20), repeat=2) if sum(pair) < 20]).T
        / 20
    )

    fits = models.garch_volatility(spark, data_dir).collect()
    assert {fit.symbol for fit in fits} == eligible_symbols
    for fit in fits:
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.99
        expected = reference_garch(returns[fit.symbol], fit.alpha, fit.beta)
        assert (fit.loss, fit.next_volatility) == pytest.approx(expected, rel=1e-9)
        assert fit.loss <= reference_garch(returns[fit.symbol], *grid)[0].min() + 1e-9


def test_detects_synthetic_regimes_and_ignores_bad_tick(spark):
    rng = np.random.default_rng(11)
    volatility = np.repeat([0.01, 0.04, 0.01, 0.04], [200, 80, 250, 120])
    switching_closes = np.exp(rng.normal(0, volatility).cumsum())
    steady_closes = np.exp(rng.normal(0, 0.02, 600).cumsum())
    steady_closes[300] *= 100
    closes = {
        "switching": switching_closes,
        "even": steady_closes,
        "flat": [1] * 90,
        None: [4],
    }
    periods_pdf = to_pandas(
        detect_volatility_regimes(make_valid_bars_df(spark, make_market(closes, DAY)))
    )

    switching_pdf = periods_pdf[periods_pdf.symbol == "switching"].sort_values(
        "period_no"
    )
    assert list(switching_pdf.regime) == ["calm", "turbulent", "calm", "turbulent"]
    start_days = [(start - MONDAY.date()).days for start in switching_pdf.start_date]
    assert start_days == pytest.approx([0, 200, 280, 530], abs=8)
    assert list(switching_pdf.daily_volatility) == pytest.approx(
        [0.01, 0.04, 0.01, 0.04], rel=0.25
    )
    assert list(periods_pdf.regime[periods_pdf.symbol != "switching"]) == ["steady"] * 3


def test_regime_periods_cover_every_day_once(spark, awkward_market):
    periods_pdf = to_pandas(models.hidden_volatility_regimes(spark, awkward_market))
    assert periods_pdf.day_count.sum() == len(
        run_sql(awkward_market, inputs_sql.DAILY_CLOSES)
    )
    for _, symbol_pdf in periods_pdf.sort_values("period_no").groupby(
        "symbol", dropna=False
    ):
        assert list(symbol_pdf.period_no) == list(range(1, len(symbol_pdf) + 1))
        assert (
            symbol_pdf.start_date.to_numpy()[1:] > symbol_pdf.end_date.to_numpy()[:-1]
        ).all()


def extract_all_patterns(bars_df):
    """Return each pattern's last bar, with an ``is_probe`` flag, and its z-normalised closes."""
    end_bars, vectors = [], []
    for series_pdf in split_by_series(bars_df.where("symbol IS NOT NULL")):
        if len(series_pdf) >= 20:
            windows = sliding_window_view(series_pdf.close, 20)
            has_variance = np.ptp(windows, axis=1) > 0
            end_bars.append(
                series_pdf.assign(
                    is_probe=series_pdf.bar_id == series_pdf.bar_id.iloc[-1]
                )[19:][has_variance]
            )
            centred = windows[has_variance] - windows[has_variance].mean(
                axis=1, keepdims=True
            )
            vectors.append(centred / centred.std(axis=1, ddof=1, keepdims=True))
    return pd.concat(end_bars).set_index("bar_id"), np.concatenate(vectors)


def evaluate_search_quality(bars_df, matches):
    """Validate matches by brute force and return the ratio of their total distance to the optimum."""
    end_bars, vectors = extract_all_patterns(bars_df)
    query_vectors = dict(
        zip(end_bars.symbol[end_bars.is_probe], vectors[end_bars.is_probe])
    )
    matches = to_pandas(matches).sort_values("place")
    optimal_distance = 0.0
    assert set(matches.symbol) == set(query_vectors)
    assert list(matches.match_symbol) == list(end_bars.symbol[matches.match_bar_id])
    for symbol, symbol_matches in matches.groupby("symbol"):
        distances = pd.Series(
            np.linalg.norm(vectors - query_vectors[symbol], axis=1), end_bars.index
        )
        distances = distances[end_bars.symbol != symbol]
        assert list(symbol_matches.place) == list(range(1, min(5, len(distances)) + 1))
        assert (
            symbol_matches.match_bar_id.is_unique
            and symbol_matches.distance.is_monotonic_increasing
        )
        np.testing.assert_allclose(
            symbol_matches.distance, distances[symbol_matches.match_bar_id], atol=1e-9
        )
        optimal_distance += np.sort(distances)[:5].sum()
    return matches.distance.sum() / optimal_distance


@pytest.fixture(scope="module")
def many_walks(spark):
    walks = np.exp(np.random.default_rng(2).normal(0, 0.01, (200, 120)).cumsum(axis=1))
    return make_valid_bars_df(
        spark, make_market({f"S{index}": walk for index, walk in enumerate(walks)})
    )


@pytest.mark.parametrize("data", ["awkward_market", "sample_market"])
def test_pattern_search_is_near_optimal(spark, request, data):
    data_dir = request.getfixturevalue(data)
    matches_df = models.similar_price_patterns(spark, data_dir)
    assert evaluate_search_quality(read_valid_bars(spark, data_dir), matches_df) < 1.02


def test_pattern_search_handles_many_identical_query_patterns(spark):
    walks = np.exp(np.random.default_rng(3).normal(0, 0.01, (900, 40)).cumsum(axis=1))
    walks[::3] = np.arange(1, 41)
    bars_df = make_valid_bars_df(
        spark, make_market({f"S{index}": walk for index, walk in enumerate(walks)})
    )
    assert evaluate_search_quality(bars_df, find_similar_patterns(bars_df)) < 1.02


def test_tiling_skewed_cells_preserves_matches(spark):
    walks = np.exp(np.random.default_rng(4).normal(0, 0.01, (30, 24)).cumsum(axis=1))
    bars_df = make_valid_bars_df(
        spark, make_market({f"S{index}": walk for index, walk in enumerate(walks)})
    )
    untiled_ratio = evaluate_search_quality(bars_df, find_similar_patterns(bars_df))
    assert evaluate_search_quality(
        bars_df, find_similar_patterns(bars_df, tile_rows=8)
    ) == pytest.approx(untiled_ratio)


def test_pattern_search_over_few_cells_is_near_optimal(many_walks):
    matches_df = find_similar_patterns(
        many_walks, cells_per_probe=16, probes_per_pattern=16
    )
    assert evaluate_search_quality(many_walks, matches_df) < 1.05


def test_pattern_search_returns_full_top_k_when_cells_are_sparse(many_walks):
    matches_df = find_similar_patterns(
        many_walks, cells_per_probe=2, probes_per_pattern=1
    )
    assert evaluate_search_quality(many_walks, matches_df) < 1.3


def test_pattern_search_handles_fewer_than_five_candidates(spark):
    bars_df = make_valid_bars_df(
        spark,
        make_series(range(1, 23)) + make_series(range(40, 20, -1), "B", first_id=100),
    )
    assert evaluate_search_quality(
        bars_df, find_similar_patterns(bars_df)
    ) == pytest.approx(1)
