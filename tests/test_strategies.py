"""Tests for the backtest, market index and factor model against reference implementations."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from candlemill.functions.indicators import rsi_zone
from candlemill.operators.backtest import rsi_backtest
from candlemill.operators.indices import turnover_indices
from candlemill.operators.quality import local_price_spikes
from candlemill.operators.windows import with_rolling_on_short_series
from candlemill.queries.inputs import read_valid_bars
from candlemill.queries.market import market_index
from candlemill.queries.models import return_factor_model
from candlemill.queries.signals import strategy_backtest
from candlemill.sources.tables import read_table
from tests.awkward_market import write_tables
from tests.builders import (
    DAY,
    MONDAY,
    make_bar,
    make_valid_bars_df,
    make_market,
    make_series,
    table,
)
from tests.comparison import to_pandas, split_by_series


def reference_ledger(rows):
    bars = list(rows.itertuples())
    entry_bar = None
    total_log_return = 0.0
    for bar, next_bar in zip(bars, [*bars[1:], None]):
        if entry_bar is None:
            entry_bar = next_bar if bar.zone == "oversold" else None
            continue
        stop_loss_hit = math.log(entry_bar.open / bar.close) > 0.05
        if next_bar is None or stop_loss_hit or bar.zone == "overbought":
            exit_fill = (
                (next_bar.ts, next_bar.open) if next_bar else (bar.ts, bar.close)
            )
            exit_reason = (
                "end" if next_bar is None else "stop" if stop_loss_hit else "signal"
            )
            log_return = math.log(exit_fill[1] / entry_bar.open) - 0.002
            total_log_return += log_return
            yield entry_bar.ts, entry_bar.open, *exit_fill, exit_reason, log_return, total_log_return
            entry_bar = None


def test_backtest_stops_out_reenters_and_exits_at_end_of_series(spark, tmp_path):
    superseded_bar = make_bar(-1, MONDAY, 1)
    write_tables(
        tmp_path, bars=[superseded_bar, *make_series([100, 99, 98, 90, 89, 88, 87])]
    )
    trades = sorted(strategy_backtest(spark, str(tmp_path)).collect())
    assert [(t.entry_price, t.exit_price, t.exit_reason) for t in trades] == [
        (98, 89, "stop"),
        (88, 87, "end"),
    ]
    assert trades[1].total_log_return == pytest.approx(
        math.log(89 / 98 * 87 / 88) - 0.004
    )


def test_backtest_matches_reference_ledger(spark, any_size):
    rng = np.random.default_rng(0)
    regimes = {
        "calm": (0, 0.003),
        "down": (-0.003, 0.002),
        "sinking": (-3e-4, 0),
        "wild": (0, 0.04),
    }
    closes = {
        name: np.exp(rng.normal(*mean_std, 1_500).cumsum())
        for name, mean_std in regimes.items()
    }
    rows = [
        row | {"open": row["close"] * rng.uniform(0.99, 1.01)}
        for row in make_market(closes)
    ]
    bars = make_valid_bars_df(spark, random.Random(0).sample(rows, len(rows)))
    actual = to_pandas(rsi_backtest(bars)).sort_values(
        ["symbol", "trade_no"], ignore_index=True
    )
    expected = [
        (symbol_bars.symbol.iloc[0], trade_no, *trade)
        for symbol_bars in split_by_series(
            with_rolling_on_short_series(bars, [rsi_zone()])
        )
        for trade_no, trade in enumerate(reference_ledger(symbol_bars), 1)
    ]
    expected = pd.DataFrame(expected, columns=actual.columns)
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=0, atol=1e-10
    )
    assert set(actual.exit_reason) == {"stop", "signal", "end"}


def test_index_matches_hand_computed_values(spark):
    bar_specs = [("A", 29, 10, 3), ("B", 30, 5, 2), ("A", 32, 20, 1), ("A", 125, 1, 1)]
    bar_specs.append(("unlisted", 0, 1, 1))
    rows = [
        make_bar(day, MONDAY + day * DAY, close, symbol, volume=float(volume))
        for symbol, day, close, volume in bar_specs
    ]
    instruments = table(spark, "instruments", [{"symbol": "A"}, {"symbol": "B"}])
    index = to_pandas(
        turnover_indices(make_valid_bars_df(spark, rows), instruments)
    ).sort_values("bar_date")
    assert list(index.level) == pytest.approx([100] * 3 + [175] * 94)
    assert list(index.member_count) == [0] * 2 + [2] * 29 + [1] * 31 + [0] * 35


def reference_index(bars):
    days = pd.date_range(bars.day.min(), bars.day.max())
    prices = (
        bars.groupby(["day", "symbol"]).close.last().unstack().reindex(days).ffill()
    )
    level = 100.0
    for month, month_prices in prices.groupby(days.to_period("M")):
        prev_month = bars[bars.day.dt.to_period("M") == month - 1].groupby("symbol")
        units = (
            prev_month.turnover.sum()
            / prev_month.turnover.sum().sum()
            / prev_month.close.last()
        )
        levels = (
            level * (month_prices[units.index] @ units)
            if len(units)
            else [level] * len(month_prices)
        )
        for level in levels:
            yield len(units), level


def test_indices_match_reference_implementation(spark, sample_market):
    valid_df = read_valid_bars(spark, sample_market)
    instruments = read_table(spark, sample_market, "instruments")
    bars = to_pandas(
        valid_df.join(local_price_spikes(valid_df), "bar_id", "anti").join(
            instruments, "symbol"
        )
    )
    bars = bars.sort_values(["ts", "bar_id"]).eval("turnover = close * volume")
    bars["day"] = bars.ts.dt.floor("D")
    indices = to_pandas(market_index(spark, sample_market)).sort_values("bar_date")
    assert (
        indices.peer_group_id.nunique(dropna=False) == bars.peer_group_id.nunique() + 1
    )
    for group_id, index in indices.groupby("peer_group_id", dropna=False):
        expected = list(
            reference_index(
                bars if pd.isna(group_id) else bars[bars.peer_group_id == group_id]
            )
        )
        np.testing.assert_allclose(
            index[["member_count", "level"]], expected, rtol=1e-10
        )


def solve_ridge_factors(group_ids, fixed_factors, returns):
    """Run one ALS half-step: solve a ridge regression per symbol or day, with one output row per return."""
    grams = np.zeros((group_ids.max() + 1, 3, 3))
    rhs = np.zeros((group_ids.max() + 1, 3))
    np.add.at(
        grams,
        group_ids,
        fixed_factors[:, :, None] * fixed_factors[:, None] + 0.1 * np.eye(3),
    )
    np.add.at(rhs, group_ids, fixed_factors * returns[:, None])
    return np.linalg.solve(grams, rhs[:, :, None])[group_ids, :, 0]


def test_factor_model_converges_to_near_optimal_loss(spark, sample_market, tmp_path):
    result = to_pandas(return_factor_model(spark, sample_market, str(tmp_path)))
    symbol_ids, day_ids = (
        pd.factorize(result[key], use_na_sentinel=False)[0]
        for key in result.columns[:2]
    )
    returns = result.scaled_return.to_numpy()
    loadings, factors = (
        result.filter(like=name).to_numpy() for name in ("loading", "factor")
    )

    def loss(left, right):
        return np.mean(
            (returns - (left * right).sum(1)) ** 2 + 0.1 * (left**2 + right**2).sum(1)
        )

    np.testing.assert_allclose(
        np.bincount(symbol_ids, returns**2), np.bincount(symbol_ids)
    )
    np.testing.assert_allclose(
        result.residual, returns - (loadings * factors).sum(1), atol=1e-12
    )
    model_loss = loss(loadings, factors)
    assert (
        model_loss - loss(solve_ridge_factors(symbol_ids, factors, returns), factors)
        < 5e-4
    )
    assert (
        model_loss - loss(loadings, solve_ridge_factors(day_ids, loadings, returns))
        < 5e-4
    )
    for seed in range(3):
        ref_factors = np.random.default_rng(seed).normal(size=(day_ids.max() + 1, 3))[
            day_ids
        ]
        for _ in range(200):
            ref_loadings = solve_ridge_factors(symbol_ids, ref_factors, returns)
            ref_factors = solve_ridge_factors(day_ids, ref_loadings, returns)
        assert model_loss < 1.02 * loss(ref_loadings, ref_factors)
    saved_loadings = spark.read.parquet(str(tmp_path / "factor_model" / "loadings"))
    assert saved_loadings.count() == symbol_ids.max() + 1


def test_factor_model_is_empty_for_constant_prices(spark, tmp_path):
    write_tables(tmp_path, bars=make_series([5, 5, 5], step=DAY))
    assert return_factor_model(spark, str(tmp_path)).isEmpty()
