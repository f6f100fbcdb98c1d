"""Tests for exponential averages and swing points against sequential reference implementations."""

import math
import random

import pandas as pd
import pytest

from candlemill.operators import smoothing
from candlemill.queries.indicators import exponential_macd, smoothed_rsi
from candlemill.queries.inputs import read_valid_bars
from candlemill.queries.signals import swing_points
from candlemill.session import BLOCK_ROWS_SETTING
from tests.awkward_market import generate_edge_case_bars, write_tables
from tests.builders import make_valid_bars_df, make_market, make_series, settings
from tests.comparison import to_pandas, split_by_series


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case bars plus series whose state must carry across many low-volatility blocks."""
    rng = random.Random(3)
    pegged = [rng.choice([0.99, 1.0, 1.01]) for _ in range(700)]
    random_walk = [100.0]
    for _ in range(6_000):
        random_walk.append(round(random_walk[-1] * math.exp(rng.gauss(0, 0.003)), 1))
    closes = {
        "pegged": [1.035, *pegged, 0.98, *pegged, 1.04, 0.9],
        "halted": [5, 7, 6, *[6] * 900, 4],
        "drifting": random_walk,
    }
    market_dir = tmp_path_factory.mktemp("quiet-market")
    write_tables(
        market_dir,
        bars=generate_edge_case_bars(rng) + make_market(closes, first_id=10_000),
    )
    return str(market_dir)


def assert_matches(actual, expected, **tolerance):
    expected = pd.DataFrame(expected).sort_values("bar_id", ignore_index=True)
    actual = to_pandas(actual).sort_values("bar_id", ignore_index=True)[
        expected.columns
    ]
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, **tolerance)


def test_exponential_macd(spark, data_dir, any_size):
    expected = []
    for rows in split_by_series(read_valid_bars(spark, data_dir)):
        fast = slow = rows.close.iloc[0]
        signal = 0.0
        for row in rows.itertuples():
            fast += (row.close - fast) * 2 / 13
            slow += (row.close - slow) * 2 / 27
            signal += (fast - slow - signal) * 2 / 10
            macd = {
                "macd": fast - slow,
                "macd_signal": signal,
                "macd_hist": fast - slow - signal,
            }
            emas = {"ema_12": fast, "ema_26": slow}
            expected.append({"bar_id": row.bar_id, "ts": row.ts} | emas | macd)
    assert_matches(exponential_macd(spark, data_dir), expected, rtol=1e-10, atol=1e-11)


def test_smoothed_rsi(spark, data_dir, any_size):
    expected = []
    for rows in split_by_series(read_valid_bars(spark, data_dir)):
        gains = {14: 0.0, 30: 0.0}
        losses = {14: 0.0, 30: 0.0}
        changes = rows.close.diff().fillna(0)
        for count, (bar_id, change) in enumerate(zip(rows.bar_id, changes), start=1):
            expected.append({"bar_id": bar_id})
            for period in gains:
                gains[period] += (max(change, 0) - gains[period]) / min(count, period)
                losses[period] += (max(-change, 0) - losses[period]) / min(
                    count, period
                )
                rsi = (
                    100 * gains[period] / (gains[period] + losses[period])
                    if losses[period]
                    else 100
                )
                expected[-1][f"rsi_{period}"] = rsi
    assert_matches(smoothed_rsi(spark, data_dir), expected, rtol=0, atol=1e-9)


@pytest.mark.parametrize("block_rows", ["1000000", "12000", "500"])
def test_smoothed_rsi_is_stable_over_long_flat_period(spark, block_rows):
    closes = [100 + index * 37 % 23 for index in range(100)]
    bars = make_valid_bars_df(spark, make_series([*closes, *closes[-1:] * 60_000, 1]))
    with settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
        result = to_pandas(smoothing.smoothed_rsi(bars)).sort_values("bar_id")
    for rsi in (result.rsi_14.to_numpy(), result.rsi_30.to_numpy()):
        assert 30 < rsi[99] < 70 and rsi[-1] == pytest.approx(0)
        assert rsi[99:-1].min() == pytest.approx(rsi[99:-1].max(), abs=1e-9)


def test_swing_points(spark, data_dir, any_size):
    expected = []
    for rows in split_by_series(read_valid_bars(spark, data_dir)):
        candidate, *remaining_rows = rows.itertuples()
        kind, swing_no = "peak", 1
        for row in remaining_rows:
            ratio = (
                candidate.close / row.close
                if kind == "peak"
                else row.close / candidate.close
            )
            if math.log(ratio) > 0.05:
                swing = {
                    "bar_id": candidate.bar_id,
                    "ts": candidate.ts,
                    "close": candidate.close,
                }
                swing |= {"swing_no": swing_no, "kind": kind, "confirmed_ts": row.ts}
                expected.append(swing)
                candidate, swing_no = row, swing_no + 1
                kind = "trough" if kind == "peak" else "peak"
            elif ratio < 1:
                candidate = row
    assert_matches(swing_points(spark, data_dir), expected, check_exact=True)
