"""Standard, exponentially smoothed MACD and RSI.

Both recurrences are linear in their state, so a block's final state is its result from a zero
initial state plus the actual initial state decayed over the block's rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.indicators import GAIN, LOSS, RSI_PERIODS
from candlemill.operators.blocks import split_into_blocks
from candlemill.operators.kernels import register_pickle_by_value
from candlemill.operators.recurrence import State, run_recurrence
from candlemill.operators.windows import apply_rolling

register_pickle_by_value(__name__)

_BAR_KEY = ["bar_id", "symbol", "ts"]
_BAR_KEY_SCHEMA = "bar_id bigint, symbol string, ts timestamp"


def exponential_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute MACD from EMAs that are seeded with each series' first close and never reset."""
    blocks = split_into_blocks(bars.select(*_BAR_KEY, "close"))
    recurrence = _MacdRecurrence(*(2 / (period + 1) for period in (fast, slow, signal)))
    schema = f"{_BAR_KEY_SCHEMA}, close double, fast double, slow double, signal double"
    return run_recurrence(blocks, recurrence, schema).selectExpr(
        *_BAR_KEY,
        "close",
        f"fast AS ema_{fast}",
        f"slow AS ema_{slow}",
        "fast - slow AS macd",
        "signal AS macd_signal",
        "fast - slow - signal AS macd_hist",
    )


def smoothed_rsi(bars: DataFrame, periods: Sequence[int] = RSI_PERIODS) -> DataFrame:
    """Compute Wilder's RSI: simple means over a series' first n rows, then EMAs with alpha 1/n."""
    blocks = split_into_blocks(
        bars.select(*_BAR_KEY, "close"), before=1, fewest_rows=max(periods)
    )
    schema = ", ".join(
        [_BAR_KEY_SCHEMA, *(f"rsi_{period} double" for period in periods)]
    )
    return run_recurrence(
        apply_rolling(blocks, [GAIN, LOSS]),
        _WilderRsiRecurrence(tuple(periods)),
        schema,
    )


def _exponential_moving_average(
    values: np.ndarray, alpha: float, seed: float
) -> np.ndarray:
    """Return the EMA of ``values`` with smoothing factor ``alpha``, starting from ``seed``."""
    return (
        pd.Series(np.append(seed, values))
        .ewm(alpha=alpha, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


def _build_output_and_state(
    block: pa.Table, passthrough_cols: list[str], averages: dict
) -> tuple[pa.Table, State]:
    table = pa.table({name: block[name] for name in passthrough_cols} | averages)
    return table, [average[-1] for average in averages.values()]


@dataclass(frozen=True)
class _MacdRecurrence:
    """MACD recurrence over the fast, slow and signal EMAs; the fields are their smoothing factors."""

    fast: float
    slow: float
    signal: float

    def run(self, block: pa.Table, state: State | None) -> tuple[pa.Table, State]:
        closes = block["close"].to_numpy()
        state = state or [closes[0], closes[0], 0.0]
        fast = _exponential_moving_average(closes, self.fast, state[0])
        slow = _exponential_moving_average(closes, self.slow, state[1])
        signal = _exponential_moving_average(fast - slow, self.signal, state[2])
        return _build_output_and_state(
            block, [*_BAR_KEY, "close"], {"fast": fast, "slow": slow, "signal": signal}
        )

    def digest(self, block: pa.Table) -> list[float]:
        return [len(block), *self.run(block, [0.0, 0.0, 0.0])[1]]

    def advance(self, state: State, digest: list[float]) -> State:
        fast_decay = 1 - self.fast
        slow_decay = 1 - self.slow
        transition_matrix = [
            [fast_decay, 0, 0],
            [0, slow_decay, 0],
            [self.signal * fast_decay, -self.signal * slow_decay, 1 - self.signal],
        ]
        return (
            np.linalg.matrix_power(transition_matrix, int(digest[0])) @ state
            + digest[1:]
        ).tolist()


@dataclass(frozen=True)
class _WilderRsiRecurrence:
    """Wilder's RSI recurrence; the state is each period's average gain, average loss and RSI.

    A row with no price change decays both averages by the same factor. RSI is forward-filled over
    such rows, because in a long flat run the averages underflow and their ratio is lost.
    """

    periods: tuple[int, ...]

    def run(self, block: pa.Table, state: State | None) -> tuple[pa.Table, State]:
        changes = [block[name].to_numpy() for name in ("gain", "loss")]
        has_change = np.maximum(*changes) > 0
        rsi_columns, final_state = {}, []
        for i, period in enumerate(self.periods):
            *seeds, prev_rsi = (
                state[3 * i : 3 * i + 3] if state else (None, None, 100.0)
            )
            gains, losses = (
                _wilder_average(values, period, seed)
                for values, seed in zip(changes, seeds)
            )
            rsi = np.append(
                prev_rsi, _compute_rsi(gains[has_change], losses[has_change])
            )[has_change.cumsum()]
            rsi_columns[f"rsi_{period}"] = rsi
            final_state += [gains[-1], losses[-1], rsi[-1]]
        return _build_output_and_state(block, _BAR_KEY, rsi_columns)[0], final_state

    def digest(self, block: pa.Table) -> list[float]:
        """Return the row counts through and after the last price change, and the state at that row."""
        change_indices = np.flatnonzero(
            np.maximum(block["gain"].to_numpy(), block["loss"].to_numpy())
        )
        active_rows = int(change_indices.max(initial=-1)) + 1
        zero_state = [0.0] * 3 * len(self.periods)
        last_change_state = (
            self.run(block.slice(0, active_rows), zero_state)[1]
            if active_rows
            else zero_state
        )
        return [active_rows, len(block) - active_rows, *last_change_state]

    def advance(self, state: State, digest: list[float]) -> State:
        active_rows, flat_rows, *last_change_state = digest
        decay = 1 - 1 / np.array(self.periods)
        state = np.reshape(state, (-1, 3)).T
        averages = (
            decay**active_rows * state[:2]
            + np.reshape(last_change_state, (-1, 3)).T[:2]
        )
        rsi_values = _compute_rsi(*averages) if active_rows else state[2]
        return np.vstack([decay**flat_rows * averages, rsi_values]).T.ravel().tolist()


def _wilder_average(values: np.ndarray, period: int, seed: float | None) -> np.ndarray:
    """Return an EMA with alpha 1/period. Without a seed, it warms up with cumulative means."""
    if seed is not None:
        return _exponential_moving_average(values, 1 / period, seed)
    warmup_means = values[:period].cumsum() / np.arange(1, len(values[:period]) + 1)
    return np.append(
        warmup_means,
        _exponential_moving_average(values[period:], 1 / period, warmup_means[-1]),
    )


def _compute_rsi(gains: np.ndarray, losses: np.ndarray) -> np.ndarray:
    return 100 * np.divide(
        gains, gains + losses, out=np.ones(len(gains)), where=losses > 0
    )
