"""Peaks and troughs between price reversals (the zigzag indicator)."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns
from candlemill.operators.blocks import split_into_blocks
from candlemill.operators.kernels import find_first_index, register_pickle_by_value
from candlemill.operators.recurrence import State, run_recurrence
from candlemill.operators.windows import (
    last_non_null,
    running_sum,
    with_running_aggregates,
)
from candlemill.sources.workspace import stage_as_parquet

register_pickle_by_value(__name__)

# Search direction for a peak; -_PEAK searches for a trough.
_PEAK = 1.0


def swing_points(bars: DataFrame, reversal: float = 0.05) -> DataFrame:
    """Find the peaks and troughs from which the log price reversed by more than ``reversal``.

    Each series starts with a peak and alternates from there. Ties go to the earliest close, and
    the final, unconfirmed extreme is excluded.
    """
    blocks = split_into_blocks(bars.select("bar_id", "symbol", "ts", "close"))
    events = run_recurrence(
        blocks,
        _ZigzagRecurrence(reversal),
        with_derived_columns(blocks.rows, confirms="0").schema,
    )
    if blocks.any_cut:
        events = stage_as_parquet(events)
    # Each confirmation directly follows the extreme it confirms, which may be in an earlier block.
    paired = with_running_aggregates(
        blocks.holding(with_derived_columns(events, bar="struct(bar_id, ts, close)")),
        swing_no=running_sum("confirms"),
        swing=last_non_null("bar", include_current=False),
    )
    return paired.filter("confirms = 1").selectExpr(
        "swing.bar_id",
        "symbol",
        "swing_no",
        "IF(swing_no % 2 = 1, 'peak', 'trough') AS kind",
        "swing.ts",
        "swing.close",
        "ts AS confirmed_ts",
    )


@dataclass(frozen=True)
class _ZigzagRecurrence:
    """Zigzag recurrence whose state is the search direction and the candidate extreme's close.

    It emits only event bars: confirmations, the extremes they confirm, and the candidate that is
    still pending at the end of the block.
    """

    reversal: float

    def run(self, block: pa.Table, state: State | None) -> tuple[pa.Table, State]:
        closes = block["close"].to_numpy()
        events, state = self._walk(closes, state or [_PEAK, 0.0])
        event_bars = block.take(pa.array(events, pa.int64()))
        return (
            event_bars.append_column("confirms", pa.array(events.values(), pa.int32())),
            state,
        )

    def digest(self, block: pa.Table) -> list[float]:
        """Summarise a block as two closes that produce the same state transition.

        A block that contains a reversal ends in the same state regardless of its initial state,
        and two closes a reversal apart reproduce it. Otherwise only the min and max matter.
        """
        closes = block["close"].to_numpy()
        min_close, max_close = closes.min(), closes.max()
        if np.log(max_close / min_close) <= self.reversal:
            return closes[sorted([closes.argmin(), closes.argmax()])].tolist()
        direction, candidate_close = self._walk(closes, [_PEAK, 0.0])[1]
        return [min_close if direction == _PEAK else max_close, candidate_close]

    def advance(self, state: State, digest: list[float]) -> State:
        return self._walk(np.array(digest), state)[1]

    def _walk(self, closes: np.ndarray, state: State) -> tuple[dict[int, int], State]:
        """Return event indices, mapped to 1 for a confirmation or else 0, and the final state."""
        direction = state[0]
        closes = np.append(state[1], closes)
        events, start = {}, 0
        while (
            offset := find_first_index(
                partial(self._reverses, direction), closes[start:]
            )
        ) is not None:
            events.setdefault(
                start + int((direction * closes[start : start + offset]).argmax()), 0
            )
            start += offset
            events[start], direction = 1, -direction
        candidate_idx = start + int((direction * closes[start:]).argmax())
        events.setdefault(candidate_idx, 0)
        # Index 0 is the candidate carried over from the previous block.
        return {idx - 1: confirms for idx, confirms in events.items() if idx}, [
            direction,
            closes[candidate_idx],
        ]

    def _reverses(self, direction: float, closes: np.ndarray) -> np.ndarray:
        if direction == _PEAK:
            return np.log(np.maximum.accumulate(closes) / closes) > self.reversal
        return np.log(closes / np.minimum.accumulate(closes)) > self.reversal
