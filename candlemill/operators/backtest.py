"""A backtest that buys when RSI is oversold and sells when it is overbought or a stop is hit."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.formulas import with_derived_columns
from candlemill.functions.rolling import derive_rolling, lead
from candlemill.operators.kernels import find_first_index, register_pickle_by_value
from candlemill.operators.recurrence import State, run_recurrence
from candlemill.operators.windows import (
    last_non_null,
    build_rolling_blocks,
    running_sum,
    with_running_aggregates,
)
from candlemill.sources.workspace import stage_as_parquet

register_pickle_by_value(__name__)

_NO_POSITION = 0.0


def rsi_backtest(
    bars: DataFrame, stop_loss: float = 0.05, fee: float = 0.002
) -> DataFrame:
    """Return each series' trades, with per-trade and cumulative log returns net of ``fee``.

    Orders are filled at the next bar's open. A position is closed once the log close is more than
    ``stop_loss`` below the entry (``stop``), on an overbought bar (``signal``), or else at the last
    close (``end``).
    """
    zone = indicators.rsi_zone()
    next_open = lead("open")
    next_ts = lead("ts")
    columns = [
        derive_rolling("cue", f"IF({next_ts} IS NULL, 'end', {zone})", zone, next_ts),
        derive_rolling("price", f"coalesce({next_open}, close)", next_open),
        derive_rolling("filled_at", f"coalesce({next_ts}, ts)", next_ts),
    ]
    blocks = build_rolling_blocks(
        stage_as_parquet(bars.select("symbol", "bar_id", "ts", "open", "close")),
        columns,
    )
    orders = run_recurrence(
        blocks,
        _PositionRecurrence(stop_loss),
        with_derived_columns(blocks.rows, sells="0").schema,
    )
    orders = with_derived_columns(
        stage_as_parquet(orders) if blocks.any_cut else orders,
        fill="struct(filled_at, price)",
        proceeds=f"IF(sells = 1, ln(price) - {fee}, -ln(price))",
    )
    orders_with_entry = with_running_aggregates(
        blocks.holding(orders),
        trade_no=running_sum("sells"),
        total_log_return=running_sum("proceeds"),
        entry=last_non_null("fill", include_current=False),
    )
    return orders_with_entry.filter("sells = 1").selectExpr(
        "symbol",
        "trade_no",
        "entry.filled_at AS entry_ts",
        "entry.price AS entry_price",
        "filled_at AS exit_ts",
        "price AS exit_price",
        f"""CASE WHEN cue = 'end' THEN cue WHEN ln(entry.price / close) > {stop_loss} THEN 'stop'
            ELSE 'signal' END AS exit_reason""",
        f"ln(price / entry.price) - {fee} AS log_return",
        "total_log_return",
    )


class _OrderGenerator:
    """Generates the orders in one block by searching for each next order instead of looping by bar."""

    def __init__(self, block: pa.Table, stop_loss: float):
        signals = block["cue"].to_numpy()
        self.closes = block["close"].to_numpy()
        self._prices = block["price"].to_numpy()
        self._buys = np.append(np.flatnonzero(signals == "oversold"), len(block))
        self.sales = np.append(
            np.flatnonzero((signals == "overbought") | (signals == "end")), len(block)
        )
        self._stop_loss = stop_loss
        self._outcomes = {len(block): _NO_POSITION}

    def orders(self, entry_price: float) -> tuple[dict[int, int], float]:
        """Return the orders by bar index (1 = sell, 0 = buy) and the entry price at block end."""
        orders, idx = {}, -1
        while (
            idx := self._sale(idx, entry_price) if entry_price else self._purchase(idx)
        ) < len(self.closes):
            orders[idx] = int(entry_price != _NO_POSITION)
            entry_price = _NO_POSITION if entry_price else self._prices[idx]
        return orders, entry_price

    def outcome_after_sale(self, idx: int) -> float:
        """Return the entry price at block end, given a sale at ``idx``.

        Trade sequences converge quickly, so results are memoised by buy index.
        """
        buy_indices = []
        while (idx := self._purchase(idx)) not in self._outcomes:
            buy_indices.append(idx)
            sell_idx = self._sale(idx, self._prices[idx])
            if sell_idx == len(self.closes):
                self._outcomes[idx] = self._prices[idx]
                break
            idx = sell_idx
        self._outcomes |= dict.fromkeys(buy_indices, self._outcomes[idx])
        return self._outcomes[idx]

    def _purchase(self, after_idx: int) -> int:
        return int(self._buys[self._buys.searchsorted(after_idx, "right")])

    def _sale(self, after_idx: int, entry_price: float) -> int:
        signal_idx = int(self.sales[self.sales.searchsorted(after_idx, "right")])
        stop_offset = _find_first_stop_loss(
            entry_price, self.closes[after_idx + 1 : signal_idx], self._stop_loss
        )
        return signal_idx if stop_offset is None else after_idx + 1 + stop_offset


@dataclass(frozen=True)
class _PositionRecurrence:
    """A recurrence whose state is the open position's entry price and whose output is the orders."""

    stop_loss: float

    def run(self, block: pa.Table, state: State | None) -> tuple[pa.Table, State]:
        orders, entry_price = _OrderGenerator(block, self.stop_loss).orders(
            state[0] if state else _NO_POSITION
        )
        table = block.take(pa.array(orders, pa.int64()))
        return table.append_column("sells", pa.array(orders.values(), pa.int32())), [
            entry_price
        ]

    def digest(self, block: pa.Table) -> list[float]:
        """Summarise the block's end state for every possible incoming position.

        The cases are no position, an exit on the first sell signal, and a stop at each new low. An
        incoming position can only be stopped out at a new low before that signal.
        """
        generator = _OrderGenerator(block, self.stop_loss)
        signal_idx = generator.sales[0]
        lows = np.minimum.accumulate(generator.closes[:signal_idx])
        stop_indices = np.flatnonzero(np.diff(lows, prepend=np.inf))
        outcomes = np.array([generator.outcome_after_sale(idx) for idx in stop_indices])
        is_run_end = np.diff(outcomes, append=-1) != 0
        no_stop_outcome = (
            generator.outcome_after_sale(signal_idx)
            if signal_idx < len(block)
            else -1.0
        )
        return [
            generator.outcome_after_sale(-1),
            no_stop_outcome,
            *lows[stop_indices[is_run_end]],
            *outcomes[is_run_end],
        ]

    def advance(self, state: State, digest: list[float]) -> State:
        no_position_outcome, no_stop_outcome, *stop_table = digest
        if state == [_NO_POSITION]:
            return [no_position_outcome]
        lows, outcomes = np.reshape(stop_table, (2, -1))
        if (
            stop_idx := _find_first_stop_loss(state[0], lows, self.stop_loss)
        ) is not None:
            return [outcomes[stop_idx]]
        return state if no_stop_outcome < 0 else [no_stop_outcome]


def _find_first_stop_loss(
    entry_price: float, closes: np.ndarray, stop_loss: float
) -> int | None:
    return find_first_index(
        lambda chunk: np.log(entry_price / chunk) > stop_loss, closes
    )
