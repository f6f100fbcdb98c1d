"""Evaluate row-by-row recurrences, which window functions can't express, on series of any length.

A series split into blocks is processed in three steps. First, each block is reduced to a compact
digest of its state transition. Next, a prefix scan over the digests gives each block's initial
state. Finally, all blocks run in parallel. An unsplit series needs only the last step.
"""

from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from candlemill.functions.formulas import with_derived_columns
from candlemill.operators.blocks import BLOCK_KEYS, Blocks
from candlemill.operators.kernels import register_pickle_by_value, with_utc_timestamps
from candlemill.operators.lookup import null_safe_join

register_pickle_by_value(__name__)

State = list[float]

_PER_BLOCK_SCHEMA = "symbol string, block int, state array<double>"


class Recurrence(Protocol):
    """A computation that carries a small state vector from each row of a series to the next."""

    def run(self, block: pa.Table, state: State | None) -> tuple[pa.Table, State]:
        """Return a sorted block's output and final state; ``state`` is ``None`` at series start."""

    def digest(self, block: pa.Table) -> list[float]:
        """Summarize a block's state transition without knowing its initial state."""

    def advance(self, state: State, digest: list[float]) -> State:
        """Return the final state that ``run`` would produce for the block ``digest`` summarizes."""


def run_recurrence(
    blocks: Blocks, recurrence: Recurrence, schema: StructType | str
) -> DataFrame:
    """Run a recurrence over unpadded blocks; ``schema`` is the output schema."""
    sort_keys = [(column, "ascending") for column in blocks.order]

    def run_block(block: pa.Table) -> pa.Table:
        state = block["state"][0].as_py()
        output, _ = recurrence.run(
            block.drop_columns("state").sort_by(sort_keys), state
        )
        return with_utc_timestamps(output)

    df = blocks.gathered().rows
    if blocks.any_cut:
        initial_states = broadcast(
            _compute_initial_states(blocks.rows, recurrence, sort_keys)
        )
        df = null_safe_join(df, initial_states, ["symbol", "block"], "left")
    else:
        df = with_derived_columns(df, state="CAST(NULL AS array<double>)")
    return df.groupBy(*BLOCK_KEYS).applyInArrow(run_block, schema)


def _compute_initial_states(
    df: DataFrame, recurrence: Recurrence, sort_keys: list
) -> DataFrame:
    """Return the initial state of every block after the first in each split series."""

    def digest_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(sort_keys)
        is_first = block["block"][0].as_py() == 1
        state_or_digest = (
            recurrence.run(block, None)[1] if is_first else recurrence.digest(block)
        )
        return _build_state_table(block.slice(0, 1), [state_or_digest])

    def scan_digests(digests: pa.Table) -> pa.Table:
        digests = digests.sort_by("block")
        state, *remaining_digests = digests["state"].to_pylist()[:-1]
        states = [state]
        for digest in remaining_digests:
            states.append(recurrence.advance(states[-1], digest))
        return _build_state_table(digests.slice(1), states)

    split_blocks = df.filter("block > 0").groupBy("symbol", "block")
    digests = split_blocks.applyInArrow(digest_block, _PER_BLOCK_SCHEMA)
    return digests.groupBy("symbol").applyInArrow(scan_digests, _PER_BLOCK_SCHEMA)


def _build_state_table(blocks: pa.Table, states: list[State]) -> pa.Table:
    state_column = pa.array(states, pa.list_(pa.float64()))
    return blocks.select(["symbol", "block"]).append_column("state", state_column)
