"""Joins that treat a null key as a key, and that stay balanced when one key holds many rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import DataType, StringType, StructType

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.session import block_rows, get_broadcast_threshold
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

# Only the largest keys are salted, which bounds the broadcast list of them. A key that isn't
# among the largest 10,000 holds less than a 10,000th of the rows.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000
_SAMPLES_PER_SALT = 16

# A stream's hot keys can't be counted in advance, so all its keys get this many salts.
_STREAM_SALTS = 16


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join on ``keys``, null matching null, and on a further condition; keep the left keys."""
    renamed = {key: f"right_{key}" for key in keys}
    matches = " AND ".join(f"{key} <=> {other}" for key, other in renamed.items())
    joined = left.join(
        right.withColumnsRenamed(renamed), expr(f"{matches} AND ({where})"), how
    )
    return joined.drop(*renamed.values())


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str] = ("symbol",),
    how: str = "inner",
    spread_by: str = "bar_id",
    read_often: bool = False,
) -> DataFrame:
    """Give each row the columns of its key's row in ``table``; ``how`` is inner or left.

    The table is computed once and measured. Within the session's broadcast threshold it is
    broadcast and ``rows`` stays where it is. Beyond that the join is ``join_spread``, and a result
    that will be ``read_often`` is staged, so that no later pass repeats the shuffle.
    """
    table, size = _materialise_with_size(table)
    if size <= get_broadcast_threshold(rows.sparkSession):
        return null_safe_join(rows, broadcast(table), keys, how)
    joined = salted_join(rows, table, keys, how, spread_by)
    return stage_as_parquet(joined) if read_often else joined


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "bar_id",
) -> DataFrame:
    """A shuffle join that spreads a hot key's rows over many tasks, by the hash of a column."""
    if rows.isStreaming:
        rows, table = (
            with_derived_columns(side, salts=str(_STREAM_SALTS))
            for side in (rows, table)
        )
    else:
        hot_keys = broadcast(_estimate_hot_key_salts(rows, keys))
        rows, table = (
            null_safe_join(side, hot_keys, keys, "left") for side in (rows, table)
        )
    rows = with_derived_columns(
        rows, salt=f"pmod(hash({spread_by}), coalesce(salts, 1))"
    ).drop("salts")
    table = with_derived_columns(
        table, salt="explode(sequence(0, coalesce(salts, 1) - 1))"
    ).drop("salts")
    return null_safe_join(rows, table, [*keys, "salt"], how).drop("salt")


def _materialise_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Freeze a table of numbers, times, strings and structs, and add up its bytes on the way."""
    widths = " + ".join(
        _byte_size_expr(field.name, field.dataType) for field in table.schema
    )
    measured = Observation()
    table = checkpoint_result(
        table.observe(measured, expr(f"sum(8L + {widths}) AS bytes"))
    )
    return table, measured.get.get("bytes") or 0


def _byte_size_expr(column: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_byte_size_expr(f"{column}.{f.name}", f.dataType) for f in kind)]
        )
    return (
        f"8 + coalesce(octet_length({column}), 0)"
        if isinstance(kind, StringType)
        else "8"
    )


def _estimate_hot_key_salts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """About one salt per block of rows for the largest keys, estimated from a sample."""
    smallest = block_rows(rows.sparkSession)
    rate = min(1.0, _SAMPLES_PER_SALT / smallest)
    salts = f"int(least(count(*) / {rate * smallest}, {_MAX_SALTS}))"
    sizes = aggregate_by(rows.select(*keys).sample(rate, seed=0), keys, salts=salts)
    return checkpoint_result(
        sizes.filter("salts > 1").orderBy(desc("salts")).limit(_MAX_SALTED_KEYS)
    )
