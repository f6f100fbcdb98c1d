"""Compare Spark results with expected tables, ignoring row order."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.tables import SCHEMAS, get_table_path

_TOLERANCE = 1e-9

# These columns are differences of price averages, so their floating-point error scales with the
# prices rather than with their own values.
_PRICE_DIFFERENCE_COLUMNS = {
    "stddev_20",
    "bb_lower",
    "macd",
    "macd_signal",
    "macd_hist",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, with timezone-naive UTC timestamps."""
    return _normalize_table(result).to_pandas()


def split_by_series(bars_df: DataFrame) -> list[pd.DataFrame]:
    """Return one time-ordered pandas DataFrame per symbol, for brute-force checks."""
    sorted_pdf = to_pandas(bars_df).sort_values(["ts", "bar_id"])
    return [series_pdf for _, series_pdf in sorted_pdf.groupby("symbol", dropna=False)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def collect_executed_operators(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> list[str]:
    """Run a query and return a description of each operator in its final executed plans."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> dict[int, object]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 100, 0), 100
        )
        return {
            execution.executionId(): execution
            for execution in map(executions.apply, range(executions.size()))
        }

    previous_id = max(get_recent_executions(), default=-1)
    query().write.format("noop").mode("overwrite").save()
    graphs = [
        status_store.planGraph(exec_id).allNodes()
        for exec_id in get_recent_executions()
        if exec_id > previous_id
    ]
    nodes = (graph.apply(index) for graph in graphs for index in range(graph.size()))
    return [re.sub(r"#\d+L?", "", node.desc()) for node in nodes]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing floats within a tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            atol = 1e-8 if name in _PRICE_DIFFERENCE_COLUMNS else 1e-11
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=_TOLERANCE, atol=atol, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {_first_difference(actual_col, expected_col)}"


def _normalize_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    return (
        pa.string() if data_type in (pa.large_string(), pa.string_view()) else data_type
    )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by floats at float32 precision, then at full precision."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = pa.table(
        {
            field.name: table[field.name].cast(
                pa.float32() if pa.types.is_floating(field.type) else field.type,
                safe=False,
            )
            for field in fields
        }
        | {f"exact {field.name}": table[field.name] for field in fields}
    )
    sort_order = [(name, "ascending") for name in sort_keys.column_names]
    return table.take(pc.sort_indices(sort_keys, sort_order))


def _first_difference(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> tuple:
    return next(
        pair
        for pair in zip(actual.to_pylist(), expected.to_pylist())
        if pair[0] != pair[1]
    )
