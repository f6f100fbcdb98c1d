"""Helpers for the few NumPy kernels, which run on executors over groups of bounded size."""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions by value, so executors don't need the package installed.

    Any package code that a task's function references must also come from a registered module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def list_column_to_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy().reshape(-1, width)


def smallest_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` smallest values, or all if there are fewer."""
    k = min(k, matrix.shape[1])
    return np.argpartition(matrix, k - 1, axis=1)[:, :k]


def find_first_index(
    predicate: Callable[[np.ndarray], np.ndarray], values: np.ndarray
) -> int | None:
    """Return the first index at which the vectorised ``predicate`` is true, or None.

    Evaluates exponentially growing prefixes, so the cost is proportional to the index found.
    """
    prefix_length = 64
    while not (mask := predicate(values[:prefix_length])).any():
        if prefix_length >= len(values):
            return None
        prefix_length *= 4
    return int(mask.argmax())


def with_utc_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamps to UTC; Spark passes them in the session time zone but only accepts UTC back."""
    utc_type = pa.timestamp("us", "UTC")
    fields = (
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    )
    return table.cast(pa.schema(fields))


register_pickle_by_value(__name__)
