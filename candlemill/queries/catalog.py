"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    cleaning,
    history,
    indicators,
    market,
    models,
    reports,
    signals,
    streams,
    summaries,
    trades,
    upkeep,
)

_QUERY_MODULES = (
    history,
    cleaning,
    summaries,
    indicators,
    reports,
    signals,
    market,
    trades,
    upkeep,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
