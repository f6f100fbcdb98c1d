"""Column definitions over bounded, row-based windows within a series.

Each rolling column tracks its input columns, which determine its total lookback, lookahead and
number of window passes. The columns are evaluated by ``operators.windows``.
"""

from dataclasses import dataclass
from functools import cached_property

WINDOW_PLACEHOLDER = "<window>"

# Spark recomputes a sliding-frame sum for every row. Longer sums are built from lagged partial
# sums of this many rows, which is cheaper and, as it needs no subtraction, just as accurate.
_SUBWINDOW_ROWS = 30


@dataclass(frozen=True)
class Rolling:
    """A named SQL expression in which ``WINDOW_PLACEHOLDER`` marks the series' window spec.

    ``rows_back`` and ``rows_ahead`` are the frame bounds of this expression alone, excluding its
    inputs. In an f-string, a rolling column formats as its name.
    """

    name: str
    formula: str
    inputs: tuple["Rolling", ...] = ()
    rows_back: int = 0
    rows_ahead: int = 0

    def __str__(self) -> str:
        return self.name

    @cached_property
    def lookback(self) -> int:
        """The number of preceding rows the column depends on, summed across chained windows."""
        return self.rows_back + max(
            (column.lookback for column in self.inputs), default=0
        )

    @cached_property
    def lookahead(self) -> int:
        """The number of following rows the column depends on."""
        return self.rows_ahead + max(
            (column.lookahead for column in self.inputs), default=0
        )

    @cached_property
    def passes(self) -> int:
        """The number of sequential window passes needed to compute the column."""
        return (WINDOW_PLACEHOLDER in self.formula) + max(
            (column.passes for column in self.inputs), default=0
        )

    def called(self, name: str) -> "Rolling":
        """Return this column aliased as ``name``."""
        return derive_rolling(name, self.name, self)


SourceColumn = Rolling | str


def derive_rolling(name: str, formula: str, *inputs: SourceColumn) -> Rolling:
    """Define a row-level expression over plain columns and the rolling columns in ``inputs``."""
    return Rolling(name, formula, _filter_rolling_columns(*inputs))


def lag(column: SourceColumn, offset: int = 1) -> Rolling:
    """Return the value ``offset`` rows earlier in the series, or null if there is no such row."""
    formula = f"lag({column}, {offset}) OVER ({WINDOW_PLACEHOLDER})"
    return Rolling(
        f"{column}_back_{offset}",
        formula,
        _filter_rolling_columns(column),
        rows_back=offset,
    )


def lead(column: SourceColumn, offset: int = 1) -> Rolling:
    """Return the value ``offset`` rows later in the series, or null if there is no such row."""
    formula = f"lead({column}, {offset}) OVER ({WINDOW_PLACEHOLDER})"
    return Rolling(
        f"{column}_ahead_{offset}",
        formula,
        _filter_rolling_columns(column),
        rows_ahead=offset,
    )


def window_agg(
    agg_func: str, column: SourceColumn, preceding: int, following: int
) -> Rolling:
    """Aggregate the current row with up to ``preceding`` earlier and ``following`` later rows."""
    frame = f"ROWS BETWEEN {preceding} PRECEDING AND {following} FOLLOWING"
    formula = f"{agg_func}({column}) OVER ({WINDOW_PLACEHOLDER} {frame})"
    name = f"{column}_{agg_func}_{preceding}_{following}"
    return Rolling(name, formula, _filter_rolling_columns(column), preceding, following)


def trailing_agg(agg_func: str, column: SourceColumn, period: int) -> Rolling:
    """Aggregate over the current row and up to ``period - 1`` preceding rows."""
    if period < 1:
        raise ValueError(f"A period is at least one row, not {period}")
    return window_agg(agg_func, column, period - 1, 0)


def trailing_sum(column: SourceColumn, period: int) -> Rolling:
    """Sum a non-null column over the current row and up to ``period - 1`` preceding rows."""
    if period < 2 * _SUBWINDOW_ROWS:
        return trailing_agg("sum", column, period)
    partial_sums = [trailing_agg("sum", column, _SUBWINDOW_ROWS)] + [
        lag(trailing_agg("sum", column, min(_SUBWINDOW_ROWS, period - offset)), offset)
        for offset in range(_SUBWINDOW_ROWS, period, _SUBWINDOW_ROWS)
    ]
    total = " + ".join(f"coalesce({partial_sum}, 0D)" for partial_sum in partial_sums)
    return derive_rolling(f"{column}_total_{period}", total, *partial_sums)


def trailing_mean(column: SourceColumn, period: int) -> Rolling:
    """Return the moving average of a non-null column; a series' first rows use a partial window."""
    total = trailing_sum(column, period)
    row_number = Rolling("rows_seen", f"row_number() OVER ({WINDOW_PLACEHOLDER})")
    mean = f"{total} / least({row_number}, {period})"
    return derive_rolling(f"{column}_mean_{period}", mean, total, row_number)


def _filter_rolling_columns(*columns: SourceColumn) -> tuple[Rolling, ...]:
    return tuple(column for column in columns if isinstance(column, Rolling))
