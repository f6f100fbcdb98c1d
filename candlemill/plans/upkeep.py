"""Table maintenance: quarantine, vendor revision merges and incremental indicator refreshes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions import indicators
from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.functions.calendar import utc_date
from candlemill.functions.formulas import with_derived_columns
from candlemill.functions.rolling import Rolling
from candlemill.operators import refresh, versions
from candlemill.operators.cleaning import with_rejection_reason
from candlemill.operators.windows import lookback, with_rolling
from candlemill.session import run_concurrently
from candlemill.sources.batch_tables import AppendTable, UpsertTable
from candlemill.sources.datasets import compute_fingerprint, write_dataset
from candlemill.sources.workspace import checkpoint_result


def quarantine_feed(
    raw_bars: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split a raw feed into ``accepted`` and ``quarantine`` tables, and return both.

    Rejected rows keep all their columns and gain a ``reason``. Raises ``RuntimeError`` if the
    output row counts don't reconcile with the input.
    """
    spark = raw_bars.sparkSession
    flagged_bars = with_rejection_reason(raw_bars)
    write_tasks = [
        partial(
            write_dataset,
            flagged_bars.filter("reason IS NULL").drop("reason"),
            f"{output_dir}/accepted",
        ),
        partial(
            write_dataset,
            flagged_bars.filter("reason IS NOT NULL"),
            f"{output_dir}/quarantine",
        ),
    ]
    accepted, rejected = run_concurrently(spark, write_tasks)
    accepted_count, rejected_count, input_count = run_concurrently(
        spark, [accepted.count, rejected.count, raw_bars.count]
    )
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected bars don't add up to {input_count}"
        )
    return accepted, rejected


class BarStore:
    """A persistent table with one current bar per symbol and timestamp, updated by revisions.

    A merge writes only the changed bars and commits atomically, so an interruption loses no data.
    Deletes leave a tombstone, so an older, late-arriving revision can't restore a deleted bar.
    """

    _SCHEMA = (
        "symbol string, ts timestamp, revision_id bigint, issued_at timestamp, deleted boolean, "
        "open double, high double, low double, close double, volume double, origin string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self._SCHEMA, versions.BAR_KEY)

    def create(self, bars: DataFrame) -> None:
        """Initialise the store with each bar's latest delivery; any earlier initial load must match."""
        initial_bars = with_derived_columns(
            versions.current_bars(bars),
            revision_id="bigint(NULL)",
            issued_at="timestamp(NULL)",
            deleted="false",
            origin="'kept'",
        )
        if not _check_initial_batch(
            self._table, initial_bars.select(*versions.BAR_KEY, *OHLCV_COLUMNS)
        ):
            self._table.write(initial_bars, batch=0)

    def merge(self, revisions: DataFrame) -> DataFrame:
        """Apply raw revisions and return the changed rows. Replaying a revision is a no-op."""
        return self._table.write(
            versions.find_unapplied_revisions(self._table.read(), revisions)
        )

    def read(self) -> DataFrame:
        """Return the current bars, each with its ``origin`` and last applied ``revision_id``."""
        current_bars = self._table.read().filter("NOT deleted")
        return current_bars.select(
            *versions.BAR_KEY, *OHLCV_COLUMNS, "origin", "revision_id"
        )


class IndicatorStore:
    """An incrementally updated table of close-price indicators that matches a full recomputation.

    The table is partitioned by month and tracks daily bar counts, so a load reads only the
    partitions it needs.
    """

    _MONTH = "trunc({}, 'month')"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[Rolling] = indicators.STANDARD_INDICATORS,
    ):
        indicator_ddl = ", ".join(f"{column} double" for column in columns)
        schema = (
            f"bar_id bigint, symbol string, ts timestamp, close double, {indicator_ddl}"
        )
        schema += ", change_kind string, month date"
        self._table = UpsertTable(spark, path, schema, ["bar_id"], partition_by="month")
        self._days = AppendTable(
            spark, f"{path}/days", "symbol string, bar_date date, size bigint"
        )
        self._columns = columns

    def create(self, bars: DataFrame) -> None:
        """Initialise the store with indicators for valid bars; any earlier initial load must match."""
        if not _check_initial_batch(self._table, bars.select(*refresh.INPUT_COLUMNS)):
            self._write(
                with_derived_columns(
                    with_rolling(bars, self._columns), change_kind="'insert'"
                )
            )

    def load(self, bars: DataFrame) -> DataFrame:
        """Load new and late-arriving bars, upserting and returning only the affected rows."""
        affected_days = checkpoint_result(
            refresh.find_affected_days(
                self._stored_days(), bars, lookback(self._columns)
            )
        )
        # Safe to collect: there is at most one row per calendar month.
        months = (
            affected_days.selectExpr(self._MONTH.format("bar_date"))
            .distinct()
            .collect()
        )
        month_literals = ", ".join(f"DATE '{month}'" for (month,) in months) or "NULL"
        existing_rows = self._table.read(where=f"month IN ({month_literals})")
        return self._write(
            refresh.compute_indicator_changes(
                existing_rows, bars, affected_days, self._columns
            )
        )

    def read(self) -> DataFrame:
        """Return every bar with its current indicators."""
        return self._table.read().drop("change_kind", "month")

    def _write(self, df: DataFrame) -> DataFrame:
        return self._table.write(
            with_derived_columns(df, month=self._MONTH.format(utc_date()))
        ).drop("month")

    def _stored_days(self) -> DataFrame:
        """Update and return daily bar counts, counting each committed batch once for crash safety."""
        for batch_id in set(self._table.batches()) - set(self._days.batches()):
            inserted_rows = self._table.read_batches([batch_id]).filter(
                "change_kind = 'insert'"
            )
            self._days.write(refresh.count_bars_per_day(inserted_rows), batch_id)
        return self._days.read()


def _check_initial_batch(table: AppendTable, expected_rows: DataFrame) -> bool:
    """Return whether batch 0 exists, raising ``ValueError`` if it differs from ``expected_rows``."""
    if not table.has(0):
        return False
    if compute_fingerprint(
        table.read_batches([0]).select(*expected_rows.columns)
    ) != compute_fingerprint(expected_rows):
        raise ValueError(
            f"{table.path} was built from other bars; use a new folder for these"
        )
    return True
