"""Streaming jobs over the trade feed, which is ordered by ``reported_at`` and has duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_interval, session_window

from candlemill.functions.formulas import with_derived_columns, to_aliased_columns
from candlemill.operators.trades import TRADE_BAR_AGGREGATES, IS_VALID_TRADE
from candlemill.streaming.job import StreamJob, is_late

_TRADE_COLUMNS = ("trade_id", "symbol", "traded_at", "price", "quantity")


def live_trade_bars(
    tape: DataFrame,
    folder: str,
    period: timedelta = timedelta(minutes=5),
    allowance: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Append finalized bars to ``bars`` and late-arriving trades to ``late_trades``."""
    job = StreamJob(tape.sparkSession, folder)
    aggregates = {**TRADE_BAR_AGGREGATES, "trade_count": "count(*)"}
    bars_df = _aggregate_by_window(job, tape, period, allowance, aggregates)
    job.append("bars", bars_df.selectExpr("symbol", "window.start AS ts", *aggregates))
    late_df = tape.filter(
        f"{IS_VALID_TRADE} AND {is_late('traded_at', 'reported_at', allowance)}"
    )
    late_df = job.on_time(late_df, "reported_at", "reported_at", timedelta())
    return job.append("late_trades", _deduplicate(late_df))


def trading_bursts(
    tape: DataFrame,
    folder: str,
    quiet: timedelta = timedelta(minutes=5),
    allowance: timedelta = timedelta(hours=48),
) -> StreamJob:
    """Sessionize trades and append each session to ``bursts`` after a gap longer than ``quiet``.

    Spark merges a symbol's sessions in a single task, so trades are first pre-aggregated in
    parallel into tumbling windows as long as the session gap. No session boundary can fall between
    two trades in the same window, so sessions can be built from the window aggregates.
    """
    job = StreamJob(tape.sparkSession, folder)
    aggregates = {
        name: TRADE_BAR_AGGREGATES[name] for name in ("high", "low", "volume")
    }
    aggregates |= {
        "first": "min(traded_at)",
        "last": "max(traded_at)",
        "trades": "count(*)",
    }
    windowed_df = _aggregate_by_window(job, tape, quiet, allowance, aggregates)

    # A tumbling window is emitted only after it ends, so shift the session event time forward by
    # one window. Otherwise the watermark could close a session before the window that extends it
    # arrives.
    gap_micros = quiet // timedelta(microseconds=1)
    windowed_df = with_derived_columns(
        windowed_df, moment=f"timestamp_micros(unix_micros(first) + {gap_micros})"
    )
    windowed_df = windowed_df.withMetadata(
        "moment", windowed_df.schema["window"].metadata
    ).drop("window")
    duration_secs = expr(
        f"(unix_micros(last) - unix_micros(first) + {gap_micros}) * 0.000001"
    )
    sessions = windowed_df.groupBy(
        "symbol", session_window("moment", make_interval(secs=duration_secs))
    )
    bursts_df = sessions.agg(
        *to_aliased_columns(
            first_trade_at="min(first)",
            last_trade_at="max(last)",
            high="max(high)",
            low="min(low)",
            volume="sum(volume)",
            trade_count="sum(trades)",
        )
    )
    return job.append("bursts", bursts_df.drop("session_window"))


def _aggregate_by_window(
    job: StreamJob,
    tape: DataFrame,
    period: timedelta,
    allowance: timedelta,
    aggregates: dict,
) -> DataFrame:
    """Deduplicate valid, on-time trades and aggregate them by symbol and tumbling ``window``."""
    trades_df = job.on_time(
        tape.filter(IS_VALID_TRADE), "traded_at", "reported_at", allowance
    )
    window = F.window("traded_at", f"{period.total_seconds()} seconds")
    return (
        _deduplicate(trades_df.select(*_TRADE_COLUMNS))
        .groupBy("symbol", window)
        .agg(*to_aliased_columns(**aggregates))
    )


def _deduplicate(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Unlike streaming dropDuplicates, this merges them before the shuffle."""
    return df.groupBy(*df.columns).count().drop("count")
