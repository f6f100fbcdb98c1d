"""Streaming jobs: when rows come out, and that batching and crashes change nothing."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from candlemill.queries import streams, streams_sql
from candlemill.sources.csv_history import stream_csv_files
from candlemill.sources.tables import read_table
from candlemill.streaming import bars, indicators, off_range, trades
from candlemill.streaming.replay import replay, create_table_feed
from tests.builders import (
    DAY,
    MINUTE,
    MONDAY,
    make_bar,
    make_valid_bars_df,
    column,
    make_revision,
    make_series,
    settings,
    table,
    make_trade,
)
from tests.comparison import assert_same_rows, run_sql
from tests.concurrency import started_together

TICK = timedelta(microseconds=1)

# For each job: its input table and arrival time, its output table, and what that should hold.
JOBS = {
    indicators.live_indicators: (
        "bars",
        "received_at",
        "indicators",
        streams_sql.LIVE_INDICATORS,
    ),
    indicators.live_snapshot: (
        "bars",
        "received_at",
        "snapshot",
        streams_sql.LIVE_SNAPSHOT,
    ),
    bars.live_yearly_stats: (
        "bars",
        "received_at",
        "yearly_stats",
        streams_sql.LIVE_YEARLY_STATS,
    ),
    bars.day_ticker: ("bars", "received_at", "ticker", streams_sql.DAY_TICKER),
    trades.live_trade_bars: (
        "trades",
        "reported_at",
        "bars",
        streams_sql.FIVE_MINUTE_BARS,
    ),
    trades.trading_bursts: (
        "trades",
        "reported_at",
        "bursts",
        streams_sql.TRADING_BURSTS,
    ),
}


@pytest.fixture(scope="module", autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def simulate_crash_before_last_commit(folder: Path) -> None:
    """Leave a job as if it had died after writing a batch but before recording that."""
    for commits in folder.glob("checkpoints/*/commits"):
        last = max(int(entry.name) for entry in commits.glob("[0-9]*"))
        for name in (f"{last}", f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def tables_after_a_crash(request, spark, awkward_market, tmp_path_factory):
    folders = tmp_path_factory.mktemp("jobs")

    def run(define):
        source, arrival, output, _ = JOBS[define]
        feed = create_table_feed(read_table(spark, awkward_market, source), arrival)
        folder = folders / define.__name__
        is_early = f"{arrival} < TIMESTAMP '2023-12-31 22:30:00Z'"
        feed.deliver(feed.rows.filter(is_early))
        define(feed.stream, str(folder)).catch_up()
        simulate_crash_before_last_commit(folder)
        rest = replace(feed, rows=feed.rows.filter(f"NOT {is_early}"))
        return replay(define(feed.stream, str(folder)), [rest], deliveries=3).table(
            output
        )

    with started_together(request, "define", run) as tables:
        yield tables


@pytest.mark.parametrize("define", JOBS, ids=lambda define: define.__name__)
def test_a_job_that_crashes_and_is_defined_again_ends_with_the_same_table(
    tables_after_a_crash, awkward_market, define
):
    expected = run_sql(awkward_market, JOBS[define][-1])
    assert_same_rows(
        tables_after_a_crash[define].result().select(*expected.column_names), expected
    )


def test_a_bar_is_written_when_no_more_trades_can_come_and_late_ones_go_aside(
    spark, tmp_path
):
    feed = create_table_feed(table(spark, "trades", []), "reported_at")
    job = trades.live_trade_bars(feed.stream, str(tmp_path))

    def counts_after(*arriving):
        feed.deliver(table(spark, "trades", arriving))
        job.catch_up()
        return column(job.table("bars"), "trade_count", order="ts")

    misdated = make_trade(1, MONDAY + 900 * DAY, delay=-900 * DAY)
    late = make_trade(3, MONDAY, delay=10 * MINUTE + TICK)
    assert counts_after(make_trade(0, MONDAY), misdated) == []
    assert counts_after(make_trade(2, MONDAY, delay=10 * MINUTE), late, late) == []
    assert counts_after(late, make_trade(4, MONDAY + 16 * MINUTE)) == [2]
    job.end_feed()
    assert counts_after() == [2, 1, 1]
    assert column(job.table("late_trades"), "trade_id", order="trade_id") == [3]


def test_a_delayed_trade_joins_two_bursts_and_no_burst_closes_early(spark, tmp_path):
    feed = create_table_feed(table(spark, "trades", []), "reported_at")
    job = trades.trading_bursts(feed.stream, str(tmp_path))
    deliveries = [
        [make_trade(0, MONDAY + MINUTE), make_trade(1, MONDAY + 11 * MINUTE)],
        [
            make_trade(2, MONDAY + 16 * MINUTE + TICK),
            make_trade(3, MONDAY + 6 * MINUTE, delay=DAY),
        ],
        [make_trade(4, MONDAY + 2 * DAY + 8 * MINUTE)],
    ]
    for arriving in deliveries:
        feed.deliver(table(spark, "trades", arriving))
        job.catch_up()
    assert job.table("bursts").isEmpty()
    job.end_feed()
    job.catch_up()
    assert column(job.table("bursts"), "trade_count", order="first_trade_at") == [
        3,
        1,
        1,
    ]


def test_trades_meet_their_bar_whichever_comes_first_and_are_then_forgotten(
    spark, tmp_path
):
    tape = create_table_feed(table(spark, "trades", []), "reported_at")
    feed = create_table_feed(table(spark, "bars", []), "received_at")
    instruments = table(spark, "instruments", [{"symbol": "A", "bar_seconds": 86_400}])
    job = off_range.off_range_trades(
        tape.stream, feed.stream, instruments, str(tmp_path)
    )
    noon = MONDAY + DAY / 2

    tape.deliver(
        table(
            spark, "trades", [make_trade(0, noon, 11), make_trade(1, noon - TICK, 11)]
        )
    )
    job.catch_up()
    feed.deliver(
        table(spark, "bars", [make_bar(0, noon, 10), make_bar(1, noon + 2.9 * DAY, 10)])
    )
    tape.deliver(table(spark, "trades", [make_trade(2, noon + 2.9 * DAY, 10)]))
    job.catch_up()
    tape.deliver(
        table(spark, "trades", [make_trade(3, noon + DAY - TICK, 9, delay=2 * DAY)] * 2)
    )
    job.catch_up()
    simulate_crash_before_last_commit(tmp_path)
    job.catch_up()
    tape.deliver(
        table(spark, "trades", [make_trade(3, noon + DAY - TICK, 9, delay=2 * DAY)])
    )
    tape.deliver(table(spark, "trades", [make_trade(4, noon + 6 * DAY)]))
    feed.deliver(table(spark, "bars", [make_bar(2, noon + 6 * DAY, 10)]))
    job.catch_up()

    flagged = job.table("off_range").collect()
    assert sorted((row.trade_id, row.side) for row in flagged) == [
        (0, "above"),
        (3, "below"),
    ]
    still_needed = spark.read.parquet(job.path("live_batches/batches/batch=3"))
    assert {row.logged_in for row in still_needed.collect()} == {3}


def test_the_tiles_of_a_crowded_slot_flag_each_pair_once(spark, tmp_path):
    tape = create_table_feed(
        table(spark, "trades", [make_trade(n, MONDAY, 1 + n % 2) for n in range(30)]),
        "0",
    )
    feed = create_table_feed(
        table(spark, "bars", [make_bar(n, MONDAY, 1 + n % 2) for n in range(20)]), "0"
    )
    listed = table(spark, "instruments", [{"symbol": "A", "bar_seconds": 60}])
    job = off_range.off_range_trades(
        tape.stream, feed.stream, listed, str(tmp_path), tile_rows=4
    )
    pairs = (
        replay(job, [feed, tape], deliveries=1)
        .table("off_range")
        .select("trade_id", "bar_id")
    )
    assert sorted(pairs.collect()) == [
        (a, b) for a in range(30) for b in range(20) if (a + b) % 2
    ]


def test_a_second_call_on_one_folder_doubles_no_row(
    spark, awkward_market, sample_market, tmp_path
):
    for _ in range(2):
        years = streams.stream_yearly_stats(spark, awkward_market, str(tmp_path))
        assert_same_rows(years, run_sql(awkward_market, streams_sql.LIVE_YEARLY_STATS))
    with pytest.raises(ValueError, match="other rows"):
        streams.stream_yearly_stats(spark, sample_market, str(tmp_path))


def test_a_local_replay_defaults_to_a_state_store_per_core_and_leaves_the_session(
    spark, tmp_path
):
    setting = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.unset(setting)
    feed = create_table_feed(table(session, "bars", make_series([1, 2])), "received_at")
    replay(bars.live_yearly_stats(feed.stream, str(tmp_path)), [feed], deliveries=1)
    stores = list(tmp_path.glob("checkpoints/*/state/0/[0-9]*"))
    assert len(stores) == spark.sparkContext.defaultParallelism
    assert session.conf.get(setting, None) is None


def test_an_older_revision_that_comes_later_changes_nothing(spark, tmp_path):
    feed = create_table_feed(table(spark, "bar_revisions", []), "issued_at")
    job = bars.live_corrections(feed.stream, str(tmp_path))
    for day, close in [(2, None), (1, 6)]:
        issued = make_revision(day, MONDAY, MONDAY + day * DAY, close)
        feed.deliver(table(spark, "bar_revisions", [issued]))
        job.catch_up()
        simulate_crash_before_last_commit(tmp_path)
    (correction,) = job.table("corrections").collect()
    assert (correction.revision_id, correction.deleted, correction.close) == (
        2,
        True,
        None,
    )


def test_alert_bounds_stay_as_they_were_when_the_job_first_ran(spark, tmp_path):
    feed = create_table_feed(table(spark, "bars", []), "received_at")
    for bar_id, usual in enumerate([[9, 10, 11], [1, 500, 900]]):
        history = make_valid_bars_df(spark, make_series([1, 1, 1], volumes=usual))
        job = bars.volume_alerts(feed.stream, history, str(tmp_path))
        feed.deliver(
            table(
                spark, "bars", [make_bar(bar_id, MONDAY, 1, volume=[14.0, 6.0][bar_id])]
            )
        )
        job.catch_up()
        simulate_crash_before_last_commit(tmp_path)
    assert column(job.table("alerts"), "side") == ["high", "low"]


def test_csv_files_are_ingested_once_and_bad_lines_are_quarantined(spark, tmp_path):
    inbox = tmp_path / "inbox"
    folder = tmp_path / "job"
    inbox.mkdir()
    # Made-up deliveries, each with a line that is corrupted on purpose.
    for name, faulty in {"a.csv": "oops", "b.csv": "1704067260,1,1,1,1,0"}.items():
        (inbox / name).write_text(f"t,o,h,l,c,v\n1704067200,1,2,1,2,3\n{faulty}\n")
        job = bars.ingest_csv(stream_csv_files(spark, str(inbox)), str(folder))
        job.catch_up()
        simulate_crash_before_last_commit(folder)
    assert column(job.table("bars"), "file_name", order="file_name") == [
        "a.csv",
        "b.csv",
    ]
    rejected = (
        job.table("quarantine").select("reason", "malformed_line", "volume").collect()
    )
    assert sorted(map(tuple, rejected)) == [
        ("bad_time", "oops", None),
        ("no_volume", None, 0),
    ]
