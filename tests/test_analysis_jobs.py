"""Test the jobs that write BI datasets from a single CSV price history or a full feed."""

from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from candlemill.cli import main
from candlemill.operators.enrichment import with_indicators
from candlemill.operators.summaries import volume_price_correlation
from candlemill.plans import export, history
from candlemill.plans.analysis import (
    DATASETS,
    LATEST_BARS,
    NoValidBarsError,
    require_inliers,
)
from candlemill.queries import history_sql, reports_sql
from candlemill.queries.cleaning import validate_prices
from candlemill.sources.filesystem import COMMIT_MARKERS
from candlemill.sources.tables import read_table, get_table_path
from tests.awkward_market import write_tables
from tests.builders import (
    DAY,
    MONDAY,
    make_bar,
    make_valid_bars_df,
    column,
    make_series,
    table,
)
from tests.comparison import to_pandas, assert_same_rows, run_sql


def list_data_files(directory: Path) -> list[Path]:
    return sorted(directory.glob("*.parquet"))


@pytest.fixture(scope="module")
def analysed(spark, awkward_market, tmp_path_factory):
    """Run the history job in a directory containing a stale dataset from an interrupted run."""
    output_dir = tmp_path_factory.mktemp("analysis")
    spark.range(3).write.parquet(str(output_dir / "yearly_stats"))
    input_path = get_table_path(awkward_market, "bar_csv_lines")
    return output_dir, history.analyse_history(spark, input_path, str(output_dir))


def test_history_job_writes_one_snappy_file_per_dataset(analysed):
    output_dir, results = analysed
    audit = {
        row.dataset: (row.status, row.row_count) for row in results.audit.collect()
    }
    for name in DATASETS:
        (file,) = map(pq.ParquetFile, list_data_files(output_dir / name))
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"
        assert not {"symbol", "bar_id", "recency"} & set(file.schema.names)
        assert audit[name] == ("ok", file.metadata.num_rows)


def test_latest_bars_use_full_history_and_are_sorted_newest_first(
    analysed, awkward_market
):
    latest_df = analysed[1].datasets[LATEST_BARS]
    expected = run_sql(awkward_market, history_sql.LATEST_ENRICHED_BARS)
    assert_same_rows(latest_df, expected)
    assert list(to_pandas(latest_df).sma_90) == pytest.approx(
        expected["sma_90"].to_pylist(), rel=1e-9
    )


@pytest.mark.parametrize("chart", ["bollinger", "macd", "rsi"])
def test_chart_tables_contain_latest_year_sorted_by_timestamp(
    analysed, awkward_market, chart
):
    output_dir, results = analysed
    chart_df = results.charts[chart].drop("zone")
    latest_year_sql = f"""SELECT {", ".join(chart_df.columns)} FROM ({history_sql.SERIES_INDICATORS})
        QUALIFY year(ts) = max(year(ts)) OVER ()"""
    assert_same_rows(chart_df, run_sql(awkward_market, latest_year_sql))
    written = pq.read_table(list_data_files(output_dir / "charts" / chart))
    assert written.to_pandas().ts.is_monotonic_increasing


def test_cli_analyses_csv_file(spark, tmp_path, capsys):
    lines = [
        f"{1_704_067_200 + day * 86_400},9,12,8,{10 + day % 3},{day + 1}"
        for day in range(40)
    ]
    (tmp_path / "prices.csv").write_text("\n".join(["time,o,h,l,c,v", *lines]))
    main(
        [
            "analyse",
            str(tmp_path / "prices.csv"),
            str(tmp_path / "out"),
            "--locale",
            "ru",
        ]
    )
    stdout = capsys.readouterr().out
    assert "Понедельник" in stdout and stdout.count("|ok") == len(DATASETS)
    assert spark.read.parquet(str(tmp_path / "out" / "report")).first().bar_count == 40
    svg = ElementTree.parse(tmp_path / "out" / "charts" / "bollinger.svg")
    assert len(svg.findall("{*}polyline")) == 4


def test_empty_history_fails_before_writing(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("time,o,h,l,c,v\n")
    with pytest.raises(SystemExit, match="No valid bar"):
        main(["analyse", str(tmp_path / "prices.csv"), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_queries(spark, awkward_market, tmp_path, capsys):
    main(["list"])
    assert "calendar_labels" in capsys.readouterr().out
    main(
        ["query", "calendar_labels", awkward_market, "--save", str(tmp_path / "labels")]
    )
    assert "month_name" in spark.read.parquet(str(tmp_path / "labels")).columns


def test_cli_passes_output_directory_to_query(spark, awkward_market, tmp_path):
    main(["query", "yearly_stats", awkward_market, "--output", str(tmp_path)])
    assert list_data_files(tmp_path / "yearly_stats")
    with pytest.raises(SystemExit, match="writes nothing"):
        main(["query", "calendar_labels", awkward_market, "--output", str(tmp_path)])


def test_analyses_dataframe_without_symbol_or_id_columns(spark, tmp_path):
    rows = [(MONDAY + day * DAY, 9, 40, 5, 10 * day, 2 * day) for day in (3, 1, 2, 0)]
    ohlcv_df = spark.createDataFrame(
        rows, ["ts", "open", "high", "low", "close", "volume"]
    )
    assert column(with_indicators(history.clean_series(ohlcv_df)), "sma_7", "ts") == [
        10,
        15,
        20,
    ]
    assert history.profile_series(ohlcv_df, str(tmp_path)).first() == (
        3,
        20,
        50,
        2,
        0,
        10,
    )
    single_bar_profile = history.profile_series(
        ohlcv_df.where("close = 10"), str(tmp_path)
    )
    assert single_bar_profile.first() == (1, 10, None, None, None, None)
    with pytest.raises(NoValidBarsError):
        history.profile_series(ohlcv_df.where("close = 0"), str(tmp_path))


def test_history_job_writes_profile(analysed, awkward_market):
    written = pq.read_table(list_data_files(analysed[0] / "profile"))
    assert_same_rows(written, run_sql(awkward_market, history_sql.SERIES_PROFILE))


def test_validation_writes_summary_of_valid_prices(spark, tmp_path):
    write_tables(tmp_path, bars=make_series([99, 101] * 30 + [1]))
    assert validate_prices(spark, str(tmp_path), str(tmp_path)).count() == 60
    assert spark.read.parquet(str(tmp_path / "clean_prices")).collect() == [
        ("A", 99, 101, 100)
    ]


def test_raises_when_there_are_no_volume_inliers(spark):
    with pytest.raises(NoValidBarsError, match="volume outliers"):
        require_inliers(
            volume_price_correlation(
                make_valid_bars_df(spark, make_series([5], volumes=[0]))
            )
        )


def test_export_overwrites_previous_output(spark, tmp_path):
    for symbol in ("first", "second"):
        export.export_feed(
            table(spark, "bars", make_series([1, 2], symbol)), str(tmp_path)
        )
    for name in DATASETS:
        assert set(
            pq.read_table(list_data_files(tmp_path / name))["symbol"].to_pylist()
        ) == {"second"}


def test_feed_without_valid_bars_fails_before_writing(spark, tmp_path):
    with pytest.raises(NoValidBarsError):
        export.export_feed(
            table(spark, "bars", [make_bar(0, MONDAY, -1)]), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_resume_rewrites_only_uncommitted_datasets(spark, awkward_market, tmp_path):
    raw_df = read_table(spark, awkward_market, "bars")
    export.write_datasets(raw_df, str(tmp_path), ["yearly_stats", "monthly_stats"])
    committed_files = list_data_files(tmp_path / "yearly_stats")
    uncommitted_files = list_data_files(tmp_path / "monthly_stats")
    for marker in COMMIT_MARKERS:
        (tmp_path / "monthly_stats" / marker).unlink()
    (tmp_path / "daily_stats" / "_temporary").mkdir(parents=True)

    audits = {
        row.dataset: row
        for row in export.resume_export(raw_df, str(tmp_path)).collect()
    }

    assert audits["daily_stats"].status_before == "empty"
    assert (audits[LATEST_BARS].status_before, audits[LATEST_BARS].rows_before) == (
        "missing",
        None,
    )
    assert list_data_files(tmp_path / "yearly_stats") == committed_files
    assert list_data_files(tmp_path / "monthly_stats") != uncommitted_files
    for name, sql in reports_sql.BI_DATASETS.items():
        written = pq.read_table(list_data_files(tmp_path / name))
        assert_same_rows(written, run_sql(awkward_market, sql))
        assert (audits[name].status_after, audits[name].rows_after) == (
            "ok",
            len(written),
        )
        if sort_keys := [(col_name, "ascending") for col_name in DATASETS[name]]:
            assert written.equals(written.sort_by(sort_keys, null_placement="at_start"))
    latest_pdf = pq.read_table(list_data_files(tmp_path / LATEST_BARS)).to_pandas()
    assert latest_pdf.groupby(
        "symbol", dropna=False
    ).recency.is_monotonic_increasing.all()
