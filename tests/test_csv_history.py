"""Tests for reading CSV price history, using synthetic and deliberately malformed lines."""

import math

import pytest

from candlemill.operators.cleaning import filter_positive_bars, filter_valid_bars
from candlemill.operators.enrichment import prepare_bars
from candlemill.sources import csv_history
from candlemill.sources.tables import read_table, get_table_path
from tests.builders import MONDAY, table
from tests.comparison import to_pandas, assert_same_rows

DIRTY_CSV = """\
Timestamp,Open,High,Low,Close,Volume
1704067200.9,100,110,90,105,3
1704067260,100,110,90,105,0
1704067320,-1,110,90,105,3
1704067380,100,110,90,,3
1704067440,100,oops,90,105,3
1704067500,100,90,110,105,3
,100,110,90,105,3
1704067620,100,110,90,NaN,3
"""


@pytest.fixture
def dirty_rows(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(DIRTY_CSV)
    return csv_history.read_history(spark, str(path))


def test_malformed_field_is_null_and_rest_of_row_is_preserved(dirty_rows):
    rows = dirty_rows.collect()
    assert len(rows) == 8
    assert tuple(rows[4]) == ("prices.csv", 1704067440, 100, None, 90, 105, 3)


def test_positive_filter_does_not_check_timestamp_or_finiteness(dirty_rows):
    epochs = [row.epoch for row in filter_positive_bars(dirty_rows).collect()]
    assert epochs == [1704067200.9, 1704067500, None, 1704067620]


def test_prepare_bars_truncates_timestamps_and_adds_calendar_fields_and_metrics(
    dirty_rows,
):
    first_bar, inverted_bar = to_pandas(
        prepare_bars(filter_valid_bars(dirty_rows))
    ).itertuples()
    assert first_bar.ts == MONDAY.replace(tzinfo=None)
    assert (
        first_bar.year,
        first_bar.month,
        first_bar.day,
        first_bar.hour,
        first_bar.day_of_week,
    ) == (2024, 1, 1, 0, 2)
    assert (first_bar.bar_return, first_bar.bar_range) == pytest.approx((0.05, 0.2))
    assert first_bar.log_volume == pytest.approx(math.log(4))
    assert inverted_bar.bar_range == pytest.approx(-0.2)


def test_parses_quoted_padded_and_infinite_numbers(spark):
    raw_lines = [
        "any,header",
        ' 1e3 ,"2.5", Inf ,-Inf,"1,840.50",7,extra',
        "   ",
        "1;2;3",
    ]
    rows = [
        {"file_name": "f", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(raw_lines)
    ]
    data_lines_df = csv_history.mark_data_lines(
        table(spark, "bar_csv_lines", rows)
    ).where("is_data")
    parsed_df = (
        csv_history.parse_lines(data_lines_df)
        .orderBy("line_no")
        .select(*csv_history.CSV_FIELDS)
    )
    assert [tuple(row) for row in parsed_df.collect()] == [
        (1000, 2.5, math.inf, -math.inf, None, 7),
        (None,) * 6,
    ]


def test_unbalanced_quotes_and_excess_fields_do_not_affect_other_lines(spark, tmp_path):
    lines = [
        "header",
        '"1,2,3',
        '2,2"x,3',
        "\x00",
        "3,2,3,4,5,6" + "," * 30_000,
        "4,2,3,4,5,6\r",
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    rows = csv_history.read_history(spark, str(tmp_path)).collect()
    assert [(row.epoch, row.high) for row in rows if row.epoch] == [
        (2, 3),
        (3, 3),
        (4, 3),
    ]


def test_archive_and_unpacked_files_yield_same_rows(spark, awkward_market, tmp_path):
    csv_history.unpack_archive(
        read_table(spark, awkward_market, "bar_csv_lines"), str(tmp_path)
    )
    archive_df = csv_history.read_history(
        spark, get_table_path(awkward_market, "bar_csv_lines")
    )
    assert_same_rows(csv_history.read_history(spark, str(tmp_path)), archive_df)
