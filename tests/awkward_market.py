"""A small synthetic market dataset that covers the edge cases the table schemas allow.

The data is skewed: a third of the bars share one timestamp, and a third of the trades are
duplicates of one trade. It includes series that are constant, one bar long, missing a symbol, or
end in a crash; null, NaN and infinite values; and timestamps that are tied, on window boundaries,
late, or in the future. Some CSV lines are deliberately malformed.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from candlemill.functions.bars import OHLCV_COLUMNS
from candlemill.sources.tables import SCHEMAS, get_table_path
from tests.builders import DAY, MINUTE, make_arrow_table

LEADER_SYMBOL = "VELQOR-USD"

_START = datetime(2023, 10, 1, tzinfo=UTC)
_NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
_SECOND = timedelta(seconds=1)
_TICK = timedelta(microseconds=1)

_BAD_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
_VERDICTS = (True, False, None)
_BAD_EPOCHS = (None, math.nan, math.inf, -1.0, 4e9, 1.7e12)
_ARRIVAL_DELAYS = (
    *[_SECOND] * 30,
    10 * MINUTE,
    10 * MINUTE + _TICK,
    2 * DAY,
    2 * DAY + _TICK,
    250 * DAY,
)

# Symbol, peer group, bar interval in seconds and time zone.
_INSTRUMENTS = (
    (LEADER_SYMBOL, 1, 86_400, "America/New_York"),
    ("TWIN", 1, 86_400, "Asia/Kathmandu"),
    ("twin ", 1, 86_400, "+02:00"),
    ("Ünï", 1, 86_400, "Venue/Local"),
    ("FLAT", 1, 86_400, None),
    ("", None, 0, "Australia/Lord_Howe"),
    ("FAST", 2, 60, "Europe/Berlin"),
    ("CRASH", 2, None, "PST"),
    ("SILENT", 2, 604_800, ""),
)


def write_edge_case_market(data_dir: Path) -> None:
    """Generate all input tables and write them to ``data_dir``."""
    rng = random.Random(7)
    bars = generate_edge_case_bars(rng)
    instrument_fields = ("symbol", "peer_group_id", "bar_seconds", "time_zone")
    write_tables(
        data_dir,
        bars=bars,
        bar_revisions=_generate_revisions(rng, bars),
        trades=_generate_trades(rng),
        bar_csv_lines=_generate_csv_lines(rng),
        instruments=[
            dict(zip(instrument_fields, instrument)) for instrument in _INSTRUMENTS
        ],
        bar_reviews=[
            {
                "review_id": index,
                "bar_id": row["bar_id"],
                "is_bad": rng.choice(_VERDICTS),
            }
            for index, row in enumerate(rng.choices(bars, k=400))
        ],
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> None:
    """Write the input tables as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )


def _walk(
    rng: random.Random, length: int, start_price: float, volatility: float
) -> list[float]:
    closes = [start_price]
    while len(closes) < length:
        closes.append(float(f"{closes[-1] * math.exp(rng.gauss(0, volatility)):.4g}"))
    return closes


def _generate_bar_values(rng: random.Random, close: float) -> dict:
    prices = {
        "open": close * rng.uniform(0.99, 1.01),
        "high": close * 1.02,
        "low": close * 0.98,
    }
    values = prices | {"close": close, "volume": round(rng.paretovariate(1.2), 2)}
    corruption_draw = rng.random()
    if corruption_draw < 0.03:
        values[rng.choice(OHLCV_COLUMNS)] = rng.choice(_BAD_VALUES)
    elif corruption_draw < 0.05:
        values["high"], values["low"] = values["low"], values["high"]
    return values


def _maybe_corrupt(rng: random.Random, value: float) -> float | None:
    return rng.choice([*[value] * 80, *_BAD_VALUES])


def _generate_epoch(rng: random.Random, ts: datetime) -> float | None:
    if rng.random() < 0.01:
        return rng.choice(_BAD_EPOCHS)
    return ts.timestamp() + rng.choice([0, 0, 0, 0.75])


def generate_edge_case_bars(rng: random.Random) -> list[dict]:
    """Generate the dataset's raw bars, with ids below 10,000."""
    leader_closes = _walk(rng, 330, 100, 0.03)
    daily_closes = {
        LEADER_SYMBOL: leader_closes,
        "TWIN": [
            close * rng.uniform(0.99, 1.01) / 1e6 for close in leader_closes[:150]
        ],
        "twin ": [close * rng.uniform(0.99, 1.01) for close in leader_closes[130:200]],
        "Ünï": _walk(rng, 120, 5, 0.03),
        None: _walk(rng, 110, 20, 0.08),
        "": _walk(rng, 40, 1, 0.0004),
        "CRASH": [*_walk(rng, 92, 100, 0.001), 1.0],
        "ONE": [42.0],
    }
    points = [
        (symbol, _START + index * DAY, close)
        for symbol, closes in daily_closes.items()
        for index, close in enumerate(closes)
    ]
    minute_closes = enumerate(_walk(rng, 250, 9, 0.002), start=-200)
    points += [
        ("FAST", _NEW_YEAR + index * MINUTE + 7 * _SECOND, close)
        for index, close in minute_closes
    ]
    points += [
        (LEADER_SYMBOL, _NEW_YEAR, rng.choice([99.0, 100.0, 101.5])) for _ in range(600)
    ]
    points += rng.sample(points, 40)
    rows = [
        {
            "symbol": symbol,
            "epoch": _generate_epoch(rng, ts),
            "received_at": ts + rng.choice(_ARRIVAL_DELAYS),
        }
        | _generate_bar_values(rng, close)
        for symbol, ts, close in points
    ]
    constant_values = dict.fromkeys(OHLCV_COLUMNS, 0.1)
    for ts in (_START + index * DAY for index in range(110)):
        rows.append(
            constant_values
            | {"symbol": "FLAT", "epoch": ts.timestamp(), "received_at": ts}
        )
    rows.append(
        constant_values | {"symbol": "FUTURE", "epoch": 3.9e9, "received_at": _START}
    )
    rows.append(
        constant_values | {"symbol": "ANCIENT", "epoch": 0.0, "received_at": _START}
    )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return [row | {"bar_id": index - 100} for index, row in enumerate(rows)]


def _generate_revisions(rng: random.Random, bars: list[dict]) -> list[dict]:
    targets = [
        *rng.sample(bars, 60),
        {"symbol": "NEW", "epoch": 1.7e9, "received_at": _START},
    ]
    rows = [
        {
            "revision_id": index,
            "change_kind": rng.choice(
                [*["upsert"] * 4, "delete", "delete", "UPSERT", None]
            ),
            "symbol": target["symbol"],
            "epoch": target["epoch"],
            "issued_at": target["received_at"] + rng.randint(-1, 2) * DAY,
        }
        | rng.choice(
            [
                _generate_bar_values(rng, 50.0),
                {column: target.get(column) for column in OHLCV_COLUMNS},
            ]
        )
        for index, target in enumerate(targets * 3)
    ]
    return rows + rng.sample(rows, 20)


def _generate_trades(rng: random.Random) -> list[dict]:
    gaps = [
        timedelta(),
        _SECOND,
        MINUTE,
        5 * MINUTE,
        5 * MINUTE + _TICK,
        5 * MINUTE - _TICK,
    ]
    rows = []
    for symbol, price in {
        LEADER_SYMBOL: 100,
        "FAST": 9,
        None: 20,
        "": 1,
        "CRASH": 100,
        "NEW": 3,
    }.items():
        ts = _NEW_YEAR - 210 * MINUTE
        for index in range(80):
            ts += rng.choice(gaps) if index < 70 else 3 * DAY
            rows.append(
                {
                    "symbol": symbol,
                    "traded_at": rng.choice([*[ts] * 40, None, ts + 900 * DAY]),
                    "price": _maybe_corrupt(rng, price * rng.uniform(0.9, 1.1)),
                    "quantity": _maybe_corrupt(rng, rng.uniform(0.1, 5)),
                    "taker_side": rng.choice(["buy", "sell", "BUY", None]),
                    "reported_at": ts + rng.choice(_ARRIVAL_DELAYS),
                }
            )
    rng.shuffle(rows)
    rows = [row | {"trade_id": index} for index, row in enumerate(rows)]
    timestamps = {"traded_at": _NEW_YEAR, "reported_at": _NEW_YEAR}
    duplicate_trade = {
        "trade_id": -1,
        "symbol": LEADER_SYMBOL,
        "price": 102.5,
        "quantity": 1.0,
    } | timestamps
    return rows + rng.sample(rows, 20) + [duplicate_trade] * 250


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def format_number(value: float | None) -> str:
        return (
            ""
            if value is None
            else repr(value).replace("nan", "NaN").replace("inf", "Inf")
        )

    lines = []
    for index, close in enumerate([*_walk(rng, 900, 2_000, 0.001), 20.0]):
        ts = _NEW_YEAR + (index - 800) // 2 * 240 * MINUTE
        field_template = rng.choice([*["{}"] * 8, '"{}"', " {} "])
        numbers = [_generate_epoch(rng, ts), *_generate_bar_values(rng, close).values()]
        lines.append(
            ",".join(field_template.format(format_number(number)) for number in numbers)
        )
    lines += ["1704067200,2000,2001,1999,2000,1"] * 450
    lines += [
        "",
        "   ",
        "time,o,h,l,c,v",
        "1;2;3;4;5;6",
        "1704067260,2000",
        "сбой " * 4_000,
    ]
    lines += [",,,,,"]
    lines += [
        '1704067320,2e3,2.001E+3,"1,840.50",2000,1',
        "1704067380,2e3,2e3,2e3,2e3,1,note,7",
    ]
    rng.shuffle(lines)
    files = {
        "large.csv": ["\ufeffTimestamp,Open,High,Low,Close,Volume", *lines[:1_000]],
        "50% of a+b, 東京.csv": ["1704067200,1,1,1,1,1", *lines[950:]],
        "header only.csv": ["time,o,h,l,c,v"],
        "junk.csv": ["", "no numbers here"],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for first_line_no, (name, content) in enumerate(files.items(), start=1)
        for line_no, line in enumerate(content, start=first_line_no)
    ]
