"""Features and labels for the supervised models.

Features are scale-free, so one model covers instruments of any price and volume, including unseen
ones. They are also bounded, so a bad tick can't dominate a fit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.formulas import aggregate_by
from candlemill.functions.rolling import derive_rolling, lead, lag, trailing_mean
from candlemill.models.linear import Examples
from candlemill.operators.enrichment import prepare_bars
from candlemill.operators.quality import local_median
from candlemill.operators.windows import with_rolling
from candlemill.sources.workspace import stage_as_parquet

_NEXT_TS = lead("ts")
_NEXT_CLOSE = lead("close")


def direction_examples(bars: DataFrame) -> Examples:
    """Build examples labelled with whether the next bar closes higher (``went_up``).

    The last bar of each series is excluded. Features use only the current and earlier bars.
    """
    prev_close = indicators.PREV_CLOSE
    log_return = derive_rolling(
        "move", f"coalesce(ln(close) - ln({prev_close}), 0)", prev_close
    )
    mean_abs_return = trailing_mean(
        derive_rolling("move_size", f"abs({log_return})", log_return), 20
    )
    unchanged_ratio = trailing_mean(
        derive_rolling("is_unchanged", f"double({log_return} = 0)", log_return), 20
    )
    sma = indicators.sma(20)
    stddev = indicators.rolling_stddev(20)
    rsi = indicators.rsi()
    histogram = indicators.macd().histogram
    columns = [
        log_return,
        lag(log_return),
        mean_abs_return,
        unchanged_ratio,
        sma,
        stddev,
        rsi,
        histogram,
    ]
    df = with_rolling(prepare_bars(bars), [*columns, _NEXT_CLOSE, _NEXT_TS])
    features = {
        "last_move": _scale_and_squash(log_return.name, mean_abs_return.name),
        "move_before": _scale_and_squash(lag(log_return).name, mean_abs_return.name),
        "body": _scale_and_squash("bar_return", mean_abs_return.name),
        "body_share": _scale_and_squash("bar_return", "abs(bar_range)"),
        "band_position": _scale_and_squash(f"close - {sma}", f"2 * {stddev}"),
        "macd_pressure": _scale_and_squash(
            f"{histogram} / close", mean_abs_return.name
        ),
        "strength": f"{rsi} / 100",
        "unchanged_share": unchanged_ratio.name,
    }
    target_exprs = [f"{_NEXT_CLOSE} > close AS went_up", "double(went_up) AS label"]
    return _build_examples(
        df.filter(f"{_NEXT_TS} IS NOT NULL"), target_exprs, _NEXT_TS.name, features
    )


def volume_examples(bars: DataFrame) -> Examples:
    """Build examples labelled with the change from ``log_volume`` to ``next_log_volume``.

    The last bar of each series is excluded. Features use only the current and earlier bars.
    """
    moving_avgs = {
        period: trailing_mean("log_volume", period) for period in (2, 3, 6, 12, 24)
    }
    next_volume = lead("log_volume").called("next_log_volume")
    df = with_rolling(
        prepare_bars(bars), [*moving_avgs.values(), next_volume, _NEXT_TS]
    )
    features = {
        f"below_{period}": f"{avg} - log_volume" for period, avg in moving_avgs.items()
    }
    target_exprs = [
        "log_volume",
        next_volume.name,
        f"{next_volume} - log_volume AS label",
    ]
    return _build_examples(
        df.filter(f"{_NEXT_TS} IS NOT NULL"), target_exprs, _NEXT_TS.name, features
    )


def build_bad_tick_examples(bars: DataFrame, reviews: DataFrame) -> Examples:
    """Build outlier features for each bar's close, labelled with its latest non-null ``is_bad``."""
    median = local_median()
    prev_close = indicators.PREV_CLOSE
    labelled_reviews = reviews.filter("is_bad IS NOT NULL")
    latest_labels = aggregate_by(
        labelled_reviews, ["bar_id"], is_bad="max_by(is_bad, review_id)"
    )
    df = with_rolling(bars, [median, prev_close, _NEXT_CLOSE]).join(
        latest_labels, "bar_id", "left"
    )
    features = {
        "from_median": _distance_from_close(median.name),
        "from_open": _distance_from_close("open"),
        "from_neighbours": f"least({_distance_from_close(prev_close.name)}, {_distance_from_close(_NEXT_CLOSE.name)})",
        "from_range": _distance_from_close(
            "least(greatest(close, least(low, high)), greatest(low, high))"
        ),
    }
    return _build_examples(df, ["is_bad", "double(is_bad) AS label"], "ts", features)


def _scale_and_squash(value: str, scale: str) -> str:
    """Return SQL that divides ``value`` by ``scale`` and bounds the result to (-1, 1) with tanh."""
    return f"tanh(try_divide({value}, {scale}))"


def _distance_from_close(price: str) -> str:
    """Return SQL for the bounded log distance between ``price`` and the close.

    The result is near 0 for ordinary moves and near 1 for moves of about a third or more.
    """
    return f"tanh(abs(ln(close) - ln({price})) / 0.15)"


def _build_examples(
    df: DataFrame, target_exprs: Sequence[str], label_ts: str, features: dict[str, str]
) -> Examples:
    """Materialise the features once for training and scoring, replacing null and NaN with 0."""
    feature_exprs = (
        f"nanvl(nvl({expr}, 0), 0) AS {name}" for name, expr in features.items()
    )
    examples_df = df.selectExpr(
        "bar_id",
        "symbol",
        "ts",
        *target_exprs,
        f"{label_ts} AS label_ts",
        *feature_exprs,
    )
    return Examples(stage_as_parquet(examples_df), tuple(features))
