"""Clean a raw bar feed with validity checks and price and volume outlier filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from candlemill.functions.bars import (
    EPOCH_AS_TIMESTAMP,
    IS_VALID_BAR,
    REJECTION_REASON,
    OHLCV_COLUMNS,
    finite_and_positive,
)
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.statistics import sample_stddev
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.sources.workspace import checkpoint_result

PRICE_SIGMAS = 5
NEAR_MAX_SHARE = 0.95
VOLUME_SIGMAS = 3

# Requires the columns produced by ``volume_bounds``.
IS_VOLUME_INLIER = "(NOT volume_varies OR volume BETWEEN lower_bound AND upper_bound)"


def filter_positive_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep rows whose prices and volume are all positive, treating NaN and +inf as positive."""
    # Parquet statistics exclude NaN, so pushing down "> 0" alone could skip rows containing NaN.
    conditions = (
        f"{column} IS NOT NULL AND ({column} > 0 OR isnan({column}))"
        for column in OHLCV_COLUMNS
    )
    return raw_bars.filter(" AND ".join(conditions))


def filter_traded_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep rows with a finite, positive volume, regardless of prices and timestamp."""
    return raw_bars.filter(finite_and_positive("volume"))


def filter_valid_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep rows with a valid epoch and finite, positive values; convert ``epoch`` to ``ts``."""
    valid_bars = with_derived_columns(
        raw_bars.filter(IS_VALID_BAR), epoch=EPOCH_AS_TIMESTAMP
    )
    return valid_bars.withColumnRenamed("epoch", "ts")


def price_bounds(
    bars: DataFrame,
    sigmas: float = PRICE_SIGMAS,
    near_max_share: float = NEAR_MAX_SHARE,
) -> DataFrame:
    """Compute close statistics per series, with bounds at mean +/- ``sigmas`` standard deviations."""
    price_stats = aggregate_by(
        bars,
        ["symbol"],
        bar_count="count(*)",
        min_price="min(close)",
        max_price="max(close)",
        avg_price="avg(close)",
        std_price=sample_stddev("close"),
    )
    return with_derived_columns(
        price_stats,
        lower_bound=f"nanvl(avg_price - {sigmas} * std_price, double('-inf'))",
        upper_bound=f"avg_price + {sigmas} * std_price",
        near_max=f"{near_max_share} * max_price",
    )


def drop_low_outliers(
    bars: DataFrame,
    sigmas: float = PRICE_SIGMAS,
    near_max_share: float = NEAR_MAX_SHARE,
    read_often: bool = False,
) -> DataFrame:
    """Drop bars that close below both their series' lower bound and its ``near_max`` threshold.

    No upper bound is applied, so historic highs are always kept. ``read_often`` is passed to
    ``join_lookup``.
    """
    floors = _price_floors(price_bounds(bars, sigmas, near_max_share))
    bars = join_lookup(bars, floors, how="left", read_often=read_often)
    return bars.filter("price_floor IS NULL OR close >= price_floor").drop(
        "price_floor"
    )


def clean_bars(raw_bars: DataFrame, read_often: bool = False) -> DataFrame:
    """Remove invalid bars and low price outliers from a raw feed."""
    return drop_low_outliers(filter_valid_bars(raw_bars), read_often=read_often)


def with_rejection_reason(raw_bars: DataFrame) -> DataFrame:
    """Add ``reason``: why ``clean_bars`` would drop the row, or null if it would keep it."""
    floors = _price_floors(price_bounds(filter_valid_bars(raw_bars)))
    reason_expr = (
        f"coalesce({REJECTION_REASON}, IF(close < price_floor, 'low_outlier', NULL))"
    )
    return with_derived_columns(
        join_lookup(raw_bars, floors, how="left"), reason=reason_expr
    ).drop("price_floor")


def _price_floors(bounds: DataFrame) -> DataFrame:
    """Return the minimum accepted close for the few series that have low outliers."""
    outlier_series = bounds.filter("min_price < lower_bound AND min_price < near_max")
    return outlier_series.selectExpr(
        "symbol", "least(lower_bound, near_max) AS price_floor"
    )


def price_statistics(bars: DataFrame) -> DataFrame:
    """Return the minimum, maximum and mean close per series."""
    return price_bounds(bars).select("symbol", "min_price", "max_price", "avg_price")


def price_validation_report(
    bars: DataFrame,
    sigmas: float = PRICE_SIGMAS,
    near_max_share: float = NEAR_MAX_SHARE,
) -> DataFrame:
    """Report price bounds, outlier counts and statistics of the retained closes per series."""
    bounds = checkpoint_result(price_bounds(bars, sigmas, near_max_share))
    non_constant_series = bounds.filter("std_price > 0")
    thresholds = non_constant_series.select(
        "symbol", "lower_bound", "upper_bound", "near_max"
    )
    validated_bars = with_derived_columns(
        join_lookup(bars, thresholds, how="left"),
        kept_close="IF(close < lower_bound AND close < near_max, NULL, close)",
    )
    validation_stats = aggregate_by(
        validated_bars,
        ["symbol"],
        dropped_count="count_if(kept_close IS NULL)",
        above_count="count_if(close > upper_bound)",
        clean_min="min(kept_close)",
        clean_max="max(kept_close)",
        clean_avg="avg(kept_close)",
    )
    return null_safe_join(bounds, validation_stats, ["symbol"])


def volume_bounds(bars: DataFrame, sigmas: float = VOLUME_SIGMAS) -> DataFrame:
    """Compute volume bounds per series at mean +/- ``sigmas`` standard deviations.

    The bounds are null for a series with a single bar.
    """
    moments = aggregate_by(
        bars, ["symbol"], avg_volume="avg(volume)", std_volume=sample_stddev("volume")
    )
    return volume_bounds_from_moments(moments, sigmas)


def volume_bounds_from_moments(
    moments: DataFrame, sigmas: float = VOLUME_SIGMAS, keep: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Compute ``volume_bounds`` from each series' precomputed ``avg_volume`` and ``std_volume``."""
    max_deviation = f"{sigmas} * std_volume"
    return moments.selectExpr(
        *keep,
        f"IF(avg_volume <= {max_deviation}, 0, avg_volume - {max_deviation}) AS lower_bound",
        f"avg_volume + {max_deviation} AS upper_bound",
        "coalesce(std_volume > 0, false) AS volume_varies",
    )


def filter_volume_inliers(bars: DataFrame, sigmas: float = VOLUME_SIGMAS) -> DataFrame:
    """Keep bars within their series' volume bounds (inclusive) and add the bounds as columns."""
    return (
        join_lookup(bars, volume_bounds(bars, sigmas))
        .filter(IS_VOLUME_INLIER)
        .drop("volume_varies")
    )
