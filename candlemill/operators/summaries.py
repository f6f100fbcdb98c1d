"""Price, volatility and volume statistics per series and calendar period.

Price always means the close. Volatility is the coefficient of variation of price levels, in
percent; ``operators.risk`` measures it from returns instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlemill.functions.bars import EPOCH_AS_TIMESTAMP, HAS_VALID_EPOCH
from candlemill.functions.calendar import MONTH_NAMES, day_name, month_name
from candlemill.functions.formulas import (
    with_derived_columns,
    to_aliased_columns,
    aggregate_by,
)
from candlemill.functions.statistics import (
    correlation,
    sample_stddev,
    coefficient_of_variation_pct,
)
from candlemill.operators.cleaning import (
    IS_VOLUME_INLIER,
    volume_bounds,
    volume_bounds_from_moments,
)
from candlemill.operators.enrichment import prepare_bars, with_calendar
from candlemill.operators.lookup import join_lookup, null_safe_join
from candlemill.operators.selection import quantile_aggregates, with_brackets
from candlemill.session import (
    block_rows,
    get_sort_task_count,
    get_sort_fallback_threshold,
    whole_group_rows,
)

_MEASURES = {
    "bar_count": "count(*)",
    "avg_price": "avg(close)",
    "min_price": "min(close)",
    "max_price": "max(close)",
    "volatility": coefficient_of_variation_pct("close"),
    "min_volume": "min(volume)",
    "max_volume": "max(volume)",
    "avg_volume": "avg(volume)",
    "std_volume": sample_stddev("volume"),
    "total_volume": "sum(volume)",
}

_VOLUME_MEASURES = ("bar_count", *(name for name in _MEASURES if "volume" in name))

_MEDIAN_QUANTILE = {"median_volume": 0.5}

# Calendar columns to group by for each grain.
_GRAINS = {
    "all": (),
    "year": ("year",),
    "month": ("year", "month"),
    "day": ("year", "month", "day"),
    "month_of_year": ("month",),
    "weekday": ("day_of_week",),
}

# Relative tolerance within which monthly means count as tied.
_TIE_TOLERANCE = 1e-12


def period_profile(bars: DataFrame, *grains: str) -> DataFrame:
    """Aggregate all price and volume measures per series and period of each grain, in one pass.

    The grains are ``all``, ``year``, ``month`` and ``day``, plus ``month_of_year`` and ``weekday``,
    which span all years. Spark prunes unused measures. The tables below are derived from a
    profile, so a job that needs several of them scans the bars once.
    """
    fields = list(dict.fromkeys(field for grain in grains for field in _GRAINS[grain]))
    grouping_sets = [["symbol", *_GRAINS[grain]] for grain in grains]
    grouped = with_calendar(bars).groupingSets(grouping_sets, "symbol", *fields)
    when_clauses = " ".join(
        f"WHEN {_grain_predicate(grain, fields)} THEN '{grain}'" for grain in grains
    )
    return with_derived_columns(
        grouped.agg(*to_aliased_columns(**_MEASURES)), grain=f"CASE {when_clauses} END"
    )


def _grain_predicate(grain: str, fields: Sequence[str]) -> str:
    conditions = (
        f"({field} IS NOT NULL) = {field in _GRAINS[grain]}" for field in fields
    )
    return " AND ".join(conditions) or "true"


def _select_grain(profile: DataFrame, grain: str, *measures: str) -> DataFrame:
    return profile.filter(f"grain = '{grain}'").select(
        "symbol", *_GRAINS[grain], *measures
    )


def yearly_stats(profile: DataFrame) -> DataFrame:
    """Return mean, max and min price and mean volume from a profile's ``year`` grain."""
    return _select_grain(
        profile, "year", "avg_price", "max_price", "min_price", "avg_volume"
    )


def yearly_volatility(profile: DataFrame) -> DataFrame:
    """Return volatility from a profile's ``year`` grain; it is null for a single bar."""
    return _select_grain(profile, "year", "volatility")


def monthly_stats(profile: DataFrame) -> DataFrame:
    """Return mean price and volume across all years from a profile's ``month_of_year`` grain."""
    return _select_grain(profile, "month_of_year", "avg_price", "avg_volume")


def weekday_stats(profile: DataFrame) -> DataFrame:
    """Return mean price and volume from a profile's ``weekday`` grain."""
    return _select_grain(profile, "weekday", "avg_price", "avg_volume")


def volume_details(
    bars: DataFrame,
    profile: DataFrame,
    medians: Sequence[str],
    correlated: bool = False,
) -> DataFrame:
    """Extend a checkpointed profile's volume measures with those that need a second pass.

    ``medians`` lists the grains, ``all`` or ``weekday``, that get an exact ``median_volume``.
    If ``correlated``, the ``all`` grain also gets the columns of ``volume_price_correlation``.
    """
    keys = ["symbol", "day_of_week"]
    weekday_exprs = {"all": "int(NULL)", "weekday": "day_of_week"}
    grains = sorted({*medians, "all"} if correlated else medians)
    explode_expr = (
        f"explode(array({', '.join(weekday_exprs[grain] for grain in grains)}))"
    )
    df = with_calendar(bars).select("bar_id", *keys, "close", "volume")
    groups = profile.filter(col("grain").isin(grains)).selectExpr(
        "symbol",
        f"{weekday_exprs[grains[-1]]} AS day_of_week",
        *_VOLUME_MEASURES,
        "grain",
        "bar_count AS size",
        "min_volume AS low",
        f"IF(grain IN ({', '.join(map(repr, medians))}), max_volume, NULL) AS high",
    )
    stats = with_brackets(
        groups,
        with_derived_columns(df, day_of_week=explode_expr),
        keys,
        "volume",
        _MEDIAN_QUANTILE,
    )
    large_groups = stats.filter(f"bar_count > {whole_group_rows(bars.sparkSession)}")
    brackets = large_groups.filter(col("grain").isin(*medians)).select(
        *keys, *_MEDIAN_QUANTILE
    )
    volume_expr = (
        "volume" if "all" in medians else "IF(day_of_week IS NULL, NULL, volume)"
    )
    measures = quantile_aggregates(_MEDIAN_QUANTILE, volume_expr)
    if correlated:
        overall_profile = profile.filter("grain = 'all'")
        bounds = volume_bounds_from_moments(
            overall_profile, keep=["symbol", "grain", "bar_count"]
        )
        stats = null_safe_join(
            stats, bounds.drop("bar_count"), ["symbol", "grain"], "left"
        )
        df = with_derived_columns(
            join_lookup(df, bounds.drop("grain")), is_inlier=IS_VOLUME_INLIER
        )
        df = _repartition_for_sort(df, groups)
        measures |= _inlier_aggregates("is_inlier AND day_of_week IS NULL")
    # Spark sorts the bars to collect their volumes, so keep the rows as narrow as possible.
    df = join_lookup(
        with_derived_columns(df, day_of_week=explode_expr), brackets, keys, "left"
    )
    return null_safe_join(
        stats.drop(*_MEDIAN_QUANTILE, "volume_varies"),
        aggregate_by(df, keys, **measures),
        keys,
    )


def _repartition_for_sort(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Repartition the bars if Spark will fall back to sort-based aggregation.

    Each bar needs its series' ``bar_count``. A short series stays in one partition, and a long
    one is salted into parts of about one block each.
    """
    spark = df.sparkSession
    group_count, row_count = groups.selectExpr(
        "count(*)", "sum(IF(grain = 'all', size, 0))"
    ).first()
    if group_count < get_sort_fallback_threshold(spark):
        return df
    df = with_derived_columns(
        df, part=f"int(pmod(hash(bar_id), ceil(bar_count / {block_rows(spark)})))"
    )
    return df.repartition(get_sort_task_count(spark, row_count), "symbol", "part")


def _inlier_aggregates(is_inlier: str) -> dict[str, str]:
    volume, close = (
        f"IF({is_inlier}, {column}, NULL)" for column in ("volume", "close")
    )
    return {
        "inlier_count": f"count({volume})",
        "correlation": correlation(volume, close),
    }


def weekday_volumes(details: DataFrame) -> DataFrame:
    """Return median, total and mean volume and bar count per ``weekday`` from volume details."""
    return _select_grain(
        details, "weekday", "median_volume", "total_volume", "avg_volume", "bar_count"
    )


def with_day_names(weekday_df: DataFrame, locale: str = "en") -> DataFrame:
    """Add a localized ``day_name`` column based on ``day_of_week``."""
    return with_derived_columns(weekday_df, day_name=day_name("day_of_week", locale))


def volume_profile(details: DataFrame) -> DataFrame:
    """Return the bar count and every volume measure from the ``all`` grain of volume details."""
    return _select_grain(
        details, "all", *_VOLUME_MEASURES[:-1], "median_volume", "total_volume"
    )


def volume_correlations(details: DataFrame) -> DataFrame:
    """Return the ``volume_price_correlation`` columns from details built with ``correlated``."""
    return _select_grain(
        details, "all", "lower_bound", "upper_bound", "inlier_count", "correlation"
    )


def volatility_summary(profile: DataFrame) -> DataFrame:
    """Return overall, mean yearly and max yearly volatility from grains ``all`` and ``year``."""
    return aggregate_by(
        profile,
        ["symbol"],
        overall_volatility="max(volatility) FILTER (WHERE grain = 'all')",
        avg_volatility="avg(volatility) FILTER (WHERE grain = 'year')",
        max_volatility="max(volatility) FILTER (WHERE grain = 'year')",
    )


def price_highlights(profile: DataFrame) -> DataFrame:
    """Return min and max price, the latest year's mean, and the best and worst month numbers.

    The profile needs the ``year`` and ``month_of_year`` grains. Months are ranked by mean price,
    and ties go to the earlier month.
    """
    month_filter = "FILTER (WHERE grain = 'month_of_year')"
    series_stats = aggregate_by(
        profile.filter("grain IN ('year', 'month_of_year')"),
        ["symbol"],
        max_price="max(max_price)",
        min_price="min(min_price)",
        latest_year="max(year)",
        latest_year_avg_price="max_by(avg_price, year)",
        months=f"collect_list(struct(month, avg_price)) {month_filter}",
        highest=f"max(avg_price) {month_filter}",
        lowest=f"min(avg_price) {month_filter}",
    )
    ranked = with_derived_columns(
        series_stats,
        best=f"array_min(filter(months, m -> m.avg_price >= highest * (1 - {_TIE_TOLERANCE})))",
        worst=f"array_min(filter(months, m -> m.avg_price <= lowest * (1 + {_TIE_TOLERANCE})))",
    )
    return with_derived_columns(
        ranked,
        best_month="best.month",
        best_month_price="best.avg_price",
        worst_month="worst.month",
        worst_month_price="worst.avg_price",
    ).drop("months", "highest", "lowest", "best", "worst")


def calendar_rollup(bars: DataFrame) -> DataFrame:
    """Build a drill-down table that rolls each series up by day, month, year and overall."""
    measures = (
        "bar_count",
        "avg_price",
        "min_price",
        "max_price",
        "volatility",
        "total_volume",
    )
    profile = period_profile(bars, "day", "month", "year", "all")
    return profile.select("symbol", "grain", *_GRAINS["day"], *measures)


def volume_price_correlation(bars: DataFrame) -> DataFrame:
    """Compute the volume-price correlation per series, excluding volume outliers."""
    return aggregate_by(
        join_lookup(bars, volume_bounds(bars)),
        ["symbol"],
        lower_bound="max(lower_bound)",
        upper_bound="max(upper_bound)",
        **_inlier_aggregates(IS_VOLUME_INLIER),
    )


def hour_weekday_seasonality(bars: DataFrame) -> DataFrame:
    """Compute mean return, range and log volume, and share of total volume, by weekday and hour."""
    hourly_stats = aggregate_by(
        prepare_bars(bars),
        ["symbol", "day_of_week", "hour"],
        bar_count="count(*)",
        avg_return="avg(bar_return)",
        avg_range="avg(bar_range)",
        avg_log_volume="avg(log_volume)",
        total_volume="sum(volume)",
    )
    share_expr = "total_volume / sum(total_volume) OVER (PARTITION BY symbol)"
    return with_derived_columns(hourly_stats, volume_share=share_expr).drop(
        "total_volume"
    )


def volume_at_price(bars: DataFrame, bins: int = 50) -> DataFrame:
    """Sum volume per series, year and price bin, with equal-width bins over the year's range."""
    bars = with_calendar(bars)
    keys = ["symbol", "year"]
    price_ranges = aggregate_by(
        bars, keys, lowest="min(close)", span="max(close) - min(close)"
    )
    # The epsilon stops floating-point error from putting a price on a bin edge in the bin below.
    bin_expr = f"floor(try_divide({bins} * (close - lowest), span) + 1e-9)"
    binned = with_derived_columns(
        join_lookup(bars, price_ranges, keys),
        price_bin=f"int(least(coalesce({bin_expr}, 0), {bins - 1}))",
    )
    volumes = aggregate_by(
        binned,
        [*keys, "price_bin"],
        bin_start=f"min(lowest + price_bin * span / {bins})",
        bar_count="count(*)",
        total_volume="sum(volume)",
    )
    share_expr = "total_volume / sum(total_volume) OVER (PARTITION BY symbol, year)"
    return with_derived_columns(volumes, volume_share=share_expr)


def labelled_bar_counts(
    raw: DataFrame, locales: Sequence[str] = tuple(MONTH_NAMES)
) -> DataFrame:
    """Count raw rows by month and weekday, labelled per locale; both are null for a bad epoch."""
    dated = with_calendar(
        with_derived_columns(
            raw, ts=f"IF({HAS_VALID_EPOCH}, {EPOCH_AS_TIMESTAMP}, NULL)"
        )
    )
    counts = aggregate_by(dated, ["month", "day_of_week"], bar_count="count(*)")
    labels = ", ".join(
        f"'{locale}', {month_name('month', locale)}, {day_name('day_of_week', locale)}"
        for locale in locales
    )
    labelled = counts.selectExpr(
        "*", f"stack({len(locales)}, {labels}) AS (locale, month_name, day_name)"
    )
    return labelled.select(
        "locale", "month", "day_of_week", "month_name", "day_name", "bar_count"
    )
