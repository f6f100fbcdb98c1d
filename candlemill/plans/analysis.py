"""Market analysis that builds the seven BI datasets and the summary report from clean bars."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame

from candlemill.operators import cleaning, reports, summaries
from candlemill.operators.lookup import null_safe_join
from candlemill.session import get_sort_task_count, whole_group_rows
from candlemill.sources.workspace import checkpoint_result

LATEST_BARS = "latest_data_with_indicators"
CORRELATIONS = "volume_price_correlation"

# Sort keys for each BI dataset. The latest bars, by far the largest dataset, are already grouped by
# series and ordered newest first, so they skip the global sort.
DATASETS = {
    "yearly_stats": ("symbol", "year"),
    "monthly_stats": ("symbol", "month"),
    "daily_stats": ("symbol", "day_of_week"),
    "yearly_volatility": ("symbol", "year"),
    "volume_by_day": ("symbol", "day_of_week"),
    CORRELATIONS: ("symbol",),
    LATEST_BARS: (),
}

_GRAINS = ("all", "year", "month_of_year", "weekday")


class NoValidBarsError(ValueError):
    """Raised when no bars remain after validation."""


def require_inliers(correlations: DataFrame) -> DataFrame:
    """Checkpoint a volume-price correlation table, and raise if no series has a volume inlier."""
    correlations = checkpoint_result(correlations)
    if correlations.filter("inlier_count > 0").isEmpty():
        raise NoValidBarsError("No bar is left after removing volume outliers")
    return correlations


class Analysis:
    """Analysis results for a table of clean bars, computed in three passes.

    The first pass runs eagerly and profiles every calendar period; most results derive from it.
    The second computes the correlation and the ``medians``, by ``weekday`` for the datasets and
    over ``all`` bars for the report. The third selects the latest bars.
    """

    def __init__(self, bars: DataFrame, medians: Sequence[str] = ("all", "weekday")):
        self.bars = bars
        self.profile = checkpoint_result(summaries.period_profile(bars, *_GRAINS))
        max_group_rows = whole_group_rows(bars.sparkSession)
        # Only the most recent rows of a long series are sorted to find its latest bars.
        size_exprs = (
            "coalesce(max(bar_count), 0)",
            f"coalesce(sum(least(bar_count, {max_group_rows})), 0)",
        )
        self._longest, sort_row_count = (
            self.profile.filter("grain = 'all'").selectExpr(*size_exprs).first()
        )
        self._all_short = self._longest <= max_group_rows
        self._latest_tasks = get_sort_task_count(bars.sparkSession, sort_row_count)
        self._medians = medians
        self._volumes: DataFrame | None = None
        self._finding_volumes = Lock()

    @classmethod
    def of_feed(
        cls, raw: DataFrame, medians: Sequence[str] = ("all", "weekday")
    ) -> "Analysis":
        """Clean a raw feed and analyse it."""
        return cls(cleaning.clean_bars(raw, read_often=True), medians)

    def require_bars(self) -> "Analysis":
        """Raise ``NoValidBarsError`` if there are no bars to analyse."""
        if not self._longest:
            raise NoValidBarsError("No valid bar is left to analyse")
        return self

    def dataset(self, name: str) -> DataFrame:
        """Build the named dataset, which must be one of ``DATASETS``."""
        builders = {
            "yearly_stats": lambda: summaries.yearly_stats(self.profile),
            "monthly_stats": lambda: summaries.monthly_stats(self.profile),
            "daily_stats": lambda: summaries.weekday_stats(self.profile),
            "yearly_volatility": lambda: summaries.yearly_volatility(self.profile),
            "volume_by_day": lambda: summaries.weekday_volumes(self.volumes()),
            CORRELATIONS: lambda: require_inliers(
                summaries.volume_correlations(self.volumes())
            ),
            LATEST_BARS: lambda: reports.latest_enriched_bars(
                self.bars, all_short=self._all_short, tasks=self._latest_tasks
            ),
        }
        return builders[name]()

    def volumes(self) -> DataFrame:
        """Return the second-pass volume details, computed lazily and once across all threads."""
        with self._finding_volumes:
            if self._volumes is None:
                details = summaries.volume_details(
                    self.bars, self.profile, self._medians, True
                )
                self._volumes = checkpoint_result(details)
        return self._volumes

    def overview(self) -> DataFrame:
        """Return per-series stats the report omits: mean price, overall volatility, volume spread."""
        overall_profile = self.profile.filter("grain = 'all'")
        bounds = cleaning.volume_bounds_from_moments(overall_profile)
        return null_safe_join(overall_profile, bounds, ["symbol"]).selectExpr(
            "symbol",
            "bar_count",
            "avg_price",
            "volatility AS overall_volatility",
            "std_volume",
            "lower_bound",
            "upper_bound",
        )

    def report(self, snapshot: DataFrame | None = None) -> DataFrame:
        """Build the per-series summary report.

        Pass each series' latest enriched bar as ``snapshot``, if available, to avoid recomputing it.
        """
        if snapshot is None:
            snapshot = reports.latest_snapshot(self.bars, self._all_short)
        return reports.summary_report(self.profile, self.volumes(), snapshot)
