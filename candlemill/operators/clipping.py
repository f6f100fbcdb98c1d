"""Iterative sigma clipping of volume: repeat the outlier filter until it converges."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.statistics import sample_stddev
from candlemill.operators.blocks import MAX_BLOCKS
from candlemill.operators.cleaning import VOLUME_SIGMAS
from candlemill.operators.kernels import register_pickle_by_value
from candlemill.operators.lookup import null_safe_join
from candlemill.session import get_rows_per_task
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

register_pickle_by_value(__name__)

# Volume-only rows are much smaller than full bars, so one task can hold several blocks of them.
_BLOCKS_PER_TASK = 8

_RESULT_COLUMN_TYPES = {
    "symbol": "string",
    "rounds": "int",
    "kept_count": "bigint",
    "removed_count": "bigint",
    "avg_volume": "double",
    "std_volume": "double",
    "max_volume": "double",
}


def clip_volumes(
    bars: DataFrame, sigmas: float = VOLUME_SIGMAS, most_passes: int = 20
) -> DataFrame:
    """Sigma-clip each series and return statistics of the remaining volumes.

    ``rounds`` counts the passes that removed rows. A series that fits in one task runs all its
    passes there. The few larger series stay distributed and need one aggregation per pass.
    """
    volumes = bars.select("symbol", "volume")
    series_sizes = checkpoint_result(aggregate_by(volumes, ["symbol"], size="count(*)"))
    total_rows, max_series_rows = series_sizes.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
    ).first()
    max_task_rows = max(
        _BLOCKS_PER_TASK * get_rows_per_task(bars.sparkSession, total_rows),
        total_rows // MAX_BLOCKS,
    )
    if max_series_rows <= max_task_rows:
        return _clip_in_tasks(volumes, sigmas, most_passes)

    # At most MAX_BLOCKS series can exceed the limit, which bounds the broadcast size.
    large_series = broadcast(series_sizes.filter(f"size > {max_task_rows}"))
    small_results = _clip_in_tasks(
        null_safe_join(volumes, large_series, ["symbol"], "anti"), sigmas, most_passes
    )
    large_series_volumes = stage_as_parquet(
        null_safe_join(volumes, large_series, ["symbol"], "semi")
    )
    return small_results.union(
        _clip_across_tasks(large_series_volumes, large_series, sigmas, most_passes)
    )


def _clip_in_tasks(volumes: DataFrame, sigmas: float, most_passes: int) -> DataFrame:
    def clip_series(series: pa.Table) -> pa.Table:
        inliers = series["volume"].to_numpy()
        num_passes = 0
        while num_passes < most_passes and inliers.min() < inliers.max():
            inlier_mask = np.abs(inliers - inliers.mean()) <= sigmas * inliers.std(
                ddof=1
            )
            if inlier_mask.all() or not inlier_mask.any():
                break
            inliers = inliers[inlier_mask]
            num_passes = num_passes + 1
        stddev = inliers.std(ddof=1) if inliers.min() < inliers.max() else 0.0
        columns = [
            series["symbol"][:1],
            pa.array([num_passes], pa.int32()),
            [len(inliers)],
            [len(series) - len(inliers)],
            [inliers.mean()],
            pa.array([stddev if len(inliers) > 1 else None], pa.float64()),
            [inliers.max()],
        ]
        return pa.table(columns, names=list(_RESULT_COLUMN_TYPES))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    return volumes.groupBy("symbol").applyInArrow(clip_series, schema)


def _clip_across_tasks(
    volumes: DataFrame, series_sizes: DataFrame, sigmas: float, most_passes: int
) -> DataFrame:
    """Sigma-clip large series with one distributed aggregation per pass.

    A series' remaining volumes always form one range, so each pass only narrows its bounds.
    """
    bounds = with_derived_columns(
        series_sizes, rounds="0", lowest="0D", highest="double('inf')"
    )
    max_deviation = f"{sigmas} * std_volume"
    has_outliers = f"std_volume > 0 AND greatest(max_volume - avg_volume, avg_volume - lowest) > {max_deviation}"
    for _ in range(most_passes + 1):
        volumes_with_bounds = null_safe_join(volumes, broadcast(bounds), ["symbol"])
        inlier_stats = aggregate_by(
            volumes_with_bounds.filter("volume BETWEEN lowest AND highest"),
            ["symbol", "size", "rounds"],
            kept_count="count(*)",
            avg_volume="avg(volume)",
            std_volume=sample_stddev("volume"),
            lowest="min(volume)",
            max_volume="max(volume)",
        )
        inlier_stats = checkpoint_result(
            with_derived_columns(inlier_stats, clips=f"coalesce({has_outliers}, false)")
        )
        if inlier_stats.filter("clips").isEmpty():
            break
        bounds = inlier_stats.selectExpr(
            "symbol",
            "size",
            "rounds + int(clips) AS rounds",
            f"IF(clips, greatest(lowest, avg_volume - {max_deviation}), lowest) AS lowest",
            f"IF(clips, least(max_volume, avg_volume + {max_deviation}), max_volume) AS highest",
        )
    return with_derived_columns(inlier_stats, removed_count="size - kept_count").select(
        *_RESULT_COLUMN_TYPES
    )
