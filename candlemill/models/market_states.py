"""Market states: k-means clusters of all bars by momentum, range position and volume."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from candlemill.functions import indicators
from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.functions.rolling import (
    Rolling,
    derive_rolling,
    trailing_agg,
    trailing_mean,
)
from candlemill.operators.windows import with_rolling
from candlemill.session import run_concurrently
from candlemill.sources.workspace import checkpoint_result, stage_as_parquet

_CELLS_PER_AXIS = 24


def market_states(bars: DataFrame, num_states: int = 4, starts: int = 4) -> DataFrame:
    """Return each bar's three features, all in [0, 1], and its cluster as ``regime``.

    One pass aggregates all bars into the weighted centroids of a fine grid. K-means is fitted to
    those with ``starts`` different seeds, and the model with the lowest cost labels every bar.
    """
    feature_cols = [column.name for column in _build_regime_features()]
    features_df = stage_as_parquet(
        with_rolling(bars, _build_regime_features()).select(
            "bar_id", "symbol", "ts", *feature_cols
        )
    )
    cell_exprs = {
        f"{name}_cell": f"floor({name} * {_CELLS_PER_AXIS})" for name in feature_cols
    }
    mean_exprs = {name: f"avg({name})" for name in feature_cols}
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    centroids = aggregate_by(
        with_derived_columns(features_df, **cell_exprs),
        list(cell_exprs),
        size="count(*)",
        **mean_exprs,
    )
    centroids = checkpoint_result(
        assembler.transform(centroids).select("features", "size")
    )
    if centroids.isEmpty():
        return with_derived_columns(features_df, regime="0")

    def fit_kmeans(seed: int) -> KMeansModel:
        column_params = {"weightCol": "size", "predictionCol": "regime"}
        return KMeans(
            k=num_states, seed=seed, maxIter=50, tol=2e-3, **column_params
        ).fit(centroids)

    models = run_concurrently(
        bars.sparkSession, (partial(fit_kmeans, seed) for seed in range(starts))
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(features_df)).drop("features")


def _build_regime_features() -> list[Rolling]:
    rsi = indicators.rsi(14)
    avg_volume = trailing_mean("volume", 20)
    low = trailing_agg("min", "close", 20)
    high = trailing_agg("max", "close", 20)
    range_position = f"coalesce(try_divide(close - {low}, {high} - {low}), 0.5)"
    return [
        derive_rolling("momentum", f"nanvl({rsi} / 100, 0.5)", rsi),
        derive_rolling("range_position", range_position, low, high),
        derive_rolling("volume_level", f"volume / (volume + {avg_volume})", avg_volume),
    ]
