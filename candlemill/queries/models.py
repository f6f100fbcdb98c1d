"""Model training queries. Supervised models train on bars before a cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from candlemill.models import (
    factors,
    features,
    garch,
    linear,
    market_states,
    patterns,
    volatility_regimes,
)
from candlemill.queries.inputs import resolve_output_folder, read_valid_bars
from candlemill.sources.datasets import write_dataset
from candlemill.sources.tables import read_table

CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

_BAR_KEY = ("bar_id", "symbol", "ts")


def _save_model(
    model: PipelineModel, spark: SparkSession, output_dir: str | None, name: str
) -> None:
    model.write().overwrite().save(f"{resolve_output_folder(spark, output_dir)}/{name}")


def next_bar_direction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the probability of a higher next close and save the model as ``direction_model``."""
    examples = features.direction_examples(read_valid_bars(spark, data_dir))
    model = linear.fit_classifier(examples, cutoff)
    _save_model(model, spark, output_dir, "direction_model")
    predictions = linear.with_probability(model, examples.since(cutoff), "p_up")
    return predictions.select(*_BAR_KEY, "went_up", "p_up")


def next_bar_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Forecast the next bar's log volume and save the model as ``volume_model``."""
    examples = features.volume_examples(read_valid_bars(spark, data_dir))
    model = linear.fit_regressor(examples, cutoff)
    _save_model(model, spark, output_dir, "volume_model")
    return model.transform(examples.since(cutoff)).selectExpr(
        *_BAR_KEY,
        "log_volume",
        "next_log_volume",
        "greatest(log_volume + prediction, 0) AS forecast",
    )


def bad_tick_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the probability that analysts would label a close as a bad tick.

    The model is saved as ``bad_tick_model``.
    """
    reviews = read_table(spark, data_dir, "bar_reviews")
    examples = features.build_bad_tick_examples(
        read_valid_bars(spark, data_dir), reviews
    )
    model = linear.fit_classifier(examples, cutoff)
    _save_model(model, spark, output_dir, "bad_tick_model")
    predictions = linear.with_probability(model, examples.since(cutoff), "score")
    return predictions.select(*_BAR_KEY, "is_bad", "score")


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all bars into four market regimes."""
    return market_states.market_states(read_valid_bars(spark, data_dir))


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each instrument's daily returns and forecast next-day volatility."""
    return garch.garch_volatility(read_valid_bars(spark, data_dir))


def hidden_volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect low- and high-volatility regimes in each instrument's history."""
    return volatility_regimes.detect_volatility_regimes(
        read_valid_bars(spark, data_dir)
    )


def return_factor_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose daily returns into three common factors and save the model as ``factor_model``."""
    model_dir = f"{resolve_output_folder(spark, output_dir)}/factor_model"
    returns = factors.compute_scaled_returns(read_valid_bars(spark, data_dir))
    tables = factors.fit_factors(returns)._asdict()
    saved_tables = (
        write_dataset(df, f"{model_dir}/{name}") for name, df in tables.items()
    )
    return factors.with_residuals(returns, factors.FactorModel(*saved_tables))


def similar_price_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each instrument's latest 20 bars to five similar price windows of other instruments."""
    return patterns.find_similar_patterns(read_valid_bars(spark, data_dir))
