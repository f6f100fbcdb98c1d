"""Tests for supervised models: holdout accuracy, look-ahead leakage and model persistence."""

import random
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from candlemill.functions.calendar import timestamp_literal
from candlemill.functions.formulas import with_derived_columns
from candlemill.models import features, linear
from candlemill.queries import models
from candlemill.queries.inputs import read_valid_bars
from tests.awkward_market import generate_edge_case_bars, write_tables
from tests.builders import DAY, make_valid_bars_df, column, make_series, table
from tests.comparison import to_pandas, assert_same_rows, split_by_series

CUTOFF = models.CUTOFF.replace(tzinfo=None)


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.fixture(scope="module", params=["planted_market", "sample_market"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted_market(tmp_path_factory):
    """Write edge-case bars and synthetic series with mean reversion, autocorrelated volume and bad ticks."""
    rng = np.random.default_rng(8)
    bars = generate_edge_case_bars(random.Random(8))
    reviews = []
    for index in range(1, 9):
        shocks = rng.normal(0, 0.01, 1_001)
        closes = 10.0 ** (index - 4) * np.exp((shocks[1:] - 0.4 * shocks[:-1]).cumsum())
        volumes = np.exp(
            index + rng.normal(0, 0.05, 1_000).cumsum() + rng.normal(size=1_000)
        )
        start = models.CUTOFF - 500 * DAY
        for row in make_series(
            closes, f"S{index}", volumes, DAY, first_id=index * 10_000, start=start
        ):
            is_bad = rng.random() < 0.02
            row["close"] *= rng.choice([0.5, 1.3]) if is_bad else 1
            bars.append(row)
            if is_bad or rng.random() < 0.05:
                reviews.append(
                    {"review_id": len(bars), "bar_id": row["bar_id"], "is_bad": is_bad}
                )
    market_dir = tmp_path_factory.mktemp("planted-market")
    write_tables(market_dir, bars=bars, bar_reviews=reviews)
    return str(market_dir)


@pytest.fixture(scope="module")
def steps(spark, data_dir):
    """Return each bar joined to the next bar in its series, excluding the last bar."""
    pairs = (
        series_pdf.join(series_pdf.shift(-1), rsuffix="_next")[:-1]
        for series_pdf in split_by_series(read_valid_bars(spark, data_dir))
    )
    return (
        pd.concat(pairs)
        .set_index("bar_id")
        .sort_index()
        .eval("went_up = close_next > close")
    )


def test_direction_model_beats_base_rate_and_saved_model_reproduces_predictions(
    spark, data_dir, steps, tmp_path
):
    result_df = models.next_bar_direction(spark, data_dir, str(tmp_path))
    scored_pdf = to_pandas(result_df).set_index("bar_id").sort_index()
    assert scored_pdf.went_up.equals(steps.went_up[steps.ts >= CUTOFF])
    assert scored_pdf.p_up.between(0, 1, inclusive="neither").all()
    assert area_under_roc(scored_pdf.went_up, scored_pdf.p_up) > 0.56
    base_rate = steps.went_up[steps.ts_next < CUTOFF].mean()
    assert log_loss(scored_pdf.went_up, scored_pdf.p_up) < log_loss(
        scored_pdf.went_up, base_rate
    )

    saved_model = PipelineModel.load(str(tmp_path / "direction_model"))
    examples = features.direction_examples(read_valid_bars(spark, data_dir))
    rescored_df = linear.with_probability(
        saved_model, examples.since(models.CUTOFF), "p_up"
    )
    assert_same_rows(rescored_df.select(*result_df.columns), result_df)


def test_volume_forecast_beats_naive_last_value_baseline(
    spark, data_dir, steps, tmp_path
):
    result_df = models.next_bar_volume_forecast(spark, data_dir, str(tmp_path))
    scored_pdf = to_pandas(result_df).set_index("bar_id").sort_index()
    actual = np.log1p(steps.volume_next[steps.ts >= CUTOFF])
    np.testing.assert_allclose(scored_pdf.next_log_volume, actual)
    naive_error = np.linalg.norm(scored_pdf.log_volume - actual)
    assert np.linalg.norm(scored_pdf.forecast - actual) < 0.9 * naive_error
    assert PipelineModel.load(str(tmp_path / "volume_model")).stages


def test_bad_ticks_score_higher_than_good_ticks(spark, data_dir, tmp_path):
    scored_pdf = to_pandas(models.bad_tick_classifier(spark, data_dir, str(tmp_path)))
    holdout_df = read_valid_bars(spark, data_dir).where(
        f"ts >= {timestamp_literal(models.CUTOFF)}"
    )
    assert len(scored_pdf) == holdout_df.count()
    assert scored_pdf.score.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna(subset="is_bad")
    assert area_under_roc(labelled_pdf.is_bad, labelled_pdf.score) > 0.9
    assert PipelineModel.load(str(tmp_path / "bad_tick_model")).stages


@pytest.mark.parametrize(
    "examples_of", [features.direction_examples, features.volume_examples]
)
def test_future_bars_do_not_leak_into_features_or_training_labels(
    spark, awkward_market, examples_of
):
    bars_df = read_valid_bars(spark, awkward_market)
    is_before_cutoff = f"ts < {timestamp_literal(models.CUTOFF)}"
    perturbed_cols = {
        name: f"IF({is_before_cutoff}, {name}, 1e9 / {name})"
        for name in ("close", "volume")
    }
    original = examples_of(bars_df)
    perturbed = examples_of(with_derived_columns(bars_df, **perturbed_cols))
    assert_same_rows(original.before(models.CUTOFF), perturbed.before(models.CUTOFF))
    feature_dfs = (
        examples.rows.where(is_before_cutoff).select("bar_id", *examples.features)
        for examples in (original, perturbed)
    )
    assert_same_rows(*feature_dfs)


def test_label_comes_from_latest_non_null_review(spark):
    review_labels = [(0, True), (0, False), (0, None), (1, None), (9, True)]
    rows = [
        {"review_id": index, "bar_id": bar_id, "is_bad": is_bad}
        for index, (bar_id, is_bad) in enumerate(review_labels)
    ]
    bars_df = make_valid_bars_df(spark, make_series([1, 2, 3]))
    examples = features.build_bad_tick_examples(
        bars_df, table(spark, "bar_reviews", rows)
    )
    assert column(examples.rows, "is_bad") == [False, None, None]


@pytest.mark.parametrize("year", [2000, 2030], ids=["no history", "one class"])
def test_models_handle_empty_or_single_class_training_data(spark, year):
    bars_df = make_valid_bars_df(spark, make_series([5] * 30))
    cutoff = datetime(year, 1, 1, tzinfo=UTC)
    direction_examples = features.direction_examples(bars_df)
    volume_examples = features.volume_examples(bars_df)
    scored_df = linear.with_probability(
        linear.fit_classifier(direction_examples, cutoff),
        direction_examples.rows,
        "chance",
    )
    assert all(0 < probability <= 0.5 for probability in column(scored_df, "chance"))
    forecasts_df = linear.fit_regressor(volume_examples, cutoff).transform(
        volume_examples.rows
    )
    assert column(forecasts_df, "prediction") == pytest.approx([0] * 29)
