"""Detect calm and turbulent periods with a two-state hidden Markov model (Hamilton, 1989).

Spark aggregates the bars to a daily true range, which is a several times more efficient volatility
estimator than the daily return (Parkinson, 1980). Each series is then fitted in a single task,
which is safe because it has at most one row per calendar day. Ranges are modelled as gamma
distributed, with one shape parameter per series and one mean per regime.
"""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns, aggregate_by
from candlemill.operators.daily import DAILY_WINDOW, daily_closes
from candlemill.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

_MIN_DAYS = 20
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-2

# Ranges are floored at this fraction of the series median and capped at this multiple of the
# rolling median, so that a flat day or a bad tick isn't mistaken for a regime.
_SMALLEST_RANGE, _LARGEST_SPIKE = 0.1, 3.0

# Regimes are persistent, so the daily transition probability is clipped to these bounds.
_TRANSITION_PROB_BOUNDS = (1e-4, 0.05)

# A second regime adds a mean and two transition probabilities to the model.
_EXTRA_PARAMETERS = 3

# Ratio of the standard deviation to the median absolute deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def detect_volatility_regimes(bars: DataFrame) -> DataFrame:
    """Segment each series into consecutive periods, with the regime and volatility of each.

    ``regime`` is calm or turbulent. If two regimes don't fit better than one by AIC, the series is
    a single ``steady`` period. ``daily_volatility`` is the standard deviation of daily log returns,
    estimated from their median absolute value, and ``confidence`` is the mean probability of the
    regime.
    """
    days = with_derived_columns(
        daily_closes(bars),
        last_close=f"lag(close) {DAILY_WINDOW}",
        elapsed=f"datediff(bar_date, lag(bar_date) {DAILY_WINDOW})",
    )
    price_cols = "high, low, close, last_close"
    days = days.selectExpr(
        "symbol",
        "bar_date",
        "(ln(close) - ln(last_close)) / sqrt(elapsed) AS move",
        f"(ln(greatest({price_cols})) - ln(least({price_cols}))) / sqrt(elapsed) AS true_range",
    )
    schema = (
        "symbol string, bar_date date, move double, turbulence double, period_no int"
    )
    labelled = with_derived_columns(
        days.groupBy("symbol").applyInArrow(_label_series, schema),
        regime="""CASE
            WHEN turbulence IS NULL THEN 'steady' WHEN turbulence > 0.5 THEN 'turbulent' ELSE 'calm'
        END""",
    )
    return aggregate_by(
        labelled,
        ["symbol", "period_no", "regime"],
        start_date="min(bar_date)",
        end_date="max(bar_date)",
        day_count="count(*)",
        daily_volatility=f"{_MAD_SCALE_FACTOR} * median(abs(move))",
        confidence="avg(greatest(turbulence, 1 - turbulence))",
    )


def _label_series(days: pa.Table) -> pa.Table:
    days = days.sort_by("bar_date")
    probs = _estimate_turbulence_probs(days["true_range"][1:].to_numpy())
    # The first day has no true range, so backfill its probability from the second.
    probs = np.full(len(days), np.nan) if probs is None else np.append(probs[0], probs)
    period_no = np.append(1, 1 + np.diff(probs > 0.5).cumsum()).astype(np.int32)
    days = days.append_column("turbulence", pa.array(probs, from_pandas=True))
    return days.append_column("period_no", pa.array(period_no)).drop_columns(
        "true_range"
    )


def _estimate_turbulence_probs(ranges: np.ndarray) -> np.ndarray | None:
    """Estimate each day's turbulence probability by expectation maximisation; None if steady."""
    if len(ranges) < _MIN_DAYS or not ranges.any():
        return None
    ranges = _clip_spikes(ranges)
    steady_log_lik = _log_densities(ranges, np.ones((len(ranges), 1))).sum()

    rolling_excess = np.convolve(ranges - ranges.mean(), np.ones(9), "same")
    probs = np.where(rolling_excess > 0, 0.9, 0.1)
    transition_probs = np.array([0.02, 0.02])
    log_lik = -math.inf
    for _ in range(_MAX_ITERATIONS):
        densities = (
            np.exp(_log_densities(ranges, _regime_weights(probs)))
            + np.finfo(float).tiny
        )
        prev_log_lik, (log_lik, probs, transition_counts) = log_lik, _forward_backward(
            densities, *transition_probs.tolist()
        )
        if log_lik - prev_log_lik < _TOLERANCE:
            break
        transition_probs = np.clip(
            transition_counts / _regime_weights(probs[:-1]).sum(axis=0),
            *_TRANSITION_PROB_BOUNDS,
        )

    if (
        log_lik - steady_log_lik <= _EXTRA_PARAMETERS
        or len(np.unique(probs > 0.5)) == 1
    ):
        return None
    return probs if probs @ (ranges - ranges.mean()) > 0 else 1 - probs


def _clip_spikes(ranges: np.ndarray) -> np.ndarray:
    ranges = np.maximum(ranges / np.median(ranges[ranges > 0]), _SMALLEST_RANGE)
    windows = sliding_window_view(np.pad(ranges, 5, "reflect"), 11)
    return np.minimum(ranges, _LARGEST_SPIKE * np.median(windows, axis=1))


def _regime_weights(probs: np.ndarray) -> np.ndarray:
    return np.column_stack([1 - probs, probs]) + 1e-12


def _log_densities(ranges: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted gamma distribution per regime and return each day's log density under each."""
    ratios = ranges[:, None] / (ranges @ weights / weights.sum(axis=0))
    half_deviance = ratios - np.log(ratios) - 1
    # Closed-form approximation, within 2% of the maximum likelihood shape (Minka, 2002).
    dispersion = max((weights * half_deviance).sum() / len(ranges), 1e-6)
    shape = (3 - dispersion + math.sqrt((dispersion - 3) ** 2 + 24 * dispersion)) / (
        12 * dispersion
    )
    return (
        shape * (math.log(shape) - 1 - half_deviance)
        - math.lgamma(shape)
        - np.log(ranges)[:, None]
    )


def _forward_backward(
    densities: np.ndarray, p01: float, p10: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log likelihood, daily state 1 posteriors and expected transitions from each state.

    ``p01`` and ``p10`` are the transition probabilities from state 0 to 1 and from state 1 to 0.
    """
    log_lik = 0.0
    predicted = p01 / (p01 + p10)
    filtered = []
    for calm_density, turbulent_density in densities.tolist():
        density = predicted * turbulent_density + (1 - predicted) * calm_density
        log_lik += math.log(density)
        filtered.append(predicted * turbulent_density / density)
        predicted = p01 + filtered[-1] * (1 - p01 - p10)

    smoothed = [filtered.pop()]
    count_01 = 0.0
    count_10 = 0.0
    for prob in reversed(filtered):
        predicted = p01 + prob * (1 - p01 - p10)
        next_smoothed = smoothed[-1]
        joint_01 = (1 - prob) * p01 * next_smoothed / predicted
        joint_10 = prob * p10 * (1 - next_smoothed) / (1 - predicted)
        count_01 = count_01 + joint_01
        count_10 = count_10 + joint_10
        smoothed.append(next_smoothed - joint_01 + joint_10)
    return log_lik, np.clip(smoothed[::-1], 0, 1), np.array([count_01, count_10])
