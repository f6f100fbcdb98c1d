"""GARCH(1,1) volatility with variance targeting (Bollerslev, 1986; Engle and Mezrich, 1996).

Spark aggregates the bars to daily returns. Each series is then fitted in a single task, which is
safe because it has at most one row per calendar day.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns
from candlemill.operators.daily import daily_returns
from candlemill.operators.kernels import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_PERSISTENCE = 0.99

# Coarse-to-fine grid search: the first grid covers all valid parameters, and each later one is
# centred on the best point so far.
_GRID_STEPS = (0.05, 0.01, 0.002)

_FIT_COLUMNS = ("long_run_variance", "alpha", "beta", "loss", "next_volatility")


def garch_volatility(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return the fitted parameters and next-day volatility for each series with enough returns.

    ``loss`` is the mean of ln(h) + r^2/h, which Gaussian maximum likelihood estimation minimises.
    """
    returns = with_derived_columns(
        daily_returns(bars),
        return_days="count(*) OVER (PARTITION BY symbol)",
        moves="bool_or(day_return != 0) OVER (PARTITION BY symbol)",
    )
    eligible_returns = returns.filter(f"return_days >= {min_returns} AND moves")
    schema = "symbol string, return_days bigint, " + ", ".join(
        f"{name} double" for name in _FIT_COLUMNS
    )
    return eligible_returns.groupBy("symbol").applyInArrow(_fit_series, schema)


def _fit_series(days: pa.Table) -> pa.Table:
    fit_result = _fit_garch(days.sort_by("bar_date")["day_return"].to_numpy() ** 2)
    columns = {name: days[name][:1] for name in ("symbol", "return_days")}
    return pa.table(
        columns | {name: [value] for name, value in zip(_FIT_COLUMNS, fit_result)}
    )


def _fit_garch(squared_returns: np.ndarray) -> tuple[float, ...]:
    alpha, beta, radius = 0.0, 0.0, 1.0
    for step in _GRID_STEPS:
        offsets = step * np.arange(-round(radius / step), round(radius / step) + 1)
        alphas, betas = (
            axis.round(6) for axis in np.meshgrid(alpha + offsets, beta + offsets)
        )
        is_valid = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alphas = np.abs(alphas[is_valid])
        betas = np.abs(betas[is_valid])
        losses, variances = _run_variance_filter(squared_returns, alphas, betas)
        best_idx = losses.argmin()
        alpha, beta, radius = alphas[best_idx], betas[best_idx], 2 * step
    return (
        squared_returns.mean(),
        alpha,
        beta,
        losses[best_idx],
        np.sqrt(variances[best_idx]),
    )


def _run_variance_filter(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the loss and final variance, vectorised over (alpha, beta) pairs."""
    long_run_variance = squared_returns.mean()
    omegas = long_run_variance * (1 - alphas - betas)
    variances = np.full_like(alphas, long_run_variance)
    losses = np.zeros_like(alphas)
    for squared_return in squared_returns:
        losses += np.log(variances) + squared_return / variances
        variances = omegas + alphas * squared_return + betas * variances
    return losses / len(squared_returns), variances
