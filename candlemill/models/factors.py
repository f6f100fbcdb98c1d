"""A risk model that explains all instruments' daily returns with a few latent factors.

Returns form a sparse symbol-by-day matrix. Spark's alternating least squares (ALS) factorises only
the observed entries, and scales the regularisation of loadings and factors by observation count.
"""

from typing import NamedTuple

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame

from candlemill.functions.formulas import with_derived_columns
from candlemill.operators.daily import daily_returns
from candlemill.operators.lookup import join_lookup
from candlemill.sources.workspace import stage_as_parquet

_ID_GROUPS = 1_024
_RETURNS_PER_BLOCK = 2_000_000


class FactorModel(NamedTuple):
    """Fitted ``loading_<k>`` columns per ``symbol`` and ``factor_<k>`` columns per ``bar_date``."""

    loadings: DataFrame
    factors: DataFrame


def compute_scaled_returns(bars: DataFrame) -> DataFrame:
    """Divide daily returns by each symbol's root mean square, dropping constant-price symbols."""
    scale = "sqrt(avg(day_return * day_return) OVER (PARTITION BY symbol))"
    returns = with_derived_columns(daily_returns(bars), scale=scale).filter("scale > 0")
    return stage_as_parquet(
        returns.selectExpr("symbol", "bar_date", "day_return / scale AS scaled_return")
    )


def fit_factors(
    returns: DataFrame, n_factors: int = 3, reg_param: float = 0.1, iterations: int = 40
) -> FactorModel:
    """Fit loadings and factors with ALS, minimising the L2-regularised mean squared error."""
    # Assign symbol ids within many small hash buckets to avoid a single-partition window.
    symbols = with_derived_columns(
        returns.select("symbol").distinct(), group=f"pmod(hash(symbol), {_ID_GROUPS})"
    )
    row_number = "row_number() OVER (PARTITION BY group ORDER BY symbol)"
    symbols = stage_as_parquet(
        symbols.selectExpr("symbol", f"group + {_ID_GROUPS} * {row_number} AS id")
    )
    training_df = join_lookup(
        with_derived_columns(returns, day="unix_date(bar_date)"),
        symbols,
        spread_by="bar_date",
    )

    loadings = factors = returns.limit(0).selectExpr("0 AS id", "array(0F) AS features")
    if n_returns := returns.count():
        n_blocks = n_returns // _RETURNS_PER_BLOCK + 1
        als = ALS(rank=n_factors, maxIter=iterations, regParam=reg_param, seed=0)
        als.setParams(userCol="id", itemCol="day", ratingCol="scaled_return")
        als_model = als.setNumBlocks(n_blocks).fit(training_df)
        loadings = als_model.userFactors
        factors = als_model.itemFactors

    def expand_features(prefix: str) -> list[str]:
        return [
            f"double(get(features, {k})) AS {prefix}_{k + 1}" for k in range(n_factors)
        ]

    return FactorModel(
        symbols.join(loadings, "id").selectExpr("symbol", *expand_features("loading")),
        factors.selectExpr(
            "date_from_unix_date(id) AS bar_date", *expand_features("factor")
        ),
    )


def with_residuals(returns: DataFrame, model: FactorModel) -> DataFrame:
    """Join each return to its loadings and factors, and add the ``residual`` column."""
    joined_df = join_lookup(returns, model.loadings, spread_by="bar_date")
    joined_df = join_lookup(joined_df, model.factors, ["bar_date"], spread_by="symbol")
    products = map(
        " * ".join, zip(model.loadings.columns[1:], model.factors.columns[1:])
    )
    return with_derived_columns(
        joined_df, residual=f"scaled_return - ({' + '.join(products)})"
    )
