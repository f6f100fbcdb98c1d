"""Linear and logistic MLlib models over SQL features, with a time-based train/test split."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from candlemill.functions.calendar import timestamp_literal
from candlemill.functions.formulas import with_derived_columns

# Light regularisation keeps the fit well defined when features are collinear or classes separable.
_REG_PARAM = 1e-3
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class Examples:
    """A dataset with one row per bar: the ``features``, a nullable ``label`` and ``label_ts``.

    ``label_ts`` is the timestamp of the latest bar that the label refers to.
    """

    rows: DataFrame
    features: tuple[str, ...]

    def before(self, cutoff: datetime) -> DataFrame:
        """Return the labelled rows whose ``label_ts`` is strictly before the cutoff."""
        return self.rows.filter(
            f"label IS NOT NULL AND label_ts < {timestamp_literal(cutoff)}"
        )

    def since(self, cutoff: datetime) -> DataFrame:
        """Return the rows whose ``ts`` is at or after the cutoff."""
        return self.rows.filter(f"ts >= {timestamp_literal(cutoff)}")


def fit_classifier(examples: Examples, cutoff: datetime) -> PipelineModel:
    """Fit logistic regression on labels before the cutoff. If there are none, it predicts 0.5."""
    return _fit_glm(examples, cutoff, "binomial", untrained_prediction=0.5)


def fit_regressor(examples: Examples, cutoff: datetime) -> PipelineModel:
    """Fit ridge regression on labels before the cutoff. If there are none, it predicts 0."""
    return _fit_glm(examples, cutoff, "gaussian", untrained_prediction=0.0)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of label 1, clipped to lie strictly between 0 and 1."""
    probability = (
        f"least(greatest(prediction, {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    )
    return with_derived_columns(model.transform(df), **{output_col: probability})


def _fit_glm(
    examples: Examples, cutoff: datetime, family: str, untrained_prediction: float
) -> PipelineModel:
    """Fit a GLM by reweighted least squares, which converges quickly with this few features."""
    train_df = examples.before(cutoff).select("label", *examples.features)
    if train_df.isEmpty():
        statement = f"SELECT *, {untrained_prediction}D AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    assembler = VectorAssembler(inputCols=list(examples.features), outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-2
    )
    return Pipeline(stages=[assembler, estimator]).fit(train_df)
