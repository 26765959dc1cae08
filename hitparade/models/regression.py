"""Linear and logistic models, fitted by MLlib and applied as plain column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.sources.scratch import checkpoint

# Keeps the fit well defined with constant or collinear features, with little effect otherwise.
_RIDGE_PENALTY = 1e-3

# Round coefficients for reproducibility: further digits depend on task completion order.
_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float = 0.0
    coefficients: dict[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in self.coefficients.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` to reduce the influence of outliers on a model."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit least squares by the normal equations, which need only aggregation and no iteration."""
    if df.isEmpty():
        return LinearModel()
    train_df = df.select(_assemble_features(features), F.col(label).alias("label"))
    return _to_linear_model(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df),
        features,
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, bin_width: float = 0.1
) -> LinearModel:
    """Fit a logistic regression of a 0/1 label on bounded features.

    Features are rounded to multiples of ``bin_width`` and rows are aggregated into counts, so the
    solver iterates over a table whose size does not grow with the data.
    """
    binned = (
        (F.rint(F.col(name) / bin_width) * bin_width).alias(name) for name in features
    )
    bin_counts = df.groupBy(*binned, F.col(label).cast("double").alias("label")).count()
    bin_counts = checkpoint(
        bin_counts.select(_assemble_features(features), "label", "count")
    )
    class_counts = dict(bin_counts.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1))
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, maxIter=30, tol=1e-4
    )
    return _to_linear_model(estimator.fit(bin_counts), features)


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def _to_linear_model(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> LinearModel:
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(
        round(model.intercept, _DECIMALS),
        {name: round(weight, _DECIMALS) for name, weight in weights.items()},
    )
