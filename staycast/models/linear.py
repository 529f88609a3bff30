"""Linear models with weights represented as DataFrame rows, so they can be saved and loaded like any table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTERCEPT = "(intercept)"

# Minimal L2 regularization to keep the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-3


def fit_linear(
    examples_df: DataFrame, feature_cols: Sequence[str], target: Column
) -> DataFrame:
    """Fit a least-squares model and return one weight row per ``feature``. The input is scanned more than once."""
    training_df = examples_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), target.alias("label")
    )
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    weights = {_INTERCEPT: min_label or 0.0}
    if min_label != max_label:
        model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
            training_df
        )
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
        }
    weights_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    return examples_df.sparkSession.tvf.explode(weights_map).toDF("feature", "weight")


def predict_linear(weights_df: DataFrame) -> Column:
    """Build a column expression that computes the model's prediction from its feature columns."""
    terms = [
        F.lit(weight) if name == _INTERCEPT else F.col(name) * weight
        for name, weight in weights_df.collect()
    ]
    return sum(terms[1:], terms[0])
