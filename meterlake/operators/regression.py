"""Generalized linear models fitted with Spark ML and applied as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.storage import checkpoint_dataframe

# A small ridge penalty keeps the solution unique when features are constant or collinear.
RIDGE = 1e-3


def fit_linear_predictor(
    training_df: DataFrame, features: Sequence[str], family: str, without_data: float
) -> Column:
    """Fit ``label`` on the SQL expressions ``features`` and return the fitted linear predictor.

    Each row of ``training_df`` aggregates similar examples, with their mean ``label`` and their
    count as ``weight``, so the raw data is scanned once regardless of the number of iterations. The
    result can be selected from any DataFrame that has the columns referenced by ``features``.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    vector = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    examples = checkpoint_dataframe(
        training_df.select(vector.alias("features"), "label", "weight")
    )
    if examples.isEmpty():
        return F.lit(without_data)
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=RIDGE
    )
    model = estimator.fit(examples)
    terms = (
        f"{coef:.17e} * {expr}" for coef, expr in zip(model.coefficients, feature_exprs)
    )
    return F.expr(" + ".join(terms)) + model.intercept
