"""Logistic regression that returns the fitted model as a plain column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, l2_penalty: float
) -> Column:
    """Fit an L2-regularized model that predicts the probability of a boolean ``label`` from numeric ``features``.

    The returned column can score any DataFrame that has these features. If the training data is empty or contains
    only one class, the column is a constant base rate, Laplace-smoothed to avoid probabilities of exactly 0 or 1.
    """
    positive_count, total_count = train_df.agg(F.count_if(label), F.count("*")).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    vectors_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col(label).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=l2_penalty, tol=1e-4).fit(vectors_df)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
