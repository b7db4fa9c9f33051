"""Linear models returned as column expressions, and regularized per-key effects."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, isnotnull, lit

from starloom.functions.values import null_to_zero
from starloom.operators.joins import lookup_join
from starloom.session import run_together
from starloom.sources.scratch import stored

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
_RIDGE = 1e-3


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_linear(df: DataFrame, label_col: str, features: Sequence[Column]) -> Column:
    """Fit a linear regression on labelled rows and return the prediction expression. ``features`` must be finite."""
    train_df = _build_training_data(df, label_col, features)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label or 0.0)
    model = LinearRegression(regParam=_RIDGE, solver="normal").fit(train_df)
    return _weighted_sum(model.intercept, model.coefficients, features)


def fit_log_odds(df: DataFrame, label_col: str, features: Sequence[Column]) -> Column:
    """Fit a logistic regression on labelled rows and return the log-odds expression. ``features`` must be finite."""
    train_df = _build_training_data(df, label_col, features)
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not positives or not negatives:
        return lit(math.log((positives + 1) / (negatives + 1)))
    model = LogisticRegression(regParam=_RIDGE, tol=1e-4).fit(train_df)
    return _weighted_sum(model.intercept, model.coefficients, features)


def with_effects(
    df: DataFrame,
    effect_keys: Mapping[str, Sequence[str]],
    residual: Column,
    weight: Column,
    prior: float,
) -> DataFrame:
    """Add a column for each entry in ``effect_keys``, computed per key as ``sum(residual) / (sum(weight) + prior)``.

    The prior shrinks the effects of rare keys toward 0. Unseen and null keys get an effect of 0.
    Rows with a null residual are excluded from training.
    """
    train_df = df.withColumns({"_residual": residual, "_weight": weight}).where(
        "_residual IS NOT NULL"
    )
    effect = F.sum("_residual") / (F.sum("_weight") + prior)
    effect_tables = run_together(
        df.sparkSession,
        lambda name: stored(
            train_df.groupBy(*effect_keys[name]).agg(effect.alias(name))
        ),
        effect_keys,
    )
    for name, table in effect_tables.items():
        df = lookup_join(df, table, effect_keys[name]).withColumn(
            name, null_to_zero(name)
        )
    return df


def _build_training_data(
    df: DataFrame, label_col: str, features: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return df.where(isnotnull(label_col)).select(
        col(label_col).cast("double").alias("label"), vector.alias("features")
    )


def _weighted_sum(
    intercept: float, coefficients: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        float(coefficient) * feature
        for coefficient, feature in zip(coefficients, features, strict=True)
    )
    return sum(terms, lit(intercept))
