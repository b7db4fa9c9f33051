"""Repeat purchase prediction and buyer segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from starloom.functions.times import DAY, utc_date
from starloom.models.fitting import fit_log_odds, probability
from starloom.sources.scratch import stored

# Half-life of the exponential decay applied to orders in the recent activity feature.
_HALF_LIFE_DAYS = 90


def predict_repeat_purchase(
    lines: DataFrame, users: DataFrame, start: date, end: date
) -> DataFrame:
    """Predict the probability of a purchase from ``start`` to ``end`` for each user who bought before ``start``.

    The model is trained on the preceding period of the same length, whose labels are known by ``start``.
    """
    daily_activity = stored(
        lines.select("user_id", "created_at")
        .dropna()
        .groupBy("user_id", "created_at")
        .count()
    )
    signups = users.select("user_id", utc_date("created_at").alias("signup_day"))
    features = [
        log1p(name)
        for name in (
            "idle_days",
            "known_days",
            "active_days",
            "recent_activity",
            "line_count",
        )
    ]

    train_df = stored(
        _build_buyer_features(
            daily_activity, signups, start - (end - start + DAY), start - DAY
        )
    )
    prediction = probability(fit_log_odds(train_df, "bought_again", features))
    return _build_buyer_features(daily_activity, signups, start, end).select(
        "user_id", "bought_again", prediction.alias("probability")
    )


def segment_buyers(rfm: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster buyers by k-means over the standardized logarithms of ``reports.customers.compute_rfm_measures``."""
    log_rfm = stored(
        rfm.selectExpr(
            "user_id",
            "log1p(recency_days) AS recency",
            "log1p(order_count) AS frequency",
            "log1p(greatest(spend_cents, 0)) AS spend",
        )
    )
    feature_cols = log_rfm.columns[1:]
    stats = log_rfm.agg(
        *(array(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    scaled_features = [
        (col(name) - mean) / std
        for name, (mean, std) in zip(feature_cols, stats, strict=True)
        if std
    ]
    if not scaled_features:
        return log_rfm.withColumn("segment", lit(0))
    features_df = log_rfm.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, tol=1e-2, maxIter=30, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _build_buyer_features(
    daily_activity: DataFrame, signups: DataFrame, start: date, end: date
) -> DataFrame:
    """Build buyer features from activity before ``start``, labelled by whether they bought from ``start`` to ``end``."""
    age_days = when(col("created_at") < start, datediff(lit(start), "created_at"))
    history = daily_activity.groupBy("user_id").agg(
        F.min(age_days).alias("idle_days"),
        F.max(age_days).alias("buying_days"),
        count(age_days).alias("active_days"),
        F.sum(F.pow(0.5, age_days / _HALF_LIFE_DAYS)).alias("recent_activity"),
        F.sum(when(age_days.isNotNull(), col("count"))).alias("line_count"),
        bool_or(col("created_at").between(start, end)).alias("bought_again"),
    )
    tenure_days = greatest("buying_days", datediff(lit(start), "signup_day"))
    return (
        history.where("active_days > 0")
        .join(signups, "user_id", "left")
        .withColumn("known_days", tenure_days)
    )
