"""Delivery time and return risk prediction for order lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from starloom.functions import geo
from starloom.functions.values import finite_or_null, normalized, null_to_zero
from starloom.models.fitting import fit_linear, fit_log_odds, probability, with_effects
from starloom.operators.joins import lookup_join
from starloom.plans.silver import LINE_KEY
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import stored

_CENTER_KEY = "distribution_center_id"


def predict_return_risk(
    lines: DataFrame, products: DataFrame, users: DataFrame, cutoff: date
) -> DataFrame:
    """Predict return probability for delivered lines ordered on or after ``cutoff``, training on earlier ones.

    A logistic regression uses category, traffic source, price and age. Per-product and per-buyer effects fitted
    to its residuals then adjust the log odds.
    """
    delivered = lines.where("delivered_at IS NOT NULL AND created_at IS NOT NULL")
    valid_age = F.expr("if(age BETWEEN 0 AND 119, age, NULL) AS age")
    buyers = users.select("user_id", normalized("traffic_source"), valid_age)
    df = stored(
        with_product_attributes(
            lookup_join(delivered, buyers, "user_id"), products, "category"
        ).select(
            *LINE_KEY,
            *buyers.columns,
            normalized("category"),
            log(finite_or_null("sale_price")).alias("log_price"),
            isnotnull("returned_at").alias("returned"),
            when(
                col("created_at") < cutoff, isnotnull("returned_at").cast("int")
            ).alias("label"),
        )
    )
    label = col("label")
    base_rate = df.agg(avg(label)).first()[0] or 0.0
    encoding_keys = {"category_rate": ["category"], "source_rate": ["traffic_source"]}
    df = with_effects(df, encoding_keys, label - base_rate, lit(1), prior=30)

    numeric_features = [
        expr
        for name in ("log_price", "age")
        for expr in (null_to_zero(name), isnull(name).cast("int"))
    ]
    df = df.withColumn(
        "log_odds",
        fit_log_odds(df, "label", [*map(col, encoding_keys), *numeric_features]),
    )

    # Dividing the residual by the variance gives one Newton step toward the optimal log-odds offset.
    expected = probability(col("log_odds"))
    effect_keys = {"product_shift": ["product_id"], "buyer_shift": ["user_id"]}
    df = with_effects(
        df, effect_keys, label - expected, expected * (1 - expected), prior=4
    )
    prediction = probability(F.expr("log_odds + product_shift + buyer_shift"))
    return df.where(label.isNull()).select(
        *LINE_KEY, "returned", prediction.alias("probability")
    )


def predict_delivery_time(
    lines: DataFrame,
    products: DataFrame,
    users: DataFrame,
    centers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Predict days to delivery for delivered lines ordered on or after ``cutoff``, training on earlier ones.

    The model is linear in distance, plus a handling time per distribution center. When coordinates are missing, it
    falls back to the typical delivery time from the center to the buyer's country.
    """
    delivered = lines.withColumn(
        "actual_days", datediff("delivered_at", "created_at")
    ).where("actual_days >= 0")
    origins = lookup_join(
        products,
        centers.select(_CENTER_KEY, geo.to_unit_vector().alias("origin")),
        _CENTER_KEY,
    )
    destinations = users.select(
        "user_id", normalized("country"), geo.to_unit_vector().alias("destination")
    )
    distance_km = geo.distance_km(col("origin"), col("destination"))
    df = stored(
        with_product_attributes(
            lookup_join(delivered, destinations, "user_id"),
            origins,
            _CENTER_KEY,
            "origin",
        ).select(
            *LINE_KEY,
            _CENTER_KEY,
            "country",
            "actual_days",
            null_to_zero(distance_km).alias("km"),
            distance_km.isNull().cast("int").alias("unplaced"),
            when(col("created_at") < cutoff, col("actual_days")).alias("label"),
        )
    )
    df = df.withColumn("days", fit_linear(df, "label", [col("km"), col("unplaced")]))
    for name, keys in {
        "handling": [_CENTER_KEY],
        "lane": [_CENTER_KEY, "country", "unplaced"],
    }.items():
        df = with_effects(df, {name: keys}, col("label") - col("days"), lit(1), prior=5)
        df = df.withColumn("days", col("days") + col(name))
    prediction = greatest("days", lit(0.0)).alias("predicted_days")
    return df.where("label IS NULL").select(*LINE_KEY, "actual_days", prediction)
