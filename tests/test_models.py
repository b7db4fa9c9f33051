"""Tests for the models: holdout accuracy, target leakage, and valid output on edge-case or empty input."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, isnull, lit, when

from starloom.declarations import DEFAULT_REGISTRY
from starloom.models import buyers, catalogue, fulfilment, recommend
from starloom.plans import silver
from starloom.queries import dataset, predictions
from starloom.queries.dataset import LATEST_DAY
from starloom.queries.predictions import QUARTER_START
from starloom.session import run_together
from starloom.sources.scratch import stored
from tests import scores
from tests.support import rows_of, make_table_df

# Per model: key columns, prediction column, and the lower and upper bounds that hold for any input.
MODEL_OUTPUT_SPECS = {
    predictions.return_risk_model: (["order_id", "product_id"], "probability", 0, 1),
    predictions.delivery_time_model: (
        ["order_id", "product_id"],
        "predicted_days",
        0,
        np.inf,
    ),
    predictions.repeat_purchase_model: (["user_id"], "probability", 0, 1),
    predictions.customer_segments: (["user_id"], "segment", 0, 4),
    predictions.product_cost_imputation: (["product_id"], "estimated_cost", 0, np.inf),
    predictions.category_demand_forecast: (
        ["category", "date_actual"],
        "forecast_lines",
        0,
        np.inf,
    ),
    predictions.product_recommendations: (
        ["user_id", "product_id"],
        "score",
        0,
        np.inf,
    ),
}
# Models that must train only on data before QUARTER_START, as functions of the four silver tables.
CUTOFF_QUERIES = {
    "return risk": lambda lines_df, products_df, users_df, _: fulfilment.predict_return_risk(
        lines_df, products_df, users_df, QUARTER_START
    ),
    "delivery time": lambda *tables: fulfilment.predict_delivery_time(
        *tables, QUARTER_START
    ),
    "repeat purchase": lambda lines_df, _, users_df, __: buyers.predict_repeat_purchase(
        lines_df, users_df, QUARTER_START, LATEST_DAY
    ),
    "demand": lambda lines_df, products_df, *_: catalogue.forecast_demand(
        lines_df, products_df, QUARTER_START, LATEST_DAY
    ),
    "recommendations": lambda lines_df, products_df, *_: recommend.recommend_products(
        lines_df, products_df, QUARTER_START
    ),
}


def predict_all(spark, data_dir: str) -> dict:
    return run_together(
        spark,
        lambda model: model(spark, data_dir).toArrow().to_pandas(),
        MODEL_OUTPUT_SPECS,
    )


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def results(spark, large) -> dict:
    return predict_all(spark, large)


@pytest.fixture(scope="module")
def odd_results(spark, datasets) -> dict:
    return predict_all(spark, datasets["odd"])


@pytest.fixture(scope="module")
def cleaned(spark, datasets) -> list[DataFrame]:
    """Return the silver order items, products, users and distribution centers tables."""
    return list(
        map(stored, silver.tables(dataset.source(spark, datasets["plain"])).values())
    )


def test_return_risk_model_meets_auc_threshold(results):
    result = results[predictions.return_risk_model]
    assert scores.area_under_curve(result.returned, result.probability) >= 0.66


def test_repeat_purchase_model_meets_auc_threshold(results):
    result = results[predictions.repeat_purchase_model]
    assert scores.area_under_curve(result.bought_again, result.probability) >= 0.72


def test_delivery_time_model_beats_median_baseline(results, large):
    assert (
        scores.delivery_error_ratio(results[predictions.delivery_time_model], large)
        <= 0.75
    )


def test_cost_imputation_beats_constant_margin_baseline(results):
    assert scores.cost_error_ratio(results[predictions.product_cost_imputation]) <= 0.6


def test_demand_forecast_beats_seasonal_naive_baseline(results, large):
    assert (
        scores.forecast_error_ratio(
            results[predictions.category_demand_forecast], large
        )
        < 1
    )


def test_recommendations_beat_popularity_baseline(results, large):
    result = results[predictions.product_recommendations].sort_values(
        ["user_id", "position"]
    )
    assert scores.recommendation_hit_ratio(result, large) >= 1.05
    assert (
        set(result.groupby("user_id").size()) == {10}
        and not (result.groupby("user_id").score.diff() > 0).any()
    )


def test_five_segments_explain_most_of_the_variance(results):
    result = results[predictions.customer_segments]
    assert result.segment.nunique() == 5 and scores.unexplained_variance(result) <= 0.35


@pytest.mark.parametrize("model", MODEL_OUTPUT_SPECS)
def test_predictions_are_finite_and_bounded(results, odd_results, model):
    key_columns, prediction_column, lower, upper = MODEL_OUTPUT_SPECS[model]
    for result in (results[model], odd_results[model]):
        assert len(result) and not result.duplicated(key_columns).any()
        assert (
            np.isfinite(result[prediction_column]).all()
            and result[prediction_column].between(lower, upper).all()
        )


@pytest.mark.parametrize("name", CUTOFF_QUERIES)
def test_predictions_have_no_target_leakage(spark, cleaned, name):
    lines_df, *dimension_dfs = cleaned
    is_holdout = col("created_at") >= QUARTER_START
    perturbed_targets = {
        "delivered_at": date_add(
            "delivered_at", when(expr("delivered_at >= created_at"), 9).otherwise(0)
        ),
        "returned_at": when(isnull("returned_at"), col("created_at")),
        "status": lit("Lost"),
    }
    perturbed_df = lines_df.where(~is_holdout)
    if name in ("return risk", "delivery time"):
        perturbed_df = perturbed_df.unionByName(
            lines_df.where(is_holdout).withColumns(perturbed_targets)
        )

    def predict(df: DataFrame) -> list[float]:
        return [row[-1] for row in rows_of(CUTOFF_QUERIES[name](df, *dimension_dfs))]

    expected, actual = run_together(spark, predict, [lines_df, perturbed_df]).values()
    assert expected and actual == pytest.approx(expected, rel=1e-6)


def test_models_handle_empty_training_data(spark, cleaned):
    lines_df, *dimension_dfs = cleaned
    holdout_df = lines_df.where(col("created_at") >= QUARTER_START)
    actual = run_together(
        spark,
        lambda name: rows_of(CUTOFF_QUERIES[name](holdout_df, *dimension_dfs)),
        CUTOFF_QUERIES,
    )
    assert {row[-1] for row in actual.pop("return risk")} == {0.5}
    assert {row[-1] for row in actual.pop("delivery time")} == {0.0}
    assert not any(actual.values())


def test_product_cost_estimate_excludes_its_own_cost(spark, cleaned, datasets):
    products_df = cleaned[1]
    source_products_df = dataset.source(spark, datasets["plain"])["products"]
    product_id = products_df.where("cost > 0").agg(F.min("product_id")).first()[0]
    inflated_df = products_df.withColumn(
        "cost", expr(f"if(product_id = {product_id}, 1e6F, cost)")
    )
    before, after = (
        pd.Series(
            dict(
                rows_of(
                    catalogue.estimate_costs(df, source_products_df),
                    "product_id",
                    "estimated_cost",
                )
            )
        )
        for df in (products_df, inflated_df)
    )
    assert (
        after[product_id] == pytest.approx(before[product_id])
        and after.sum() > 1.01 * before.sum()
    )


def test_recommends_requested_count_unless_candidates_are_exhausted(spark):
    products_by_user = {1: [1, 2, 3, 4], 2: [1, 2, 3], 3: [1, 2], 4: [1]}
    purchases = [
        {"user_id": user_id, "product_id": product_id, "created_at": date(2025, 1, 1)}
        for user_id in products_by_user
        for product_id in products_by_user[user_id]
    ]
    lines_df = make_table_df(spark, DEFAULT_REGISTRY.silver["order_items"], *purchases)
    recommendations_df = recommend.recommend_products(
        lines_df,
        make_table_df(spark, DEFAULT_REGISTRY.silver["products"]),
        QUARTER_START,
        count=2,
    )
    assert rows_of(recommendations_df.drop("score")) == [
        (2, 1, 4),
        (3, 1, 3),
        (3, 2, 4),
        (4, 1, 2),
        (4, 2, 3),
    ]
