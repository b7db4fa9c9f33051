"""Evaluation metrics for each model's held-out predictions, computed without Spark."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd

from starloom.queries.sql import statement
from tests.support import run_sql


def product_lines(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(data_dir, statement("product_lines"))
        .to_pandas()
        .dropna(subset="created_at")
    )


def area_under_curve(label: pd.Series, score: pd.Series) -> float:
    positives, negatives = label.sum(), (~label).sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def delivery_error_ratio(predictions_df: pd.DataFrame, data_dir: str) -> float:
    """Return the model's MAE relative to a baseline that predicts the training set's median delivery time."""
    lines_df = product_lines(data_dir).dropna(subset="delivered_at")
    train_df = lines_df[lines_df.created_at < date(2025, 1, 1)]
    days = (
        pd.to_datetime(train_df.delivered_at) - pd.to_datetime(train_df.created_at)
    ).dt.days
    return _mean_absolute_error(
        predictions_df.actual_days, predictions_df.predicted_days
    ) / _mean_absolute_error(predictions_df.actual_days, days[days >= 0].median())


def cost_error_ratio(predictions_df: pd.DataFrame) -> float:
    """Return the model's MAE relative to a baseline that applies the median cost-to-price ratio to every product."""
    eval_df = predictions_df[
        predictions_df.cost.notna() & (predictions_df.retail_price > 0)
    ]
    median_cost_ratio = (eval_df.cost / eval_df.retail_price).median()
    return _mean_absolute_error(
        eval_df.cost, eval_df.estimated_cost
    ) / _mean_absolute_error(eval_df.cost, eval_df.retail_price * median_cost_ratio)


def forecast_error_ratio(forecast_df: pd.DataFrame, data_dir: str) -> float:
    """Return the model's MAE relative to a seasonal naive baseline that repeats the last week of May."""
    daily_counts = product_lines(data_dir).groupby(["category", "created_at"]).size()
    last_week = {
        day.weekday(): day
        for day in (date(2025, 5, 25) + timedelta(days=n) for n in range(7))
    }
    baseline = [
        daily_counts.get((row.category, last_week[row.date_actual.weekday()]), 0)
        for row in forecast_df.itertuples()
    ]
    return _mean_absolute_error(
        forecast_df.actual_lines, forecast_df.forecast_lines
    ) / _mean_absolute_error(forecast_df.actual_lines, pd.Series(baseline))


def recommendation_hit_ratio(recommendations_df: pd.DataFrame, data_dir: str) -> float:
    """Return the number of users who later bought a recommended product, relative to a top-10 popularity baseline."""
    lines_df = product_lines(data_dir).dropna(subset="user_id")
    is_train = lines_df.created_at < date(2025, 4, 1)
    train_df = lines_df[is_train]
    test_df = lines_df[~is_train]
    train_purchases, test_purchases = (
        df.groupby("user_id").product_id.agg(set).to_dict()
        for df in (train_df, test_df)
    )
    popular_products = (
        train_df.groupby("product_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = {
        user: [
            product
            for product in popular_products[: len(purchased) + 10]
            if product not in purchased
        ][:10]
        for user, purchased in train_purchases.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            not test_purchases.get(user, set()).isdisjoint(products)
            for user, products in recommendations.items()
        )

    return count_hits(
        recommendations_df.groupby("user_id").product_id.agg(list).to_dict()
    ) / count_hits(baseline)


def unexplained_variance(segments_df: pd.DataFrame) -> float:
    """Return the ratio of within-segment variance to total variance for the standardized features."""
    features_df = segments_df[["recency", "frequency", "spend"]]
    features_df = (features_df - features_df.mean()) / features_df.std(ddof=0)
    return (
        (features_df - features_df.groupby(segments_df.segment).transform("mean")) ** 2
    ).sum().sum() / (features_df**2).sum().sum()


def _mean_absolute_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return (actual - predicted).abs().mean()
