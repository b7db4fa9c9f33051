"""ML models over the latest snapshot. Each is trained on data before a cutoff date and evaluated on later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.models import buyers, catalogue, fulfilment, recommend
from starloom.queries import dataset
from starloom.queries.dataset import LATEST_DAY
from starloom.reports.customers import compute_rfm_measures

YEAR_START = date(2025, 1, 1)
QUARTER_START = date(2025, 4, 1)
MONTH_START = date(2025, 6, 1)


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the return probability for each of this year's delivered order lines."""
    shop = dataset.load_shop(spark, data_dir)
    return fulfilment.predict_return_risk(
        shop.lines, shop.products, shop.users, YEAR_START
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days from order to delivery for this year's order lines."""
    shop = dataset.load_shop(spark, data_dir)
    return fulfilment.predict_delivery_time(
        shop.lines, shop.products, shop.users, shop.centers, YEAR_START
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each existing buyer orders again in the latest quarter."""
    shop = dataset.load_shop(spark, data_dir)
    return buyers.predict_repeat_purchase(
        shop.lines, shop.users, QUARTER_START, LATEST_DAY
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    shop = dataset.load_shop(spark, data_dir)
    return buyers.segment_buyers(
        compute_rfm_measures(shop.lines, shop.users, LATEST_DAY)
    )


def product_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an independent cost estimate for each product, to impute missing costs and detect outliers."""
    shop = dataset.load_shop(spark, data_dir)
    return catalogue.estimate_costs(shop.products, shop.source["products"])


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual order line counts per category and day for the latest month."""
    shop = dataset.load_shop(spark, data_dir)
    return catalogue.forecast_demand(shop.lines, shop.products, MONTH_START, LATEST_DAY)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products to each user who ordered before the latest quarter."""
    shop = dataset.load_shop(spark, data_dir)
    return recommend.recommend_products(shop.lines, shop.products, QUARTER_START)
