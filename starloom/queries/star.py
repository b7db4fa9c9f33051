"""Queries for the silver and gold tables of the latest snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import gold, silver
from starloom.queries import dataset
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import stored

log = logging.getLogger(__name__)


def silver_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one date per order, which applies to all of its lines."""
    return silver.get_order_dates(dataset.load_shop(spark, data_dir).source["orders"])


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one line per order and product, with the order date."""
    return dataset.load_shop(spark, data_dir).lines


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product, cast to the silver schema."""
    return dataset.load_shop(spark, data_dir).products


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, cast to the silver schema, with a username replacing the first and last names."""
    return dataset.load_shop(spark, data_dir).users


def silver_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distribution center, cast to the silver schema."""
    return dataset.load_shop(spark, data_dir).centers


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, keyed by a hash of all attributes."""
    return dataset.load_shop(spark, data_dir).dimension(gold.PRODUCTS)


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension, keyed by a hash of all attributes."""
    return dataset.load_shop(spark, data_dir).dimension(gold.USERS)


def dim_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution center dimension, keyed by a hash of all attributes."""
    return dataset.load_shop(spark, data_dir).dimension(gold.CENTERS)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table, with dimension keys, dates, cost, revenue and profit for each order line."""
    return dataset.load_shop(spark, data_dir).fact


def lines_with_counted_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with their actual quantities and totals, and log how many have a quantity above 1."""
    shop = dataset.load_shop(spark, data_dir)
    lines = silver.build_order_lines(
        shop.source["order_items"], shop.orders, count_units=True
    )
    measures = (
        "item_quantity",
        "sale_price",
        "total_sale_price",
        "total_cost",
        "profit",
    )
    line_totals = stored(
        gold.with_totals(with_product_attributes(lines, shop.products, "cost")).select(
            *silver.LINE_KEY, *measures
        )
    )
    line_count, multi_unit_count = line_totals.selectExpr(
        "count(*)", "count_if(item_quantity > 1)"
    ).first()
    log.info(
        "%d lines, %d of them with a quantity above 1", line_count, multi_unit_count
    )
    return line_totals
