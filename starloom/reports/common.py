"""Transformations shared across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.times import month_label
from starloom.operators.joins import lookup_join


def with_product_attributes(
    lines: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Join product attributes onto each order line, with nulls for unknown products."""
    return lookup_join(lines, products.select("product_id", *attributes), "product_id")


def label_months(df: DataFrame) -> DataFrame:
    """Replace the date column ``month`` with the string column ``yyyy_mm``. This is cheapest after aggregation."""
    return df.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "yyyy_mm"
    )
