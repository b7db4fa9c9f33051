"""Audits of the silver tables for data quality issues that cleaning deliberately retains but that affect reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull, lit, when

from starloom.functions.values import finite_or_null, true_condition_names, normalized
from starloom.operators.joins import union_all
from starloom.plans.silver import LINE_KEY
from starloom.sources.snapshot import Tables

# Columns that reports group by without normalizing their values.
GROUPING_COLUMNS = {
    "order_items": ("status",),
    "products": ("category", "brand", "department"),
    "users": ("country", "gender", "traffic_source"),
}
# SQL predicates that detect out-of-order or missing dates on an order line.
_DATE_PROBLEMS = {
    "shipped_before_ordered": "shipped_at < created_at",
    "delivered_before_shipped": "delivered_at < shipped_at",
    "returned_before_delivered": "returned_at < delivered_at",
    "delivered_unshipped": "delivered_at IS NOT NULL AND shipped_at IS NULL",
    "returned_undelivered": "returned_at IS NOT NULL AND delivered_at IS NULL",
}
# The expected status for the last milestone a line reached, and the valid statuses if it reached none.
_STATUS_BY_MILESTONE = {
    "returned_at": "returned",
    "delivered_at": "complete",
    "shipped_at": "shipped",
}
_UNSHIPPED_STATUSES = ("processing", "cancelled")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return order lines with invalid dates, status or price, with the sorted failed check names in ``problems``."""
    status = normalized("status")
    status_matches = (
        when(isnotnull(date_col), status == name)
        for date_col, name in _STATUS_BY_MILESTONE.items()
    )
    problems = {
        **{name: expr(condition) for name, condition in _DATE_PROBLEMS.items()},
        "status_against_dates": ~coalesce(
            *status_matches, status.isin(*_UNSHIPPED_STATUSES)
        ),
        "no_positive_price": ~(finite_or_null("sale_price") > 0).eqNullSafe(True),
    }
    return lines.select(
        *LINE_KEY, "created_at", true_condition_names(problems).alias("problems")
    ).where("size(problems) > 0")


def find_spelling_variants(
    tables: Tables, columns: Mapping[str, Sequence[str]] = GROUPING_COLUMNS
) -> DataFrame:
    """Find values that differ from a more frequent one only in case or padding, and so are grouped separately.

    The most frequent spelling is treated as canonical, with ties going to the first in code point order.
    """
    unpivoted = union_all(
        tables[name].unpivot(
            lit(name).alias("table_name"),
            list(columns[name]),
            "column_name",
            "spelling",
        )
        for name in columns
    )
    counts = (
        unpivoted.dropna()
        .groupBy(*unpivoted.columns)
        .agg(count("*").alias("row_count"))
    )
    counts = counts.withColumn("word", normalized("spelling"))
    group_keys = ["table_name", "column_name", "word"]
    canonical = counts.groupBy(*group_keys).agg(
        expr("min_by(spelling, struct(-row_count, spelling)) AS usual_spelling"),
        F.max("row_count").alias("usual_rows"),
    )
    return (
        counts.join(canonical, group_keys)
        .where("spelling != usual_spelling")
        .drop("word")
    )
