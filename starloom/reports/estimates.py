"""Approximate aggregations that use fixed-size sketches to avoid shuffling every buyer or price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    when,
)

from starloom.functions.times import month_start
from starloom.functions.values import finite_or_null, null_to_zero
from starloom.plans import calendar
from starloom.reports.common import label_months, with_product_attributes
from starloom.sources.scratch import stored

# Each HyperLogLog (HLL) sketch has 2 ** 14 buckets, which gives a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# Aggregation levels of the month and category cube, indexed by grouping ID.
_LEVELS = ["month_category", "month", "category", "total"]


def build_buyer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build a line count and an HLL sketch of buyers per month and category. Sketches are mergeable across loads."""
    purchases = with_product_attributes(
        lines.where("user_id IS NOT NULL AND created_at IS NOT NULL"),
        products,
        "category",
    )
    return label_months(
        purchases.groupBy(month_start("created_at").alias("month"), "category").agg(
            *_sketch_aggregates()
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers over a cube of month and category, using only ``build_buyer_sketches`` output."""
    totals = sketches.cube("yyyy_mm", "category").agg(
        grouping_id().cast("int").alias("level"), *_sketch_union_aggregates("buyers")
    )
    level = lit(_LEVELS)[col("level")]
    return totals.select(
        level.alias("level"), "yyyy_mm", "category", "line_count", "buyers"
    )


def estimate_rolling_active_buyers(
    lines: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count lines and estimate distinct buyers over each trailing ``window_days``-day window from daily sketches."""
    purchases = lines.where("user_id IS NOT NULL").where(
        calendar.in_calendar("created_at")
    )
    daily_sketches = stored(purchases.groupBy("created_at").agg(*_sketch_aggregates()))
    start_date, end_date = daily_sketches.agg(
        F.min("created_at"), F.max("created_at")
    ).first()
    window_ends = sequence("created_at", date_add("created_at", window_days - 1))
    rolling_totals = (
        daily_sketches.withColumn("date_actual", explode(window_ends))
        .groupBy("date_actual")
        .agg(*_sketch_union_aggregates("active_buyers"))
    )
    if start_date is None:
        return rolling_totals
    series = calendar.days(lines.sparkSession, start_date, end_date).join(
        rolling_totals, "date_actual", "left"
    )
    return series.withColumns(
        {name: null_to_zero(name) for name in ("line_count", "active_buyers")}
    )


def estimate_price_quantiles(
    lines: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate sale price percentiles per category, ignoring null and non-finite prices."""
    prices = percentile_approx(
        "sale_price",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        with_product_attributes(
            lines.where(finite_or_null("sale_price").isNotNull()), products, "category"
        )
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            map_from_arrays(lit(list(percentiles)), prices).alias("prices"),
        )
        .select("category", "line_count", explode("prices").alias("percent", "price"))
        .select("category", "percent", "line_count", "price")
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1.0
) -> DataFrame:
    """Find values in the key ``columns`` that occur in at least ``min_percent`` percent of rows.

    The first pass keeps a fixed number of candidates per column, with no false negatives. The second pass computes
    exact counts for only those candidates. Neither shuffles the full set of keys.
    """
    candidates = df.stat.freqItems(list(columns), support=min_percent / 200).first()
    candidate_columns = (
        when(
            col(name).isin([value for value in values if value is not None]), col(name)
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    )
    total_rows = df.count()
    return (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .where("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .where(col("estimated_rows") * 100 >= min_percent * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )


def _sketch_aggregates() -> tuple[Column, Column]:
    return count("*").alias("line_count"), hll_sketch_agg("user_id", SKETCH_BITS).alias(
        "sketch"
    )


def _sketch_union_aggregates(output_column: str) -> tuple[Column, Column]:
    return F.sum("line_count").alias("line_count"), hll_sketch_estimate(
        hll_union_agg("sketch")
    ).alias(output_column)
