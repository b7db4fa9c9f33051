"""Distribution center reports: returns, lead times, in-transit backlog and distances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from starloom.functions import geo
from starloom.functions.times import DAY
from starloom.functions.values import null_to_zero
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.nearest import SiteIndex
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import stored

CENTER_ID_COLUMN = "distribution_center_id"
# Start and end date columns for each fulfilment stage.
STAGES = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}
# A mean of unit vectors with a norm below this is treated as zero and has no defined direction.
_ZERO_VECTOR_TOLERANCE = 1e-14


def aggregate_returns_by_center(
    lines: DataFrame, products: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute return rate and returned revenue per center. Lines with no known center are grouped under a null ID."""
    center_totals = (
        with_product_attributes(lines, products, CENTER_ID_COLUMN)
        .groupBy(col(CENTER_ID_COLUMN).alias("claimed"))
        .agg(
            count("*").alias("lines"),
            count("returned_at").alias("returns"),
            F.sum(when(isnotnull("returned_at"), col("sale_price"))).alias("refunds"),
        )
    )
    return (
        centers.join(center_totals, col(CENTER_ID_COLUMN) == col("claimed"), "full")
        .groupBy(CENTER_ID_COLUMN, "name")
        .agg(
            null_to_zero(F.sum("lines")).alias("line_count"),
            null_to_zero(F.sum("returns")).alias("returned_lines"),
            (F.sum("returns") / F.sum("lines")).alias("return_rate"),
            F.sum("refunds").alias("returned_revenue"),
        )
    )


def compute_lead_times(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 lead time in days per center and stage, using a histogram.

    Negative durations are counted separately and excluded from the statistics.
    """
    durations = ", ".join(
        f"'{stage}', datediff({end}, {start})" for stage, (start, end) in STAGES.items()
    )
    histogram = (
        with_product_attributes(lines, products, CENTER_ID_COLUMN)
        .selectExpr(
            CENTER_ID_COLUMN, f"stack({len(STAGES)}, {durations}) AS (stage, days)"
        )
        .where("days IS NOT NULL")
        .groupBy(CENTER_ID_COLUMN, "stage", "days")
        .agg(
            expr("count_if(days >= 0) AS lines"), expr("count_if(days < 0) AS negative")
        )
    )
    window = Window.partitionBy(CENTER_ID_COLUMN, "stage")
    window_counts = {
        "so_far": F.sum("lines").over(window.orderBy("days")),
        "total": F.sum("lines").over(window),
    }

    def percentile(percent: int) -> Column:
        return expr(
            f"min(days) FILTER (WHERE days >= 0 AND 100 * so_far >= {percent} * total)"
        )

    return (
        histogram.withColumns(window_counts)
        .groupBy(CENTER_ID_COLUMN, "stage")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("negative").alias("negative_lines"),
            expr("try_divide(sum(days * lines), sum(lines))").alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def compute_in_transit_backlog(
    lines: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
    overdue_after_days: int = 14,
) -> DataFrame:
    """Compute in-transit and overdue line counts and the age of the oldest open shipment, per center and day.

    To avoid exploding each line into one row per day, lines are grouped into transit intervals. Each interval
    increments and decrements the counts once, and a running sum of these deltas gives the daily values.
    """
    # ``until`` is the exclusive end date of the interval.
    intervals = stored(
        with_product_attributes(lines, products, CENTER_ID_COLUMN)
        .withColumn("until", least("delivered_at", lit(end_date + DAY)))
        .where("shipped_at < until")
        .groupBy(CENTER_ID_COLUMN, "shipped_at", "until")
        .count()
    )
    deltas = intervals.selectExpr(
        CENTER_ID_COLUMN,
        f"""stack(3,
            shipped_at, count, 0L,
            least(date_add(shipped_at, {overdue_after_days + 1}), until), 0L, count,
            until, -count, -count
        ) AS (date_actual, in_transit, overdue)""",
    )

    # A ship date is the oldest open one from when all earlier shipments are delivered until its own are.
    preceding_window = (
        Window.partitionBy(CENTER_ID_COLUMN)
        .orderBy("shipped_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    oldest_shipments = (
        intervals.groupBy(CENTER_ID_COLUMN, "shipped_at")
        .agg(F.max("until").alias("until"))
        .withColumn(
            "since",
            greatest(
                "shipped_at", F.max("until").over(preceding_window), lit(start_date)
            ),
        )
        .where("since < until")
        .selectExpr(
            CENTER_ID_COLUMN,
            "explode(sequence(since, date_sub(until, 1))) AS date_actual",
            "shipped_at",
        )
    )

    running_window = Window.partitionBy(CENTER_ID_COLUMN).orderBy("date_actual")
    return (
        union_all([deltas, oldest_shipments])
        .groupBy(CENTER_ID_COLUMN, "date_actual")
        .agg(
            F.sum("in_transit").alias("in_transit"),
            F.sum("overdue").alias("overdue"),
            datediff("date_actual", F.min("shipped_at")).alias("oldest_days"),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("in_transit", "overdue")
            }
        )
        .where("oldest_days IS NOT NULL")
    )


def aggregate_distance_by_lane(
    lines: DataFrame, products: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute mean and max shipping distance per center and buyer country, where both ends have valid coordinates."""
    origins = lookup_join(
        products.select("product_id", CENTER_ID_COLUMN),
        _placed(centers, "origin", CENTER_ID_COLUMN),
        CENTER_ID_COLUMN,
        "inner",
    )
    destinations = _placed(users, "destination", "user_id", "country")
    shipments = lookup_join(
        lookup_join(lines, destinations, "user_id", "inner"),
        origins,
        "product_id",
        "inner",
    )
    return (
        shipments.withColumn("km", geo.distance_km(col("origin"), col("destination")))
        .groupBy(CENTER_ID_COLUMN, "country")
        .agg(
            count("*").alias("line_count"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def find_nearest_centers(users: DataFrame, centers: DataFrame) -> DataFrame:
    """Find each user's nearest center and its distance. Both are null for users without valid coordinates."""
    site_index = SiteIndex(_center_sites(centers))
    return site_index.with_nearest(
        users.select("user_id", geo.to_unit_vector().alias("position"))
    ).select(
        "user_id",
        col("nearest.site_id").alias(CENTER_ID_COLUMN),
        geo.distance_km(col("position"), col("nearest.position")).alias("distance_km"),
    )


def optimize_site_placement(
    users: DataFrame, centers: DataFrame, iterations: int = 10
) -> DataFrame:
    """Run spherical k-means, iteratively moving each center to the centroid of its assigned users."""
    # Group users by position so the nearest-center search runs once per location.
    locations = stored(_placed(users, "position").groupBy("position").count())
    vector_sum = struct(
        *(F.sum(col("position")[axis] * col("count")).alias(axis) for axis in "xyz")
    ).alias("pull")
    norm = geo.vector_norm(col("pull"))
    centroid = struct(*((col("pull")[axis] / norm).alias(axis) for axis in "xyz"))
    new_position = when(
        norm > _ZERO_VECTOR_TOLERANCE * col("served"), centroid
    ).otherwise(col("position"))
    next_state = (
        "site_id",
        new_position.alias("position"),
        null_to_zero("served").alias("user_count"),
    )

    site_index = SiteIndex(
        _center_sites(centers).withColumn("user_count", lit(0).cast("bigint"))
    )
    for _ in range(iterations):
        cluster_totals = (
            site_index.with_nearest(locations)
            .groupBy("nearest.site_id")
            .agg(vector_sum, F.sum("count").alias("served"))
        )
        site_index = SiteIndex(
            site_index.frame.join(cluster_totals, "site_id", "left").select(*next_state)
        )
    return site_index.frame.select(
        col("site_id").alias(CENTER_ID_COLUMN),
        geo.latitude_of(col("position")).alias("latitude"),
        geo.longitude_of(col("position")).alias("longitude"),
        "user_count",
    )


def _placed(df: DataFrame, position_column: str, *columns: str) -> DataFrame:
    return df.select(*columns, geo.to_unit_vector().alias(position_column)).where(
        isnotnull(position_column)
    )


def _center_sites(centers: DataFrame) -> DataFrame:
    return _placed(centers, "position", CENTER_ID_COLUMN).withColumnRenamed(
        CENTER_ID_COLUMN, "site_id"
    )
