"""Time-series operators designed for skewed keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, unix_micros, when

from starloom.functions.times import to_microseconds, time_bucket
from starloom.operators.joins import lookup_join, union_all

_BUCKET_WIDTH = timedelta(seconds=10)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    tolerance: timedelta,
) -> DataFrame:
    """Perform a backward as-of join: add the key's latest ``right_ts`` that is 0 to ``tolerance`` before ``left_ts``.

    The two inputs are never joined directly. Time is split into short buckets: one window runs over a bucket's
    distinct timestamps and another over a key's buckets, so both are bounded by time rather than by rows per key.
    """
    timestamps = union_all(
        [
            left.select(key, left_ts),
            right.select(key, col(right_ts).alias(left_ts), right_ts),
        ]
    )
    bucketed = (
        timestamps.groupBy(key, left_ts)
        .agg(F.max(right_ts).alias(right_ts))
        .withColumn("_cell", time_bucket(left_ts, _BUCKET_WIDTH))
    )
    latest_in_bucket = bucketed.withColumn(
        right_ts,
        F.max(right_ts).over(Window.partitionBy(key, "_cell").orderBy(left_ts)),
    )

    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_max = bucketed.groupBy(key, "_cell").agg(F.max(right_ts).alias(right_ts))
    latest_before_bucket = bucket_max.select(
        key, "_cell", F.max(right_ts).over(preceding_window).alias("_carried")
    )

    latest_ts = coalesce(right_ts, "_carried")
    within_tolerance = unix_micros(left_ts) - unix_micros(latest_ts) <= to_microseconds(
        tolerance
    )
    matches = latest_in_bucket.join(latest_before_bucket, [key, "_cell"]).select(
        key, left_ts, when(within_tolerance, latest_ts).alias(right_ts)
    )
    return lookup_join(left, matches, [key, left_ts])


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``first_at`` to ``last_at``) that are at most ``max_gap`` apart.

    A single task processes all intervals of a key, so pass at most a few per time bucket (see ``bucket_intervals``).
    """
    window = Window.partitionBy(key).orderBy("first_at", "last_at")
    prev_max_end = F.max(unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = intervals.withColumn(
        "_opens", unix_micros("first_at") - prev_max_end > to_microseconds(max_gap)
    )
    with_group_ids = with_start_flags.withColumn(
        "_chain", count_if("_opens").over(window)
    )
    bounds = (F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    return (
        with_group_ids.groupBy(key, "_chain").agg(*bounds, *aggregates).drop("_chain")
    )


def bucket_intervals(
    df: DataFrame, key: str, ts_col: str, max_gap: timedelta
) -> DataFrame:
    """Aggregate to one interval per key and time bucket of width ``max_gap``, so no interval contains a larger gap."""
    buckets = df.groupBy(key, time_bucket(ts_col, max_gap).alias("_slot"))
    return buckets.agg(
        F.min(ts_col).alias("first_at"), F.max(ts_col).alias("last_at")
    ).drop("_slot")
