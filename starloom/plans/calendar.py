"""The date dimension, referenced by the fact table's yyyyMMdd date keys."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    day,
    dayofweek,
    dayofyear,
    format_string,
    last_day,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from starloom.functions import times

TABLE_NAME = "dim_date"
FIRST_DAY = date(2016, 1, 1)
LAST_DAY = date(2030, 12, 31)


def in_calendar(date_col: str) -> Column:
    """Return whether a date falls within the date dimension's default range."""
    return col(date_col).between(FIRST_DAY, LAST_DAY)


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Generate one ``date_actual`` row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_actual")
    )


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, with one row per day.

    ``day_of_week`` is 1 on Sunday. ``week_of_year`` starts weeks on Sunday and is 0 before the year's first Sunday;
    the ``iso_`` columns follow ISO 8601.
    """
    date_col = col("date_actual")
    return days(spark, start_date, end_date).select(
        times.date_key(date_col).alias("date_key"),
        date_col,
        day(date_col).alias("day_of_month"),
        month(date_col).alias("month_number"),
        year(date_col).alias("year"),
        date_format(date_col, "EEEE").alias("day_name"),
        date_format(date_col, "MMMM").alias("month_name"),
        quarter(date_col).alias("quarter"),
        format_string("Q%d-%d", quarter(date_col), year(date_col)).alias(
            "year_quarter"
        ),
        times.is_weekend(date_col).alias("is_weekend"),
        dayofweek(date_col).alias("day_of_week"),
        dayofyear(date_col).alias("day_of_year"),
        ((dayofyear(date_col) - dayofweek(date_col) + 7) / 7)
        .cast("int")
        .alias("week_of_year"),
        times.month_start(date_col).alias("first_day_of_month"),
        last_day(date_col).alias("last_day_of_month"),
        times.month_label(date_col).alias("yyyy_mm"),
        weekofyear(date_col).alias("iso_week_of_year"),
        times.iso_year(date_col).alias("iso_year"),
        format_string("%d-W%02d", times.iso_year(date_col), weekofyear(date_col)).alias(
            "iso_year_week"
        ),
    )
