"""Global running totals and gap filling for daily time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    spark_partition_id,
    unix_date,
)

from starloom.session import create_small_df
from starloom.sources.scratch import stored


def running_totals(
    df: DataFrame, order: Sequence[Column], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each non-null integer amount, and also return the grand totals.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned by ``order``, which must
    have no ties. Each partition is summed independently and offset by the total of the preceding partitions.
    """
    partitioned = stored(
        df.repartitionByRange(*order).withColumns(
            {"_range": spark_partition_id(), **amounts}
        )
    )

    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    totals, offsets = dict.fromkeys(amounts, 0), []
    for row in sorted(partition_sums.collect()):
        offsets.append((row["_range"], list(map(Decimal, totals.values()))))
        totals = {name: total + int(row[name]) for name, total in totals.items()}
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_range int, _starts array<decimal(30)>"
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        name: col("_starts")[index].cast(partition_sums.schema[name].dataType)
        + F.sum(name).over(window)
        for index, name in enumerate(amounts)
    }
    return (
        partitioned.join(broadcast(offsets_df), "_range")
        .withColumns(running_cols)
        .drop("_range", "_starts"),
        totals,
    )


def fill_missing_days(df: DataFrame, date_col: str, group_col: str) -> DataFrame:
    """Add null-filled rows so that each group covers every day from the table's earliest to its latest date."""
    df = stored(df)
    min_day, max_day = df.agg(
        F.min(unix_date(date_col)), F.max(unix_date(date_col))
    ).first()
    if min_day is None:
        return df
    date_spine = (
        df.select(group_col)
        .distinct()
        .withColumn(date_col, explode(sequence(lit(min_day), lit(max_day))))
    )
    padded = df.unionByName(
        date_spine.withColumn(date_col, date_from_unix_date(date_col)),
        allowMissingColumns=True,
    )
    value_cols = [name for name in df.columns if name not in (group_col, date_col)]
    return padded.groupBy(group_col, date_col).agg(
        *(F.max(name).alias(name) for name in value_cols)
    )
