"""Cleaning job: transform a day's raw CSV files into silver tables."""

from __future__ import annotations

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, Observation, SparkSession
from pyspark.sql.functions import count, count_if, expr

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs.extract import read_raw
from starloom.plans import silver
from starloom.session import run_together, scoped_settings
from starloom.sources import parquet
from starloom.sources.snapshot import Tables
from starloom.sources.zones import DayZones

log = logging.getLogger(__name__)

# AQE would otherwise prune empty branches from the plan at runtime, losing their observed metrics.
_KEEP_EMPTY_BRANCHES = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


class WriteStats(NamedTuple):
    """Counts of silver rows written, values that overflowed their declared type, and rows dropped for key overflow."""

    rows: int
    unfit_values: int = 0
    unfit_keys: int = 0


class CleaningStats(NamedTuple):
    """Counts of a table's raw records read, dropped and kept, and of values nulled by a failed cast to silver types."""

    rows_read: int
    dropped_null: int
    dropped_repeats: int
    rows_kept: int
    unfit_values: int


def clean(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    count_units: bool = False,
) -> dict[str, CleaningStats]:
    """Overwrite the day's four silver tables and return cleaning statistics for all five raw tables.

    Nothing is written if an input is missing.
    """
    raw_tables = read_raw(spark, root, day, declared)
    raw_observations = {name: Observation() for name in raw_tables}
    orders_observation = Observation()
    raw_tables = {
        name: df.observe(
            raw_observations[name],
            count("*").alias("read"),
            _count_incomplete_rows(silver.REQUIRED_COLUMNS[name]),
        )
        for name, df in raw_tables.items()
    }
    orders_df = silver.deduplicate_orders(raw_tables["orders"]).observe(
        orders_observation, count("created_at").alias("rows")
    )
    with scoped_settings(spark, _KEEP_EMPTY_BRANCHES | silver.BULK_SETTINGS):
        write_stats = write_silver(
            spark,
            silver.tables(raw_tables, count_units, orders_df, bulk=True),
            root,
            day,
            declared,
        )
    write_stats["orders"] = WriteStats(orders_observation.get["rows"])

    def build_stats(name: str) -> CleaningStats:
        rows_read = raw_observations[name].get["read"]
        stats = write_stats[name]
        dropped_null = raw_observations[name].get["incomplete"] + stats.unfit_keys
        return CleaningStats(
            rows_read,
            dropped_null,
            rows_read - dropped_null - stats.rows,
            stats.rows,
            stats.unfit_values,
        )

    return {name: build_stats(name) for name in raw_tables}


def write_silver(
    spark: SparkSession,
    tables: Tables,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> dict[str, WriteStats]:
    """Conform ``tables`` to their declared schemas and overwrite the day's silver tables."""

    def write_table(name: str) -> WriteStats:
        table = declared.silver[name]
        keys = silver.KEYS[name]
        cast_observation = Observation()
        key_observation = Observation()
        table.require_columns(tables[name])
        df = table.conform(
            tables[name].observe(cast_observation, table.count_unfit().alias("unfit"))
        )
        df = df.observe(key_observation, _count_incomplete_rows(keys)).dropna(
            subset=keys
        )
        row_count = parquet.write(df, DayZones(root, day).clean(name))
        if cast_failures := cast_observation.get["unfit"]:
            log.warning(
                "%s: %d values of %s don't fit their declared type and became null",
                day,
                cast_failures,
                name,
            )
        return WriteStats(row_count, cast_failures, key_observation.get["incomplete"])

    return run_together(spark, write_table, tables)


def read_silver(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> Tables:
    """Read the day's silver tables with their declared schemas. Raise an error if a table or column is missing."""
    zones = DayZones(root, day)
    return run_together(
        spark,
        lambda name: declared.silver[name].conform(
            parquet.read(spark, zones.clean(name))
        ),
        declared.silver,
    )


def _count_incomplete_rows(columns: tuple[str, ...]) -> Column:
    return count_if(expr(" OR ".join(f"{column} IS NULL" for column in columns))).alias(
        "incomplete"
    )
