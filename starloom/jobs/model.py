"""Build the star schema from a day's silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs.clean import read_silver
from starloom.plans import calendar, gold
from starloom.session import run_together
from starloom.sources import files, parquet
from starloom.sources.snapshot import Tables
from starloom.sources.zones import DayZones, warehouse_folder


def model(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    stable_keys: bool = False,
) -> dict[str, int]:
    """Overwrite the day's four gold tables and return their row counts. Nothing is written if an input is missing."""
    return write_gold(
        spark,
        gold.tables(read_silver(spark, root, day, declared), stable_keys, declared),
        root,
        day,
    )


def write_gold(
    spark: SparkSession, tables: Tables, root: str, day: date
) -> dict[str, int]:
    """Overwrite the day's gold tables with ``tables`` and return their row counts."""
    zones = DayZones(root, day)
    return run_together(
        spark, lambda name: parquet.write(tables[name], zones.modeling(name)), tables
    )


def read_gold(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> Tables:
    """Read the day's gold tables with their stored schemas, so that their types can be validated."""
    zones = DayZones(root, day)
    return run_together(
        spark, lambda name: parquet.read(spark, zones.modeling(name)), declared.gold
    )


def write_calendar(
    spark: SparkSession,
    root: str,
    start_date: date = calendar.FIRST_DAY,
    end_date: date = calendar.LAST_DAY,
) -> int:
    """Create or overwrite the calendar dimension alongside the warehouse tables and return its row count."""
    return parquet.write(
        calendar.dim_date(spark, start_date, end_date), _calendar_path(root)
    )


def read_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Read the stored calendar dimension, falling back to the default if none exists."""
    path = _calendar_path(root)
    return (
        parquet.read(spark, path)
        if files.exists(spark, path)
        else calendar.dim_date(spark)
    )


def _calendar_path(root: str) -> str:
    return files.join(warehouse_folder(root), calendar.TABLE_NAME)
