"""Validate a day's gold tables before loading, and optionally quarantine invalid rows."""

from __future__ import annotations

from datetime import date
from enum import StrEnum

from pyspark.sql import SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs.model import read_gold
from starloom.quality.checks import any_check_failed, broken_checks
from starloom.quality.gate import GateResult, run_suites, build_schema_checks
from starloom.session import run_together
from starloom.sources import parquet
from starloom.sources.snapshot import Tables
from starloom.sources.zones import DayZones


class OnFailure(StrEnum):
    """How a load handles a failed gold check. A failed source check always stops the run."""

    STOP = "stop"
    LOG = "log"
    QUARANTINE = "quarantine"


def validate(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> GateResult:
    """Read and validate the day's gold tables."""
    return check_gold(spark, read_gold(spark, root, day, declared), declared)


def check_gold(
    spark: SparkSession, tables: Tables, declared: SchemaRegistry = DEFAULT_REGISTRY
) -> GateResult:
    """Check every row against its table's suite, and every column against its declared type."""
    suites = {
        name: (*declared.suites[name], *build_schema_checks(table))
        for name, table in declared.gold.items()
    }
    return run_suites(spark, tables, suites)


def quarantine(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> dict[str, int]:
    """Copy gold rows that fail a row check to the day's quarantine folder, adding a ``broken_checks`` column."""
    zones = DayZones(root, day)
    tables = read_gold(spark, root, day, declared)

    def write_rejected_rows(name: str) -> int:
        suite = declared.suites[name]
        rejected_df = (
            tables[name]
            .where(any_check_failed(suite))
            .withColumn("broken_checks", broken_checks(suite))
        )
        return parquet.write(rejected_df, zones.quarantine(name))

    return run_together(spark, write_rejected_rows, tables)
