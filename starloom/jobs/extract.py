"""Validate the source tables' columns and extract the tables to a day's raw zone."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.plans import extracts
from starloom.quality.gate import GateResult, run_suites
from starloom.session import run_together
from starloom.sources import csv, files
from starloom.sources.snapshot import Tables
from starloom.sources.zones import DayZones


class ExtractScope(NamedTuple):
    """Whether an extract is incremental (only that day's orders), and which tables were filtered."""

    incremental: bool = False
    filtered: tuple[str, ...] = ()

    @property
    def is_whole(self) -> bool:
        return not (self.incremental or self.filtered)


def check_sources(
    spark: SparkSession, source: Tables, declared: SchemaRegistry = DEFAULT_REGISTRY
) -> GateResult:
    """Run the source tables' check suites. The built-in suites compare column names without reading any rows."""
    return run_suites(spark, source, declared.suites)


def extract(
    spark: SparkSession,
    source: Tables,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    incremental: bool = False,
    where: extracts.Conditions | None = None,
    gzip: bool = False,
) -> None:
    """Write the five source tables as CSV, filtering each by its condition in ``where``.

    If ``incremental``, only the orders of ``day`` are extracted. Order items are extracted only with their parent
    order. ``gzip`` compresses the files in each table's folder.
    """
    write_raw(
        spark,
        extracts.tables(source, day if incremental else None, where),
        root,
        day,
        declared,
        gzip,
    )
    files.create_record(
        spark,
        _scope_path(root, day),
        ExtractScope(incremental, tuple(where or ()))._asdict(),
    )


def read_extract_scope(spark: SparkSession, root: str, day: date) -> ExtractScope:
    """Return the scope of a day's raw files. Externally landed files are treated as a full snapshot."""
    record = files.read_record(spark, _scope_path(root, day))
    return (
        ExtractScope(record["incremental"], tuple(record["filtered"]))
        if record
        else ExtractScope()
    )


def write_raw(
    spark: SparkSession,
    tables: Tables,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    gzip: bool = False,
) -> None:
    """Overwrite the day's raw files for the given tables, with columns in schema order."""
    zones = DayZones(root, day)

    def write_table(name: str) -> None:
        csv.write(
            tables[name].select(*declared.source[name].columns), zones.raw(name), gzip
        )

    run_together(spark, write_table, tables)


def read_raw(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> Tables:
    """Read the day's raw tables with their declared schemas. A missing file or mismatched header raises an error."""
    zones = DayZones(root, day)
    return run_together(
        spark,
        lambda name: csv.read(spark, zones.raw(name), declared.source[name]),
        declared.source,
    )


def _scope_path(root: str, day: date) -> str:
    """Return the scope file's path. It is inside a table folder so that re-extracting the day deletes it."""
    return files.join(DayZones(root, day).raw("orders"), "_scope")
