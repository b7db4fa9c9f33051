"""Expose the warehouse tables as temporary views for ad hoc SQL queries."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs.load import open_warehouse
from starloom.jobs.model import read_calendar

_view_lock = threading.RLock()


def register_views(
    spark: SparkSession, root: str, registry: SchemaRegistry = DEFAULT_REGISTRY
) -> int:
    """Register a temporary view for each warehouse table and ``dim_date``, and return the warehouse version number.

    The views include every loaded day and stay pinned to that published version until this is called again.
    Filtering on the fact table's partition column enables partition pruning.
    """
    version = open_warehouse(spark, root, registry).current()
    tables = {name: version[name].scan() for name in version.warehouse.tables}
    with _view_lock:
        for name, df in {**tables, "dim_date": read_calendar(spark, root)}.items():
            df.createOrReplaceTempView(name)
    return version.number


def query(
    spark: SparkSession,
    root: str,
    statement: str,
    registry: SchemaRegistry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Run a Spark SQL statement against the current warehouse version. Later loads don't affect the result."""
    with _view_lock:
        register_views(spark, root, registry)
        return spark.sql(statement)
