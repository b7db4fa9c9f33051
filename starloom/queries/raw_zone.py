"""Queries that write to and read from the raw CSV zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs import extract
from starloom.operators.joins import union_all
from starloom.plans import extracts
from starloom.quality import source_audits
from starloom.queries import dataset
from starloom.queries.dataset import LATEST_DAY
from starloom.sources import csv, landed
from starloom.sources.zones import DayZones

# Select this year's non-cancelled orders, unreturned items, women's products and adult users.
DEFAULT_ROW_FILTERS = {
    "orders": "created_at >= TIMESTAMP '2025-01-01 00:00:00Z' AND status != 'Cancelled'",
    "order_items": "returned_at IS NULL",
    "products": "department = 'Women'",
    "users": "age >= 18",
}


def source_column_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source table has exactly the columns declared in its check suite."""
    results = extract.check_sources(spark, dataset.source(spark, data_dir)).to_frame(
        spark
    )
    return results.select(
        "table_name", "column_count", "missing", "unexpected", "success"
    )


def extract_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five source tables as CSV and return per-column size metrics for the written files."""
    root = dataset.create_temp_root(spark)
    extract.extract(spark, dataset.load_shop(spark, data_dir).source, root, LATEST_DAY)
    return source_audits.measure_column_sizes(extract.read_raw(spark, root, LATEST_DAY))


def extract_one_day(
    spark: SparkSession, data_dir: str, day: date = LATEST_DAY
) -> DataFrame:
    """Extract one day's orders and their items as CSV, and return the items."""
    sales_tables = extracts.extract_orders_and_items(
        dataset.load_shop(spark, data_dir).source, day
    )
    extract.write_raw(spark, sales_tables, dataset.create_temp_root(spark), day)
    return sales_tables["order_items"]


def extract_with_row_filters(
    spark: SparkSession, data_dir: str, where: extracts.Conditions = DEFAULT_ROW_FILTERS
) -> DataFrame:
    """Extract the rows matching each table's filter and return the written row count per table and id."""
    root = dataset.create_temp_root(spark)
    extract.extract(
        spark, dataset.load_shop(spark, data_dir).source, root, LATEST_DAY, where=where
    )
    ids = union_all(
        df.select(
            lit(name).alias("table_name"),
            col(source_audits.ID_COLUMNS[name]).alias("key_value"),
        )
        for name, df in extract.read_raw(spark, root, LATEST_DAY).items()
    )
    return ids.groupBy(ids.columns).agg(count("*").alias("row_count"))


def csv_round_trip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the users table to the raw zone and read it back."""
    path = DayZones(dataset.create_temp_root(spark), LATEST_DAY).raw("users")
    csv.write(dataset.load_shop(spark, data_dir).source["users"], path)
    return csv.read(spark, path, DEFAULT_REGISTRY.source["users"])


def raw_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the path and header of each landed file."""
    return landed.check_headers(dataset.read_landed_files(spark, data_dir))


def raw_zone_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all five files are present and readable for each day, with the record count per file."""
    return landed.check_completeness(
        dataset.read_landed_files(spark, data_dir),
        dataset.read_landed_records(spark, data_dir),
    )


def csv_read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed order items from files with the declared header into typed rows with validation flags."""
    files = dataset.read_landed_files(spark, data_dir)
    records = dataset.read_landed_records(spark, data_dir)
    return landed.read_by_position(
        files, records, DEFAULT_REGISTRY.source["order_items"]
    )


def csv_read_products_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed products into typed rows with validation flags, matching columns by header name."""
    files = dataset.read_landed_files(spark, data_dir)
    records = dataset.read_landed_records(spark, data_dir)
    return landed.read_by_header(files, records, DEFAULT_REGISTRY.source["products"])
