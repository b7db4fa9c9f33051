"""Readers for the queries' input data directory.

``shop_<table>.parquet`` is the source snapshot at the end of ``LATEST_DAY`` and ``prev_<table>.parquet`` at the end
of ``EARLIER_DAY``. ``raw_files.parquet`` and ``raw_records.parquet`` contain the CSV files landed in between.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans.shop import ShopTables
from starloom.sources import files, landed
from starloom.sources.scratch import ScratchFolder
from starloom.sources.snapshot import Snapshot

EARLIER_DAY = date(2025, 5, 31)
LATEST_DAY = date(2025, 6, 30)
SNAPSHOT_PREFIXES = {EARLIER_DAY: "prev_", LATEST_DAY: "shop_"}


def source(
    spark: SparkSession, data_dir: str, snapshot_date: date = LATEST_DAY
) -> Snapshot:
    """Load a source snapshot using the files' own schemas, for jobs that validate the columns first."""
    return Snapshot.in_folder(spark, data_dir, SNAPSHOT_PREFIXES[snapshot_date])


def load_shop(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = LATEST_DAY,
    bulk: bool = False,
) -> ShopTables:
    """Load a source snapshot using the declared schemas, along with its derived silver and gold tables."""
    return ShopTables(
        Snapshot.in_folder(
            spark, data_dir, SNAPSHOT_PREFIXES[snapshot_date], DEFAULT_REGISTRY
        ),
        bulk,
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(landed.FILES_SCHEMA).parquet(
        files.join(data_dir, "raw_files.parquet")
    )


def read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(landed.RECORDS_SCHEMA).parquet(
        files.join(data_dir, "raw_records.parquet")
    )


def create_temp_root(spark: SparkSession) -> str:
    """Create an empty storage root shared by all executors. It exists until the application ends."""
    return ScratchFolder(spark).path
