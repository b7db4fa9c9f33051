"""Maintain SCD Type 2 product history, including the cost and distribution center that the product dimension omits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans.history import compute_scd2_changes, define_history_table
from starloom.sources import files
from starloom.sources.stored_table import PendingVersion, StoredTable
from starloom.sources.warehouse import Warehouse

PRODUCT_HISTORY = define_history_table(
    "product_history", DEFAULT_REGISTRY.silver["products"]
)


def update_product_history(
    spark: SparkSession, products_df: DataFrame, root: str, day: date
) -> bool:
    """Apply the silver products snapshot if ``day`` is after the last applied day. Return whether it was applied."""

    def prepare_version(history: StoredTable) -> PendingVersion:
        return history.apply(
            compute_scd2_changes(history.scan(), products_df, "product_id", day),
            ("product_id", "valid_from"),
        )

    return bool(
        _open_history_store(spark, root)
        .commit({PRODUCT_HISTORY.name: prepare_version}, {"snapshot": day.toordinal()})
        .drafts
    )


def read_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Read all recorded product versions. The result is empty until the first snapshot is applied."""
    return _open_history_store(spark, root).current()[PRODUCT_HISTORY.name].read()


def _open_history_store(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, files.join(root, "history"), [PRODUCT_HISTORY])
