"""Tests for merging into warehouse tables and publishing multiple tables as a single version."""

from __future__ import annotations

from datetime import date

import pytest

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.jobs import history, load
from starloom.operators.merge import AmbiguousMerge
from starloom.plans.gold import FACT_TABLE, FACT_PARTITION_COLUMN
from tests.support import rows_of, make_table_df

FACT_TEST_COLUMNS = (
    "order_id",
    "product_key",
    FACT_PARTITION_COLUMN,
    "status",
    "user_key",
)
BEFORE_GUARD = date(2014, 12, 31)
GUARD = date(2015, 1, 1)
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))


def make_fact_source(spark, *rows: tuple) -> dict:
    """Build a fact table source from tuples in ``FACT_TEST_COLUMNS`` order. Trailing values may be omitted."""
    return {
        FACT_TABLE: make_table_df(
            spark,
            DEFAULT_REGISTRY.gold[FACT_TABLE],
            *(dict(zip(FACT_TEST_COLUMNS, row, strict=False)) for row in rows),
        )
    }


def products(spark, **names_by_key: str | None) -> dict:
    rows = ({"product_key": key, "name": name} for key, name in names_by_key.items())
    return {
        "dim_products": make_table_df(
            spark, DEFAULT_REGISTRY.gold["dim_products"], *rows
        )
    }


def test_deleted_then_reinserted_product_has_gap_in_history(spark, root):
    def apply_snapshot(snapshot_date: date, costs_by_product: dict) -> bool:
        rows = (
            {"product_id": product_id, "cost": cost}
            for product_id, cost in costs_by_product.items()
        )
        return history.update_product_history(
            spark,
            make_table_df(spark, DEFAULT_REGISTRY.silver["products"], *rows),
            root,
            snapshot_date,
        )

    assert apply_snapshot(MONDAY, {1: None, 2: 5.0, 3: 7.0}) and apply_snapshot(
        TUESDAY, {1: None, 2: 6.0}
    )
    assert apply_snapshot(WEDNESDAY, {1: None, 2: 6.0, 3: 7.0})
    assert not apply_snapshot(WEDNESDAY, {}) and not apply_snapshot(TUESDAY, {})
    history_df = history.read_product_history(spark, root)
    assert rows_of(
        history_df, "product_id", "valid_from", "valid_to", "is_current", "cost"
    ) == [
        (1, MONDAY, None, True, None),
        (2, MONDAY, TUESDAY, False, 5.0),
        (2, TUESDAY, None, True, 6.0),
        (3, MONDAY, TUESDAY, False, 7.0),
        (3, WEDNESDAY, None, True, 7.0),
    ]
