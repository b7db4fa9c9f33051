"""Merge rules for loading each gold table into the warehouse."""

from __future__ import annotations

from datetime import date

from starloom.operators.merge import MergeRule
from starloom.plans.gold import (
    CENTERS,
    DIMENSIONS,
    FACT_TABLE,
    FACT_PARTITION_COLUMN,
    PRODUCTS,
    USERS,
    Dimension,
)
from starloom.plans.silver import LINE_KEY

# Fact rows dated before the cutoff never match.
CUTOFF_DATE = date(2015, 1, 1)

FACT_KEYS = ("order_id", PRODUCTS.key)
# A fact row keeps the user and center versions it referenced when it was first loaded.
_INSERT_ONLY_COLUMNS = (USERS.key, CENTERS.key)
_KEYS_NOT_NULL = " AND ".join(f"{key} IS NOT NULL" for key in FACT_KEYS)


def cutoff_fact_rule(cutoff_date: date = CUTOFF_DATE) -> MergeRule:
    """Return the default fact rule. Rows with no product, no date or a pre-cutoff date are inserted on every load."""
    return MergeRule(
        FACT_KEYS,
        f"{_KEYS_NOT_NULL} AND {FACT_PARTITION_COLUMN} >= DATE '{cutoff_date}'",
        frozen=_INSERT_ONLY_COLUMNS,
    )


def idempotent_fact_rule() -> MergeRule:
    """Return a rule that ignores dates and replaces rows with no product per order, making reloads idempotent."""
    return MergeRule(
        FACT_KEYS, _KEYS_NOT_NULL, frozen=_INSERT_ONLY_COLUMNS, replace_by=("order_id",)
    )


def line_fact_rule() -> MergeRule:
    """Return a rule that keeps one row per order line, even if its product key, date or user changes.

    Requires ``product_id`` on the fact table.
    """
    return MergeRule(LINE_KEY)


def dimension_rule(dimension: Dimension) -> MergeRule:
    """Return a rule that upserts on the surrogate key and never deletes a version."""
    return MergeRule((dimension.key,), f"{dimension.key} IS NOT NULL")


def star_rules(fact_rule: MergeRule | None = None) -> dict[str, MergeRule]:
    """Return the merge rules for all four star schema tables, keyed by table name."""
    return {
        FACT_TABLE: fact_rule or cutoff_fact_rule(),
        **{dim.name: dimension_rule(dim) for dim in DIMENSIONS},
    }
