"""Backfill the warehouse for days that have not been loaded."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starloom.functions.times import DAY, in_utc_date_range, utc_date
from starloom.jobs import load
from starloom.operators.dedup import max_row_per_key
from starloom.operators.merge import MergeRule
from starloom.plans import extracts, gold, merge_rules, silver
from starloom.plans.shop import ShopTables
from starloom.sources.scratch import ScratchFolder
from starloom.sources.snapshot import Tables
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def find_missing_days(warehouse: Warehouse, first: date, last: date) -> list[date]:
    """Return the days from ``first`` to ``last`` inclusive that no daily run or backfill has loaded."""
    version = warehouse.current()
    days = (first + offset * DAY for offset in range((last - first).days + 1))
    return [
        day
        for day in days
        if not version.holds(load.daily_load_name(day), load.FIRST_LOAD)
    ]


def backfill(
    warehouse: Warehouse,
    source: Tables,
    first: date,
    last: date,
    days_per_commit: int = 15,
    max_days: int | None = None,
    rule: MergeRule = merge_rules.cutoff_fact_rule(),
    stable_keys: bool = False,
    count_units: bool = False,
) -> list[date]:
    """Load orders for the missing days, limited to the first ``max_days`` if set, and return the days loaded.

    The result is equivalent to extracting and merging each day in sequence, but the source is read only once.
    Each commit covers several days and records them, so calling this again resumes an interrupted backfill.
    The warehouse's dimension tables are updated in the first commit. The fact merge ``rule``, ``stable_keys``
    and ``count_units`` should match the settings of the daily runs.
    """
    days = find_missing_days(warehouse, first, last)[:max_days]
    if not days:
        return []
    shop = ShopTables(source)
    with ScratchFolder(warehouse.spark) as scratch:
        lookups = gold.FactLookups.of(
            {dim.silver: shop.entities(dim) for dim in gold.DIMENSIONS}, stable_keys
        )
        facts_df = scratch.store(
            gold.fact(
                _extract_daily_order_lines(shop, days, count_units),
                lookups,
                warehouse.tables[gold.FACT_TABLE],
            )
        )
        target_dimensions = (
            dim for dim in gold.DIMENSIONS if dim.name in warehouse.tables
        )
        dimension_dfs = {
            dim.name: scratch.store(dim.keyed(shop.entities(dim), stable_keys))
            for dim in target_dimensions
        }
        for start in range(0, len(days), days_per_commit):
            batch = days[start : start + days_per_commit]
            deduplicated_df = scratch.store(
                _deduplicate_across_days(
                    facts_df.where(
                        col(gold.FACT_PARTITION_COLUMN).between(batch[0], batch[-1])
                    ),
                    rule,
                )
            )
            sources = {
                gold.FACT_TABLE: deduplicated_df,
                **(dimension_dfs if start == 0 else {}),
            }
            loads = {load.daily_load_name(day): load.FIRST_LOAD for day in batch}
            load.merge(warehouse, sources, merge_rules.star_rules(rule), loads)
            log.info("loaded %d days from %s to %s", len(batch), batch[0], batch[-1])
    return days


def _extract_daily_order_lines(
    shop: ShopTables, days: Sequence[date], count_units: bool
) -> DataFrame:
    """Return the order lines of each day's extract. An order duplicated across days yields its lines on each day."""
    order_dates_df = (
        shop.source["orders"]
        .where(in_utc_date_range("created_at", days[0], days[-1]))
        .select("order_id", utc_date("created_at").alias("created_at"))
        .where(col("created_at").isin(list(days)))
        .distinct()
    )
    return silver.build_order_lines(
        extracts.filter_items_by_orders(shop.source["order_items"], order_dates_df),
        order_dates_df,
        count_units,
    )


def _deduplicate_across_days(facts_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Keep the latest row per merge key, plus all rows that ``rule`` can never match, as daily merges would."""
    order_columns = [
        gold.FACT_PARTITION_COLUMN,
        *(
            name
            for name in facts_df.columns
            if name not in (*rule.keys, gold.FACT_PARTITION_COLUMN)
        ),
    ]
    latest_df = max_row_per_key(
        facts_df.where(rule.can_match()), rule.keys, order_columns
    )
    return latest_df.unionByName(facts_df.where(~rule.can_match()))
