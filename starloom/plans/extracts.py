"""Select the source rows for each daily raw extract."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from starloom.functions.times import in_utc_date_range
from starloom.operators.joins import lookup_join
from starloom.operators.sieve import build_bloom_filter, split_by_bloom_filter
from starloom.sources.snapshot import Tables

Conditions = Mapping[str, Column | str]


def tables(
    source: Tables, order_date: date | None = None, filters: Conditions | None = None
) -> dict[str, DataFrame]:
    """Return all source tables, limiting orders to ``order_date`` if given, and items to the extracted orders.

    ``filters`` maps table names to Column or SQL predicates. Only rows for which the predicate is true are kept.
    """
    if unknown_tables := sorted((filters or {}).keys() - source.keys()):
        raise ValueError(
            f"there are conditions for {unknown_tables}, but the tables are {list(source)}"
        )
    source = {
        **source,
        **{
            name: source[name].where(condition)
            for name, condition in (filters or {}).items()
        },
    }
    return {**source, **extract_orders_and_items(source, order_date)}


def extract_orders_and_items(
    source: Tables, order_date: date | None = None
) -> dict[str, DataFrame]:
    """Return the orders created on ``order_date`` (all orders if None) and their items."""
    orders = source["orders"]
    if order_date is None:
        return {
            "orders": orders,
            "order_items": drop_orphan_items(source["order_items"], orders),
        }
    orders = orders.where(in_utc_date_range("created_at", order_date, order_date))
    return {
        "orders": orders,
        "order_items": filter_items_by_orders(source["order_items"], orders),
    }


def drop_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop items without a matching order.

    Equivalent to ``filter_items_by_orders``, but optimized for when most items match: orphans are detected from
    ids alone, and only the items that may be orphans are shuffled.
    """
    items = items.where("order_id IS NOT NULL")
    key_hash = xxhash64("order_id")
    order_ids = orders.select("order_id").distinct().withColumn("known", lit(True))
    orphan_ids = (
        items.select("order_id")
        .distinct()
        .join(order_ids, "order_id", "left")
        .where("known IS NULL")
    )
    possible_orphans, matched_items = split_by_bloom_filter(
        items, build_bloom_filter(orphan_ids, key_hash), key_hash
    )
    return matched_items.unionByName(filter_items_by_orders(possible_orphans, orders))


def filter_items_by_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Semi-join ``items`` to ``orders``, leaving matching rows unchanged and preserving duplicates."""
    return lookup_join(
        items, orders.select("order_id").distinct(), "order_id", "left_semi"
    ).select(*items.columns)
