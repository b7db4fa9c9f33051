"""Audits of the star schema: rejected rows, referential integrity, surrogate key changes and merge reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from starloom.functions.keys import pack_keys
from starloom.functions.times import month_label, month_start
from starloom.operators.changes import UPDATE, changed_columns, diff_snapshots
from starloom.operators.joins import union_all
from starloom.plans import gold, merge_rules, silver
from starloom.quality.checks import Check, any_check_failed, failed_column_names
from starloom.session import create_small_df
from starloom.sources.snapshot import Tables

MATCH_REASONS = ("null_product_key", "null_date", "before_guard", "matchable")


def get_rejected_rows(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Return the rows that fail a row-level check, with the failing column names in ``failed_columns``."""
    return df.where(any_check_failed(suite)).withColumn(
        "failed_columns", failed_column_names(suite)
    )


def audit_dimension_references(star: Tables) -> DataFrame:
    """Count each dimension's total and referenced rows, and the fact rows with a matched, null or orphaned key."""

    def audit_dimension(dimension: gold.Dimension) -> DataFrame:
        dim_counts, fact_counts = (
            pack_keys(star[table_name], [dimension.key])
            .groupBy(dimension.key)
            .agg(count("*").alias(count_col))
            for table_name, count_col in (
                (dimension.name, "members"),
                (gold.FACT_TABLE, "facts"),
            )
        )
        metrics = {
            "dim_rows": "members",
            "referenced_rows": "if(facts IS NOT NULL, members, 0)",
            "linked_facts": "if(members IS NOT NULL, facts, 0)",
            "unlinked_facts": f"if({dimension.key} IS NULL, facts, 0)",
            "dangling_facts": f"if({dimension.key} IS NOT NULL AND members IS NULL, facts, 0)",
        }
        return dim_counts.join(fact_counts, dimension.key, "full").select(
            lit(dimension.name).alias("table_name"),
            *(
                F.expr(f"coalesce(sum({expr}), 0) AS {name}")
                for name, expr in metrics.items()
            ),
        )

    return union_all(map(audit_dimension, gold.DIMENSIONS))


def find_key_changes(
    dimension: gold.Dimension, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the old and new surrogate keys of updated silver rows. ``collision`` flags keys that did not change."""
    updates = diff_snapshots(old_df, new_df, [dimension.id]).where(
        col("action") == UPDATE
    )
    changes = updates.withColumn("changed_columns", changed_columns(old_df.columns))
    # Only the rows that changed are hashed.
    for side, key_alias in (("before", "old_key"), ("after", "new_key")):
        keyed = dimension.keyed(changes.select("*", f"{side}.*"))
        changes = keyed.select(*changes.columns, col(dimension.key).alias(key_alias))
    return changes.select(
        lit(dimension.name).alias("table_name"),
        col("after")[dimension.id].alias("entity_id"),
        "changed_columns",
        "old_key",
        "new_key",
        (col("old_key") == col("new_key")).alias("collision"),
    )


def compute_line_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the change feed of order line inserts, updates and deletes between two snapshots."""
    changes = diff_snapshots(old_df, new_df, silver.LINE_KEY).withColumn(
        "line", coalesce("after", "before")
    )
    attributes = [
        name
        for name in new_df.columns
        if name not in (*silver.LINE_KEY, "item_quantity")
    ]
    return changes.select(
        *(f"line.{name}" for name in silver.LINE_KEY),
        col("action").alias("change"),
        changed_columns(new_df.columns).alias("changed_columns"),
        col("before.status").alias("old_status"),
        *(f"line.{name}" for name in attributes),
    )


def audit_merge_eligibility(
    fact: DataFrame, cutoff_date: date = merge_rules.CUTOFF_DATE
) -> DataFrame:
    """Aggregate fact rows by the first reason the standard merge cannot match them and so reinserts them daily."""
    partition_date = col(gold.FACT_PARTITION_COLUMN)
    conditions = (
        isnull("product_key"),
        partition_date.isNull(),
        partition_date < cutoff_date,
        lit(True),
    )
    reason = coalesce(*map(when, conditions, MATCH_REASONS))
    totals = fact.groupBy(reason.alias("reason")).agg(
        count("*").alias("fact_rows"),
        count_distinct("order_id").alias("order_count"),
        F.sum("total_sale_price").alias("revenue"),
    )
    reasons = create_small_df(fact.sparkSession, zip(MATCH_REASONS), "reason string")
    return reasons.join(totals, "reason", "left").fillna(
        0, ["fact_rows", "order_count"]
    )


def reconcile(warehouse_fact: DataFrame, source_fact: DataFrame) -> DataFrame:
    """Compare monthly row counts and revenue with the source. A row is stale if its key is no longer in the source."""
    keys = list(merge_rules.FACT_KEYS)
    month = month_start(gold.FACT_PARTITION_COLUMN).alias("month")
    revenue = col("total_sale_price")
    warehouse_packed, source_packed = (
        pack_keys(fact.where("product_key IS NOT NULL"), ["product_key"])
        for fact in (warehouse_fact, source_fact)
    )
    # Excluding null product keys removes the skew, so the join can reuse the shuffle from ``distinct``.
    source_keys = source_packed.select(*keys).distinct().withColumn("backed", lit(True))
    stale = (
        warehouse_packed.select(*keys, month)
        .join(source_keys, keys, "left")
        .where("backed IS NULL")
    )
    tagged_dfs = [
        source_fact.select(
            month, lit(True).alias("in_source"), revenue.alias("offered")
        ),
        warehouse_fact.select(
            month, lit(True).alias("in_warehouse"), revenue.alias("held")
        ),
        stale.select("month", lit(True).alias("stale")),
    ]
    monthly = (
        union_all(tagged_dfs)
        .groupBy("month")
        .agg(
            count("in_source").alias("source_rows"),
            count("in_warehouse").alias("warehouse_rows"),
            (count("in_warehouse") - count("in_source")).alias("excess_rows"),
            count("stale").alias("stale_rows"),
            F.sum("offered").alias("source_revenue"),
            F.sum("held").alias("warehouse_revenue"),
        )
    )
    return monthly.select(month_label("month").alias("yyyy_mm"), *monthly.columns[1:])
