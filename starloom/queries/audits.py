"""Audits of the source snapshots and the warehouse built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs import load
from starloom.operators.joins import union_all
from starloom.plans import gold, silver
from starloom.quality import silver_audits, source_audits, warehouse_audits
from starloom.queries import dataset, merges
from starloom.queries.dataset import EARLIER_DAY


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and the maximum length for each source column."""
    return source_audits.profile_columns(dataset.load_shop(spark, data_dir).source)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source ids and the columns in which their rows differ."""
    return source_audits.repeated_ids(dataset.load_shop(spark, data_dir).source)


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the source tables."""
    return source_audits.audit_foreign_keys(dataset.load_shop(spark, data_dir).source)


def order_header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose header does not match their items."""
    source = dataset.load_shop(spark, data_dir).source
    return source_audits.find_order_mismatches(source["orders"], source["order_items"])


def id_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source values that overflow a 32-bit integer, per column."""
    return source_audits.count_integer_overflows(
        dataset.load_shop(spark, data_dir).source
    )


def implausible_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines with invalid dates, status or price, which distort lead times and revenue."""
    return silver_audits.find_invalid_lines(dataset.load_shop(spark, data_dir).lines)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories, brands, statuses and other values that reports group separately because of case or padding."""
    return silver_audits.find_spelling_variants(
        silver.tables(dataset.load_shop(spark, data_dir).source)
    )


def dim_users_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that fail the gold checks, with the failing columns."""
    users = dataset.load_shop(spark, data_dir).dimension(gold.USERS)
    rejected = warehouse_audits.get_rejected_rows(
        users, DEFAULT_REGISTRY.suites[gold.USERS.name]
    )
    return rejected.select(
        "user_key",
        "user_id",
        "email",
        "gender",
        "latitude",
        "longitude",
        "failed_columns",
    )


def dimension_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key changes and collisions for entities updated between the snapshots."""
    earlier = dataset.load_shop(spark, data_dir, EARLIER_DAY)
    latest = dataset.load_shop(spark, data_dir)
    return union_all(
        warehouse_audits.find_key_changes(
            dim, earlier.entities(dim), latest.entities(dim)
        )
        for dim in gold.DIMENSIONS
    )


def snapshot_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines inserted, updated and deleted between the snapshots."""
    earlier = dataset.load_shop(spark, data_dir, EARLIER_DAY)
    latest = dataset.load_shop(spark, data_dir)
    return warehouse_audits.compute_line_changes(earlier.lines, latest.lines)


def unmatchable_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fact rows that the standard merge reinserts on every run, by reason."""
    return warehouse_audits.audit_merge_eligibility(
        dataset.load_shop(spark, data_dir).fact_without_buyer
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the merged fact table against the latest source by month."""
    warehouse, source = merges.prepare_fact_merge(spark, data_dir)
    merged = (
        load.merge(warehouse, {gold.FACT_TABLE: source}).version[gold.FACT_TABLE].scan()
    )
    return warehouse_audits.reconcile(merged, source)
