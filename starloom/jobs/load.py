"""Stage the gold tables and merge them into the warehouse in a single transaction."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.jobs import extract, validate
from starloom.jobs.model import read_gold
from starloom.jobs.validate import OnFailure
from starloom.operators.merge import AmbiguousMerge, MergeRule, conflicts
from starloom.plans.gold import FACT_TABLE, with_line_ids
from starloom.plans.merge_rules import star_rules
from starloom.quality.checks import any_check_failed
from starloom.quality.gate import GateResult
from starloom.session import run_together, create_small_df
from starloom.sources.snapshot import Tables
from starloom.sources.staging import Staging
from starloom.sources.stored_table import PartitionChange, PendingVersion, StoredTable
from starloom.sources.warehouse import Commit, Version, Warehouse
from starloom.sources.zones import warehouse_folder

log = logging.getLogger(__name__)

# The sequence number of a day's first load, whether it comes from a daily run, ``load_day`` or a backfill.
FIRST_LOAD = 0
_DAILY_LOAD_PREFIX = "day/"


class StaleSnapshot(ValueError):
    """Raised when a later day is already loaded and this snapshot would overwrite it with older values."""


class LoadOutcome(StrEnum):
    ALREADY_LOADED = "already_loaded"
    REFUSED = "refused"
    LOADED = "loaded"


class MergeStats(NamedTuple):
    """Row counts for one table's merge. ``changed_rows`` counts matched rows with at least one changed value."""

    table_name: str
    rows_before: int
    staged_rows: int
    matched_rows: int
    changed_rows: int
    inserted_rows: int
    rows_after: int


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. An already loaded day is not revalidated, so its ``verdict`` is empty."""

    outcome: LoadOutcome
    verdict: GateResult = GateResult()
    quarantined_rows: Mapping[str, int] = field(default_factory=dict)
    accounts: Sequence[MergeStats] = ()


def open_warehouse(
    spark: SparkSession, root: str, declared: SchemaRegistry = DEFAULT_REGISTRY
) -> Warehouse:
    """Open the warehouse under a storage root. Tables that were never loaded are empty and have their declared schema.

    If the fact table was created with line ids, they are included in its schema.
    """
    warehouse = Warehouse(spark, warehouse_folder(root), declared.gold.values())
    line_id_tables = with_line_ids(declared).gold
    if (
        warehouse.current().definitions.get(FACT_TABLE)
        == line_id_tables[FACT_TABLE].definition
    ):
        return Warehouse(spark, warehouse.folder, line_id_tables.values())
    return warehouse


def daily_load_name(day: date) -> str:
    """Return the name under which the warehouse records a day's load."""
    return f"{_DAILY_LOAD_PREFIX}{day}"


def refuse_stale(day: date, incremental: bool, version: Version) -> None:
    """Raise ``StaleSnapshot`` if a later day is loaded. Incremental extracts may be backfilled at any time."""
    latest_load = max(
        (name for name in version.loads if name.startswith(_DAILY_LOAD_PREFIX)),
        default="",
    )
    if not incremental and latest_load > daily_load_name(day):
        raise StaleSnapshot(
            f"the snapshot of {day} is older than the loaded {latest_load}"
        )


def stage(
    spark: SparkSession,
    root: str,
    day: date,
    staging: Staging,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    passing_only: bool = False,
) -> dict[str, int]:
    """Overwrite staging with the day's gold rows, optionally only those passing row checks, and return row counts."""
    return _write_staging_tables(
        spark, read_gold(spark, root, day, declared), staging, declared, passing_only
    )


def merge(
    warehouse: Warehouse,
    sources: Tables,
    rules: Mapping[str, MergeRule] | None = None,
    loads: Mapping[str, int] | None = None,
    precommit_check: Callable[[Version], None] | None = None,
    by_day: bool = False,
) -> Commit:
    """Merge each source into the target table of the same name. If any merge is rejected, nothing is committed.

    ``by_day`` indicates that the sources are stored with the same partitioning as their targets, as in staging.
    """
    rules = rules or star_rules()

    def prepare_version(target: StoredTable) -> PendingVersion:
        return target.merge(
            sources[target.table.name], rules[target.table.name], by_day
        )

    return warehouse.commit(
        dict.fromkeys(sources, prepare_version), loads, admit=precommit_check
    )


def merge_or_list_conflicts(
    warehouse: Warehouse, name: str, source_df: DataFrame, rule: MergeRule | None = None
) -> DataFrame:
    """Try to merge one table and return the conflicting keys, or an empty DataFrame if the merge succeeds."""
    rule = rule or star_rules()[name]
    try:
        merge(warehouse, {name: source_df}, {name: rule})
    except AmbiguousMerge as error:
        return error.conflicts
    return conflicts(source_df.limit(0), source_df, rule)


def load_day(
    spark: SparkSession,
    root: str,
    day: date,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    rules: Mapping[str, MergeRule] | None = None,
    on_failure: OnFailure = OnFailure.STOP,
) -> LoadReport:
    """Validate a day's gold tables, stage them, merge them in a single transaction, and drop staging.

    This is the final part of the daily run, for callers that run its stages individually. It ignores earlier
    validation results and validates the same files it stages. An already loaded day is skipped, and a snapshot
    older than the latest loaded day raises ``StaleSnapshot``.
    """
    warehouse = open_warehouse(spark, root, declared)
    staging = Staging(spark, root, declared.gold)
    if warehouse.current().holds(daily_load_name(day), FIRST_LOAD):
        return LoadReport(LoadOutcome.ALREADY_LOADED)
    check_not_stale = partial(
        refuse_stale, day, extract.read_extract_scope(spark, root, day).incremental
    )
    check_not_stale(warehouse.current())

    tables = read_gold(spark, root, day, declared)
    should_quarantine = on_failure == OnFailure.QUARANTINE
    validation_result = validate.check_gold(spark, tables, declared).logged()
    if not validation_result.passed and on_failure == OnFailure.STOP:
        return LoadReport(LoadOutcome.REFUSED, validation_result)
    quarantined_counts = (
        validate.quarantine(spark, root, day, declared) if should_quarantine else {}
    )
    try:
        staged_counts = _write_staging_tables(
            spark, tables, staging, declared, should_quarantine
        )
        staged_tables = {name: staging.read(name) for name in staged_counts}
        commit = merge(
            warehouse,
            staged_tables,
            rules,
            {daily_load_name(day): FIRST_LOAD},
            check_not_stale,
            by_day=True,
        )
    finally:
        staging.drop()
    merge_stats = run_together(
        spark,
        lambda name: _build_merge_stats(commit, name, staged_counts[name]),
        commit.drafts,
    )
    outcome = LoadOutcome.LOADED if commit.drafts else LoadOutcome.ALREADY_LOADED
    return LoadReport(
        outcome, validation_result, quarantined_counts, list(merge_stats.values())
    )


def get_partition_changes(commit: Commit, name: str) -> DataFrame:
    """Return merge statistics for each daily partition of a table that the commit changed."""
    pending = commit.drafts[name]
    target = commit.version[name]

    def build_stats_row(day: str, change: PartitionChange) -> tuple:
        rows_after = pending.layout[day].rows if day in pending.layout else 0
        return (
            day,
            rows_after - change.growth,
            change.inserted,
            change.updated,
            change.moved_in,
            change.moved_out,
            rows_after,
        )

    count_columns = (
        "rows_before",
        "inserted_rows",
        "updated_rows",
        "moved_in",
        "moved_out",
        "rows_after",
    )
    schema = ", ".join(
        ["day string", *(f"{column} bigint" for column in count_columns)]
    )
    stats_df = create_small_df(
        target.spark,
        (build_stats_row(day, change) for day, change in pending.changes.items()),
        schema,
    )
    return stats_df.selectExpr(
        f"try_cast(day AS date) AS `{target.table.partition}`", *count_columns
    )


def _write_staging_tables(
    spark: SparkSession,
    tables: Tables,
    staging: Staging,
    declared: SchemaRegistry,
    passing_only: bool,
) -> dict:
    if passing_only:
        tables = {
            name: df.where(~any_check_failed(declared.suites[name]))
            for name, df in tables.items()
        }
    staged_counts = run_together(
        spark, lambda name: staging.load(name, tables[name]), tables
    )
    log.info("staged %s", staged_counts)
    return staged_counts


def _build_merge_stats(commit: Commit, name: str, staged_rows: int) -> MergeStats:
    pending = commit.drafts[name]
    version = commit.version
    return MergeStats(
        table_name=name,
        rows_before=version.warehouse.version(pending.base)[name].row_count,
        staged_rows=staged_rows,
        matched_rows=staged_rows - pending.total.inserted,
        changed_rows=pending.total.updated + pending.total.moved_in,
        inserted_rows=pending.total.inserted,
        rows_after=version[name].scan().count(),
    )
