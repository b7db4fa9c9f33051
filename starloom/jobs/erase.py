"""Erase users' personal data from all tables under a storage root while preserving their sales.

Their rows are deleted from the raw, clean, modelled and quarantined user tables of every date, from the rejected
users report, and from all versions of the warehouse's user dimension. Their facts are kept with a null user key. Ids
in orders and order items are unchanged.

Each table is overwritten in place from a complete copy that excludes the rows. Facts are processed before the
dimensions, which are needed to look up the users' surrogate keys. An erasure interrupted at any point can therefore
be completed by rerunning it. No other job may run on the root concurrently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry, TableDefinition
from starloom.jobs.load import open_warehouse
from starloom.operators.changes import as_deletes, as_updates
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.sieve import build_bloom_filter, split_by_bloom_filter
from starloom.plans.gold import FACT_TABLE, USERS
from starloom.session import run_together
from starloom.sources import csv, files, parquet, zones
from starloom.sources.scratch import ScratchFolder
from starloom.sources.stored_table import PendingVersion, StoredTable
from starloom.sources.warehouse import Warehouse
from starloom.sources.zones import DayZones

WAREHOUSE = "warehouse"


class LoadInProgress(RuntimeError):
    """Raised when a run has staged rows that it may still load into the warehouse."""


class ErasureResult(NamedTuple):
    """The number of rows an erasure deleted or updated in one table."""

    zone: str
    run_date: date | None
    table_name: str
    affected_rows: int


@dataclass(frozen=True)
class _TableLocation:
    """A table stored in its own folder, as CSV if ``csv_table`` is set and as Parquet otherwise."""

    spark: SparkSession
    root: str
    zone: str
    day: date | None
    name: str
    path: str
    csv_table: TableDefinition | None = None

    def read(self) -> DataFrame:
        if self.csv_table:
            return csv.read(self.spark, self.path, self.csv_table)
        return parquet.read(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        count = parquet.write(df, files.join(self._copy.path, "rows"))
        success_marker = {
            "rows": count,
            "options": (
                csv.detect_write_options(self.spark, self.path)
                if self.csv_table
                else {}
            ),
        }
        files.create_record(
            self.spark, files.join(self._copy.path, "rows", "_finished"), success_marker
        )
        self.settle()

    def settle(self) -> None:
        """Overwrite the table from its completed copy. A copy missing rows was already applied and partly deleted."""
        copy_path = files.join(self._copy.path, "rows")
        success_marker = files.read_record(
            self.spark, files.join(copy_path, "_finished")
        )
        if success_marker and files.list_folder(self.spark, copy_path):
            df = self.spark.read.parquet(copy_path)
            if df.count() == success_marker["rows"]:
                (csv.write if self.csv_table else parquet.write)(
                    df, self.path, **success_marker.get("options", {})
                )
        self._copy.remove()

    @property
    def _copy(self) -> files.ManagedFolder:
        name = f"{self.zone}/{self.day}/{self.path.rpartition('/')[2]}"
        return files.ManagedFolder(
            self.spark,
            zones.erasure_folder(self.root),
            hashlib.md5(name.encode()).hexdigest(),
        )


def erase_users(
    spark: SparkSession,
    root: str,
    users_df: DataFrame,
    declared: SchemaRegistry = DEFAULT_REGISTRY,
) -> list[ErasureResult]:
    """Erase every ``user_id`` in ``users_df``, which may be of any size. Null and duplicate ids are ignored."""
    if staged_runs := files.list_folder(spark, zones.staging_folder(root)):
        raise LoadInProgress(f"finish the runs that staged {staged_runs} first")
    warehouse, dated_locations = open_warehouse(
        spark, root, declared
    ), _list_dated_locations(spark, root, declared)
    run_together(
        spark,
        _TableLocation.settle,
        [*dated_locations, *_list_old_dimension_locations(warehouse, root)],
    )
    dated_locations = [
        loc for loc in dated_locations if files.list_folder(spark, loc.path)
    ]
    fact_locations, user_locations = (
        [loc for loc in dated_locations if (loc.name == FACT_TABLE) == is_fact]
        for is_fact in (True, False)
    )

    with ScratchFolder(spark) as scratch:
        ids_df = scratch.store(users_df.select(USERS.id).dropna().distinct())
        dimension_dfs = [
            warehouse.current()[USERS.name].scan(),
            *(loc.read() for loc in user_locations if loc.name == USERS.name),
        ]
        keys_df = union_all(df.select(USERS.id, USERS.key) for df in dimension_dfs)
        keys_df = scratch.store(
            lookup_join(keys_df, ids_df, USERS.id, "left_semi")
            .select(USERS.key)
            .distinct()
        )

        results = _erase_from_locations(
            spark, fact_locations, lambda loc: _unlink_facts(loc, keys_df)
        )
        results += _erase_from_warehouse(warehouse, ids_df, keys_df)
        user_locations += _list_old_dimension_locations(warehouse, root)
        return results + _erase_from_locations(
            spark, user_locations, lambda loc: _remove_users(loc, ids_df)
        )


def _list_dated_locations(
    spark: SparkSession, root: str, declared: SchemaRegistry
) -> list[_TableLocation]:
    tables = [
        ("raw", DayZones.raw, USERS.silver, declared.source[USERS.silver]),
        ("clean", DayZones.clean, USERS.silver, None),
        *(
            ("modeling", DayZones.modeling, name, None)
            for name in (USERS.name, FACT_TABLE)
        ),
        *(
            ("quarantine", DayZones.quarantine, name, None)
            for name in (USERS.name, FACT_TABLE)
        ),
        ("reports", DayZones.report, "rejected_users", None),
    ]
    return [
        _TableLocation(
            spark, root, zone, day, name, get_path(DayZones(root, day), name), csv_table
        )
        for zone, get_path, name, csv_table in tables
        for day in zones.days(spark, root, zone)
    ]


def _list_old_dimension_locations(
    warehouse: Warehouse, root: str
) -> list[_TableLocation]:
    """List the user dimension folders that the current version does not reference."""
    prefix = files.join(warehouse.current()[USERS.name].folder, "")
    unused_paths = (
        *warehouse.superseded_folders(keep_versions=1),
        *warehouse.abandoned_folders(),
    )
    return [
        _TableLocation(warehouse.spark, root, "superseded", None, USERS.name, path)
        for path in unused_paths
        if path.startswith(prefix)
    ]


def _erase_from_locations(
    spark: SparkSession,
    locations: list[_TableLocation],
    erase: Callable[[_TableLocation], int],
) -> list[ErasureResult]:
    return [
        ErasureResult(loc.zone, loc.day, loc.name, count)
        for loc, count in run_together(spark, erase, locations).items()
    ]


def _remove_users(location: _TableLocation, ids_df: DataFrame) -> int:
    if not files.list_folder(location.spark, location.path):
        return 0
    df = location.read()
    id_column = "id" if location.csv_table else USERS.id
    matched_ids_df = lookup_join(
        df.select(id_column), ids_df.toDF(id_column), id_column, "left_semi"
    )
    if count := matched_ids_df.count():
        candidates_df, unaffected_df = _split_erasure_candidates(
            df, matched_ids_df, id_column
        )
        location.replace(
            unaffected_df.unionByName(
                candidates_df.join(ids_df.toDF(id_column), id_column, "left_anti")
            )
        )
    return count


def _unlink_facts(location: _TableLocation, keys_df: DataFrame) -> int:
    candidates_df, unaffected_df = _split_erasure_candidates(
        location.read(), keys_df, USERS.key
    )
    if count := lookup_join(candidates_df, keys_df, USERS.key, "left_semi").count():
        flagged_df = lookup_join(
            candidates_df, keys_df.withColumn("_erased", lit(True)), USERS.key
        )
        unlinked_df = flagged_df.withColumn(
            USERS.key, when(isnull("_erased"), col(USERS.key))
        ).drop("_erased")
        location.replace(unaffected_df.unionByName(unlinked_df))
    return count


def _split_erasure_candidates(
    df: DataFrame, values_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` with a Bloom filter into rows that may match ``values_df`` and the rest, which need no shuffle."""
    return split_by_bloom_filter(
        df, build_bloom_filter(values_df, xxhash64(column)), xxhash64(column)
    )


def _erase_from_warehouse(
    warehouse: Warehouse, ids_df: DataFrame, keys_df: DataFrame
) -> list[ErasureResult]:
    """Update the dimension and fact tables in a single commit. Skip the commit if neither contains the users."""

    def prepare_version(target: StoredTable) -> PendingVersion:
        if target.table.name == FACT_TABLE:
            candidates_df, _ = _split_erasure_candidates(
                target.scan(), keys_df, USERS.key
            )
            matched_facts_df = lookup_join(
                candidates_df, keys_df, USERS.key, "left_semi"
            )
            return target.apply(
                as_updates(matched_facts_df, {USERS.key: lit(None).cast("string")}),
                [USERS.key],
            )
        matched_ids_df = lookup_join(
            target.scan().select(USERS.id), ids_df, USERS.id, "left_semi"
        )
        candidates_df, _ = _split_erasure_candidates(
            target.scan(), matched_ids_df, USERS.id
        )
        return target.apply(
            as_deletes(lookup_join(candidates_df, ids_df, USERS.id, "left_semi")),
            [USERS.id],
        )

    version = warehouse.current()
    pending_versions = run_together(
        warehouse.spark,
        lambda name: prepare_version(version[name]),
        (USERS.name, FACT_TABLE),
    )
    if any(pending.changes for pending in pending_versions.values()):
        pending_versions = warehouse.commit(
            dict.fromkeys(pending_versions, prepare_version), prepared=pending_versions
        ).drafts
    return [
        ErasureResult(
            WAREHOUSE, None, name, pending.total.updated + pending.total.deleted
        )
        for name, pending in pending_versions.items()
    ]
