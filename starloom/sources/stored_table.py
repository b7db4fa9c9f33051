"""Read one version of a warehouse table and write the data files for its next version.

Data files are immutable. Each write goes to a new folder, ``<table>/write=<id>/<partition column>=<day>/``, and a
table's layout maps each date partition to its writes. An unpartitioned table has one partition, ``NULL_PARTITION``.
A write ID is prefixed with its target version number.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starloom.declarations import TableDefinition
from starloom.operators import merge
from starloom.operators.changes import DELETE, INSERT, as_inserts, row_digest
from starloom.operators.merge import MergeRule
from starloom.operators.sieve import build_bloom_filter, split_by_bloom_filter
from starloom.session import create_small_df
from starloom.sources import files, parquet
from starloom.sources.scratch import ScratchFolder, stored

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each change may add a file to its partition. Compact at this file count so that small files don't accumulate.
COMPACTION_FILE_THRESHOLD = 8


class DateRangeRequiredError(ValueError):
    """Raised when a table that requires a date range is read without both bounds."""


class PartitionFiles(NamedTuple):
    """A partition's write ID and row count. ``writes`` is a list so published metadata with several stays readable."""

    writes: list[str]
    rows: int


class PartitionChange(NamedTuple):
    """Row change counts for one partition. An update that changes a row's partition counts only as a move."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    moved_in: int = 0
    moved_out: int = 0

    @property
    def growth(self) -> int:
        return self.inserted + self.moved_in - self.deleted - self.moved_out

    @property
    def only_adds(self) -> bool:
        return not (self.updated or self.deleted or self.moved_out)


@dataclass(frozen=True)
class PendingVersion:
    """A table's next version, written but not yet published. ``base`` is the warehouse version it builds on."""

    base: int
    layout: Mapping[str, PartitionFiles]
    changes: Mapping[str, PartitionChange]

    @classmethod
    def from_json(cls, document: Mapping) -> PendingVersion:
        changes = {
            day: PartitionChange(*counts) for day, counts in document["changes"].items()
        }
        return cls(document["base"], layout_from_json(document["layout"]), changes)

    @property
    def total(self) -> PartitionChange:
        return PartitionChange(*map(sum, zip(*self.changes.values(), strict=True)))


def layout_from_json(document: Mapping) -> dict[str, PartitionFiles]:
    return {day: PartitionFiles(*entry) for day, entry in document.items()}


def format_partition_value(day: Column) -> Column:
    """Format a date as the partition value used in layouts and folder names."""
    return coalesce(day.cast("string"), lit(NULL_PARTITION))


@dataclass(frozen=True)
class StoredTable:
    """A snapshot of a table at one version. Write methods return a ``PendingVersion`` for ``Warehouse.commit``."""

    spark: SparkSession
    folder: str
    table: TableDefinition
    version: int
    layout: Mapping[str, PartitionFiles]

    @property
    def row_count(self) -> int:
        return sum(partition.rows for partition in self.layout.values())

    @property
    def writes(self) -> set[str]:
        return {
            write_id
            for partition in self.layout.values()
            for write_id in partition.writes
        }

    def read(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date`` inclusive. Others are pruned before file listing."""
        if self.table.require_range and (start_date is None or end_date is None):
            raise DateRangeRequiredError(
                f"{self.table.name} needs a first and a last {self.table.partition}"
            )
        if start_date is None and end_date is None:
            return self.scan()
        if not self.table.partition:
            raise ValueError(f"{self.table.name} is not partitioned by day")
        low = (start_date or date.min).isoformat()
        high = (end_date or date.max).isoformat()
        return self.scan(
            day for day in self.layout if day != NULL_PARTITION and low <= day <= high
        )

    def scan(self, days: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all of them. Bypasses the date range requirement, for merges and audits."""
        folders = self.folders(days)
        if not folders:
            return create_small_df(self.spark, [], self.table.schema.toNullable())
        schema = StructType([*self.table.schema, StructField("write", StringType())])
        return parquet.read_partitions(self.spark, self.folder, folders, schema).select(
            *self.table.columns
        )

    def folders(self, days: Iterable[str] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        selected = (
            self.layout.keys() if days is None else self.layout.keys() & set(days)
        )
        return [
            self._day_folder(write_id, day)
            for day in sorted(selected)
            for write_id in self.layout[day].writes
        ]

    def abandoned_folders(self, published: set[str]) -> list[str]:
        """Return orphaned write folders: those not in ``published`` whose target version already exists."""
        write_ids = {
            name.removeprefix("write=")
            for name in files.list_folder(self.spark, self.folder)
        } - published
        return [
            self._write_folder(write_id)
            for write_id in sorted(write_ids)
            if int(write_id.partition("-")[0]) <= self.version
        ]

    def merge(
        self, source: DataFrame, rule: MergeRule, by_day: bool = False
    ) -> PendingVersion:
        """Stage a merge, raising an error if it is ambiguous. Materialize ``source``, as it is read several times.

        An initial load reads it only once or, if it is partitioned ``by_day`` like staging data, needs no shuffle.
        """
        if not self.layout:
            return self.append(source, by_day)
        with ScratchFolder(self.spark) as scratch:
            return self.apply(
                self.merge_changes(source, rule, scratch.store), rule.keys
            )

    def merge_changes(
        self,
        source: DataFrame,
        rule: MergeRule,
        materialize: Callable[[DataFrame], DataFrame] = stored,
    ) -> DataFrame:
        """Compute a merge's change set. Hashes identify candidate keys, and full rows are joined only for those."""
        source = self.table.conform(source)
        target = self.scan()
        candidate_keys = materialize(
            merge.find_merge_candidate_keys(target, source, rule, self._day)
        )
        bloom_filter = build_bloom_filter(candidate_keys, col("key_hash"))
        partition_filter = self._may_change(candidate_keys)
        source_candidates, _ = split_by_bloom_filter(
            source.where(partition_filter), bloom_filter, rule.key_hash()
        )
        target_candidates, _ = split_by_bloom_filter(
            target.where(partition_filter), bloom_filter, rule.key_hash()
        )
        merge.check_merge_cardinality(target_candidates, source_candidates, rule)
        return merge.matched_changes(
            target_candidates, source_candidates, rule
        ).unionByName(merge.unmatchable_changes(target, source, rule))

    def apply(self, changes: DataFrame, keys: Iterable[str]) -> PendingVersion:
        """Stage a new version with a change set applied, writing only the affected partitions.

        A change replaces the stored row that equals its ``before``, matched on ``keys``, partition and row digest.
        Duplicate rows need one change per copy.
        """
        old_values = {name: col("before")[name] for name in self.table.columns}
        key_columns = (
            value.alias(name)
            for name, value in old_values.items()
            if name in {*keys, self.table.partition}
        )
        before = struct(*key_columns, row_digest(old_values.values()).alias("_digest"))
        with ScratchFolder(self.spark) as scratch:
            return self._draft(
                scratch.store(
                    changes.select("action", before.alias("before"), "after"),
                    compact=True,
                )
            )

    def append(self, df: DataFrame, by_day: bool = False) -> PendingVersion:
        """Stage a new version with ``df`` appended.

        If the table already has rows or ``by_day`` is set, ``df`` is read twice and should be materialized.
        """
        if not self.layout and not self.table.partition:
            return self.replace(df)
        if not self.layout and not by_day:
            return self._first_days(df)
        return self._draft(as_inserts(self.table.conform(df)), gathered=by_day)

    def replace(self, df: DataFrame) -> PendingVersion:
        """Stage a full overwrite of an unpartitioned table. ``df`` may be derived from the table's current rows."""
        if self.table.partition:
            raise ValueError(
                f"{self.table.name} is partitioned; change it with merge or apply"
            )
        write_id = self._new_write()
        written = parquet.write(
            self.table.conform(df), self._day_folder(write_id, NULL_PARTITION)
        )
        change = PartitionChange(inserted=written, deleted=self.row_count)
        return PendingVersion(
            self.version,
            {NULL_PARTITION: PartitionFiles([write_id], written)},
            {NULL_PARTITION: change},
        )

    @property
    def _day(self) -> Column:
        return (
            col(f"`{self.table.partition}`")
            if self.table.partition
            else lit(None).cast("date")
        )

    def _on_days(self, days: Iterable[str]) -> Column:
        literals = ", ".join(map(repr, ["", *days]))
        return expr(
            f"coalesce(string(`{self.table.partition}`), '{NULL_PARTITION}') IN ({literals})"
        )

    def _may_change(self, candidate_keys: DataFrame) -> Column:
        """Build a predicate that prunes stored partitions outside every candidate key's date range.

        The collect is bounded by the number of dates, not by the row count.
        """
        if not self.table.partition:
            return lit(True)
        date_ranges = candidate_keys.groupBy("first").agg(F.max("last").alias("last"))
        days = create_small_df(
            self.spark, zip(self.layout.keys() - {NULL_PARTITION}), "day string"
        )
        unaffected_days = days.join(
            broadcast(date_ranges),
            expr("date(day) BETWEEN first AND last"),
            "left_anti",
        )
        return ~self._on_days(row.day for row in unaffected_days.collect())

    def _first_days(self, df: DataFrame) -> PendingVersion:
        """Stage the initial load. Partition row counts come from the written files, so ``df`` is computed once."""
        write_id = self._new_write()
        folder = self._write_folder(write_id)
        parquet.write(self.table.conform(df), folder, self.table.partition)
        counts_df = (
            parquet.read(self.spark, folder, self.table.schema)
            .groupBy(self._day.alias("day"))
            .count()
        )
        row_counts = counts_df.withColumn(
            "day", format_partition_value(col("day"))
        ).collect()
        layout = {day: PartitionFiles([write_id], count) for day, count in row_counts}
        return PendingVersion(
            self.version,
            layout,
            {day: PartitionChange(inserted=count) for day, count in row_counts},
        )

    def _draft(self, changes: DataFrame, gathered: bool = False) -> PendingVersion:
        """Rewrite the affected partitions in a single write, dropping rows that match a change's ``before``.

        Retained rows are already partitioned by date, so they are copied without a shuffle.
        """
        partition_changes = self._count_by_day(changes)
        if not partition_changes:
            return PendingVersion(self.version, self.layout, partition_changes)
        rewritten = partition_changes.keys() & self.layout.keys()

        output_df = changes.where(col("action") != DELETE).select("after.*")
        retained_df = self.scan(rewritten)
        files_per_day = Counter(
            path.split("/")[-2].rpartition("=")[2] for path in retained_df.inputFiles()
        )
        if rewritten and not all(
            change.only_adds for change in partition_changes.values()
        ):
            outdated_df = changes.where(col("action") != INSERT).select("before.*")
            digest = col("_digest")
            retained_df = retained_df.withColumn(
                "_digest", row_digest(retained_df[name] for name in self.table.columns)
            )
            candidates_df, retained_df = split_by_bloom_filter(
                retained_df, build_bloom_filter(outdated_df, digest), digest
            )
            unmatched_df = merge.null_safe_join(
                candidates_df, outdated_df, outdated_df.columns, "left_anti"
            )
            output_df, retained_df = output_df.unionByName(
                unmatched_df.drop("_digest")
            ), retained_df.drop("_digest")
        if self.table.partition:
            if days_to_compact := [
                day
                for day, count in files_per_day.items()
                if count >= COMPACTION_FILE_THRESHOLD
            ]:
                needs_compaction = self._on_days(days_to_compact)
                output_df, retained_df = output_df.unionByName(
                    retained_df.where(needs_compaction)
                ), retained_df.where(~needs_compaction)
            if days_to_compact or not gathered:
                output_df = parquet.rebalance_by_day(output_df, self.table.partition)
        return PendingVersion(
            self.version,
            self._write(
                output_df.unionByName(retained_df), partition_changes, rewritten
            ),
            partition_changes,
        )

    def _count_by_day(self, changes: DataFrame) -> dict[str, PartitionChange]:
        partition = self.table.partition
        action = col("action")
        old_day, new_day = (
            col(side)[partition] if partition else lit(None).cast("date")
            for side in ("before", "after")
        )
        effects = (
            when(action == INSERT, create_map(lit("inserted"), new_day))
            .when(action == DELETE, create_map(lit("deleted"), old_day))
            .when(old_day.eqNullSafe(new_day), create_map(lit("updated"), new_day))
            .otherwise(create_map(lit("moved_out"), old_day, lit("moved_in"), new_day))
        )
        count_exprs = (
            expr(f"count_if(effect = '{effect}')") for effect in PartitionChange._fields
        )
        counts_df = (
            changes.select(explode(effects).alias("effect", "day"))
            .groupBy("day")
            .agg(*count_exprs)
        )
        formatted_df = counts_df.withColumn("day", format_partition_value(col("day")))
        return {
            day: PartitionChange(*counts) for day, *counts in formatted_df.collect()
        }

    def _write(
        self, df: DataFrame, by_day: Mapping[str, PartitionChange], rewritten: set[str]
    ) -> dict[str, PartitionFiles]:
        write_id = self._new_write()
        expected = sum(self.layout[day].rows for day in rewritten) + sum(
            change.growth for change in by_day.values()
        )
        written = parquet.write(
            df, self._write_folder(write_id), self.table.partition, by_day=True
        )
        if written != expected:
            raise RuntimeError(
                f"{self.table.name}: the changes account for {expected} rows, not the {written} written"
            )

        layout = dict(self.layout)
        for day, change in by_day.items():
            previous = layout.pop(day, PartitionFiles([], 0))
            if previous.rows + change.growth:
                layout[day] = PartitionFiles([write_id], previous.rows + change.growth)
        return layout

    def _new_write(self) -> str:
        return f"{self.version + 1}-{files.unique_name()}"

    def _write_folder(self, write_id: str) -> str:
        return files.join(self.folder, f"write={write_id}")

    def _day_folder(self, write_id: str, day: str) -> str:
        folder = self._write_folder(write_id)
        return (
            files.join(folder, f"{self.table.partition}={day}")
            if self.table.partition
            else folder
        )
