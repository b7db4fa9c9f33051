"""MERGE for plain DataFrames: compute the inserts and updates needed to upsert a source into a target."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from starloom.operators.changes import (
    INSERT,
    UPDATE,
    as_deletes,
    as_inserts,
    pack_rows,
    row_digest,
)
from starloom.operators.joins import union_all
from starloom.sources.scratch import ScratchFolder


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows are matched and merged into the target.

    Attributes:
        keys: The merge key columns, compared with null-safe equality.
        matchable: A SQL predicate that both rows must satisfy to match. Other source rows are inserted.
        frozen: Insert-only columns, which are never updated on a match.
        replace_by: If set, unmatchable source rows replace the unmatchable target rows that have the same
            values in these columns instead of being appended, which makes the merge idempotent.
    """

    keys: tuple[str, ...]
    matchable: str | None = None
    frozen: tuple[str, ...] = ()
    replace_by: tuple[str, ...] = ()

    def can_match(self) -> Column:
        """Return a non-null boolean column indicating whether a row satisfies ``matchable``."""
        return expr(f"({self.matchable}) <=> true") if self.matchable else lit(True)

    def key_hash(self) -> Column:
        """Return a non-null 64-bit hash of the merge key."""
        return row_digest(col(f"`{key}`") for key in self.keys)


class AmbiguousMerge(ValueError):
    """Raised when multiple source rows match one target row. ``conflicts`` holds all affected keys."""

    def __init__(self, conflicts: DataFrame, example: dict):
        super().__init__(
            f"several source rows match one target row, for example {example}"
        )
        self.conflicts = conflicts


def conflicts(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the target keys matched by multiple source rows, with the match count as ``source_rows``."""
    return null_safe_join(
        _find_duplicate_keys(source, rule),
        target.where(rule.can_match()),
        rule.keys,
        "left_semi",
    )


def check_merge_cardinality(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> None:
    """Raise ``AmbiguousMerge`` on any conflict. The target is only read if the source has duplicate keys."""
    if _find_duplicate_keys(source, rule).isEmpty():
        return
    scratch = ScratchFolder(source.sparkSession)
    conflicts_df = scratch.store(conflicts(target, source, rule), compact=True)
    example = conflicts_df.first()
    if example is not None:
        raise AmbiguousMerge(conflicts_df, example.asDict())
    scratch.remove()


def find_merge_candidate_keys(
    target: DataFrame, source: DataFrame, rule: MergeRule, date_col: Column
) -> DataFrame:
    """Return the ``key_hash`` of each matchable source key, except keys with a single identical row on each side.

    Only two hashes and the date are shuffled. On both sides, a key's rows have a ``date_col`` that is either null
    or between ``first`` and ``last``. Applying the same filter to both sides does not affect ``matched_changes``
    or ``conflicts``, as long as it retains these keys and dates.
    """
    compare_cols = [
        col(f"`{name}`")
        for name in target.columns
        if name in rule.keys or name not in rule.frozen
    ]
    projection = (
        rule.key_hash().alias("key_hash"),
        row_digest([*compare_cols, date_col]).alias("digest"),
        date_col.alias("day"),
    )
    source_hashes = source.where(rule.can_match()).select(
        *projection, lit(True).alias("offered")
    )
    target_hashes = target.where(rule.can_match()).select(*projection)
    is_unchanged = expr(
        "count(offered) = 0 OR count(offered) = 1 AND count(*) = 2 AND bit_xor(digest) = 0"
    )
    return (
        union_all([source_hashes, target_hashes])
        .groupBy("key_hash")
        .agg(
            is_unchanged.alias("settled"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .where("NOT settled")
        .drop("settled")
    )


def matched_changes(target: DataFrame, source: DataFrame, rule: MergeRule) -> DataFrame:
    """Return the inserts and updates for matchable source rows, skipping no-op updates."""
    packed_source = pack_rows(
        source.where(rule.can_match()).select(*target.columns), "offered"
    )
    join_condition = " AND ".join(
        f"offered.`{key}` <=> before.`{key}`" for key in rule.keys
    )
    joined = packed_source.join(
        pack_rows(target.where(rule.can_match()), "before"),
        expr(join_condition),
        "left",
    )

    merged = struct(
        *(
            f"{'before' if name in rule.frozen else 'offered'}.`{name}`"
            for name in target.columns
        )
    )
    is_new = isnull("before")
    return joined.where(~merged.eqNullSafe(col("before"))).select(
        when(is_new, INSERT).otherwise(UPDATE).alias("action"),
        "before",
        when(is_new, col("offered")).otherwise(merged).alias("after"),
    )


def unmatchable_changes(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the changes for unmatchable source rows: plain inserts with no target scan, unless ``replace_by`` is set."""
    source = source.where(~rule.can_match()).select(*target.columns)
    if not rule.replace_by:
        return as_inserts(source)
    return _replacement_changes(
        target.where(~rule.can_match()), source, rule.replace_by
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality."""
    join_condition = " AND ".join(
        f"mine.`{name}` <=> theirs.`{name}`" for name in join_keys
    )
    return left.alias("mine").join(
        right.select(*join_keys).alias("theirs"), expr(join_condition), how
    )


def _find_duplicate_keys(source: DataFrame, rule: MergeRule) -> DataFrame:
    key_counts = (
        source.where(rule.can_match())
        .groupBy(*rule.keys)
        .agg(count("*").alias("source_rows"))
    )
    return key_counts.where("source_rows > 1")


def _replacement_changes(
    target: DataFrame, source: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the deletes and inserts that overwrite each group present in the source, skipping unchanged groups."""
    signed = union_all(
        [source.withColumn("_copies", lit(1)), target.withColumn("_copies", lit(-1))]
    )
    count_diffs = signed.groupBy(*target.columns).agg(
        F.sum("_copies").alias("_surplus"), F.max("_copies").alias("_side")
    )
    changed_groups = (
        count_diffs.groupBy(*group_cols)
        .agg(expr("bool_or(_surplus != 0) AND max(_side) = 1").alias("_outdated"))
        .where("_outdated")
    )
    return union_all(
        [
            as_deletes(null_safe_join(target, changed_groups, group_cols, "left_semi")),
            as_inserts(null_safe_join(source, changed_groups, group_cols, "left_semi")),
        ]
    )
