"""Change sets: row-level changes produced by a merge or snapshot diff and applied by the warehouse.

A change set has three columns: ``action``, and the full row images as ``before`` and ``after`` structs.
``before`` is null for inserts and ``after`` is null for deletes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from starloom.functions.values import true_condition_names

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def pack_rows(df: DataFrame, struct_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Pack each row into a struct column, also keeping ``keys`` as top-level columns."""
    return df.select(*keys, struct("*").alias(struct_col))


def as_inserts(df: DataFrame) -> DataFrame:
    """Build a change set that inserts the rows of ``df``."""
    null_row = lit(None).cast(df.schema)
    return df.select(
        lit(INSERT).alias("action"),
        null_row.alias("before"),
        struct("*").alias("after"),
    )


def as_deletes(df: DataFrame) -> DataFrame:
    """Build a change set that deletes the rows of ``df``."""
    null_row = lit(None).cast(df.schema)
    return df.select(
        lit(DELETE).alias("action"),
        struct("*").alias("before"),
        null_row.alias("after"),
    )


def as_updates(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Build a change set that applies the column ``assignments`` to the rows of ``df``."""
    after = struct(
        *(assignments.get(name, col(f"`{name}`")).alias(name) for name in df.columns)
    )
    return df.select(
        lit(UPDATE).alias("action"), struct("*").alias("before"), after.alias("after")
    )


def row_digest(columns: Iterable[Column]) -> Column:
    """Compute a 64-bit row hash for change detection. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*(expr for column in columns for expr in (column.isNull(), column)))


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change set from ``old_df`` to ``new_df``. Both must have unique, non-null keys."""
    joined = pack_rows(old_df, "before", keys).join(
        pack_rows(new_df, "after", keys), list(keys), "full"
    )
    action = (
        when(isnull("before"), INSERT).when(isnull("after"), DELETE).otherwise(UPDATE)
    )
    return joined.where("NOT before <=> after").select(
        action.alias("action"), "before", "after"
    )


def changed_columns(columns: Sequence[str]) -> Column:
    """Return the sorted names of the ``columns`` changed by an update, or an empty array for other actions."""
    is_update = col("action") == UPDATE
    return true_condition_names(
        {
            name: is_update & F.expr(f"NOT before.`{name}` <=> after.`{name}`")
            for name in columns
        }
    )
