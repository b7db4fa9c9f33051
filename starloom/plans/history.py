"""Type 2 slowly changing dimensions (SCD2): entity versions with their validity date ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from starloom.declarations import TableDefinition
from starloom.operators.changes import INSERT, UPDATE, pack_rows

_VALIDITY_FIELDS = (
    StructField("valid_from", DateType()),
    StructField("valid_to", DateType()),
    StructField("is_current", BooleanType()),
)


def define_history_table(name: str, entity: TableDefinition) -> TableDefinition:
    """Define a table with the entity's columns plus ``valid_from``, ``valid_to`` (exclusive) and ``is_current``."""
    return TableDefinition(
        name, StructType([*entity.schema, *_VALIDITY_FIELDS]).toNullable()
    )


def compute_scd2_changes(
    history: DataFrame, snapshot: DataFrame, key: str, snapshot_date: date
) -> DataFrame:
    """Return the change set for a full snapshot: expire changed or deleted rows, and insert changed or new ones."""
    validity_cols = {
        "valid_from": lit(snapshot_date),
        "valid_to": lit(None).cast("date"),
        "is_current": lit(True),
    }
    incoming = pack_rows(
        snapshot.withColumns(validity_cols).select(*history.columns), "seen", [key]
    )
    joined = pack_rows(history.where("is_current"), "known", [key]).join(
        incoming, key, "full"
    )
    changed = joined.where(
        " OR ".join(
            f"NOT known.`{name}` <=> seen.`{name}`" for name in snapshot.columns
        )
    )

    expired = (
        col("known")
        .withField("valid_to", lit(snapshot_date))
        .withField("is_current", lit(False))
    )
    change_records = array(
        _change_struct(UPDATE, col("known"), expired),
        _change_struct(INSERT, lit(None).cast(history.schema), col("seen")),
    )
    return changed.select(inline(change_records)).where("after IS NOT NULL")


def _change_struct(action: str, before: Column, after: Column) -> Column:
    return struct(
        lit(action).alias("action"), before.alias("before"), after.alias("after")
    )
