"""Audits of a source snapshot: column profiles, duplicate ids and referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from starloom.functions.values import FLOAT_TYPES, true_condition_names, null_to_zero
from starloom.operators.joins import lookup_join, union_all
from starloom.sources.snapshot import Tables

ID_COLUMNS = {
    "orders": "order_id",
    "order_items": "id",
    "products": "id",
    "users": "id",
    "distribution_centers": "id",
}
# Maps each foreign key name to (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "item_order": ("order_items", "order_id", "orders"),
    "item_product": ("order_items", "product_id", "products"),
    "item_user": ("order_items", "user_id", "users"),
    "order_user": ("orders", "user_id", "users"),
    "product_center": ("products", "distribution_center_id", "distribution_centers"),
}
_COLUMN_KEY = ["table_name", "column_name"]


def measure_column_sizes(source: Tables) -> DataFrame:
    """Return the row count, null count and total string length per column, to detect data loss in a copy."""

    def build_metrics(column: str, dtype: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "text_chars": (
                f"coalesce(sum(length({column})), 0)"
                if dtype == "string"
                else "bigint(NULL)"
            ),
        }

    return _aggregate_per_column(source, build_metrics)


def profile_columns(source: Tables) -> DataFrame:
    """Return null and exact distinct counts per column, plus blank count and maximum length for string columns."""

    def build_metrics(column: str, dtype: str) -> dict[str, str]:
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({column})",
            "blank_count": (
                f"count_if(trim({column}) = '')"
                if dtype == "string"
                else "bigint(NULL)"
            ),
            "max_length": (
                f"max(length({column}))" if dtype == "string" else "int(NULL)"
            ),
        }

    distinct_counts = union_all(
        _count_distinct_values(df).withColumn("table_name", lit(name))
        for name, df in source.items()
    )
    return (
        _aggregate_per_column(source, build_metrics)
        .join(distinct_counts, _COLUMN_KEY, "left")
        .withColumn("distinct_count", null_to_zero("count"))
        .select(
            *_COLUMN_KEY,
            "row_count",
            "null_count",
            "distinct_count",
            "blank_count",
            "max_length",
        )
    )


def count_integer_overflows(source: Tables) -> DataFrame:
    """Count the values in each bigint column that a 32-bit integer schema would silently turn into nulls."""

    def build_metrics(column: str, dtype: str) -> dict[str, str] | None:
        overflow = f"if({column} BETWEEN {-(2**31)} AND {2**31 - 1}, NULL, {column})"
        metrics = {
            "filled_rows": f"count({column})",
            "overflow_rows": f"count({overflow})",
            "overflow_values": f"count(DISTINCT {overflow})",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
        }
        return metrics if dtype == "bigint" else None

    return _aggregate_per_column(source, build_metrics)


def repeated_ids(source: Tables) -> DataFrame:
    """Return each duplicate id with its number of distinct row versions and the columns that differ between them."""
    return union_all(_find_table_duplicate_ids(name, df) for name, df in source.items())


def audit_foreign_keys(source: Tables) -> DataFrame:
    """Count the rows with a null or orphaned reference for each foreign key."""

    def audit_foreign_key(fk_name: str) -> DataFrame:
        child, column, parent = FOREIGN_KEYS[fk_name]
        child_counts = source[child].groupBy(col(column).alias("id")).count()
        parent_ids = (
            source[parent].select(col(ID_COLUMNS[parent]).alias("known")).distinct()
        )
        is_orphan = isnotnull("id") & isnull("known")
        return child_counts.join(parent_ids, col("id") == col("known"), "left").select(
            lit(fk_name).alias("link"),
            null_to_zero(F.sum("count")).alias("child_rows"),
            null_to_zero(F.sum(when(isnull("id"), col("count")))).alias("null_rows"),
            null_to_zero(F.sum(when(is_orphan, col("count")))).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_ids"),
        )

    return union_all(map(audit_foreign_key, FOREIGN_KEYS))


def find_order_mismatches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders with no header or no items, or whose header and items disagree on the unit count or buyer."""

    def summarize_by_order(df: DataFrame, alias: str, units: Column) -> DataFrame:
        summary = struct(
            units.alias("units"),
            F.min("user_id").alias("low"),
            F.max("user_id").alias("high"),
        )
        return (
            df.where("order_id IS NOT NULL")
            .groupBy("order_id")
            .agg(summary.alias(alias))
        )

    header_summary = summarize_by_order(orders, "header", F.max("num_of_item"))
    # Wrap the id in a struct so that count_distinct counts null as one more unit.
    item_summary = summarize_by_order(items, "content", count_distinct(struct("id")))
    problem = (
        when(isnull("header"), "no_header")
        .when(isnull("content"), "no_items")
        .when(col("header.units") != col("content.units"), "unit_count")
        .when(
            least("header.low", "content.low")
            < greatest("header.high", "content.high"),
            "buyer",
        )
    )
    return (
        header_summary.join(item_summary, "order_id", "full")
        .select(
            "order_id",
            col("header.units").alias("declared_units"),
            null_to_zero("content.units").alias("found_units"),
            problem.alias("problem"),
        )
        .where("problem IS NOT NULL")
    )


def _aggregate_per_column(
    source: Tables, build_metrics: Callable[[str, str], Mapping[str, str] | None]
) -> DataFrame:
    """Compute the SQL aggregates from ``build_metrics(column, dtype)`` as one row per column, in one scan per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        structs = [
            struct(
                lit(name).alias("column_name"),
                *(F.expr(f"{sql} AS {alias}") for alias, sql in metrics.items()),
            )
            for name, dtype in df.dtypes
            if (metrics := build_metrics(f"`{name}`", dtype))
        ]
        return df.agg(array(*structs).alias("cells")).select(
            lit(table_name).alias("table_name"), inline("cells")
        )

    return union_all(profile_table(name, df) for name, df in source.items())


def _count_distinct_values(df: DataFrame) -> DataFrame:
    """Count distinct values per column, unpivoting to narrow rows to share one shuffle. Omits all-null columns."""

    def build_struct_expr(position: int, name: str, dtype: str) -> str:
        field_exprs = {
            "whole": "bigint(NULL)",
            "real": "double(NULL)",
            "text": "string(NULL)",
        }
        if dtype in ("int", "bigint", "timestamp"):
            field_exprs["whole"] = (
                f"{'unix_micros' if dtype == 'timestamp' else 'bigint'}(`{name}`)"
            )
        elif dtype in FLOAT_TYPES:
            field_exprs["real"] = f"double(`{name}`)"
        else:
            field_exprs["text"] = f"string(`{name}`)"
        fields = ", ".join(f"{expr} AS {alias}" for alias, expr in field_exprs.items())
        return f"if(`{name}` IS NULL, NULL, struct({position} AS position, {fields}))"

    structs = ", ".join(
        build_struct_expr(position, name, dtype)
        for position, (name, dtype) in enumerate(df.dtypes)
    )
    distinct_values = (
        df.selectExpr(f"inline(array({structs}))")
        .where("position IS NOT NULL")
        .distinct()
    )
    counts = distinct_values.groupBy("position").count()
    return counts.select(lit(df.columns)[col("position")].alias("column_name"), "count")


def _find_table_duplicate_ids(table_name: str, df: DataFrame) -> DataFrame:
    key = ID_COLUMNS[table_name]
    # Count ids first so that only rows with a duplicate id are grouped by all columns.
    duplicate_ids = df.groupBy(key).count().where("count > 1")
    versions = (
        lookup_join(df, duplicate_ids, key, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    diff_conditions = {
        name: F.expr(
            f"min(`{name}`) != max(`{name}`) OR count(`{name}`) NOT IN (0, count(*))"
        )
        for name in df.columns
        if name != key
    }
    report = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"),
        count("*").alias("version_count"),
        true_condition_names(diff_conditions).alias("differing_columns"),
    )
    return report.select(lit(table_name).alias("table_name"), "*")
