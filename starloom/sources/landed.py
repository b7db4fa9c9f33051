"""Path and header validation and record parsing for CSV files landed in the raw zone by upstream systems.

The inputs are a DataFrame of files (``file_path``, ``header_line``) and a DataFrame of records (``record_id``,
``file_path``, ``csv_text``).
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    every,
    explode,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    translate,
    when,
)
from pyspark.sql.types import StructType

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.functions.csv_fields import parse_value, split_record, unquote
from starloom.functions.values import null_to_zero
from starloom.operators.joins import lookup_join

FILES_SCHEMA = StructType().add("file_path", "string").add("header_line", "string")
RECORDS_SCHEMA = (
    StructType()
    .add("record_id", "long")
    .add("file_path", "string")
    .add("csv_text", "string")
)
OK = "ok"
REORDERED = "reordered"
REPEATED = "repeated"
MISMATCH = "mismatch"
STRAY = "stray"


def check_headers(
    files_df: DataFrame, tables: Mapping[str, TableDefinition] = DEFAULT_REGISTRY.source
) -> DataFrame:
    """Check that each file's path matches ``raw/YYYY/MM/DD/<table>.csv`` and its header allows reading by position."""
    return _with_header_verdict(files_df, tables).drop("header")


def check_completeness(
    files_df: DataFrame,
    records_df: DataFrame,
    tables: Mapping[str, TableDefinition] = DEFAULT_REGISTRY.source,
) -> DataFrame:
    """Report the file state (missing, refused or ready) and record count for each table and date in the raw zone."""
    recognized_files = check_headers(files_df, tables).where("table_name IS NOT NULL")
    record_counts = recognized_files.join(
        records_df.groupBy("file_path").count(), "file_path", "left"
    )
    expected_files = (
        recognized_files.agg(
            sequence(F.min("snapshot_date"), F.max("snapshot_date")).alias("days")
        )
        .select(explode("days").alias("snapshot_date"))
        .withColumn("table_name", explode(lit(list(tables))))
    )
    state = (
        when(isnull("verdict"), "missing")
        .when(col("verdict") == OK, "ready")
        .otherwise("refused")
    )
    return (
        expected_files.join(record_counts, ["snapshot_date", "table_name"], "left")
        .select(
            "snapshot_date",
            "table_name",
            state.alias("state"),
            null_to_zero("count").alias("record_count"),
        )
        .withColumn(
            "day_ready",
            every(col("state") == "ready").over(Window.partitionBy("snapshot_date")),
        )
    )


def get_table_files(files_df: DataFrame, table: TableDefinition) -> DataFrame:
    """Return the ``file_path``, ``verdict`` and parsed ``header`` of each file that belongs to ``table``."""
    checked_files = _with_header_verdict(files_df, {table.name: table})
    return checked_files.where("table_name IS NOT NULL").select(
        "file_path", "verdict", "header"
    )


def read_by_position(
    files_df: DataFrame, records_df: DataFrame, table: TableDefinition
) -> DataFrame:
    """Parse typed records from the table's files whose headers exactly match the declared columns."""
    valid_files = get_table_files(files_df, table).where(col("verdict") == OK)
    return parse(
        lookup_join(records_df, valid_files, "file_path", "left_semi"),
        table,
        keep=["record_id"],
    )


def read_by_header(
    files_df: DataFrame, records_df: DataFrame, table: TableDefinition
) -> DataFrame:
    """Parse typed records from all of the table's files, resolving columns by name from each file's header."""
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in table.columns)
    )
    layouts = get_table_files(files_df, table).select(
        "file_path", positions.alias("positions"), size("header").alias("width")
    )
    records_with_layout = lookup_join(records_df, layouts, "file_path", "inner")
    return parse(
        records_with_layout, table, ["record_id"], col("positions"), col("width")
    )


def parse(
    records_df: DataFrame,
    table: TableDefinition,
    keep: list[str],
    positions: Column | None = None,
    field_count: Column | None = None,
) -> DataFrame:
    """Parse ``csv_text`` into the table's columns, passing through the ``keep`` columns and adding ``malformed``.

    A record is malformed if it has invalid quoting, does not have ``field_count`` fields, or has an unparseable value.
    ``positions`` holds the field index of each declared column. Both arguments default to the declared layout.
    Double columns are parsed as 32-bit floats to match the silver tables.
    """
    field_count = lit(len(table.columns)) if field_count is None else field_count
    split_df = records_df.withColumn("_fields", split_record(col("csv_text")))
    fields_df = split_df.select(
        *keep,
        array_size("_fields").eqNullSafe(field_count).alias("_complete"),
        *(
            get("_fields", index if positions is None else positions[index]).alias(name)
            for index, name in enumerate(table.columns)
        ),
    )
    unquoted_df = fields_df.withColumns(
        {name: unquote(col(name)) for name in table.columns}
    )

    # Unparseable values become null, so compare the non-null count before and after parsing.
    non_null_count = expr(
        " + ".join(f"int(`{name}` IS NOT NULL)" for name in table.columns)
    )
    dtypes = {
        field.name: field.dataType.simpleString().replace("double", "float")
        for field in table.schema
    }
    parsed_df = unquoted_df.withColumns(
        {
            "_filled": non_null_count,
            **{name: parse_value(col(name), dtypes[name]) for name in dtypes},
        }
    )
    return parsed_df.select(
        *keep,
        *dtypes,
        (~col("_complete") | (non_null_count < col("_filled"))).alias("malformed"),
    )


def _with_header_verdict(
    files_df: DataFrame, tables: Mapping[str, TableDefinition]
) -> DataFrame:
    pattern = rf"\Araw/((?!0000)[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/({'|'.join(map(re.escape, tables))})\.csv\z"
    snapshot_date = translate(
        regexp_extract("file_path", pattern, 1), "/", "-"
    ).try_cast("date")
    file_metadata = files_df.select(
        "file_path",
        snapshot_date.alias("snapshot_date"),
        when(snapshot_date.isNotNull(), regexp_extract("file_path", pattern, 2)).alias(
            "table_name"
        ),
        when(col("header_line") != "", split("header_line", ","))
        .otherwise(array())
        .alias("header"),
    )
    expected_header = coalesce(
        *(when(col("table_name") == name, lit(tables[name].columns)) for name in tables)
    )
    header_diff = {
        "missing": sort_array(array_except(expected_header, "header")),
        "unexpected": sort_array(array_except("header", expected_header)),
    }
    verdict = (
        when(isnull("table_name"), STRAY)
        .when(size("missing") + size("unexpected") > 0, MISMATCH)
        .when(size("header") > size(expected_header), REPEATED)
        .when(col("header") != expected_header, REORDERED)
        .otherwise(OK)
    )
    return file_metadata.withColumns(header_diff).withColumn("verdict", verdict)
