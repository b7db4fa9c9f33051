"""Test helpers for building small DataFrames and comparing results regardless of row order."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.session import create_small_df


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat_rad = math.radians(latitude)
    lon_rad = math.radians(longitude)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Capture output and shuffle row counts for each plan node of the queries run in the block.

    The yielded list is populated with (node name, row count) pairs when the block exits.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    node_metrics = []

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    first_execution_id = get_latest_execution_id() + 1
    yield node_metrics
    for execution_id in (
        i
        for i in range(first_execution_id, get_latest_execution_id() + 1)
        if status_store.execution(i).isDefined()
    ):
        entries = status_store.executionMetrics(execution_id).mkString("\0").split("\0")
        values = dict(entry.split(" -> ", 1) for entry in entries if entry)
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            for accumulator_id in re.findall(
                r"(?:number of output rows|shuffle records written),(\d+)",
                str(node.metrics()),
            ):
                node_metrics.append(
                    (
                        node.name().strip(),
                        int(values.get(accumulator_id, "0").replace(",", "")),
                    )
                )


def make_table_df(
    spark: SparkSession, table: TableDefinition, *rows: dict
) -> DataFrame:
    """Build a DataFrame with the table's schema, filling omitted columns with null."""
    assert all(row.keys() <= set(table.columns) for row in rows)
    return create_small_df(
        spark,
        [[row.get(name) for name in table.columns] for row in rows],
        table.schema.toNullable(),
    )


def make_source_tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Build DataFrames for all five source tables. Omitted tables are empty."""
    return {
        name: make_table_df(spark, table, *rows.get(name, ()))
        for name, table in DEFAULT_REGISTRY.source.items()
    }


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    values = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    )
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column contains none.
        conn.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, query: str) -> None:
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(rows_of(actual), rows_of(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "instant" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that compares non-float values first, so floating-point error does not misalign rows."""
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        (
            (1, value)
            if isinstance(value, float) and value == value
            else (0, value is None)
        )
        for value in row
    ]
    return exact_keys, float_keys
