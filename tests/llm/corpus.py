"""Synthetic text generators, small test DataFrames and shared reference checks."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starloom.session import create_small_df
from tests.support import assert_same_rows, rows_of

# Disable partition coalescing and broadcast joins so that Spark shuffles as it would with large tables.
FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "two Words",
    "É\xa0é ΟΔΟΣ İ 日本語 🙂 é",
    "nul\0byte \v\f\x1c\x85 end",
]


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstuvé", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def make_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(parts)), num_edits),
        words(num_edits, seed),
        strict=True,
    ):
        parts[index] = word
    return " ".join(parts)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def assert_matches_statement(
    actual_df: DataFrame, data_dir: Path, statement: str
) -> None:
    """Assert that ``actual_df`` matches the DuckDB result, comparing only the columns ``statement`` returns."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in ("documents", "pages", "conversations"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        expected = pa.table(conn.sql(statement))
    assert_same_rows(rows_of(actual_df, *expected.column_names), rows_of(expected))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
