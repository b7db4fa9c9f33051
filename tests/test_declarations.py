"""Tests for schema definitions and data quality suites."""

from __future__ import annotations

import json
from importlib import resources

import pytest

from starloom.declarations import (
    DEFAULT_REGISTRY,
    SchemaRegistry,
    SchemaMismatch,
    TableDefinition,
)
from starloom.declarations.interchange import check_from_expectation
from starloom.jobs import load
from starloom.jobs.daily import run_day
from starloom.plans.gold import FACT_TABLE, FACT_PARTITION_COLUMN
from starloom.quality.checks import Check
from starloom.quality.gate import run_suite
from starloom.session import create_small_df
from tests.small_shop import DAY, GOLD_ROW_COUNTS, ROWS
from tests.support import rows_of, make_source_tables


def make_expectation(expectation_name: str, **kwargs) -> dict:
    return {"expectation_type": f"expect_{expectation_name}", "kwargs": kwargs}


def test_parses_column_types_and_modes():
    table = TableDefinition.parse(
        "t",
        [
            {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
            {"name": "day", "type": "date"},
        ],
    )
    assert table.definition == "(id int, day date)"
    assert [field.nullable for field in table.schema] == [False, True]


@pytest.mark.parametrize(
    "column", [{"type": "GEOGRAPHY"}, {"type": "STRING", "mode": "REPEATED"}]
)
def test_rejects_unsupported_types_and_modes(column):
    with pytest.raises(ValueError, match=r"t\.place"):
        TableDefinition.parse("t", [{"name": "place", **column}])


def test_conform_selects_and_casts_columns_by_name(spark):
    table = TableDefinition.of("t", {"id": "bigint", "name": "string"})
    df = create_small_df(spark, [("a", True, 1)], "name string, extra boolean, id int")
    assert table.conform(df).dtypes == [("id", "bigint"), ("name", "string")]
    assert rows_of(table.conform(df)) == [(1, "a")]
    with pytest.raises(SchemaMismatch, match="name"):
        table.conform(df.drop("name"))


def test_custom_files_override_only_defaults_with_same_name(tmp_path):
    (tmp_path / "suites.json").write_text(
        json.dumps({"orders": [{"check": "unique", "column": "order_id"}]})
    )
    registry = SchemaRegistry.load(tmp_path)
    assert [check.label for check in registry.suites["orders"]] == ["order_id:unique"]
    assert registry.gold == DEFAULT_REGISTRY.gold
    with pytest.raises(FileNotFoundError):
        SchemaRegistry.load(tmp_path / "absent")


def test_expectation_suite_runs_as_checks(spark, tmp_path):
    cases = [
        (
            make_expectation(
                "table_columns_to_match_set",
                column_set=["code", "size"],
                exact_match=True,
            ),
            True,
        ),
        (
            make_expectation(
                "column_values_to_be_of_type", column="size", type_="float64"
            ),
            True,
        ),
        (
            make_expectation(
                "column_values_to_be_of_type", column="code", type_="int32"
            ),
            False,
        ),
        (make_expectation("column_values_to_be_unique", column="code"), True),
        (make_expectation("column_values_to_not_be_null", column="size"), False),
        (
            make_expectation(
                "column_values_to_be_between", column="size", min_value=1, max_value=3
            ),
            True,
        ),
        (
            make_expectation(
                "column_values_to_be_in_set", column="size", value_set=[1, 2]
            ),
            False,
        ),
        (
            make_expectation(
                "column_values_to_match_regex", column="code", regex="[0-9]"
            ),
            True,
        ),
        (
            make_expectation(
                "column_values_to_match_regex", column="code", regex="^[0-9]"
            ),
            False,
        ),
    ]
    (tmp_path / "expectations").mkdir()
    (tmp_path / "expectations" / "hats.json").write_text(
        json.dumps({"expectations": [expectation for expectation, _ in cases]})
    )
    hats_df = create_small_df(spark, [("a1b", 3), ("2", None)], "code string, size int")
    results = run_suite("hats", hats_df, SchemaRegistry.load(tmp_path).suites["hats"])
    assert [result.success for result in results] == [
        should_pass for _, should_pass in cases
    ]


@pytest.mark.parametrize(
    "expectation",
    [
        make_expectation("column_values_to_be_increasing", column="id"),
        make_expectation("column_values_to_be_unique", column="id", mostly=0.9),
        make_expectation(
            "column_values_to_be_between", column="id", min_value=0, max_value=None
        ),
        make_expectation(
            "table_columns_to_match_set", column_set=["id"], exact_match=False
        ),
    ],
)
def test_rejects_unsupported_expectations(expectation):
    with pytest.raises(ValueError, match="check"):
        Check.parse(check_from_expectation(expectation))


def test_daily_run_uses_custom_schemas_with_int32_ids_and_timestamp_dates(
    spark, root, tmp_path
):
    def read_schema_with_int32(filename: str) -> str:
        return (
            resources.files("starloom.declarations")
            .joinpath(filename)
            .read_text()
            .replace("BIGINT", "INTEGER")
        )

    gold_schemas = json.loads(read_schema_with_int32("gold.json"))
    daily_partitioning = {
        "type": "DAY",
        "field": FACT_PARTITION_COLUMN,
        "require_filter": True,
    }
    definitions = [
        {
            "table_name": FACT_TABLE,
            "schema": gold_schemas.pop(FACT_TABLE)["columns"],
            "partitioning": daily_partitioning,
        }
    ]
    definitions += [
        {"table_name": name, "schema": table["columns"]}
        for name, table in gold_schemas.items()
    ]
    (tmp_path / "gold.json").write_text(json.dumps(definitions))
    (tmp_path / "silver.json").write_text(
        read_schema_with_int32("silver.json").replace('"DATE"', '"TIMESTAMP"')
    )
    (tmp_path / "source.json").write_text(
        read_schema_with_int32("source.json").replace("DOUBLE", "FLOAT")
    )

    registry = SchemaRegistry.load(tmp_path)
    assert (
        run_day(
            spark, make_source_tables(spark, **ROWS), root, DAY, registry
        ).staged_rows
        == GOLD_ROW_COUNTS
    )
    fact_df = (
        load.open_warehouse(spark, root, registry).current()[FACT_TABLE].read(DAY, DAY)
    )
    assert (
        fact_df.dtypes[0] == ("order_id", "int")
        and rows_of(fact_df, "order_id", "created_at") == [(2, 20250630)] * 2
    )


def test_bundled_suites_match_schemas():
    for name, table in DEFAULT_REGISTRY.source.items():
        assert [
            check.parameters["names"] for check in DEFAULT_REGISTRY.suites[name]
        ] == [table.columns]
    for name, table in DEFAULT_REGISTRY.gold.items():
        assert {check.column for check in DEFAULT_REGISTRY.suites[name]} <= set(
            table.columns
        )
