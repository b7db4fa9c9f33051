"""Passing and failing cases for each data quality check type. All email addresses are synthetic."""

from __future__ import annotations

import math

import pytest

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.quality.checks import Check, broken_checks
from starloom.quality.gate import (
    QualityGateError,
    run_suite,
    run_suites,
    build_schema_checks,
)
from starloom.session import create_small_df
from tests.support import rows_of, make_table_df

USERS = DEFAULT_REGISTRY.gold["dim_users"]
SUITE = DEFAULT_REGISTRY.suites["dim_users"]
VALID_USERS = [
    {
        "user_key": "a",
        "email": "ann@example.com",
        "gender": "F",
        "latitude": 90.0,
        "longitude": -180.0,
    },
    {"user_key": "b"},
]
INVALID_USERS = [
    {"user_key": "c", "email": "ann@example.com\n", "gender": "f"},
    {"user_key": "c", "latitude": 90.5, "longitude": math.nan},
    {"email": "nobody"},
    {},
]


def test_nulls_and_boundary_values_pass(spark):
    result = run_suites(
        spark,
        {"dim_users": make_table_df(spark, USERS, *VALID_USERS)},
        DEFAULT_REGISTRY.suites,
    )
    assert result.passed and len(result.outcomes) == len(SUITE)
    result.require()


def test_invalid_rows_are_counted_and_fail_quality_gate(spark):
    result = run_suites(
        spark,
        {"dim_users": make_table_df(spark, USERS, *VALID_USERS, *INVALID_USERS)},
        DEFAULT_REGISTRY.suites,
    )
    assert rows_of(
        result.to_frame(spark), "column_name", "check_name", "row_count", "failed_rows"
    ) == [
        ("email", "regex", 6, 2),
        ("gender", "in_set", 6, 1),
        ("latitude", "between", 6, 1),
        ("longitude", "between", 6, 1),
        ("user_key", "not_null", 6, 2),
        ("user_key", "unique", 6, 2),
    ]
    with pytest.raises(
        QualityGateError, match="dim_users.email regex: 2 of 6 rows fail"
    ):
        result.require()


def test_failed_check_labels_lists_failures_per_row(spark):
    actual_df = make_table_df(spark, USERS, VALID_USERS[0], INVALID_USERS[0]).select(
        "user_key", broken_checks(SUITE)
    )
    assert rows_of(actual_df) == [("a", []), ("c", ["email:regex", "gender:in_set"])]


def test_empty_table_passes(spark):
    outcomes = run_suite("dim_users", make_table_df(spark, USERS), SUITE)
    assert {
        (outcome.success, outcome.row_count, outcome.failed_rows)
        for outcome in outcomes
    } == {(True, 0, 0)}


def test_columns_check_ignores_order_and_is_case_sensitive(spark):
    suite = [Check.parse({"check": "columns", "names": ["id", "name"]})]
    assert run_suite("t", create_small_df(spark, [], "name int, id string"), suite)[
        0
    ].success
    (outcome,) = run_suite(
        "t", create_small_df(spark, [], "name string, ID int, extra int"), suite
    )
    assert (outcome.success, outcome.missing, outcome.unexpected) == (
        False,
        ["id"],
        ["ID", "extra"],
    )


def test_schema_checks_validate_types_and_required_columns(spark):
    columns = [
        ("id", "BIGINT", "REQUIRED"),
        ("cost", "FLOAT", "NULLABLE"),
        ("name", "STRING", "REQUIRED"),
    ]
    table = TableDefinition.parse(
        "t",
        [
            {"name": name, "type": data_type, "mode": mode}
            for name, data_type, mode in columns
        ],
    )
    outcomes = run_suite(
        "t",
        create_small_df(spark, [(None, 1.0)], "id bigint, cost double"),
        build_schema_checks(table),
    )
    failed_checks = {
        (outcome.column_name, outcome.check_name)
        for outcome in outcomes
        if not outcome.success
    }
    assert failed_checks == {
        ("cost", "type"),
        ("name", "type"),
        ("id", "not_null"),
        ("name", "not_null"),
    }


@pytest.mark.parametrize(
    "declaration",
    [{"check": "sorted", "column": "a"}, {"check": "between", "column": "a"}],
)
def test_invalid_check_definition_is_rejected(declaration):
    with pytest.raises(ValueError, match="check"):
        Check.parse(declaration)
