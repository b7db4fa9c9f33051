"""Convert external expectation suites and table definitions to this library's declaration format."""

from __future__ import annotations

from collections.abc import Mapping

# Supported expectation types, mapped to their equivalent checks.
EXPECTATIONS = {
    "expect_table_columns_to_match_set": "columns",
    "expect_column_values_to_be_of_type": "type",
    "expect_column_values_to_be_unique": "unique",
    "expect_column_values_to_not_be_null": "not_null",
    "expect_column_values_to_be_between": "between",
    "expect_column_values_to_be_in_set": "in_set",
    "expect_column_values_to_match_regex": "regex",
}
# Expectation kwargs mapped to check parameters, where the names differ.
ARGUMENTS = {
    "column_set": "names",
    "type_": "types",
    "min_value": "low",
    "max_value": "high",
    "value_set": "values",
    "regex": "pattern",
}
# Spark types for each pandas dtype. pandas upcasts integer columns with missing values to float64.
PANDAS_TYPES = {
    "bool": ["boolean"],
    "int32": ["int"],
    "int64": ["bigint"],
    "float32": ["float"],
    "float64": ["double", "int", "bigint"],
    "object": ["string", "date"],
}


def check_from_expectation(expectation: Mapping) -> dict:
    """Convert an ``{expectation_type, kwargs}`` entry to a check. Unsupported entries are rejected, never skipped."""
    expectation_type = expectation["expectation_type"]
    if expectation_type not in EXPECTATIONS:
        raise ValueError(f"no check stands for {expectation_type}")
    parameters = {
        ARGUMENTS.get(name, name): value
        for name, value in expectation["kwargs"].items()
    }
    if parameters.get("exact_match") is True:
        del parameters["exact_match"]
    if "types" in parameters:
        parameters["types"] = PANDAS_TYPES.get(
            parameters["types"], [parameters["types"]]
        )
    if "pattern" in parameters:
        # Expectations match the pattern anywhere in a value, whereas checks require a full match.
        parameters["pattern"] = f"(?s:.*?)(?:{parameters['pattern']})(?s:.*)"
    return {"check": EXPECTATIONS[expectation_type], **parameters}


def table_from_definition(definition: Mapping) -> dict:
    """Convert a ``{table_name, schema, partitioning}`` entry to a table declaration."""
    partitioning = definition.get("partitioning") or {}
    if partitioning.get("type", "DAY") != "DAY":
        raise ValueError(f"{definition['table_name']} can only be partitioned by DAY")
    return {
        "columns": definition["schema"],
        "partition": partitioning.get("field"),
        "require_range": partitioning.get("require_filter", False),
    }
