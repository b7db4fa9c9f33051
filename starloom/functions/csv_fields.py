"""Strict parsing of individual CSV records.

Spark's ``from_csv`` repairs malformed quoting, trims numbers and parses timestamps leniently. These functions
validate ingested records instead: anything malformed becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from starloom.functions.values import finite_or_null, regex_full_match

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIME = _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?: UTC|[+-][0-9]{2}:[0-9]{2})"


def split_record(record: Column) -> Column:
    """Split a record into fields, preserving their quotes. Return null if the quoting is malformed."""
    terminated = concat(record, lit(","))
    return when(~record.contains('"'), split(record, ",")).when(
        regex_full_match(terminated, f"(?:(?:{_FIELD}),)*+"),
        regexp_extract_all(terminated, lit(rf"\G({_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if the field is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as the SQL type ``data_type``, or return null if invalid. Timestamps without a time zone are UTC."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return when(regex_full_match(text, _INTEGER), text.try_cast(data_type))
    if data_type in ("float", "double"):
        return when(
            regex_full_match(text, _DECIMAL), finite_or_null(text.try_cast(data_type))
        )
    if data_type == "date":
        return when(regex_full_match(text, _DATE), text.try_cast(data_type))
    if data_type == "timestamp":
        zoned_text = when(regex_full_match(text, _LOCAL_TIME + _ZONE), text)
        return zoned_text.when(
            regex_full_match(text, _LOCAL_TIME), concat(text, lit("Z"))
        ).try_cast(data_type)
    raise ValueError(f"landed records cannot hold values of type {data_type}")
