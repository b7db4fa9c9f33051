"""Helpers for null handling, monetary amounts, string matching and named conditions."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    translate,
    trim,
    when,
)

FLOAT_TYPES = ("float", "double")


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, so that missing values have a single representation."""

    def blank_to_null_sql(name: str, data_type: str) -> str:
        if data_type == "string":
            return f"nullif(`{name}`, '') AS `{name}`"
        return (
            f"if(isnan(`{name}`), NULL, `{name}`) AS `{name}`"
            if data_type in FLOAT_TYPES
            else f"`{name}`"
        )

    return df.selectExpr(
        *(blank_to_null_sql(name, data_type) for name, data_type in df.dtypes)
    )


def finite_or_null(number: Column | str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < math.inf, number)


def to_cents(price: str) -> Column:
    """Convert a 32-bit float price to integer cents, rounding half away from zero. Null or infinite prices become 0.

    Integer sums don't depend on summation order, so they can be ranked and compared reliably.
    """
    unrounded = col(price).cast("double") * 100
    rounded = when(unrounded < 0, ceil(unrounded - 0.5)).otherwise(
        floor(unrounded + 0.5)
    )
    return when(F.abs(unrounded) < math.inf, rounded).otherwise(0)


def sum_cents(price: str) -> Column:
    """Return an aggregate for the exact sum of ``to_cents``. Prices and the total are clamped to the 64-bit range."""
    total = F.sum(to_cents(price).cast("decimal(19)"))
    return greatest(least(total, lit(2**63 - 1)), lit(-(2**63))).cast("bigint")


def null_to_zero(number: Column | str) -> Column:
    return coalesce(number, lit(0))


def normalized(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, keeping the column name. Empty results become null."""
    lowercased = translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
    return when(trim(column) != "", lowercased).alias(column)


def regex_full_match(text: Column, pattern: str) -> Column:
    """Check that the pattern matches the entire string. Anchoring with ``$`` would allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = array(*(when(conditions[name], name) for name in sorted(conditions)))
    return array_compact(names.cast("array<string>"))
