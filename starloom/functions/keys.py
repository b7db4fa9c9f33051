"""Surrogate keys that are deterministic across runs, time zones and Java versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, md5
from pyspark.sql.types import FloatType, StructField, TimestampType

from starloom.functions.times import format_utc_timestamp

# Before version 19, Java formats some floats outside the range 0.001 to 1e7 with extra digits, so those values are
# formatted here: round to 1, 2, ... 9 significant digits, try the nearer candidate first (ties to even), and keep
# the first that round-trips. ``transform(array(x), name -> ...)[0]`` evaluates x once and binds it to a name.
_FLOAT_TO_STRING_SQL = r"""
CASE
  WHEN abs({value}) >= 0.001F AND abs({value}) < 1.0E7F OR {value} = 0.0F OR abs({value}) >= float('Infinity')
    THEN string({value})
  WHEN {value} IS NOT NULL THEN transform(array(format_string('%.16E', abs(double({value})))), exact ->
    transform(array(bigint(replace(left(exact, 18), '.'))), digits ->
      transform(
        filter(
          flatten(transform(
            transform(sequence(16, 8), zeros -> bigint(pow(10, zeros))),
            unit -> if(
              2 * (digits % unit) + (digits DIV unit) % 2 > unit,
              array(digits - digits % unit + unit, digits - digits % unit),
              array(digits - digits % unit, digits - digits % unit + unit)))),
          cut -> float(concat(cut, 'E', int(substr(exact, 20)) - 16)) = abs({value})),
        cut -> concat(
          if({value} < 0, '-', ''),
          regexp_replace(string(cut), '^(.)(.+?)0*$', '$1.$2'),
          'E',
          int(substr(exact, 20)) + length(string(cut)) - 17))[0])[0])[0]
END
"""

_UNPACK_KEY_SQL = """
CASE
  WHEN length({value}) < 16 THEN string({value})
  WHEN length({value}) = 16 THEN lower(hex({value}))
  ELSE string(substr({value}, 2))
END
"""


def float_to_string(column: str) -> Column:
    """Format a 32-bit float as the shortest decimal that round-trips: ``12.0``, ``5.0E-4``, ``1.25E7``."""
    return expr(_FLOAT_TO_STRING_SQL.format(value=f"`{column}`"))


def hashed_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the non-null values of ``columns``, formatted as strings and joined with commas."""
    return md5(concat_ws(",", *(_field_to_string(df.schema[name]) for name in columns)))


def pack_key_sql(key_expr: str) -> str:
    """Return SQL that encodes a string as binary, 16 bytes per hashed key: shuffle compression can't shrink hex digits.

    Other strings of 16 bytes or more get a prefix byte, so distinct strings never collide.
    """
    return (
        f"CASE WHEN octet_length({key_expr}) < 16 THEN binary({key_expr}) "
        f"WHEN octet_length({key_expr}) = 32 AND lower(hex(unhex({key_expr}))) = {key_expr} THEN unhex({key_expr}) "
        f"ELSE concat(X'00', binary({key_expr})) END"
    )


def pack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode the given string columns with ``pack_key_sql`` to reduce shuffle size."""
    return df.withColumns({name: expr(pack_key_sql(f"`{name}`")) for name in columns})


def unpack_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode columns encoded by ``pack_keys`` back to strings."""
    return df.withColumns(
        {name: expr(_UNPACK_KEY_SQL.format(value=f"`{name}`")) for name in columns}
    )


def _field_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, FloatType):
        return float_to_string(field.name)
    if isinstance(field.dataType, TimestampType):
        return format_utc_timestamp(field.name)
    return col(field.name).cast("string")
