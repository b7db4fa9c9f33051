"""Data quality check types that can be declared in a suite."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from starloom.functions.values import regex_full_match, true_condition_names

# Required parameters for each check type.
PARAMETERS = {
    "columns": {"names"},
    "type": {"column", "types"},
    "unique": {"column"},
    "not_null": {"column"},
    "between": {"column", "low", "high"},
    "in_set": {"column", "values"},
    "regex": {"column", "pattern"},
}
# Check types that are evaluated on each row independently.
ROW_CHECK_KINDS = ("not_null", "between", "in_set", "regex")


@dataclass(frozen=True)
class Check:
    """A validation rule for a single column or for a table's set of columns."""

    kind: str
    column: str | None = None
    parameters: Mapping = field(default_factory=dict)

    @classmethod
    def parse(cls, config: Mapping) -> Check:
        """Parse a check config such as ``{"check": "between", "column": "latitude", "low": -90, "high": 90}``."""
        parameters = dict(config)
        kind = parameters.pop("check", None)
        if kind not in PARAMETERS:
            raise ValueError(f"unknown check {kind!r}; known are {list(PARAMETERS)}")
        if parameters.keys() != PARAMETERS[kind] or None in parameters.values():
            raise ValueError(
                f"a {kind} check takes values for {sorted(PARAMETERS[kind])}, not {parameters}"
            )
        return cls(kind, parameters.pop("column", None), parameters)

    @property
    def label(self) -> str:
        return f"{self.column}:{self.kind}"

    def broken(self) -> Column:
        """Return a non-null boolean column that is true for failing rows. Null values only fail ``not_null``."""
        value = col(self.column)
        if self.kind == "not_null":
            is_valid = value.isNotNull()
        elif self.kind == "between":
            in_range = value.try_cast("double").between(
                self.parameters["low"], self.parameters["high"]
            )
            is_valid = value.isNull() | in_range.eqNullSafe(True)
        elif self.kind == "in_set":
            is_valid = value.cast("string").isin(
                [lit(allowed).cast("string") for allowed in self.parameters["values"]]
            )
        elif self.kind == "regex":
            is_valid = regex_full_match(
                value.cast("string"), self.parameters["pattern"]
            )
        else:
            raise ValueError(f"a {self.kind} check is not about single rows")
        return is_valid.eqNullSafe(False)


def get_row_checks(suite: Iterable[Check]) -> list[Check]:
    return [check for check in suite if check.kind in ROW_CHECK_KINDS]


def any_check_failed(suite: Iterable[Check]) -> Column:
    """Return whether a row fails any of the suite's row-level checks."""
    any_failed = lit(False)
    for check in get_row_checks(suite):
        any_failed |= check.broken()
    return any_failed


def broken_checks(suite: Iterable[Check]) -> Column:
    """Return the sorted labels (e.g. ``email:regex``) of the row-level checks that a row fails."""
    checks = get_row_checks(suite)
    labels = {check.label for check in checks}
    return true_condition_names(
        {
            label: any_check_failed(c for c in checks if c.label == label)
            for label in labels
        }
    )


def failed_column_names(suite: Iterable[Check]) -> Column:
    """Return the sorted names of the columns for which a row fails a check."""
    checks = get_row_checks(suite)
    columns = {check.column for check in checks}
    return true_condition_names(
        {
            column: any_check_failed(c for c in checks if c.column == column)
            for column in columns
        }
    )
