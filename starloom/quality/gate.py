"""Run check suites and evaluate quality gates."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from starloom.declarations import TableDefinition
from starloom.quality.checks import ROW_CHECK_KINDS, Check
from starloom.session import run_together, create_small_df
from starloom.sources.snapshot import Tables

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The result of one check. Schema checks have no row counts; only ``columns`` checks list mismatched columns."""

    table_name: str
    column_name: str | None
    check_name: str
    success: bool
    row_count: int | None = None
    failed_rows: int | None = None
    column_count: int | None = None
    missing: list[str] | None = None
    unexpected: list[str] | None = None

    def __str__(self) -> str:
        qualified_name = ".".join(filter(None, (self.table_name, self.column_name)))
        if self.failed_rows is not None:
            return f"{qualified_name} {self.check_name}: {self.failed_rows} of {self.row_count} rows fail"
        if self.column_count is not None:
            return f"{qualified_name} {self.check_name}: missing {self.missing}, unexpected {self.unexpected}"
        return f"{qualified_name} {self.check_name}: {'passed' if self.success else 'failed'}"


_CHECK_RESULT_SCHEMA = (
    "table_name string, column_name string, check_name string, success boolean, row_count bigint, "
    "failed_rows bigint, column_count int, missing array<string>, unexpected array<string>"
)


class QualityGateError(ValueError):
    """Raised when at least one check in a quality gate fails."""


@dataclass(frozen=True)
class GateResult:
    """The check results of a quality gate. The gate passes only if every check passes."""

    outcomes: Sequence[CheckResult] = ()

    @classmethod
    def from_json(cls, rows: Iterable[Sequence]) -> GateResult:
        return cls([CheckResult(*row) for row in rows])

    @property
    def failures(self) -> list[CheckResult]:
        return [result for result in self.outcomes if not result.success]

    @property
    def passed(self) -> bool:
        return not self.failures

    def logged(self) -> GateResult:
        """Log a warning for each failed check and return ``self``."""
        for failure in self.failures:
            log.warning("check failed: %s", failure)
        return self

    def require(self) -> None:
        """Raise ``QualityGateError`` unless every check passed."""
        if not self.passed:
            raise QualityGateError("; ".join(map(str, self.failures)))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.outcomes, _CHECK_RESULT_SCHEMA)


def build_schema_checks(table: TableDefinition) -> list[Check]:
    """Build a ``type`` check for every declared column and a ``not_null`` check for each non-nullable one."""
    type_checks = [
        Check("type", field.name, {"types": [field.dataType.simpleString()]})
        for field in table.schema
    ]
    return type_checks + [
        Check("not_null", field.name) for field in table.schema if not field.nullable
    ]


def run_suites(
    spark: SparkSession, tables: Tables, suites: Mapping[str, Sequence[Check]]
) -> GateResult:
    """Run each table's suite. A failed check does not stop the remaining checks."""
    results_by_table = run_together(
        spark, lambda name: run_suite(name, tables[name], suites[name]), tables
    )
    return GateResult(
        [result for results in results_by_table.values() for result in results]
    )


def run_suite(
    table_name: str, df: DataFrame, suite: Sequence[Check]
) -> list[CheckResult]:
    """Run a suite against one table. A check on a missing column fails.

    Schema checks read no data, all row-level checks share one scan, and each ``unique`` check needs its own shuffle.
    """
    dtypes = dict(df.dtypes)
    data_checks = {
        index: check
        for index, check in enumerate(suite)
        if check.column in dtypes and check.kind != "type"
    }
    row_count, failure_counts = (
        _count_failures(df, data_checks) if data_checks else (None, {})
    )

    def build_result(index: int, check: Check) -> CheckResult:
        id_fields = (table_name, check.column, check.kind)
        if check.kind == "columns":
            expected = set(check.parameters["names"])
            missing = sorted(expected - dtypes.keys())
            unexpected = sorted(dtypes.keys() - expected)
            success = not missing and not unexpected
            return CheckResult(
                *id_fields,
                success,
                column_count=len(df.columns),
                missing=missing,
                unexpected=unexpected,
            )
        if check.kind == "type":
            return CheckResult(
                *id_fields, dtypes.get(check.column) in check.parameters["types"]
            )
        if index not in failure_counts:
            return CheckResult(*id_fields, False)
        return CheckResult(
            *id_fields, failure_counts[index] == 0, row_count, failure_counts[index]
        )

    return [build_result(index, check) for index, check in enumerate(suite)]


def _count_failures(
    df: DataFrame, checks: Mapping[int, Check]
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the number of failing rows per check."""
    failure_aggs = {
        index: count_if(check.broken())
        for index, check in checks.items()
        if check.kind in ROW_CHECK_KINDS
    }
    row_count, *counts = df.agg(count("*"), *failure_aggs.values()).first()
    duplicate_counts = {
        index: _count_duplicate_rows(df, check.column)
        for index, check in checks.items()
        if check.kind == "unique"
    }
    return row_count, dict(zip(failure_aggs, counts, strict=True)) | duplicate_counts


def _count_duplicate_rows(df: DataFrame, column: str) -> int:
    """Count rows whose non-null value is not unique. String values are only shuffled if their hashes have duplicates."""
    values = df.select(col(column).alias("value")).where("value IS NOT NULL")

    def count_duplicates(key: Column) -> int:
        return (
            values.groupBy(key)
            .count()
            .where("count > 1")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )

    if values.dtypes == [("value", "string")] and not count_duplicates(
        xxhash64("value")
    ):
        return 0
    return count_duplicates(col("value"))
