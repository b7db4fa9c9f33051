"""Table schemas and data quality check suites, defined in the JSON files next to this module."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from starloom.declarations.interchange import (
    check_from_expectation,
    table_from_definition,
)
from starloom.quality.checks import Check

TYPES = {
    "STRING": StringType(),
    "BOOLEAN": BooleanType(),
    "INTEGER": IntegerType(),
    "BIGINT": LongType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
}
MODES = ("NULLABLE", "REQUIRED")


class SchemaMismatch(ValueError):
    """Raised when the data's columns don't match the declared schema."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, its date partition column, and whether reads require a partition range filter."""

    name: str
    schema: StructType
    partition: str | None = None
    require_range: bool = False

    @classmethod
    def parse(cls, name: str, declaration: Mapping | list) -> TableDefinition:
        """Parse a list of ``{name, type, mode}`` column specs, given directly or under the ``columns`` key."""
        options = (
            {"columns": declaration}
            if isinstance(declaration, list)
            else dict(declaration)
        )
        return cls(
            name,
            StructType(
                [_parse_field(name, column) for column in options.pop("columns")]
            ),
            **options,
        )

    @classmethod
    def of(
        cls, name: str, column_types: Mapping[str, str], partition: str | None = None
    ) -> TableDefinition:
        """Build a definition with nullable columns from a mapping of column names to type names."""
        columns = [
            {"name": column, "type": type_name}
            for column, type_name in column_types.items()
        ]
        return cls.parse(name, {"columns": columns, "partition": partition})

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def definition(self) -> str:
        """The column and partitioning DDL, as written in a CREATE TABLE statement."""
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        return f"({columns})" + (
            f" PARTITIONED BY ({self.partition})" if self.partition else ""
        )

    def require_columns(self, df: DataFrame) -> None:
        missing = sorted(set(self.columns) - set(df.columns))
        if missing:
            raise SchemaMismatch(f"{self.name} lacks the declared columns {missing}")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns by name, in schema order. Values that fail to cast become null."""
        self.require_columns(df)
        return df.selectExpr(
            *(f"{_try_cast_sql(field)} AS `{field.name}`" for field in self.schema)
        )

    def pick(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the declared columns and ``extra_columns`` without casting, so a quality gate can check the types."""
        self.require_columns(df)
        return df.select(*self.columns, *extra_columns)

    def count_unfit(self) -> Column:
        """Return an aggregate that counts the values ``conform`` would fail to cast and set to null."""
        return expr(
            " + ".join(
                f"count(`{field.name}`) - count({_try_cast_sql(field)})"
                for field in self.schema
            )
        )


def _try_cast_sql(field: StructField) -> str:
    return f"TRY_CAST(`{field.name}` AS {field.dataType.simpleString()})"


def _parse_field(table: str, column: Mapping) -> StructField:
    type_name = column["type"].upper()
    mode = column.get("mode", "NULLABLE").upper()
    if type_name not in TYPES or mode not in MODES:
        raise ValueError(
            f"{table}.{column['name']}: type must be one of {list(TYPES)} and mode one of {list(MODES)}"
        )
    return StructField(column["name"], TYPES[type_name], nullable=mode == "NULLABLE")


@dataclass(frozen=True)
class SchemaRegistry:
    """Table definitions for the three layers, plus the check suite for each source and gold table."""

    source: Mapping[str, TableDefinition]
    silver: Mapping[str, TableDefinition]
    gold: Mapping[str, TableDefinition]
    suites: Mapping[str, tuple[Check, ...]]

    @classmethod
    def load(cls, folder: str | Path | None = None) -> SchemaRegistry:
        """Load the bundled files; a file with the same name in ``folder`` overrides the bundled one.

        An expectation suite at ``<folder>/expectations/<table>.json`` replaces that table's checks.
        """
        if folder is not None and not Path(folder).is_dir():
            raise FileNotFoundError(f"no folder of declarations at {folder}")

        def read_json(name: str) -> dict | list:
            has_override = folder is not None and Path(folder, name).is_file()
            base_dir = Path(folder) if has_override else resources.files(__name__)
            return json.loads(base_dir.joinpath(name).read_text(encoding="utf-8"))

        def load_layer(name: str) -> dict[str, TableDefinition]:
            tables = read_json(f"{name}.json")
            if isinstance(tables, list):
                tables = {
                    definition["table_name"]: table_from_definition(definition)
                    for definition in tables
                }
            return {
                table: TableDefinition.parse(table, declaration)
                for table, declaration in tables.items()
            }

        checks = read_json("suites.json")
        for path in Path(folder, "expectations").glob("*.json") if folder else ():
            checks[path.stem] = map(
                check_from_expectation,
                read_json(f"expectations/{path.name}")["expectations"],
            )
        suites = {
            table: tuple(map(Check.parse, check_specs))
            for table, check_specs in checks.items()
        }
        return cls(
            load_layer("source"), load_layer("silver"), load_layer("gold"), suites
        )


DEFAULT_REGISTRY = SchemaRegistry.load()
