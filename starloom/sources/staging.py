"""Staging tables that hold a run's gold tables, conformed to their declared schemas, before the merge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import TableDefinition
from starloom.sources import files, parquet, zones

PREFIX = "staging_"


class Staging:
    """Manages the ``staging_<name>`` tables of one run. Each run has its own directory, allowing concurrent runs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, TableDefinition],
        run_id: str | None = None,
    ):
        self.tables = tables
        self._spark = spark
        self._folder = files.ManagedFolder(spark, zones.staging_folder(root), run_id)

    def load(self, name: str, df: DataFrame) -> int:
        """Overwrite a staging table with the declared columns of ``df`` and return the number of rows loaded."""
        table = self.tables[name]
        return parquet.write(table.conform(df), self._path(name), table.partition)

    def read(self, name: str) -> DataFrame:
        table = self.tables[name]
        return parquet.read(self._spark, self._path(name), table.schema).select(
            *table.columns
        )

    def names(self) -> list[str]:
        """Return the names of the existing staging tables."""
        return files.list_folder(self._spark, self._folder.path)

    def drop(self) -> None:
        """Drop this run's staging tables, if there are any."""
        self._folder.remove()

    def _path(self, name: str) -> str:
        return files.join(self._folder.path, PREFIX + name)
