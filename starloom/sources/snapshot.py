"""Read the shop's five source tables from a directory of Parquet files or from a catalog."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import SchemaRegistry
from starloom.sources import files

# Maps each source table name to its file name, without the prefix or extension.
STORED_NAMES = {
    "orders": "orders",
    "order_items": "order_items",
    "products": "products",
    "users": "users",
    "distribution_centers": "centers",
}

Tables = Mapping[str, DataFrame]


class Snapshot(Mapping):
    """A lazily loaded mapping of source tables by name. Interchangeable with a dict of the five DataFrames."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str,
        prefix: str = "",
        registry: SchemaRegistry | None = None,
    ) -> Snapshot:
        """Create a snapshot from ``<folder>/<prefix><name>.parquet``. Infer schemas unless ``registry`` is given."""

        def open_table(name: str) -> DataFrame:
            reader = (
                spark.read.schema(registry.source[name].schema)
                if registry
                else spark.read
            )
            return reader.parquet(
                files.join(folder, f"{prefix}{STORED_NAMES[name]}.parquet")
            )

        return cls(open_table)

    @classmethod
    def in_catalog(cls, spark: SparkSession, namespace: str) -> Snapshot:
        """Create a snapshot from the ``<namespace>.<name>`` tables in any catalog available to the session."""
        return cls(lambda name: spark.read.table(f"{namespace}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in STORED_NAMES:
            raise KeyError(name)
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(STORED_NAMES)

    def __len__(self) -> int:
        return len(STORED_NAMES)
