"""Gold layer: model the silver tables as a sales fact table and three dimensions, linked by hashed surrogate keys.

By default a key hashes all attributes of its row, so a changed product, user or center gets a new key and the
warehouse keeps both versions. With ``stable_keys`` only the id is hashed, and a change updates the row in place.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date
from pyspark.sql.types import StructType

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry, TableDefinition
from starloom.functions.keys import hashed_key, pack_keys, unpack_keys
from starloom.functions.times import date_key
from starloom.operators.joins import lookup_join
from starloom.sources.snapshot import Tables

FACT_TABLE = "fact_order_items"
FACT_PARTITION_COLUMN = "created_at_partition"


@dataclass(frozen=True)
class Dimension:
    """A dimension, its silver source table, and the ordered columns hashed into its surrogate key (natural key first)."""

    name: str
    silver: str
    key: str
    hashed: tuple[str, ...]

    @property
    def id(self) -> str:
        return self.hashed[0]

    def keyed(self, df: DataFrame, stable_keys: bool = False) -> DataFrame:
        """Add the surrogate key column to the silver rows."""
        return df.withColumn(
            self.key, hashed_key(df, [self.id] if stable_keys else self.hashed)
        )

    def keys(self, df: DataFrame, stable_keys: bool = False) -> DataFrame:
        """Return the natural key and surrogate key of each silver row."""
        return self.keyed(df, stable_keys).select(self.id, self.key)

    def build(
        self,
        df: DataFrame,
        stable_keys: bool = False,
        registry: SchemaRegistry = DEFAULT_REGISTRY,
    ) -> DataFrame:
        """Build the dimension table from silver rows. Its declared schema may include any silver column."""
        return registry.gold[self.name].pick(self.keyed(df, stable_keys))


# Changing one of these column lists, or its order, changes every key in the warehouse.
PRODUCTS = Dimension(
    "dim_products",
    "products",
    "product_key",
    (
        "product_id",
        "cost",
        "category",
        "name",
        "brand",
        "department",
        "sku",
        "distribution_center_id",
    ),
)
USERS = Dimension(
    "dim_users",
    "users",
    "user_key",
    (
        "user_id",
        "email",
        "age",
        "gender",
        "state",
        "street_address",
        "postal_code",
        "city",
        "country",
        "latitude",
        "longitude",
        "traffic_source",
        "created_at",
        "username",
    ),
)
CENTERS = Dimension(
    "dim_distributions",
    "distribution_centers",
    "distribution_center_key",
    ("distribution_center_id", "name", "latitude", "longitude"),
)
DIMENSIONS = (PRODUCTS, USERS, CENTERS)


@dataclass(frozen=True)
class FactLookups:
    """Narrow lookup tables joined to order lines: surrogate keys and cost per product, and surrogate key per user."""

    products: DataFrame
    users: DataFrame

    @classmethod
    def of(cls, silver: Tables, stable_keys: bool = False) -> FactLookups:
        products = build_product_lookup(
            silver[PRODUCTS.silver], silver[CENTERS.silver], stable_keys
        )
        return cls(products, USERS.keys(silver[USERS.silver], stable_keys))


def build_product_lookup(
    products: DataFrame, centers: DataFrame, stable_keys: bool = False
) -> DataFrame:
    """Return each product's key, center key and cost. Joining centers here avoids an extra shuffle of the order lines."""
    joined = lookup_join(
        PRODUCTS.keyed(products, stable_keys),
        CENTERS.keys(centers, stable_keys),
        CENTERS.id,
    )
    return joined.select(PRODUCTS.id, PRODUCTS.key, CENTERS.key, "cost")


def with_line_ids(registry: SchemaRegistry) -> SchemaRegistry:
    """Return a registry whose fact schema includes ``product_id``, to identify lines regardless of surrogate keys."""
    table = registry.gold[FACT_TABLE]
    if PRODUCTS.id in table.columns:
        return registry
    schema = StructType(
        [*table.schema, registry.silver["order_items"].schema[PRODUCTS.id]]
    )
    return replace(
        registry, gold={**registry.gold, FACT_TABLE: replace(table, schema=schema)}
    )


def tables(
    silver: Tables,
    stable_keys: bool = False,
    registry: SchemaRegistry = DEFAULT_REGISTRY,
) -> dict[str, DataFrame]:
    """Build the four gold tables with their declared columns."""
    dimensions = {
        dim.name: dim.build(silver[dim.silver], stable_keys, registry)
        for dim in DIMENSIONS
    }
    return {
        FACT_TABLE: fact(
            silver["order_items"],
            FactLookups.of(silver, stable_keys),
            registry.gold[FACT_TABLE],
        ),
        **dimensions,
    }


def fact(
    lines: DataFrame,
    lookups: FactLookups,
    table: TableDefinition = DEFAULT_REGISTRY.gold[FACT_TABLE],
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Build one fact row per order line; unmatched keys are null. ``keep`` lists extra line columns to retain."""
    users = pack_keys(lookups.users, [USERS.key])
    products = pack_keys(lookups.products, [PRODUCTS.key])
    facts = fact_without_buyer(lookup_join(lines, users, USERS.id), products)
    return table.pick(unpack_keys(facts, [USERS.key, PRODUCTS.key]), *keep)


def fact_without_buyer(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich order lines with date keys, totals and product columns. ``products`` has one row and a cost per product."""
    return with_totals(with_date_keys(lookup_join(lines, products, PRODUCTS.id)))


def with_date_keys(lines: DataFrame) -> DataFrame:
    """Convert date columns to date dimension keys, and keep the order date as the partition column."""
    date_keys = {
        name: date_key(name)
        for name in ("created_at", "shipped_at", "delivered_at", "returned_at")
    }
    return lines.withColumns(
        {FACT_PARTITION_COLUMN: to_date("created_at"), **date_keys}
    )


def with_totals(lines: DataFrame) -> DataFrame:
    """Add total cost, total sale price and profit as 32-bit floats. ``lines`` must have a ``cost`` column."""
    totals = {
        f"total_{amount}": expr(f"float(double({amount}) * item_quantity)")
        for amount in ("cost", "sale_price")
    }
    return lines.withColumns(totals).withColumn(
        "profit", col("total_sale_price") - col("total_cost")
    )
