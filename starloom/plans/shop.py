"""Build all layers from one source snapshot without writing intermediate files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from starloom.plans import gold, silver
from starloom.sources.snapshot import Tables


class ShopTables:
    """Lazy plans for a snapshot's silver and gold tables, each built from the source tables on first access."""

    def __init__(self, source: Tables, bulk: bool = False):
        self.source = source
        self.bulk = bulk

    @cached_property
    def orders(self) -> DataFrame:
        return silver.deduplicate_orders(self.source["orders"])

    @cached_property
    def lines(self) -> DataFrame:
        return silver.build_order_lines(
            self.source["order_items"], self.orders, bulk=self.bulk
        )

    @cached_property
    def products(self) -> DataFrame:
        return silver.products(self.source["products"], self.bulk)

    @cached_property
    def users(self) -> DataFrame:
        return silver.users(self.source["users"], self.bulk)

    @cached_property
    def centers(self) -> DataFrame:
        return silver.centers(self.source["distribution_centers"])

    @cached_property
    def fact_keys(self) -> gold.FactLookups:
        return gold.FactLookups.of(
            {dim.silver: self.entities(dim) for dim in gold.DIMENSIONS}
        )

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact(self.lines, self.fact_keys)

    @cached_property
    def fact_without_buyer(self) -> DataFrame:
        """Fact rows without the user key, so reports that don't need it can skip the join to users."""
        return gold.fact_without_buyer(
            self.lines, gold.build_product_lookup(self.products, self.centers)
        )

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        """The four gold tables, keyed by name."""
        return {
            gold.FACT_TABLE: self.fact,
            **{dim.name: self.dimension(dim) for dim in gold.DIMENSIONS},
        }

    def entities(self, dimension: gold.Dimension) -> DataFrame:
        """Return the silver source table for a dimension."""
        if dimension == gold.PRODUCTS:
            return self.products
        return self.users if dimension == gold.USERS else self.centers

    def dimension(
        self, dimension: gold.Dimension, stable_keys: bool = False
    ) -> DataFrame:
        return dimension.build(self.entities(dimension), stable_keys)
