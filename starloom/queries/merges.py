"""Queries that upsert the latest snapshot into warehouse tables loaded from the earlier snapshot."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs import history, load
from starloom.operators import changes
from starloom.plans import gold, merge_rules, silver
from starloom.plans.shop import ShopTables
from starloom.queries import dataset
from starloom.queries.dataset import EARLIER_DAY, LATEST_DAY
from starloom.session import run_together, scoped_settings
from starloom.sources.scratch import stored
from starloom.sources.warehouse import Warehouse

# Maps snapshot diff actions to merge outcomes. The merge never deletes, so rows missing from the source are retained.
_MERGE_ACTIONS = {
    changes.INSERT: "inserted",
    changes.UPDATE: "updated",
    changes.DELETE: "retained",
}


def upsert_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact table using the standard merge rule and return the result."""
    warehouse, source = prepare_fact_merge(spark, data_dir)
    return (
        load.merge(warehouse, {gold.FACT_TABLE: source}).version[gold.FACT_TABLE].scan()
    )


def upsert_fact_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the same snapshot twice with the idempotent rule and return the fact table. The second merge is a no-op."""
    warehouse, source = prepare_fact_merge(spark, data_dir)
    rules = merge_rules.star_rules(merge_rules.idempotent_fact_rule())
    load.merge(warehouse, {gold.FACT_TABLE: source}, rules)
    return (
        load.merge(warehouse, {gold.FACT_TABLE: source}, rules)
        .version[gold.FACT_TABLE]
        .scan()
    )


def upsert_changed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard merge's changes per modified date partition. Other partitions are not rewritten."""
    warehouse, source = prepare_fact_merge(spark, data_dir)
    return load.get_partition_changes(
        load.merge(warehouse, {gold.FACT_TABLE: source}), gold.FACT_TABLE
    )


def upsert_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the product dimension. A changed product has one row per version."""
    return _merge_dimension(spark, data_dir, gold.PRODUCTS)


def upsert_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the user dimension. A changed user has one row per version."""
    return _merge_dimension(spark, data_dir, gold.USERS)


def upsert_dim_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return the distribution center dimension. Closed centers are retained."""
    return _merge_dimension(spark, data_dir, gold.CENTERS)


def upsert_users_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension on stable surrogate keys and return it with each row's merge ``action``."""
    dim = gold.USERS
    warehouse, source = _prepare_merge(
        spark, data_dir, dim.name, lambda shop: shop.dimension(dim, stable_keys=True)
    )
    target = warehouse.current()[dim.name].read()
    merged = load.merge(warehouse, {dim.name: source}).version[dim.name].read()
    diff_actions = changes.diff_snapshots(target, source, [dim.key]).select(
        coalesce("after", "before")[dim.key], "action"
    )
    merge_actions = diff_actions.toDF(dim.key, "action").replace(
        _MERGE_ACTIONS, subset="action"
    )
    return merged.join(merge_actions, dim.key, "left").fillna("unchanged", "action")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its validity date range (SCD Type 2)."""
    root = dataset.create_temp_root(spark)
    for day in (EARLIER_DAY, LATEST_DAY):
        history.update_product_history(
            spark, dataset.load_shop(spark, data_dir, day).products, root, day
        )
    return history.read_product_history(spark, root)


def fact_date_range_read(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 4, 1),
    last: date = LATEST_DAY,
) -> DataFrame:
    """Write the latest fact table partitioned by day and read back a date range."""
    return (
        _create_warehouse(gold.FACT_TABLE, dataset.load_shop(spark, data_dir).fact)
        .current()[gold.FACT_TABLE]
        .read(first, last)
    )


def create_earlier_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing only the fact table, loaded from the earlier snapshot."""
    with scoped_settings(spark, silver.BULK_SETTINGS):
        return _create_warehouse(
            gold.FACT_TABLE,
            dataset.load_shop(spark, data_dir, EARLIER_DAY, bulk=True).fact,
        )


def prepare_fact_merge(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    """Return a new warehouse with the earlier fact table, and the latest one materialized as the merge source."""
    return _prepare_merge(spark, data_dir, gold.FACT_TABLE, lambda shop: shop.fact)


def _prepare_merge(
    spark: SparkSession,
    data_dir: str,
    name: str,
    build: Callable[[ShopTables], DataFrame],
) -> tuple[Warehouse, DataFrame]:
    def prepare_snapshot(day: date) -> Warehouse | DataFrame:
        df = build(dataset.load_shop(spark, data_dir, day, bulk=True))
        return (
            _create_warehouse(name, df)
            if day == EARLIER_DAY
            else stored(df, compact=True)
        )

    with scoped_settings(spark, silver.BULK_SETTINGS):
        merge_inputs = run_together(spark, prepare_snapshot, (EARLIER_DAY, LATEST_DAY))
    return merge_inputs[EARLIER_DAY], merge_inputs[LATEST_DAY]


def _create_warehouse(name: str, rows: DataFrame) -> Warehouse:
    table = DEFAULT_REGISTRY.gold[name]
    warehouse = Warehouse(
        rows.sparkSession, dataset.create_temp_root(rows.sparkSession), [table]
    )
    load.merge(warehouse, {name: rows})
    return warehouse


def _merge_dimension(
    spark: SparkSession, data_dir: str, dimension: gold.Dimension
) -> DataFrame:
    warehouse, source = _prepare_merge(
        spark, data_dir, dimension.name, lambda shop: shop.dimension(dimension)
    )
    return (
        load.merge(warehouse, {dimension.name: source}).version[dimension.name].read()
    )
