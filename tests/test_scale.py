"""Test behaviour at cluster scale: skew handling, scan pruning, cross join avoidance and task retries."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, lit, spark_partition_id

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs import load
from starloom.operators import baskets
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.running import running_totals
from starloom.plans import extracts, merge_rules
from starloom.plans.gold import FACT_TABLE, FACT_PARTITION_COLUMN
from starloom.plans.shop import ShopTables
from starloom.queries import analytics, audits, dataset, raw_zone, star
from starloom.session import create_small_df
from starloom.sources import parquet
from starloom.sources.scratch import stored
from starloom.sources.staging import Staging
from tests.support import measured, rows_of, settings

# Simulate cluster scale on small data: disable automatic broadcast joins and treat a few kilobytes as a large partition.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 90_000


def generate_table(spark, name: str, count: int, **column_exprs: str) -> DataFrame:
    """Materialize a source or gold table from SQL expressions over the row number ``n``; other columns are null."""
    table = {**DEFAULT_REGISTRY.source, **DEFAULT_REGISTRY.gold}[name]
    range_df = spark.range(count, numPartitions=16).toDF("n")
    return stored(
        table.conform(
            range_df.selectExpr(
                *(f"{column_exprs.get(c, 'NULL')} AS {c}" for c in table.columns)
            )
        )
    )


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_sizes = Counter(
        df.select(spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def plan(spark, capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    ("hot", "table"), [("order_id", "lines"), ("product_id", "fact")]
)
def test_skewed_join_key_is_split_across_tasks(spark, hot, table):
    id_exprs = dict.fromkeys(("id", "order_id", "product_id", "user_id"), "n") | {
        hot: "if(n % 3 = 0, 0, n)"
    }
    source_tables = {
        "order_items": generate_table(
            spark, "order_items", ROW_COUNT, **id_exprs, status="md5(string(n))"
        ),
        "orders": generate_table(spark, "orders", ROW_COUNT, order_id="n"),
        **{
            name: generate_table(spark, name, 1000, id="n")
            for name in ("products", "users", "distribution_centers")
        },
    }
    with settings(spark, LARGE_SCALE_CONF):
        assert get_max_task_share(getattr(ShopTables(source_tables), table)) < 0.1


def test_lookup_join_handles_skew_between_aggregations_on_join_key(spark, plan):
    range_df = spark.range(ROW_COUNT, numPartitions=16)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with settings(spark, LARGE_SCALE_CONF):
        joined_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("text"), F.max("count"))
        )
        joined_df.toArrow()
    assert "skew=true" in plan(joined_df)


def test_partitioned_write_splits_only_skewed_partitions(spark, root):
    day_expr = "date_from_unix_date(int(if(id % 3 = 0, 0, 1 + id % 100))) AS day"
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"},
    ):
        parquet.write(
            spark.range(ROW_COUNT, numPartitions=16).selectExpr(
                "md5(string(id)) AS text", day_expr
            ),
            root,
            "day",
        )
    file_counts = Counter(path.parent.name for path in Path(root).rglob("*.parquet"))
    assert file_counts["day=1970-01-01"] >= 3
    # Only the days that hash to the skewed day's shuffle partition are split along with it.
    partition_by_day = dict(
        rows_of(
            parquet.read(spark, root)
            .selectExpr("string(day)", "pmod(hash(day), 32)")
            .distinct()
        )
    )
    assert {
        file_counts[f"day={day}"]
        for day in partition_by_day
        if partition_by_day[day] != partition_by_day["1970-01-01"]
    } == {1}


def test_staging_splits_skewed_partition(spark, root):
    day_expr = "date_from_unix_date(int(if(n % 3 = 0, 0, 1 + n % 20)))"
    fact_df = generate_table(
        spark,
        FACT_TABLE,
        ROW_COUNT,
        status="md5(string(n))",
        **{FACT_PARTITION_COLUMN: day_expr},
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"},
    ):
        assert (
            Staging(spark, root, DEFAULT_REGISTRY.gold).load(FACT_TABLE, fact_df)
            == ROW_COUNT
        )
    assert len(list(Path(root).rglob("*=1970-01-01/*.parquet"))) >= 3


def test_merge_reads_all_columns_only_for_changed_partition(spark, root):
    column_exprs = {
        "order_id": "n",
        "product_key": "'p'",
        FACT_PARTITION_COLUMN: "date_add(DATE '2025-01-01', int(n % 30))",
    }
    table = load.merge(
        load.open_warehouse(spark, root),
        {FACT_TABLE: generate_table(spark, FACT_TABLE, 3000, **column_exprs)},
    ).version[FACT_TABLE]
    source_df = generate_table(
        spark, FACT_TABLE, 3000, **column_exprs, status="if(n = 7, 'Returned', NULL)"
    )
    with settings(spark, LARGE_SCALE_CONF):
        changes_df = table.merge_changes(source_df, merge_rules.cutoff_fact_rule())
        with measured(spark) as metrics:
            assert rows_of(changes_df, "action") == [("update",)]
    assert (
        max(row_count for operator, row_count in metrics if operator == "Exchange") == 1
    )


@pytest.mark.parametrize(
    "rule", [merge_rules.cutoff_fact_rule(), merge_rules.idempotent_fact_rule()]
)
def test_merge_splits_large_order_with_null_product_keys_across_tasks(
    spark, root, rule
):
    column_exprs = {
        "order_id": "if(n % 3 = 0, 0, n)",
        "product_key": "if(n % 3 = 0, NULL, 'p')",
    }
    column_exprs[FACT_PARTITION_COLUMN] = "DATE '2025-01-01'"
    warehouse = load.open_warehouse(spark, root)
    table = load.merge(
        warehouse, {FACT_TABLE: generate_table(spark, FACT_TABLE, 3, **column_exprs)}
    ).version[FACT_TABLE]
    source_df = generate_table(
        spark, FACT_TABLE, ROW_COUNT, **column_exprs, status="md5(string(n))"
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert get_max_task_share(table.merge_changes(source_df, rule)) < 0.1
        counts = table.merge(source_df, rule).total
    assert (counts.inserted, counts.updated, counts.deleted) == (
        ROW_COUNT - 2,
        2,
        1 if rule.replace_by else 0,
    )


def generate_basket_matrix(shape: str) -> np.ndarray:
    """Return a boolean incidence matrix with one row per basket and one column per item."""
    rng = random.Random(0)
    if shape == "disjoint":
        return np.repeat(np.eye(6, dtype=bool), 500, axis=1)
    if shape == "overlapping":
        return np.random.default_rng(0).random((12, 2400)) < 0.5
    # Each item in the last basket also appears in two of the twelve larger baskets, which share all other items.
    incidence = np.zeros((13, 2200), bool)
    for item in range(1000):
        incidence[[12, *rng.sample(range(12), 2)], item] = True
    incidence[:12, 1000:] = True
    return incidence


@pytest.mark.parametrize(
    ("shape", "min_baskets"), [("disjoint", 2), ("overlapping", 9), ("covered", 3)]
)
def test_large_basket_counts_are_exact_without_pair_explosion(
    spark, shape, min_baskets
):
    incidence = generate_basket_matrix(shape)
    cooccurrence = incidence.T.astype(np.float32) @ incidence
    lines_df = stored(
        create_small_df(
            spark, np.argwhere(incidence).tolist(), "basket bigint, item bigint"
        )
    )
    pairs = np.argwhere(np.triu(cooccurrence, 1) >= min_baskets)

    with measured(spark) as metrics:
        result_df = baskets.find_frequent_itemsets(lines_df, min_baskets, max_size=2)[1]
    totals = result_df.selectExpr(
        "count(*)", "nvl(sum((items[0] + 7 * items[1]) * baskets), 0)"
    ).first()
    assert tuple(totals) == (
        len(pairs),
        (pairs @ [1, 7]) @ cooccurrence[tuple(pairs.T)].astype(int),
    )
    assert max(row_count for _, row_count in metrics) <= max(
        len(pairs), 3 * incidence.sum()
    )

    with measured(spark) as metrics:
        neighbours = rows_of(
            baskets.count_neighbours(baskets.with_basket_sizes(lines_df))
        )
    assert neighbours == [
        (item, count - 1)
        for item, count in enumerate((cooccurrence > 0).sum(axis=1))
        if count > 1
    ]
    assert (
        max(row_count for _, row_count in metrics)
        <= 15 * incidence.sum()
        < (incidence.sum(axis=1) ** 2).sum() / 30
    )


def test_huge_basket_pairs_are_never_enumerated(spark):
    """The 300,000 items in the first basket alone would produce 45 billion pairs."""
    basket_dfs = [
        spark.range(300_000),
        spark.range(200_000, 300_000),
        spark.range(2),
        spark.range(2),
    ]
    lines_df = union_all(
        items_df.selectExpr(f"{n}L AS basket", "id AS item")
        for n, items_df in enumerate(basket_dfs)
    )
    assert rows_of(baskets.find_frequent_itemsets(lines_df, 3, max_size=2)[1]) == [
        ([0, 1], 3)
    ]
    neighbours_df = baskets.count_neighbours(
        stored(baskets.with_basket_sizes(lines_df))
    )
    assert rows_of(neighbours_df.groupBy("neighbours").count()) == [(299_999, 300_000)]


def test_counts_and_ranks_are_exact_when_every_task_fails_once(spark, root):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    df = spark.range(1000, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    assert parquet.write(df, root) == parquet.read(spark, root).count() == 1000
    ranked_df, _ = running_totals(df, [asc("id")], {"position": lit(1)})
    assert rows_of(ranked_df) == [(n, n + 1) for n in range(1000)]


def test_date_filter_is_pushed_down_to_scan(spark, datasets, plan):
    orders_df = extracts.extract_orders_and_items(
        dataset.source(spark, datasets["plain"]), date(2025, 6, 30)
    )["orders"]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_at.*LessThan\(created_at",
        plan(orders_df),
    )


def test_silver_order_items_prunes_unused_columns(spark, datasets, plan):
    schemas = re.findall(
        r"ReadSchema: (.*)", plan(star.silver_order_items(spark, datasets["plain"]))
    )
    assert (
        len(schemas) == 2 and "struct<order_id:bigint,created_at:timestamp>" in schemas
    )
    assert not any("inventory_item_id" in schema for schema in schemas)


@pytest.mark.parametrize(
    "query",
    [
        star.fact_order_items,
        raw_zone.csv_read_products_by_header,
        audits.duplicate_key_report,
        analytics.profit_by_month_category,
        analytics.sales_calendar_subtotals,
        analytics.top_products_per_category,
        analytics.product_abc_classes,
        analytics.shipping_distance_by_lane,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, datasets, plan, query
):
    with settings(spark, LARGE_SCALE_CONF):
        physical_plan = plan(query(spark, datasets["plain"]))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", physical_plan)


def test_nearest_center_uses_arrow_udf_without_join_for_few_centers(
    spark, datasets, plan
):
    physical_plan = plan(analytics.nearest_center_per_user(spark, datasets["plain"]))
    assert len(re.findall(r"\) ArrowEvalPython", physical_plan)) == 1
    assert not re.search(
        "Join|Cartesian|SinglePartition|BatchEvalPython", physical_plan
    )
