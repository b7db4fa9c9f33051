"""Tests for job shuffle and output volume, and that shuffle optimizations preserve results. All users and keys are synthetic."""

from __future__ import annotations

import gzip
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starloom.declarations import DEFAULT_REGISTRY
from starloom.functions import keys
from starloom.jobs import clean, erase, extract, load, model
from starloom.jobs.daily import RunOptions, run_day
from starloom.jobs.validate import OnFailure
from starloom.models import recommend
from starloom.operators import merge, sieve
from starloom.operators.joins import lookup_join
from starloom.plans import extracts, gold, merge_rules, silver
from starloom.plans.gold import FACT_TABLE, FACT_PARTITION_COLUMN
from starloom.plans.shop import ShopTables
from starloom.quality import gate, warehouse_audits
from starloom.quality.checks import Check
from starloom.session import create_small_df
from starloom.sources import files, parquet
from starloom.sources.scratch import stored
from starloom.sources.zones import DayZones
from tests.small_shop import DAY, ROWS
from tests.support import measured, rows_of, settings, make_source_tables, make_table_df
from tests.test_scale import (
    LARGE_SCALE_CONF,
    ROW_COUNT,
    generate_table,
    get_max_task_share,
)

COUNT = 3000
FACT_COLUMN_EXPRS = {
    "order_id": "n",
    "product_key": "md5(string(n))",
    "user_key": "md5(string(-n))",
    FACT_PARTITION_COLUMN: "date_add(DATE '2025-01-01', int(n % 3))",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_fact_table(spark, **columns: str) -> DataFrame:
    return generate_table(spark, FACT_TABLE, COUNT, **(FACT_COLUMN_EXPRS | columns))


def count_full_shuffles(spark, action: Callable) -> tuple[int, object]:
    """Run ``action`` and return the number of shuffles exceeding ``COUNT / 2`` rows, along with its result."""
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        result = action()
    return (
        sum(
            operator == "Exchange" and row_count > COUNT / 2
            for operator, row_count in metrics
        ),
        result,
    )


def measure_shuffle_bytes(spark, action: Callable) -> int:
    sc = spark.sparkContext
    job_group = files.unique_name()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, NO_BROADCAST_CONF):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.fixture
def warehouse(spark, root):
    return load.merge(
        load.open_warehouse(spark, root), {FACT_TABLE: generate_fact_table(spark)}
    ).version.warehouse


def test_key_packing_halves_hash_size_and_round_trips_any_string(spark):
    values = [
        None,
        "",
        "0f" * 16,
        "0F" * 16,
        "\x0f" * 16,
        "x" * 15,
        "\0" + "x" * 15,
        "g" * 32,
        "é" * 8,
        "é" * 16,
    ]
    df = create_small_df(spark, zip(values), "text string")
    packed_df = keys.pack_keys(df, ["text"])
    assert (b"\x0f" * 16,) in rows_of(
        packed_df
    ) and packed_df.distinct().count() == len(values)
    assert rows_of(keys.unpack_keys(packed_df, ["text"])) == rows_of(df)


def test_hashed_keys_are_smaller_than_hex_strings_in_shuffles_and_files(spark, root):
    df = spark.range(COUNT, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "DATE '2025-01-01' AS day"
    )
    assert (
        measure_shuffle_bytes(spark, lambda: parquet.write(df, root, "day"))
        < 25 * COUNT
    )
    assert (
        sum(path.stat().st_size for path in Path(root).rglob("*.parquet")) < 25 * COUNT
    )


def test_merge_updating_every_partition_fully_shuffles_only_hashes(spark, warehouse):
    source_df = generate_fact_table(spark, status="if(n < 3, 'Returned', NULL)")
    shuffle_count, commit = count_full_shuffles(
        spark, lambda: load.merge(warehouse, {FACT_TABLE: source_df})
    )
    assert shuffle_count == 1 and rows_of(commit.version[FACT_TABLE].scan()) == rows_of(
        source_df
    )


def test_merge_preserves_unchanged_rows_when_bloom_filter_is_saturated(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    new_partition_df = generate_table(
        spark,
        FACT_TABLE,
        1,
        **(
            FACT_COLUMN_EXPRS
            | {"order_id": "-1", FACT_PARTITION_COLUMN: "DATE '2025-02-01'"}
        ),
    )
    source_df = generate_fact_table(
        spark, status="if(n % 30 = 0, 'Returned', NULL)"
    ).union(new_partition_df)
    commit = load.merge(warehouse, {FACT_TABLE: source_df})
    assert sorted(commit.drafts[FACT_TABLE].changes) == ["2025-01-01", "2025-02-01"]
    assert rows_of(commit.version[FACT_TABLE].scan()) == rows_of(source_df)


def test_erasure_does_not_shuffle_facts_of_other_users(spark, root, warehouse):
    users_df = generate_table(
        spark, "dim_users", 10, user_id="n", user_key=FACT_COLUMN_EXPRS["user_key"]
    )
    model.write_gold(
        spark,
        {FACT_TABLE: generate_fact_table(spark), "dim_users": users_df},
        root,
        DAY,
    )
    shuffle_count, _ = count_full_shuffles(
        spark, lambda: erase.erase_users(spark, root, spark.sql("SELECT 7 AS user_id"))
    )
    assert (
        shuffle_count == 0
        and parquet.read(spark, DayZones(root, DAY).modeling("dim_users")).count() == 9
    )
    expected = rows_of(
        generate_fact_table(
            spark, user_key=f"if(n = 7, NULL, {FACT_COLUMN_EXPRS['user_key']})"
        )
    )
    assert (
        rows_of(parquet.read(spark, DayZones(root, DAY).modeling(FACT_TABLE)))
        == expected
    )
    assert rows_of(warehouse.current()[FACT_TABLE].scan()) == expected


def test_key_packing_reduces_shuffle_bytes_in_fact_joins(spark):
    products_df = spark.range(COUNT).selectExpr(
        "id AS product_id",
        "md5(string(id)) AS product_key",
        "'c' AS distribution_center_key",
        "1F AS cost",
    )
    users_df = spark.range(COUNT).selectExpr(
        "id AS user_id", "md5(string(id)) AS user_key"
    )
    items_df = generate_table(
        spark, "order_items", COUNT, order_id="n", product_id="n", user_id="n"
    )
    order_lines_df = stored(
        silver.build_order_lines(
            items_df,
            silver.deduplicate_orders(
                generate_table(spark, "orders", COUNT, order_id="n")
            ),
        )
    )
    baseline_df = DEFAULT_REGISTRY.gold[FACT_TABLE].pick(
        gold.fact_without_buyer(
            lookup_join(order_lines_df, users_df, "user_id"), products_df
        )
    )
    fact_df = gold.fact(order_lines_df, gold.FactLookups(products_df, users_df))
    assert measure_shuffle_bytes(spark, fact_df.toArrow) < 0.85 * measure_shuffle_bytes(
        spark, baseline_df.toArrow
    )
    assert rows_of(fact_df) == rows_of(baseline_df)


def test_initial_load_shuffles_facts_only_for_staging(spark, root):
    tables = {
        name: make_table_df(spark, table)
        for name, table in DEFAULT_REGISTRY.gold.items()
    } | {FACT_TABLE: generate_fact_table(spark)}
    model.write_gold(spark, tables, root, DAY)
    shuffle_count, _ = count_full_shuffles(
        spark, lambda: load.load_day(spark, root, DAY, on_failure=OnFailure.LOG)
    )
    loaded_df = load.open_warehouse(spark, root).current()[FACT_TABLE].scan()
    assert (
        shuffle_count == 1
        and len(loaded_df.inputFiles()) == 3
        and rows_of(loaded_df) == rows_of(tables[FACT_TABLE])
    )


def test_unique_check_shuffles_strings_only_when_duplicates_exist(spark):
    df = spark.range(COUNT, numPartitions=1).selectExpr("md5(string(id)) AS key")
    suite = [Check("unique", "key")]
    assert (
        measure_shuffle_bytes(spark, lambda: gate.run_suite("keys", df, suite))
        < 20 * COUNT
    )
    assert gate.run_suite("keys", df.union(df.limit(2)), suite)[0].failed_rows == 4


def test_dimension_reference_audit_uses_packed_keys(spark):
    columns = {dimension.key: "md5(string(n))" for dimension in gold.DIMENSIONS}
    gold_tables = {
        name: generate_table(spark, name, COUNT, **columns).coalesce(2)
        for name in DEFAULT_REGISTRY.gold
    }
    audit_df = warehouse_audits.audit_dimension_references(gold_tables)
    assert measure_shuffle_bytes(spark, audit_df.toArrow) < 6 * 28 * COUNT
    assert rows_of(audit_df, "linked_facts", "dangling_facts") == [(COUNT, 0)] * 3


@pytest.mark.parametrize("count_units", [False, True])
def test_clean_shuffles_order_items_once(spark, root, count_units):
    source_tables = make_source_tables(spark) | {
        "orders": generate_table(
            spark,
            "orders",
            9,
            order_id="n",
            created_at="timestamp_seconds(nullif(n, 0) * 86400)",
        ),
        "order_items": generate_table(
            spark,
            "order_items",
            COUNT,
            id="n",
            order_id="n % 10",
            product_id="n % 2500",
        ),
        "users": generate_table(spark, "users", 50, id="nullif(n % 40, 0)", age="n"),
    }
    extract.write_raw(spark, source_tables, root, DAY)
    shuffle_count, row_counts = count_full_shuffles(
        spark, lambda: clean.clean(spark, root, DAY, count_units=count_units)
    )
    assert shuffle_count == 1 and row_counts["users"] == (50, 2, 9, 39, 0)
    silver_tables = clean.read_silver(spark, root, DAY)
    for name, expected_df in silver.tables(source_tables, count_units).items():
        assert rows_of(silver_tables[name]) == rows_of(
            DEFAULT_REGISTRY.silver[name].conform(expected_df)
        )


def test_extract_does_not_shuffle_items_with_matching_orders(spark):
    orders_df = generate_table(spark, "orders", 196, order_id="nullif(n % 98, 0)")
    items_df = generate_table(
        spark, "order_items", COUNT, id="n", order_id="nullif(n % 100, 0)"
    )
    extracted_df = extracts.extract_orders_and_items(
        {"orders": orders_df, "order_items": items_df}
    )["order_items"]
    assert count_full_shuffles(spark, lambda: rows_of(extracted_df)) == (
        0,
        rows_of(items_df.where("order_id < 98")),
    )


def test_bulk_plan_distributes_skewed_order_across_tasks(spark):
    columns = {
        "order_id": "if(n % 3 = 0, 0, n)",
        "product_id": "n",
        "status": "md5(string(n))",
    }
    source_tables = {
        "order_items": generate_table(spark, "order_items", ROW_COUNT, **columns),
        "orders": generate_table(spark, "orders", ROW_COUNT, order_id="n"),
    }
    with settings(spark, LARGE_SCALE_CONF | silver.BULK_SETTINGS):
        assert get_max_task_share(ShopTables(source_tables, bulk=True).lines) < 0.1


def test_gzipped_raw_files_are_cleaned_and_stay_gzipped_when_users_are_erased(
    spark, root
):
    source_tables = make_source_tables(
        spark, **(ROWS | {"users": [*ROWS["users"], {"id": 6, "city": "Lima"}]})
    )
    run_day(
        spark, source_tables, root, DAY, options=RunOptions(gzip=True), until="clean"
    )
    assert pq.read_table(DayZones(root, DAY).clean("order_items")).num_rows == 3
    erase.erase_users(spark, root, spark.sql("SELECT 5L AS user_id"))
    assert {path.suffix for path in Path(root, "raw").rglob("part-*")} == {".gz"}
    part_files = Path(DayZones(root, DAY).raw("users")).glob("part-*")
    csv_bytes = b"".join(gzip.decompress(path.read_bytes()) for path in part_files)
    assert (
        csv_bytes.startswith(b"id,")
        and b"Lima" in csv_bytes
        and b"ann@" not in csv_bytes
    )


def test_idempotent_merge_rerun_shuffles_only_hashes(spark, warehouse):
    source_df = generate_fact_table(spark)
    rules = merge_rules.star_rules(merge_rules.idempotent_fact_rule())
    shuffle_count, commit = count_full_shuffles(
        spark, lambda: load.merge(warehouse, {FACT_TABLE: source_df}, rules)
    )
    assert shuffle_count == 1 and not commit.drafts[FACT_TABLE].changes


def test_rows_missing_from_source_are_not_shuffled_and_reconcile_as_stale(
    spark, warehouse
):
    source_df = generate_fact_table(spark, order_id="if(n < 3, -1 - n, n)")
    shuffle_count, commit = count_full_shuffles(
        spark, lambda: load.merge(warehouse, {FACT_TABLE: source_df})
    )
    reconciliation_df = warehouse_audits.reconcile(
        commit.version[FACT_TABLE].scan(), source_df
    )
    assert shuffle_count == 1 and rows_of(
        reconciliation_df, "warehouse_rows", "stale_rows"
    ) == [(COUNT + 3, 3)]


def test_merge_moves_row_between_partitions_without_shuffling_them(spark, warehouse):
    source_df = generate_fact_table(
        spark,
        **{
            FACT_PARTITION_COLUMN: f"if(n = 0, DATE '2025-01-03', {FACT_COLUMN_EXPRS[FACT_PARTITION_COLUMN]})"
        },
    )
    unchanged_dirs = warehouse.current()[FACT_TABLE].folders(["2025-01-02"])
    shuffle_count, commit = count_full_shuffles(
        spark, lambda: load.merge(warehouse, {FACT_TABLE: source_df})
    )
    assert (
        shuffle_count == 1
        and commit.version[FACT_TABLE].folders(["2025-01-02"]) == unchanged_dirs
    )
    assert rows_of(commit.version[FACT_TABLE].scan()) == rows_of(source_df)


def test_merge_compacts_small_files_in_partition(spark, root):
    warehouse = load.open_warehouse(spark, root)
    fact_df = generate_fact_table(spark)
    fragmented_table = load.merge(
        warehouse, {FACT_TABLE: fact_df.repartition(10)}, by_day=True
    ).version[FACT_TABLE]
    assert len(fragmented_table.scan(["2025-01-01"]).inputFiles()) == 10
    compacted_table = load.merge(
        warehouse,
        {
            FACT_TABLE: generate_table(
                spark, FACT_TABLE, 1, **(FACT_COLUMN_EXPRS | {"status": "'Late'"})
            )
        },
    ).version[FACT_TABLE]
    assert (
        len(compacted_table.scan(["2025-01-01"]).inputFiles()) == 1
        and compacted_table.scan().count() == COUNT
    )


def test_recommendations_join_candidate_products_in_blocks(spark):
    purchases_df = spark.range(COUNT).selectExpr(
        "id AS user_id", "id % 100 AS product_id", "DATE '2025-01-01' AS created_at"
    )
    products_df = make_table_df(spark, DEFAULT_REGISTRY.silver["products"])
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        recommendations = rows_of(
            recommend.recommend_products(
                purchases_df, products_df, date(2025, 4, 1), 40
            ).drop("score")
        )
    assert (
        max(row_count for operator, row_count in metrics if "Join" in operator)
        < 10 * COUNT
    )
    assert recommendations == [
        (user_id, n + 1, n + (n >= user_id % 100))
        for user_id in range(COUNT)
        for n in range(40)
    ]


def test_merge_conflict_detection_shuffles_hashes_once(spark, warehouse):
    source_df = stored(
        generate_fact_table(spark).union(
            generate_table(spark, FACT_TABLE, 2, **FACT_COLUMN_EXPRS)
        )
    )

    def collect_conflicts() -> list[tuple]:
        return rows_of(
            load.merge_or_list_conflicts(warehouse, FACT_TABLE, source_df),
            "order_id",
            "source_rows",
        )

    assert count_full_shuffles(spark, collect_conflicts) == (1, [(0, 2), (1, 2)])


def test_reconciliation_shuffles_packed_keys_once_per_side(spark):
    warehouse_df = generate_fact_table(spark).coalesce(2)
    source_df = generate_fact_table(spark, order_id="if(n < 3, NULL, n)").coalesce(2)

    def collect_monthly_counts() -> list[tuple]:
        return rows_of(
            warehouse_audits.reconcile(warehouse_df, source_df),
            "source_rows",
            "warehouse_rows",
            "stale_rows",
        )

    assert count_full_shuffles(spark, collect_monthly_counts) == (
        2,
        [(COUNT, COUNT, 3)],
    )
    assert measure_shuffle_bytes(spark, collect_monthly_counts) < 2 * 32 * COUNT


def test_initial_load_evaluates_source_once_and_counts_rows_per_partition(spark, root):
    source_df = generate_fact_table(
        spark,
        **{
            FACT_PARTITION_COLUMN: f"if(n % 3 = 2, NULL, {FACT_COLUMN_EXPRS[FACT_PARTITION_COLUMN]})"
        },
    )
    warehouse = load.open_warehouse(spark, root)
    assert (
        not load.merge(warehouse, {FACT_TABLE: source_df.where("order_id < 0")})
        .version[FACT_TABLE]
        .layout
    )
    shuffle_count, commit = count_full_shuffles(
        spark, lambda: load.merge(warehouse, {FACT_TABLE: source_df.distinct()})
    )
    # Expect one shuffle for distinct() and one to repartition by date.
    assert shuffle_count == 2 and rows_of(commit.version[FACT_TABLE].scan()) == rows_of(
        source_df
    )
    partition_changes = rows_of(
        load.get_partition_changes(commit, FACT_TABLE),
        FACT_PARTITION_COLUMN,
        "rows_before",
        "inserted_rows",
        "rows_after",
    )
    assert partition_changes == [
        (day, 0, COUNT // 3, COUNT // 3)
        for day in (None, date(2025, 1, 1), date(2025, 1, 2))
    ]


def test_heavily_loaded_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark,
):
    members_df = spark.range(4_000_000)
    non_members_df = spark.range(-100_000, 0)
    key_hash = xxhash64("id")
    bloom_filter_df = stored(sieve.build_bloom_filter(members_df, key_hash))
    assert (
        sieve.split_by_bloom_filter(members_df, bloom_filter_df, key_hash)[1].count()
        == 0
    )
    assert (
        sieve.split_by_bloom_filter(non_members_df, bloom_filter_df, key_hash)[
            0
        ].count()
        < 1000
    )


def test_hashed_keys_are_smaller_than_hex_strings_in_compact_scratch_files(spark):
    df = spark.range(COUNT, numPartitions=1).selectExpr("md5(string(id)) AS key")
    materialized_df = stored(df, compact=True)
    assert (
        sum(
            Path(path.removeprefix("file:")).stat().st_size
            for path in materialized_df.inputFiles()
        )
        < 25 * COUNT
    )
    assert rows_of(materialized_df) == rows_of(df)


def test_failed_cardinality_check_joins_duplicate_keys_to_target_once(spark):
    target_df = generate_fact_table(spark)
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics, pytest.raises(
        merge.AmbiguousMerge
    ) as exc_info:
        merge.check_merge_cardinality(
            target_df, target_df.union(target_df), merge_rules.cutoff_fact_rule()
        )
    assert [row_count for operator, row_count in metrics if "Join" in operator] == [
        COUNT
    ]
    assert rows_of(exc_info.value.conflicts, "order_id", "source_rows") == [
        (n, 2) for n in range(COUNT)
    ]
