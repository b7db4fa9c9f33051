"""Tests for the daily and backfill jobs: quality gates, crash recovery, restarts and run options."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.jobs import backfill, clean, extract, load, model, validate
from starloom.jobs.daily import OnFailure, RunOptions, run_day
from starloom.jobs.journal import RunJournal
from starloom.plans.gold import FACT_TABLE, FACT_PARTITION_COLUMN
from starloom.plans.shop import ShopTables
from starloom.sources import parquet
from starloom.sources.files import MissingInputError
from starloom.sources.zones import DayZones, staging_folder
from tests.small_shop import DAY, GOLD_ROW_COUNTS, ROWS
from tests.support import parse_utc, rows_of, make_source_tables

PREVIOUS_DAY = DAY - timedelta(days=1)
ZERO_ROW_COUNTS = dict.fromkeys(GOLD_ROW_COUNTS, 0)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def source(spark):
    return make_source_tables(spark, **ROWS)


@pytest.fixture
def source_with_bad_user(spark):
    return make_source_tables(
        spark,
        **{
            **ROWS,
            "users": [*ROWS["users"], {"id": 6, "email": "nobody", "gender": "X"}],
        },
    )


def count_stored_rows(spark, root: str) -> dict[str, int]:
    version = load.open_warehouse(spark, root).current()
    return {name: version[name].scan().count() for name in GOLD_ROW_COUNTS}


def test_source_schema_drift_stops_run_before_extract(spark, root, source):
    drifted_source = source | {
        "users": source["users"].withColumnRenamed("email", "Email")
    }
    report = run_day(
        spark, drifted_source, root, DAY, options=RunOptions(OnFailure.LOG)
    )
    assert report.stopped_at_gate and report.executed == ["check_sources"]
    assert [
        (failure.missing, failure.unexpected)
        for failure in report.source_verdict.failures
    ] == [(["email"], ["Email"])]
    assert not Path(root, "raw").exists()


def test_failed_quality_gate_loads_nothing_and_fixed_source_loads_once(
    spark, root, source, source_with_bad_user
):
    failed_run = run_day(spark, source_with_bad_user, root, DAY)
    assert failed_run.stopped_at_gate and not failed_run.loaded
    assert [failure.column_name for failure in failed_run.gold_verdict.failures] == [
        "email",
        "gender",
    ]
    assert (
        count_stored_rows(spark, root) == ZERO_ROW_COUNTS
        and not Path(staging_folder(root)).exists()
    )

    fixed_run, rerun = (run_day(spark, source, root, DAY) for _ in range(2))
    assert fixed_run.loaded and fixed_run.executed[:2] == ["check_sources", "extract"]
    assert rerun.executed == [] and rerun.version == fixed_run.version
    assert count_stored_rows(spark, root) == fixed_run.gold_rows == GOLD_ROW_COUNTS


def test_quarantines_only_invalid_rows(spark, root, source_with_bad_user):
    report = run_day(
        spark, source_with_bad_user, root, DAY, options=RunOptions(OnFailure.QUARANTINE)
    )
    quarantined_df = parquet.read(spark, DayZones(root, DAY).quarantine("dim_users"))
    assert rows_of(quarantined_df, "user_id", "broken_checks") == [
        (6, ["email:regex", "gender:in_set"])
    ]
    assert {
        name: report.staged_rows[name] + report.quarantined_rows[name]
        for name in GOLD_ROW_COUNTS
    } == report.gold_rows
    assert count_stored_rows(spark, root) == GOLD_ROW_COUNTS


def test_run_merges_exactly_once_despite_crash_before_journal_write(
    spark, root, source, monkeypatch
):
    original_record = RunJournal.record

    def crash_after(crash_stage: str) -> dict[str, int]:
        def record_or_crash(journal, stage, result=None):
            if stage == crash_stage:
                raise SimulatedCrash
            original_record(journal, stage, result)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(RunJournal, "record", record_or_crash)
            run_day(spark, source, root, DAY)
        return count_stored_rows(spark, root)

    assert crash_after("clean") == ZERO_ROW_COUNTS
    raw_files = sorted(Path(root, "raw").rglob("part-*"))
    assert crash_after("merge_dim_users") == ZERO_ROW_COUNTS
    assert crash_after("publish") == GOLD_ROW_COUNTS

    assert run_day(spark, source, root, DAY).executed == ["publish", "drop_staging"]
    assert count_stored_rows(spark, root) == GOLD_ROW_COUNTS
    assert sorted(Path(root, "raw").rglob("part-*")) == raw_files
    assert list(Path(staging_folder(root)).iterdir()) == []


def test_incremental_idempotent_run_can_be_restarted(spark, root, source):
    options = RunOptions(
        incremental=True, count_units=True, stable_keys=True, idempotent=True
    )
    run_day(spark, source, root, DAY, options=options)
    higher_cost_source = make_source_tables(
        spark, **{**ROWS, "products": [{**ROWS["products"][0], "cost": 15.0}]}
    )
    assert (
        run_day(
            spark, higher_cost_source, root, DAY, options=options, start_over=True
        ).version
        == 2
    )

    version = load.open_warehouse(spark, root).current()
    assert rows_of(
        version[FACT_TABLE].scan(), "order_id", "item_quantity", "profit"
    ) == [(2, 1, None), (2, 2, 10.0)]
    assert version["dim_products"].row_count == 1


def test_resume_rejects_changed_options_and_unknown_stage(spark, root, source):
    run_day(spark, source, root, DAY, until="check_sources")
    with pytest.raises(ValueError, match="start over"):
        run_day(spark, source, root, DAY, options=RunOptions(count_units=True))
    with pytest.raises(ValueError, match="unknown stage"):
        run_day(spark, source, root, DAY, until="polish")


def test_extract_rerun_overwrites_only_its_date_partition(spark, root, source):
    for day, tables in (
        (PREVIOUS_DAY, source),
        (DAY, source),
        (DAY, make_source_tables(spark)),
    ):
        extract.extract(spark, tables, root, day)
    assert [
        extract.read_raw(spark, root, day)["order_items"].count()
        for day in (PREVIOUS_DAY, DAY)
    ] == [4, 0]


def test_extract_filters_per_table_and_cascades_order_filter_to_items(
    spark, root, source
):
    filters = {
        "orders": "order_id = 2",
        "order_items": col("sale_price") > 5,
        "users": "age >= 18",
    }
    extract.extract(spark, source, root, DAY, where=filters)
    counts = {
        name: df.count() for name, df in extract.read_raw(spark, root, DAY).items()
    }
    assert counts == {
        "orders": 1,
        "order_items": 2,
        "products": 1,
        "users": 0,
        "distribution_centers": 1,
    }
    (header_only_file,) = Path(DayZones(root, DAY).raw("users")).glob("part-*")
    assert (
        header_only_file.read_text().strip().split(",")
        == DEFAULT_REGISTRY.source["users"].columns
    )

    assert extract.read_extract_scope(spark, root, DAY).filtered == tuple(filters)
    extract.extract(spark, source, root, DAY)
    assert extract.read_extract_scope(spark, root, DAY).is_whole
    with pytest.raises(ValueError, match="customers"):
        extract.extract(spark, source, root, DAY, where={"customers": "true"})


def test_clean_reconciles_row_counts_even_when_output_is_empty(spark, root):
    orders = [*ROWS["orders"] * 2, {"order_id": 3}]
    source = make_source_tables(
        spark, orders=orders, order_items=[{"order_id": 1}], users=[{"age": 3}]
    )
    extract.extract(spark, source, root, DAY)
    row_counts = clean.clean(spark, root, DAY)
    assert row_counts["orders"] == (5, 1, 2, 2, 0) and row_counts["products"] == (
        0,
        0,
        0,
        0,
        0,
    )
    assert row_counts["order_items"] == row_counts["users"] == (1, 1, 0, 0, 0)


def test_custom_silver_types_and_gold_columns_propagate_to_warehouse(spark, root):
    def with_column_types(table: TableDefinition, **overrides: str) -> TableDefinition:
        column_types = {
            field.name: field.dataType.typeName().replace("long", "bigint")
            for field in table.schema
        }
        return TableDefinition.of(table.name, column_types | overrides)

    registry = replace(
        DEFAULT_REGISTRY,
        silver={
            **DEFAULT_REGISTRY.silver,
            "products": with_column_types(
                DEFAULT_REGISTRY.silver["products"], distribution_center_id="integer"
            ),
        },
        gold={
            **DEFAULT_REGISTRY.gold,
            "dim_users": with_column_types(
                DEFAULT_REGISTRY.gold["dim_users"], created_at="timestamp"
            ),
        },
    )
    row_overrides = {
        "products": [{"id": 10, "distribution_center_id": 2**40}],
        "users": [{"id": 5, "created_at": parse_utc("2025-01-01")}],
    }
    assert run_day(
        spark, make_source_tables(spark, **ROWS | row_overrides), root, DAY, registry
    ).loaded
    users_df = load.open_warehouse(spark, root, registry).current()["dim_users"].read()
    assert rows_of(users_df, "created_at") == [(parse_utc("2025-01-01"),)]
    assert clean.clean(spark, root, DAY, registry)["products"] == (1, 0, 0, 1, 1)

    int_key_registry = replace(
        DEFAULT_REGISTRY,
        silver={
            **DEFAULT_REGISTRY.silver,
            "users": with_column_types(
                DEFAULT_REGISTRY.silver["users"], user_id="integer"
            ),
        },
    )
    extract.extract(
        spark, make_source_tables(spark, users=[{"id": 5}, {"id": 2**40}]), root, DAY
    )
    assert clean.clean(spark, root, DAY, int_key_registry)["users"] == (2, 1, 0, 1, 1)


@pytest.mark.parametrize(
    "job", [clean.clean, model.model, validate.validate, load.load_day]
)
def test_job_with_missing_input_fails_and_writes_nothing(spark, root, job):
    with pytest.raises(MissingInputError, match="2025/06/30"):
        job(spark, root, DAY)
    assert not Path(root).exists()


def test_gold_column_type_mismatch_fails_validation(spark, root, source):
    star = ShopTables(source).star
    model.write_gold(
        spark,
        star
        | {
            FACT_TABLE: star[FACT_TABLE].withColumn(
                "cost", star[FACT_TABLE].cost.cast("double")
            )
        },
        root,
        DAY,
    )
    assert list(map(str, validate.validate(spark, root, DAY).failures)) == [
        f"{FACT_TABLE}.cost type: failed"
    ]


@pytest.mark.parametrize("days_per_commit", [1, 10])
def test_backfill_resumes_and_matches_daily_merges(spark, root, days_per_commit):
    duplicate_order = {"order_id": 2, "created_at": parse_utc("2025-06-29 23:00")}
    source = make_source_tables(
        spark, **{**ROWS, "orders": [*ROWS["orders"], duplicate_order]}
    )
    warehouse = load.open_warehouse(spark, root)
    start_date = PREVIOUS_DAY - timedelta(days=1)

    assert backfill.backfill(
        warehouse, source, start_date, DAY, days_per_commit, max_days=1
    ) == [start_date]
    assert backfill.backfill(warehouse, source, start_date, DAY, days_per_commit) == [
        PREVIOUS_DAY,
        DAY,
    ]
    assert backfill.backfill(warehouse, source, start_date, DAY, days_per_commit) == []
    actual = rows_of(
        warehouse.current()[FACT_TABLE].scan(),
        "order_id",
        "sale_price",
        FACT_PARTITION_COLUMN,
    )
    assert actual == [
        (1, 20.0, PREVIOUS_DAY),
        (2, 5.0, PREVIOUS_DAY),
        (2, 5.0, DAY),
        (2, 20.0, DAY),
    ]
    assert count_stored_rows(spark, root) == GOLD_ROW_COUNTS | {FACT_TABLE: 4}
