"""Tests for warehouse load validation and idempotency, catalog views and user erasure. All users are synthetic."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs import (
    backfill,
    catalog,
    erase,
    extract,
    load,
    model,
    report,
    validate,
)
from starloom.jobs.daily import RunOptions, abandon_run, run_day
from starloom.jobs.journal import RunJournal
from starloom.jobs.load import LoadOutcome, StaleSnapshot
from starloom.jobs.validate import OnFailure
from starloom.plans.gold import FACT_TABLE
from starloom.plans.shop import ShopTables
from starloom.session import create_small_df
from starloom.sources import csv, parquet
from starloom.sources.zones import DayZones, staging_folder
from tests.small_shop import DAY, GOLD_ROW_COUNTS, ROWS
from tests.support import rows_of, make_source_tables

PREVIOUS_DAY = DAY - timedelta(days=1)
INVALID_USER = {"id": 6, "email": "nobody", "gender": "X"}


def make_source(spark, **overrides: list[dict]):
    return make_source_tables(spark, **(ROWS | overrides))


def make_source_with_price(spark, price: float):
    return make_source(
        spark, order_items=[ROWS["order_items"][0] | {"sale_price": price}]
    )


def read_stored_rows(spark, root: str, table: str, *columns: str) -> list[tuple]:
    return rows_of(load.open_warehouse(spark, root).current()[table].scan(), *columns)


def list_staged_paths(root: str) -> list[Path]:
    return list(Path(staging_folder(root)).glob("*"))


def test_standalone_load_rejects_invalid_tables_despite_earlier_validation(spark, root):
    model.write_gold(spark, ShopTables(make_source(spark)).star, root, DAY)
    assert validate.validate(spark, root, DAY).passed
    model.write_gold(
        spark,
        ShopTables(make_source(spark, users=[*ROWS["users"], INVALID_USER])).star,
        root,
        DAY,
    )

    rejected_load = load.load_day(spark, root, DAY)
    assert rejected_load.outcome == LoadOutcome.REFUSED
    assert [failure.column_name for failure in rejected_load.verdict.failures] == [
        "email",
        "gender",
    ]
    assert [path.name for path in Path(root).iterdir()] == ["modeling"]

    successful_load = load.load_day(spark, root, DAY, on_failure=OnFailure.QUARANTINE)
    assert (
        successful_load.outcome == LoadOutcome.LOADED
        and successful_load.quarantined_rows["dim_users"] == 1
    )
    assert (
        read_stored_rows(spark, root, "dim_users", "user_id") == [(5,)]
        and list_staged_paths(root) == []
    )
    assert load.load_day(spark, root, DAY).outcome == LoadOutcome.ALREADY_LOADED


def test_backfilled_day_is_not_reloaded_by_other_jobs(spark, root):
    backfill.backfill(load.open_warehouse(spark, root), make_source(spark), DAY, DAY)
    assert (
        run_day(
            spark, make_source(spark), root, DAY, options=RunOptions(incremental=True)
        ).version
        == 1
    )
    assert load.load_day(spark, root, DAY).outcome == LoadOutcome.ALREADY_LOADED
    assert read_stored_rows(spark, root, FACT_TABLE, "order_id") == [(2,), (2,)]


def test_restart_merges_once_across_retries_and_cleans_up_staging(spark, root):
    run_day(spark, make_source(spark), root, DAY, until="publish")
    run_day(spark, make_source(spark), root, DAY, until="publish", start_over=True)
    assert run_day(spark, make_source(spark), root, DAY, start_over=True).executed == [
        "drop_staging"
    ]
    assert (
        len(read_stored_rows(spark, root, FACT_TABLE))
        == GOLD_ROW_COUNTS[FACT_TABLE] + 1
        and list_staged_paths(root) == []
    )


def test_stale_snapshot_does_not_overwrite_newer_snapshot(spark, root):
    run_day(
        spark,
        make_source_with_price(spark, 1.0),
        root,
        PREVIOUS_DAY,
        until="merge_dim_distributions",
    )
    run_day(spark, make_source_with_price(spark, 2.0), root, DAY)
    with pytest.raises(StaleSnapshot):
        run_day(spark, make_source_with_price(spark, 1.0), root, PREVIOUS_DAY)
    with pytest.raises(StaleSnapshot):
        load.load_day(spark, root, PREVIOUS_DAY)
    assert (
        read_stored_rows(spark, root, FACT_TABLE, "sale_price") == [(2.0,)]
        and list_staged_paths(root) == []
    )


def test_concurrent_runs_merge_in_date_order(spark, root):
    abandoned_day = PREVIOUS_DAY - timedelta(days=1)
    for day in (abandoned_day, PREVIOUS_DAY):
        run_day(
            spark, make_source_with_price(spark, 1.0), root, day, until="check_sources"
        )
    abandon_run(spark, root, abandoned_day)
    with ThreadPoolExecutor(1) as pool:
        later_run = pool.submit(
            run_day,
            spark,
            make_source_with_price(spark, 2.0),
            root,
            DAY,
            wait=timedelta(minutes=5),
        )
        while not (
            later_run.done()
            or RunJournal.latest(spark, DayZones(root, DAY).runs()).finished("stage")
        ):
            wait([later_run], timeout=0.2)
        assert (
            run_day(
                spark, make_source_with_price(spark, 1.0), root, PREVIOUS_DAY
            ).version
            == 1
        )
        assert later_run.result(timeout=120).version == 2
    assert read_stored_rows(spark, root, FACT_TABLE, "sale_price") == [(2.0,)]


def test_order_line_is_not_duplicated_when_product_arrives_late_or_is_deleted(
    spark, root
):
    options = RunOptions(stable_keys=True, by_line=True)
    run_day(spark, make_source(spark), root, PREVIOUS_DAY, options=options)
    run_day(
        spark,
        make_source(spark, products=[{"id": 404, "cost": 1.0}]),
        root,
        DAY,
        options=options,
    )
    actual = read_stored_rows(
        spark, root, FACT_TABLE, "order_id", "product_id", "sale_price", "cost"
    )
    assert actual == [(1, 10, 20.0, None), (2, 10, 20.0, None), (2, 404, 5.0, 1.0)]


def test_views_cover_all_incremental_loads_and_daily_reports_reject_partial_extracts(
    spark, root
):
    daily_counts_sql = "SELECT date_actual, count(*) FROM fact_order_items JOIN dim_date ON created_at = date_key"
    results = []
    for day in (DAY, PREVIOUS_DAY):
        run_day(
            spark, make_source(spark), root, day, options=RunOptions(incremental=True)
        )
        results.append(
            catalog.query(spark.newSession(), root, f"{daily_counts_sql} GROUP BY ALL")
        )
    assert list(map(rows_of, results)) == [[(DAY, 2)], [(PREVIOUS_DAY, 1), (DAY, 2)]]

    session = spark.newSession()
    assert (
        catalog.register_views(session, root) == 2
        and len(session.table("dim_date").columns) == 19
    )
    assert all(
        session.table(name).schema == table.schema
        for name, table in DEFAULT_REGISTRY.gold.items()
    )

    with pytest.raises(report.PartialExtract):
        report.write_reports(spark, root, DAY, ["lifetime_value"])
    assert report.write_reports(
        spark, root, DAY, ["lifetime_value"], allow_partial=True
    ) == {"lifetime_value": 1}
    report.write_reports(spark, root, DAY, ["warehouse_profit"])
    profit_df = parquet.read(spark, DayZones(root, DAY).report("warehouse_profit"))
    expected = [(None, 1, 1, None), ("North", 2, 1, 16.0)]
    assert (
        rows_of(profit_df, "center_name", "fact_rows", "buyer_count", "profit")
        == expected
    )


def test_erasure_recovers_from_crash_and_removes_pii_but_retains_sales(
    spark, root, monkeypatch
):
    def read_as_text(path: Path) -> str:
        return (
            path.read_text()
            if path.suffix == ".csv"
            else str(pq.ParquetFile(path).read().to_pylist())
        )

    def find_zones_with_pii() -> set[str]:
        paths = Path(root).rglob("part-*")
        return {
            path.relative_to(root).parts[0]
            for path in paths
            if re.search("ann@|nobody", read_as_text(path))
        }

    def crash_during_write(df, path):
        monkeypatch.undo()
        csv.write(df.limit(0), path)
        raise OSError("the power went off")

    other_users = [INVALID_USER, {"id": 7, "city": 'a,"b"\n'}, {"city": "Lima"}]
    options = RunOptions(OnFailure.QUARANTINE)
    run_day(
        spark,
        make_source(spark, users=[*ROWS["users"] * 2, *other_users]),
        root,
        PREVIOUS_DAY,
        options=options,
    )
    updated_source = make_source(
        spark, users=[ROWS["users"][0] | {"city": "Oslo"}, *other_users]
    )
    run_day(spark, updated_source, root, DAY, options=options, until="publish")
    user_ids_df = create_small_df(
        spark, [(5,), (5,), (6,), (404,), (None,)], "user_id bigint"
    )
    with pytest.raises(erase.LoadInProgress):
        erase.erase_users(spark, root, user_ids_df)
    run_day(spark, updated_source, root, DAY, options=options)
    report.write_reports(spark, root, DAY, ["rejected_users"])
    assert find_zones_with_pii() == {
        "raw",
        "clean",
        "modeling",
        "quarantine",
        "reports",
        "warehouse",
    }

    monkeypatch.setattr(csv, "write", crash_during_write)
    with pytest.raises(OSError, match="power"):
        erase.erase_users(spark, root, user_ids_df)
    erase.erase_users(spark, root, user_ids_df)
    assert (
        find_zones_with_pii() == set()
        and load.open_warehouse(spark, root).current().number == 3
    )
    assert read_stored_rows(spark, root, "dim_users", "user_id") == [(7,)]
    assert read_stored_rows(spark, root, FACT_TABLE, "user_key") == [(None,)] * 4
    for day in (PREVIOUS_DAY, DAY):
        assert rows_of(extract.read_raw(spark, root, day)["users"], "id", "city") == [
            (None, "Lima"),
            (7, 'a,"b"\n'),
        ]
        assert (
            rows_of(model.read_gold(spark, root, day)[FACT_TABLE], "user_key")
            == [(None,)] * 3
        )

    paths_before = sorted(Path(root).rglob("*"))
    assert not any(
        result.affected_rows for result in erase.erase_users(spark, root, user_ids_df)
    )
    assert sorted(Path(root).rglob("*")) == paths_before
