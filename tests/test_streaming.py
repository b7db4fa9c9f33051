"""Test streaming jobs per micro-batch: late data and recovery from a crash between batch write and commit."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans.shop import ShopTables
from starloom.session import create_small_df
from starloom.sources import files, landed
from starloom.streaming.base import StreamJob
from starloom.streaming.facts import FactUpsertJob
from starloom.streaming.ingest import ItemDeduplicationJob, LandedItemIngestJob
from starloom.streaming.orders import ItemOrderJoinJob, OrderBurstJob
from starloom.streaming.replay import read_feed, replay
from starloom.streaming.totals import CategorySalesJob, UserQualityJob
from tests.odd_shop import write_rows
from tests.small_shop import DAY, ROWS
from tests.support import parse_utc, measured, rows_of, make_source_tables

SCHEMAS = {name: table.schema for name, table in DEFAULT_REGISTRY.source.items()} | {
    "records": landed.RECORDS_SCHEMA
}


def ingest_feeds(job: StreamJob, crash: bool = False, **feeds: list[dict]) -> DataFrame:
    """Write one file per feed, run the job and return its result. With ``crash``, fail once after a batch write and restart."""
    input_dirs = {name: Path(job.folder, "inbox", name) for name in feeds}
    for name, rows in feeds.items():
        write_rows(
            input_dirs[name] / f"{files.unique_name()}.parquet", SCHEMAS[name], rows
        )

    def run_job() -> None:
        job.start(
            *(
                read_feed(job.spark, str(input_dirs[name]), SCHEMAS[name])
                for name in feeds
            )
        ).awaitTermination()

    def store_then_fail(batch_df: DataFrame, batch_id: int) -> None:
        type(job).store(job, batch_df, batch_id)
        raise RuntimeError("the power went off")

    if crash:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power went off"
        ):
            patch.setattr(job, "store", store_then_fail)
            run_job()
    run_job()
    return job.result()


@pytest.fixture
def shop(spark) -> ShopTables:
    return ShopTables(make_source_tables(spark, **ROWS))


def test_duplicates_are_dropped_regardless_of_lateness(spark, root):
    job = ItemDeduplicationJob(spark, root)
    first = {"id": 1, "sale_price": math.nan}
    second = {"id": 1, "status": "Shipped"}
    assert rows_of(
        ingest_feeds(job, order_items=[first, first, {}]), "id", "status"
    ) == [(None, None), (1, None)]
    result_df = ingest_feeds(job, crash=True, order_items=[first, second, {}])
    assert rows_of(result_df, "id", "status") == [
        (None, None),
        (1, None),
        (1, "Shipped"),
    ]
    assert "RocksDB" in Path(root, "progress", "offsets", "0").read_text()


def test_late_file_with_old_modification_time_is_not_skipped(spark, root):
    job = ItemDeduplicationJob(spark, root)
    late_file = Path(root, "inbox", "order_items", "held_up.parquet")
    ingest_feeds(job, order_items=[{"id": 1}])
    write_rows(late_file, SCHEMAS["order_items"], [{"id": 2}])
    os.utime(late_file, (parse_utc("2020-01-01").timestamp(),) * 2)
    assert rows_of(ingest_feeds(job, order_items=[{"id": 3}]), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_replay_processes_micro_batches_in_one_run_without_moving_files(
    spark, root, monkeypatch
):
    job = ItemDeduplicationJob(spark, root)
    items_df = make_source_tables(spark, order_items=[{"id": n} for n in range(6)])[
        "order_items"
    ]
    monkeypatch.setattr(job, "start", Mock(wraps=job.start))
    monkeypatch.setattr(files, "move", Mock(wraps=files.move))
    assert rows_of(replay(job, items_df.coalesce(1)), "id") == list(zip(range(6)))
    assert files.list_folder(spark, files.join(root, "progress", "commits")) == [
        "0",
        "1",
        "2",
    ]
    assert (job.start.call_count, files.move.call_count) == (1, 0)


def test_fact_upsert_ignores_late_stale_updates(spark, root, shop):
    job = FactUpsertJob(spark, root, shop)
    first = {"order_id": 1, "product_id": 10}
    second = {"order_id": 2, "product_id": 404}
    shipped = {"status": "Shipped", "shipped_at": parse_utc("2025-07-01")}
    ingest_feeds(
        job,
        order_items=[
            first | shipped,
            second | {"status": "Waiting"},
            {"order_id": 9, "product_id": 10},
        ],
    )
    result_df = ingest_feeds(
        job, crash=True, order_items=[first | {"status": "Waiting"}, second | shipped]
    )
    assert rows_of(result_df, "order_id", "status", "cost") == [
        (1, "Shipped", 12.0),
        (2, "Shipped", None),
    ]

    job.fold()
    assert (
        rows_of(job.result()) == rows_of(result_df)
        and len(job.result().inputFiles()) == 1
    )
    result_df = ingest_feeds(
        job,
        order_items=[
            first | {"status": "Waiting"},
            second | {"returned_at": parse_utc("2025-07-09")},
        ],
    )
    assert rows_of(result_df, "status", "returned_at") == [
        (None, 20250709),
        ("Shipped", None),
    ]


@pytest.mark.parametrize("kind", [FactUpsertJob, ItemOrderJoinJob, OrderBurstJob])
def test_late_row_io_is_bounded_by_its_period_regardless_of_table_size(
    spark, root, kind
):
    timestamps = [
        parse_utc("2025-01-04") + timedelta(weeks=n % 20, hours=n // 20)
        for n in range(1000)
    ]
    rows = [
        {"id": n, "order_id": n, "product_id": 1, "user_id": 5, "created_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    static_inputs = (
        [
            ShopTables(
                make_source_tables(spark, orders=[{"order_id": n} for n in range(1000)])
            )
        ]
        if kind is FactUpsertJob
        else []
    )
    job = kind(spark, root, *static_inputs)
    feeds = {
        FactUpsertJob: ["order_items"],
        ItemOrderJoinJob: ["order_items", "orders"],
        OrderBurstJob: ["orders"],
    }[kind]
    initial_rows = rows_of(ingest_feeds(job, **dict.fromkeys(feeds, rows)))

    late_row = rows[0] | {
        "created_at": timestamps[0] + timedelta(minutes=1),
        "status": "Shipped",
    }
    with measured(spark) as metrics:
        result_df = ingest_feeds(job, **dict.fromkeys(feeds, [late_row]))
    assert (
        len(initial_rows) == 1000
        and len(set(rows_of(result_df)) - set(initial_rows)) == 1
    )
    assert (
        max(row_count for operator, row_count in metrics if "Insert" in operator) <= 50
    )
    # FactUpsertJob scans no existing fact rows, only the 1,000 orders used to look up order dates.
    assert sum(
        row_count for operator, row_count in metrics if operator.startswith("Scan")
    ) <= (1010 if kind is FactUpsertJob else 250)


def test_running_totals_count_each_unit_once(spark, root, shop):
    job = CategorySalesJob(spark, root, shop.products)
    sale = {
        "id": 1,
        "product_id": 10,
        "created_at": parse_utc("2025-06-30 23:59"),
        "sale_price": 20.0,
    }
    assert rows_of(ingest_feeds(job, order_items=[sale])) == [(DAY, "Hats", 1, 20.0)]
    next_batch = [
        sale | {"status": "Shipped"},
        sale | {"id": 2},
        sale | {"product_id": None, "sale_price": math.inf},
    ]
    assert rows_of(ingest_feeds(job, crash=True, order_items=next_batch)) == [
        (DAY, None, 1, None),
        (DAY, "Hats", 2, 40.0),
    ]


def test_user_quality_violations_are_counted_incrementally(spark, root):
    job = UserQualityJob(spark, root)
    june_signup = {"created_at": parse_utc("2025-06-30")}
    ingest_feeds(
        job, users=[{"email": ""}, june_signup | {"email": "nobody", "latitude": 91.0}]
    )
    counts_df = ingest_feeds(
        job, crash=True, users=[june_signup | {"gender": "f", "longitude": math.nan}]
    )
    assert rows_of(counts_df) == [
        (None, 1, 0, 0, 0, 0),
        (date(2025, 6, 1), 2, 1, 1, 1, 2),
    ]


def test_landed_records_are_loaded_or_quarantined_exactly_once(spark, root):
    valid_path = "raw/2025/06/01/order_items.csv"
    drifted_path = "raw/2025/06/02/order_items.csv"
    headers = [
        (valid_path, ",".join(DEFAULT_REGISTRY.source["order_items"].columns)),
        (drifted_path, "id"),
    ]
    job = LandedItemIngestJob(
        spark, root, create_small_df(spark, headers, landed.FILES_SCHEMA)
    )
    # Synthetic records; the second is intentionally malformed.
    csv_lines = [
        (valid_path, "1,2,,3,,,,,,,9.5"),
        (valid_path, '1,"2'),
        (valid_path, "1,,,3,,,,,,,"),
        (drifted_path, "1"),
    ]
    records = [
        {"record_id": n, "file_path": path, "csv_text": text}
        for n, (path, text) in enumerate(csv_lines)
    ]
    ingest_feeds(job, crash=True, records=records)
    assert rows_of(job.loaded.read(), "order_id", "product_id", "sale_price") == [
        (2, 3, 9.5)
    ]
    quarantined = rows_of(job.quarantine.read(), "outcome", "csv_text")
    assert quarantined == [
        ("malformed", '1,"2'),
        ("null_key", "1,,,3,,,,,,,"),
        ("refused", "1"),
    ]


def test_items_join_orders_across_days_regardless_of_arrival_order(spark, root):
    job = ItemOrderJoinJob(spark, root, period_days=1)
    early_ts = parse_utc("2025-06-29 23:10")
    late_ts = parse_utc("2025-06-29 23:50")
    item_ts = parse_utc("2025-06-30 00:10")
    items = [
        {"id": order_id, "order_id": order_id, "created_at": item_ts}
        for order_id in (1, 2, 3)
    ]
    orders = [{"order_id": order_id, "created_at": early_ts} for order_id in (1, 3)]
    result_df = ingest_feeds(job, order_items=items[:2], orders=orders)
    assert rows_of(result_df, "id", "order_created_at", "matched") == [
        (1, early_ts, True),
        (2, None, False),
    ]

    orders = [{"order_id": order_id, "created_at": late_ts} for order_id in (1, 2)]
    result_df = ingest_feeds(job, crash=True, order_items=items[1:], orders=orders)
    assert rows_of(result_df, "id", "order_created_at") == [
        (1, late_ts),
        (2, late_ts),
        (3, early_ts),
    ]


def test_late_order_merges_adjacent_bursts(spark, root):
    job = OrderBurstJob(spark, root, period_days=1)
    timestamps = [
        parse_utc("2025-06-29 23:30"),
        parse_utc("2025-06-30 00:00"),
        parse_utc("2025-06-30 00:30"),
        parse_utc("2025-06-30 01:00:00.000001"),
    ]
    orders = [
        {"order_id": n % 2, "user_id": 5, "created_at": ts}
        for n, ts in enumerate(timestamps)
    ]
    assert ingest_feeds(job, orders=[orders[0], *orders[2:]]).count() == 3
    bursts_df = ingest_feeds(job, crash=True, orders=[orders[1]])
    assert rows_of(bursts_df) == [
        (5, timestamps[0], timestamps[2], 2),
        (5, timestamps[3], timestamps[3], 1),
    ]
    assert rows_of(ingest_feeds(job, orders=[{"order_id": 7}])) == rows_of(bursts_df)


def test_bursts_handle_min_and_max_sentinel_dates(spark, root):
    timestamps = [parse_utc("0001-01-01"), parse_utc("9999-12-31 23:59:59")]
    orders = [{"order_id": 1, "user_id": 5, "created_at": ts} for ts in timestamps]
    assert rows_of(ingest_feeds(OrderBurstJob(spark, root), orders=orders)) == [
        (5, ts, ts, 1) for ts in timestamps
    ]
