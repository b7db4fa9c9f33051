"""Test file I/O: CSV and Parquet tables, record files, scratch folders, staging and source snapshots."""

from __future__ import annotations

import math
import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.declarations import SchemaMismatch, TableDefinition
from starloom.session import run_together, scoped_settings, create_small_df
from starloom.sources import csv, files, parquet, scratch
from starloom.sources.snapshot import Snapshot
from starloom.sources.staging import Staging
from starloom.sources.zones import DayZones
from tests.support import parse_utc, rows_of, settings, make_source_tables

NOTES = TableDefinition.of(
    "notes", {"id": "bigint", "text": "string", "amount": "double", "seen": "timestamp"}
)
SALES = TableDefinition.of("sales", {"id": "bigint", "day": "date"}, partition="day")


def test_zone_paths_are_partitioned_by_date():
    zones = DayZones("hdfs://lake/shop", date(2025, 6, 3))
    assert zones.raw("users") == "hdfs://lake/shop/raw/2025/06/03/users.csv"
    assert zones.clean("users") == "hdfs://lake/shop/clean/2025/06/03/users.parquet"
    assert (
        zones.modeling("dim_users")
        == "hdfs://lake/shop/modeling/2025/06/03/dim_users.parquet"
    )


def test_csv_round_trip_preserves_values(spark, root):
    rng = random.Random(1)
    texts = ["null", "NA", "007", '""', "#", "\\N", "x" * 70_000]
    texts += [
        "".join(rng.choices("a ,\"\\\r\n\t\0\x85\ufeff'é👕", k=rng.randint(1, 6)))
        for _ in range(1500)
    ]
    amounts = [0.1 + 0.2, -0.0, 5e-324, math.inf, -math.inf, None]
    timestamps = [
        parse_utc("2025-03-30 02:30:00.000001"),
        parse_utc("1969-12-31 23:59:59.5"),
        parse_utc("9999-12-31 23:59:59"),
        None,
    ]
    rows = [
        (2**62 + n, text, rng.choice(amounts), rng.choice(timestamps))
        for n, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        csv.write(create_small_df(spark, rows, NOTES.schema), root)
        assert rows_of(csv.read(spark, root, NOTES)) == rows


def test_csv_round_trip_converts_empty_string_and_nan_to_null(spark, root):
    csv.write(
        create_small_df(
            spark, [(None, "", math.nan, None), (None, None, None, None)], NOTES.schema
        ),
        root,
    )
    assert rows_of(csv.read(spark, root, NOTES)) == [(None, None, None, None)] * 2


def test_csv_write_includes_header_and_doubles_quotes(spark, root):
    csv.write(create_small_df(spark, [(1, 'a "b", c', None, None)], NOTES.schema), root)
    assert [path.read_text() for path in Path(root).glob("*.csv")] == [
        'id,text,amount,seen\n1,"a ""b"", c",,\n'
    ]


def test_csv_read_nulls_only_unparseable_fields(spark, tmp_path):
    # The numbers and the timestamp are intentionally malformed.
    (tmp_path / "notes.csv").write_text(
        "id,text,amount,seen\n1,a,n/a,soon\n4711.0,b,2.5,2025-06-19 14:00:12 UTC\n"
    )
    actual = rows_of(csv.read(spark, str(tmp_path / "notes.csv"), NOTES))
    assert actual == [
        (None, "b", 2.5, parse_utc("2025-06-19 14:00:12")),
        (1, "a", None, None),
    ]


def test_csv_read_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("amount,text,id,seen\n1,a,2,\n")
    with pytest.raises(SchemaMismatch, match="header"):
        csv.read(spark, str(tmp_path / "notes.csv"), NOTES)


def test_missing_and_partially_written_tables_raise_clear_errors(spark, root):
    with pytest.raises(files.MissingInputError, match="does not exist"):
        parquet.read(spark, root)
    for leftover_dir in ("", "_temporary", "day=2025-06-30"):
        Path(root, leftover_dir).mkdir()
        with pytest.raises(files.MissingInputError, match="never finished"):
            parquet.read(spark, root)
        with pytest.raises(files.MissingInputError, match="never finished"):
            csv.read(spark, root, NOTES)


def test_exactly_one_concurrent_writer_creates_record(spark, root):
    path = files.join(root, "record")
    succeeded = run_together(
        spark,
        lambda writer: files.create_record(spark, path, {"writer": writer}),
        range(8),
    )
    assert [{"writer": writer} for writer in succeeded if succeeded[writer]] == [
        files.read_record(spark, path)
    ]


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.ScratchFolder(spark) as folder:
        assert folder.store(spark.range(3)).count() == 3
        assert Path(folder.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder.path).exists() and Path(folder.path).parent.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)


def test_managed_folder_rejects_path_traversal(spark, root):
    with pytest.raises(ValueError):
        files.ManagedFolder(spark, root, "../warehouse")


def test_staging_is_fully_overwritten_and_dropped_per_run(spark, root):
    staging = Staging(spark, root, {"sales": SALES})
    other_staging = Staging(spark, root, {"sales": SALES})
    other_staging.load("sales", create_small_df(spark, [], SALES.schema))
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        staging.load(
            "sales", create_small_df(spark, [(1, date(2025, 1, 1))], SALES.schema)
        )
        assert (
            staging.load(
                "sales",
                create_small_df(
                    spark, [(2, date(2025, 1, 2)), (3, None)], SALES.schema
                ),
            )
            == 2
        )
    assert rows_of(staging.read("sales")) == [(2, date(2025, 1, 2)), (3, None)]
    staging.drop()
    staging.drop()
    assert (
        staging.names() == []
        and other_staging.names() == ["staging_sales"]
        and other_staging.read("sales").isEmpty()
    )


def test_snapshot_reads_source_tables_from_catalog(spark):
    make_source_tables(spark, orders=[{"order_id": 1}])[
        "orders"
    ].createOrReplaceGlobalTempView("orders")
    assert rows_of(Snapshot.in_catalog(spark, "global_temp")["orders"], "order_id") == [
        (1,)
    ]


def test_scoped_settings_do_not_override_user_config(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with scoped_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "UTC",
            "5",
        )
    assert spark.conf.get(unset_key, None) is None
