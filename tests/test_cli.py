"""End-to-end tests for the CLI commands, from source files to reports."""

from __future__ import annotations

import json

import pytest

from starloom.cli import main
from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs.report import REPORTS
from starloom.sources import parquet
from starloom.sources.zones import DayZones
from tests.odd_shop import write_rows
from tests.small_shop import DAY, GOLD_ROW_COUNTS, ROWS, write_small_shop
from tests.support import rows_of

DATE_ARG = f"--date={DAY}"


@pytest.fixture
def source(tmp_path) -> str:
    write_small_shop(tmp_path / "source")
    return f"--source={tmp_path / 'source'}"


@pytest.fixture
def run(spark, root, capsys):
    def run_cli(*args: str, status: int = 0) -> dict:
        assert main([*args, "--root", root], spark) == status
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_stages_run_individually_and_load_is_idempotent(run, source, tmp_path):
    assert run("extract", DATE_ARG, source)["ok"]
    assert run("clean", DATE_ARG)["order_items"]["rows_kept"] == 3
    assert run("model", DATE_ARG)["rows"] == GOLD_ROW_COUNTS
    assert run("validate", DATE_ARG)["failures"] == []
    assert {
        table["table_name"]: table["inserted_rows"]
        for table in run("load", DATE_ARG)["merged"]
    } == GOLD_ROW_COUNTS
    assert run("load", DATE_ARG)["merged"] == []
    assert run("backfill", f"--first={DAY}", f"--last={DAY}", source)["days"] == []
    cleanup_candidates = {"superseded": [], "abandoned": []}
    assert run("status") == {
        "version": 1,
        "rows": GOLD_ROW_COUNTS,
        "loads": [f"day/{DAY}"],
        **cleanup_candidates,
    }
    assert [run("history", DATE_ARG)["applied"] for _ in range(2)] == [True, False]

    buyers_path = f"{tmp_path}/buyers"
    query = "SELECT user_id FROM fact_order_items JOIN dim_users USING (user_key)"
    assert run("sql", query, "--output", buyers_path)["rows"] == 3
    erased_counts = [
        (entry["zone"], entry["affected_rows"])
        for entry in run("erase", "--users", buyers_path)["erased"]
    ]
    expected_user_counts = [
        (zone, 1) for zone in ("raw", "clean", "modeling", "warehouse", "superseded")
    ]
    assert sorted(erased_counts) == sorted(
        [*expected_user_counts, ("modeling", 3), ("warehouse", 3)]
    )


def test_extract_applies_all_filters_and_report_rejects_filtered_data(run, source):
    run(
        "extract",
        DATE_ARG,
        source,
        "--where=order_items:sale_price > 5",
        "--where=order_items:order_id = 2",
    )
    assert run("clean", DATE_ARG)["order_items"]["rows_read"] == 2
    assert "filtered" in run("report", "repeated_ids", DATE_ARG, status=1)["error"]


def test_all_reports_run_after_model_stage(spark, root, run, source):
    assert run("daily", DATE_ARG, source, "--until=model")["executed"] == [
        "check_sources",
        "extract",
        "clean",
        "model",
    ]
    assert run("report", *REPORTS, DATE_ARG)["rows"].keys() == REPORTS.keys()
    profit_df = parquet.read(
        spark, DayZones(root, DAY).report("profit_by_month_category")
    )
    assert rows_of(profit_df, "yyyy_mm", "category", "profit") == [
        ("2025-06", None, None),
        ("2025-06", "Hats", 16.0),
    ]


def test_failed_custom_quality_check_exits_with_status_one(run, source, tmp_path):
    suites = dict.fromkeys(DEFAULT_REGISTRY.suites, []) | {
        "orders": [{"check": "unique", "column": "user_id"}]
    }
    (tmp_path / "suites.json").write_text(json.dumps(suites))
    output = run("daily", DATE_ARG, source, f"--declarations={tmp_path}", status=1)
    assert output["failures"] == ["orders.user_id unique: 2 of 2 rows fail"]


def test_missing_input_is_reported(run):
    assert (
        "raw/2025/06/30/orders.csv does not exist"
        in run("clean", DATE_ARG, status=1)["error"]
    )


def test_calendar_overwrites_existing_table(run):
    assert run("calendar")["rows"] == 5479
    assert run("calendar", "--first=2024-02-01", "--last=2024-02-29")["rows"] == 29


def test_stream_resumes_from_checkpoint(run, source, tmp_path):
    items = ROWS["order_items"]
    schema = DEFAULT_REGISTRY.source["order_items"].schema
    for name, rows, expected in (("first", items[:3], 3), ("second", items[1:], 4)):
        write_rows(tmp_path / "inbox" / "order_items" / f"{name}.parquet", schema, rows)
        assert (
            run("stream", "distinct_items", f"--inbox={tmp_path / 'inbox'}", source)[
                "rows"
            ]
            == expected
        )
