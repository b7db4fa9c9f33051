"""Tests for audits on small inputs with hand-computed results. The users and landed records are synthetic."""

from __future__ import annotations

import hashlib
import logging
import math
from datetime import date

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans import gold
from starloom.quality import silver_audits, source_audits, warehouse_audits
from starloom.queries import star
from starloom.session import create_small_df
from starloom.sources import landed
from tests.small_shop import write_small_shop
from tests.support import rows_of, make_source_tables, make_table_df

MAY, JUNE = date(2025, 5, 31), date(2025, 6, 1)
LINES = DEFAULT_REGISTRY.silver["order_items"]
FACT = DEFAULT_REGISTRY.gold[gold.FACT_TABLE]


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def get_csv_header(table_name: str) -> str:
    return ",".join(DEFAULT_REGISTRY.source[table_name].columns)


def test_profile_counts_blanks_code_points_and_nan_as_one_distinct_value(spark):
    rows = make_records(
        "name cost",
        ("", math.nan),
        ("  ", math.nan),
        ("\t", 0.0),
        ("🙂🙂🙂", -0.0),
        (None, None),
    )
    result_df = source_audits.profile_columns(make_source_tables(spark, products=rows))
    assert result_df.count() == 50
    assert rows_of(
        result_df.where(
            "table_name = 'products' AND column_name IN ('cost', 'name', 'sku')"
        )
    ) == [
        ("products", "cost", 5, 1, 2, None, None),
        ("products", "name", 5, 1, 4, 2, 3),
        ("products", "sku", 5, 5, 0, 0, None),
    ]


def test_distinguishes_exact_from_conflicting_duplicates_and_null_from_empty_string(
    spark,
):
    duplicates = [(1, "a", math.nan), (None, "b", 1.0), (2, "", 1.0)] * 2
    rows = make_records("id name cost", *duplicates, (2, None, 2.0), (3, "c", 1.0))
    result_df = source_audits.repeated_ids(make_source_tables(spark, products=rows))
    assert rows_of(result_df) == [
        ("products", 1, 2, 1, []),
        ("products", 2, 3, 2, ["cost", "name"]),
    ]


def test_null_and_orphaned_foreign_keys_are_counted_separately(spark):
    items = make_records("order_id", (1,), (2,), (2,), (None,))
    orders = make_records("order_id", (1,), (1,), (None,))
    assert rows_of(
        source_audits.audit_foreign_keys(
            make_source_tables(spark, order_items=items, orders=orders)
        )
    ) == [
        ("item_order", 4, 1, 2, 1),
        ("item_product", 4, 4, 0, 0),
        ("item_user", 4, 4, 0, 0),
        ("order_user", 3, 3, 0, 0),
        ("product_center", 0, 0, 0, 0),
    ]


def test_order_mismatches_report_only_first_violation(spark):
    orders = make_records(
        "order_id num_of_item user_id",
        (2, 1, 5),
        (3, 1, 5),
        (3, 2, 5),
        (4, None, 5),
        (5, 2, None),
    )
    items = make_records(
        "order_id id user_id",
        (1, 1, 5),
        (3, 1, 6),
        (3, 1, 6),
        (4, 1, 6),
        (5, 1, 6),
        (5, None, 6),
    )
    source = make_source_tables(spark, orders=orders, order_items=items)
    expected = [
        (1, None, 1, "no_header"),
        (2, 1, 0, "no_items"),
        (3, 2, 1, "unit_count"),
        (4, None, 1, "buyer"),
    ]
    assert (
        rows_of(
            source_audits.find_order_mismatches(source["orders"], source["order_items"])
        )
        == expected
    )


def test_overflow_counts_only_values_outside_int32_range(spark):
    users = make_records(
        "id", *zip([2**31 - 1, -(2**31), 2**31, 2**31, -(2**31) - 1, None])
    )
    result_df = source_audits.count_integer_overflows(
        make_source_tables(spark, users=users)
    )
    expected = [
        ("users", "age", 0, 0, 0, None, None),
        ("users", "id", 5, 3, 2, -(2**31) - 1, 2**31),
    ]
    assert (
        result_df.count() == 13
        and rows_of(result_df.where("table_name = 'users'")) == expected
    )


def test_invalid_lines_report_all_violations(spark):
    rows = [(1, " complete", MAY, MAY, JUNE, 1.0), (2, "Shipped", JUNE, MAY, None, 0.0)]
    rows.append((3, "Processing", MAY, None, JUNE, 1.0))
    lines_df = make_table_df(
        spark,
        LINES,
        *make_records(
            "order_id status created_at shipped_at delivered_at sale_price", *rows
        ),
    )
    assert rows_of(
        silver_audits.find_invalid_lines(lines_df), "order_id", "problems"
    ) == [
        (2, ["no_positive_price", "shipped_before_ordered"]),
        (3, ["delivered_unshipped", "status_against_dates"]),
    ]


def test_most_frequent_spelling_is_canonical_with_ties_broken_by_code_point(spark):
    statuses = make_records(
        "status",
        *zip(["shipped", "shipped", " Shipped", "lost", "Lost", "Complete", None]),
    )
    result_df = silver_audits.find_spelling_variants(
        {"lines": make_table_df(spark, LINES, *statuses)}, {"lines": ["status"]}
    )
    expected = [(" Shipped", 1, "shipped", 2), ("lost", 1, "Lost", 1)]
    assert (
        rows_of(result_df, "spelling", "row_count", "usual_spelling", "usual_rows")
        == expected
    )


def test_user_checks_accept_nulls_and_boundary_values(spark):
    rows = [(1, "a@example.com", "F", 90.0, -180.0), (2, None, None, None, None)]
    rows.append((3, "a@example.com\n", "f", 0.0, 180.5))
    users_df = make_table_df(
        spark,
        DEFAULT_REGISTRY.gold["dim_users"],
        *make_records("user_id email gender latitude longitude", *rows),
    )
    rejected_df = warehouse_audits.get_rejected_rows(
        users_df.fillna("key", "user_key"), DEFAULT_REGISTRY.suites["dim_users"]
    )
    assert rows_of(rejected_df, "user_id", "failed_columns") == [
        (3, ["email", "gender", "longitude"])
    ]


def test_surrogate_key_collides_when_value_shifts_to_null_column(spark):
    def make_products_df(*rows: tuple):
        return make_table_df(
            spark,
            DEFAULT_REGISTRY.silver["products"],
            *make_records("product_id name brand", *rows),
        )

    previous_df = make_products_df(
        (1, "Cap", None), (2, "Cap", None), (3, "Same", None), (4, "Gone", None)
    )
    current_df = make_products_df((1, None, "Cap"), (2, "Hat", None), (3, "Same", None))
    result_df = warehouse_audits.find_key_changes(
        gold.PRODUCTS, previous_df, current_df
    )
    colliding_key, old_key, new_key = (
        hashlib.md5(text).hexdigest() for text in (b"1,Cap", b"2,Cap", b"2,Hat")
    )
    expected = [
        (1, ["brand", "name"], colliding_key, colliding_key, True),
        (2, ["name"], old_key, new_key, False),
    ]
    assert rows_of(result_df.drop("table_name")) == expected


def test_snapshot_diff_detects_inserts_updates_and_deletes(spark):
    def make_lines_df(*rows: tuple):
        return make_table_df(
            spark, LINES, *make_records("order_id product_id status", *rows)
        )

    previous_df = make_lines_df((1, 1, None), (1, 2, "a"), (1, 3, "b"))
    current_df = make_lines_df((1, 1, None), (1, 2, None), (1, 4, "c"))
    result_df = warehouse_audits.compute_line_changes(previous_df, current_df)
    expected = [
        (2, "update", ["status"], "a", None),
        (3, "delete", [], "b", "b"),
        (4, "insert", [], None, "c"),
    ]
    assert (
        rows_of(
            result_df, "product_id", "change", "changed_columns", "old_status", "status"
        )
        == expected
    )


def make_fact_df(spark, *rows: tuple):
    return make_table_df(
        spark,
        FACT,
        *make_records(
            f"order_id product_key {gold.FACT_PARTITION_COLUMN} total_sale_price", *rows
        ),
    )


def test_merge_eligibility_counts_rows_under_first_reason_only(spark):
    rows = [
        *[(1, None, None, 1.0)] * 2,
        (2, "p", date(2014, 12, 31), None),
        (3, "p", date(2015, 1, 1), 4.0),
    ]
    assert rows_of(
        warehouse_audits.audit_merge_eligibility(make_fact_df(spark, *rows))
    ) == [
        ("before_guard", 1, 1, None),
        ("matchable", 1, 1, 4.0),
        ("null_date", 0, 0, None),
        ("null_product_key", 2, 1, 2.0),
    ]


def test_row_moved_to_another_month_is_not_stale(spark):
    warehouse_df = make_fact_df(
        spark, (1, "p", MAY, 1.0), (1, "old", MAY, 2.0), (2, None, None, None)
    )
    assert rows_of(
        warehouse_audits.reconcile(
            warehouse_df, make_fact_df(spark, (1, "p", JUNE, 4.0))
        )
    ) == [
        (None, 0, 1, 1, 0, None, None),
        ("2025-05", 0, 2, 2, 1, None, 3.0),
        ("2025-06", 1, 0, -1, 0, 4.0, None),
    ]


def test_header_check_reports_first_matching_status(spark):
    valid_header = get_csv_header("distribution_centers")
    headers = [
        valid_header,
        f"{valid_header},id",
        ",".join(valid_header.split(",")[::-1]),
        valid_header.replace("id,", "ID,ID,", 1),
    ]
    paths = [f"raw/2025/06/0{day}/distribution_centers.csv" for day in range(1, 5)]
    invalid_path_files = [
        (path, get_csv_header("orders"))
        for path in ("raw/2025/06/31/orders.csv", "raw/2025/6/1/orders.csv")
    ]
    result_df = landed.check_headers(
        create_small_df(
            spark,
            [*zip(paths, headers, strict=True), *invalid_path_files],
            landed.FILES_SCHEMA,
        )
    )
    assert [row[3:] for row in rows_of(result_df)] == [
        ([], [], "ok"),
        ([], [], "repeated"),
        ([], [], "reordered"),
        (["id"], ["ID"], "mismatch"),
        *[(None, None, "stray")] * 2,
    ]


def test_completeness_requires_five_valid_files_per_day_and_reports_gaps(spark):
    files = [
        (f"raw/2025/05/31/{name}.csv", get_csv_header(name))
        for name in DEFAULT_REGISTRY.source
    ]
    files += [("raw/2025/06/02/users.csv", None), ("raw/2025/06/09/other.csv", "id")]
    records = [
        (record_id, files[file_index][0], "x")
        for record_id, file_index in enumerate([3, 3, 5, 6])
    ]
    result_df = landed.check_completeness(
        create_small_df(spark, files, landed.FILES_SCHEMA),
        create_small_df(spark, records, landed.RECORDS_SCHEMA),
    )
    assert result_df.count() == 15 and rows_of(
        result_df.where("table_name = 'users'").drop("table_name")
    ) == [
        (MAY, "ready", 2, True),
        (JUNE, "missing", 0, False),
        (date(2025, 6, 2), "refused", 1, False),
    ]


def test_read_by_header_uses_first_case_sensitive_match(spark):
    # All but the first record are corrupted on purpose.
    path = "raw/2025/06/01/products.csv"
    csv_rows = ['"a, ""b""",1,x,2.5,9', "a,2,x,n/a,9", "a,3", '"a,4,x,2.5,9']
    files_df = create_small_df(
        spark, [(path, "name,id,Brand,cost,id")], landed.FILES_SCHEMA
    )
    records_df = create_small_df(
        spark,
        [(record_id, path, text) for record_id, text in enumerate(csv_rows)],
        landed.RECORDS_SCHEMA,
    )
    result_df = landed.read_by_header(
        files_df, records_df, DEFAULT_REGISTRY.source["products"]
    )
    assert rows_of(
        result_df, "record_id", "id", "name", "brand", "cost", "malformed"
    ) == [
        (0, 1, 'a, "b"', None, 2.5, False),
        (1, 2, "a", None, None, True),
        (2, 3, "a", None, None, True),
        (3, None, None, None, None, True),
    ]


def test_counted_quantity_logs_number_of_multi_unit_lines(spark, tmp_path, caplog):
    write_small_shop(tmp_path, "shop_")
    with caplog.at_level(logging.INFO, "starloom"):
        result_df = star.lines_with_counted_quantity(spark, str(tmp_path))
    assert rows_of(result_df, "order_id", "item_quantity", "profit") == [
        (1, 1, 8.0),
        (2, 1, None),
        (2, 2, 16.0),
    ]
    assert "3 lines, 1 of them with a quantity above 1" in caplog.messages
