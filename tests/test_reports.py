"""Test reports against hand-computed results: ties, null groups, boundary values and empty input."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from starloom.declarations import DEFAULT_REGISTRY
from starloom.jobs.history import PRODUCT_HISTORY
from starloom.plans import calendar
from starloom.plans.gold import FACT_TABLE
from starloom.reports import customers, logistics, products, sales
from tests.support import assert_same_rows, parse_utc, rows_of, make_table_df

JUNE = date(2025, 6, 1)
MAX_BIGINT = 2**63 - 1


def day(offset: int) -> date:
    return JUNE + timedelta(days=offset)


@pytest.fixture
def silver(spark):
    """Return a factory that builds a silver table from space-separated column names and row tuples."""

    def make_silver_df(name: str, columns: str = "", *rows: tuple):
        return make_table_df(
            spark,
            DEFAULT_REGISTRY.silver[name],
            *(dict(zip(columns.split(), row, strict=True)) for row in rows),
        )

    return make_silver_df


def test_subtotals_count_distinct_buyers_per_period(silver):
    rows = [
        (1, 5, JUNE, 1.0),
        (1, 5, JUNE, 2.0),
        (2, 5, day(30), None),
        (3, None, JUNE, 4.0),
    ]
    lines_df = silver(
        "order_items",
        "order_id user_id created_at sale_price",
        *rows,
        (4, 6, date(2015, 12, 31), 8.0),
    )
    assert rows_of(sales.compute_calendar_subtotals(lines_df)) == [
        ("month", 2025, 2, 6, 3, 2, 1, 7.0),
        ("month", 2025, 3, 7, 1, 1, 1, None),
        ("quarter", 2025, 2, None, 3, 2, 1, 7.0),
        ("quarter", 2025, 3, None, 1, 1, 1, None),
        ("total", None, None, None, 4, 3, 1, 7.0),
        ("year", 2025, None, None, 4, 3, 1, 7.0),
    ]
    assert rows_of(sales.compute_calendar_subtotals(silver("order_items"))) == [
        ("total", None, None, None, 0, 0, 0, None)
    ]


def test_daily_trend_fills_gaps_uses_seven_day_window_and_resets_monthly(silver):
    lines_df = silver(
        "order_items",
        "created_at sale_price",
        (day(-1), 14.0),
        (day(1), 7.0),
        (day(6), None),
    )
    actual = rows_of(sales.compute_daily_trend(lines_df, silver("products")))
    assert len(actual) == 8 and [*actual[:3], *actual[6:]] == [
        (None, day(-1), True, 1, 14.0, 14.0, 14.0),
        (None, JUNE, True, 0, 0.0, 7.0, 0.0),
        (None, day(1), False, 1, 7.0, 7.0, 7.0),
        (None, day(5), False, 0, 0.0, 3.0, 7.0),
        (None, day(6), True, 1, 0.0, 1.0, 7.0),
    ]


def test_year_over_year_uses_iso_weeks_and_compares_only_with_previous_year(silver):
    days = [
        date(2021, 1, 3),
        date(2019, 12, 30),
        date(2021, 1, 4),
        date(2022, 1, 3),
        date(2024, 1, 1),
    ]
    lines_df = silver(
        "order_items",
        "created_at sale_price",
        *zip(days, [1.0, 2.0, -0.125, 4.0, math.inf], strict=True),
    )
    assert rows_of(
        sales.compute_weekly_year_over_year(lines_df, silver("products"))
    ) == [
        (None, 2020, 1, 200, None, None),
        (None, 2020, 53, 100, None, None),
        (None, 2021, 1, -13, 200, -0.065),
        (None, 2022, 1, 400, -13, None),
        (None, 2024, 1, 0, None, None),
    ]


def test_historic_cost_applies_from_effective_date_and_backfills_earliest_version(
    spark, silver
):
    old_version = {
        "product_id": 1,
        "cost": 2.0,
        "valid_from": JUNE,
        "valid_to": day(10),
        "is_current": False,
    }
    new_version = {
        "product_id": 1,
        "cost": 3.0,
        "valid_from": day(10),
        "is_current": True,
    }
    rows = [
        (1, day(-400), 10.0),
        (1, day(9), 10.0),
        (1, day(10), 10.0),
        (1, None, 10.0),
        (2, JUNE, 10.0),
    ]
    lines_df = silver("order_items", "product_id created_at sale_price", *rows)
    result_df = sales.compute_profit_at_historic_cost(
        lines_df, make_table_df(spark, PRODUCT_HISTORY, old_version, new_version)
    )
    assert rows_of(result_df) == [
        ("2024-04", 1, 1, 7.0, 8.0),
        ("2025-06", 2, 1, 14.0, 15.0),
    ]


def test_calendar_activity_counts_each_event_on_its_own_date(spark):
    date_keys = {
        "created_at": 20250601,
        "shipped_at": 20250601,
        "delivered_at": 20250603,
        "returned_at": 20990101,
    }
    fact_df = make_table_df(
        spark,
        DEFAULT_REGISTRY.gold[FACT_TABLE],
        date_keys,
        {"created_at": 20250601},
        {},
    )
    result_df = sales.compute_calendar_activity(
        fact_df, calendar.dim_date(spark, JUNE, day(2))
    )
    expected = [(JUNE, 2, 1, 0, 0), (day(1), 0, 0, 0, 0), (day(2), 0, 0, 1, 0)]
    assert rows_of(result_df, "date_actual", *result_df.columns[-4:]) == expected


def test_top_products_break_ties_by_lowest_id_and_keep_null_category(silver):
    products_df = silver(
        "products",
        "product_id category",
        (1, "a"),
        (2, "a"),
        (3, "a"),
        (4, None),
        (5, "A"),
    )
    lines_df = silver(
        "order_items",
        "product_id sale_price",
        (3, 2.0),
        (2, 0.5),
        (2, 0.5),
        (1, 1.0),
        (4, None),
        (9, 9.0),
    )
    result_df = products.get_top_products_per_category(
        lines_df, products_df, count=2
    ).drop("name", "brand")
    assert rows_of(result_df) == [
        (None, 1, 4, 1, 0),
        ("a", 1, 3, 1, 200),
        ("a", 2, 1, 1, 100),
    ]


def test_abc_class_boundaries_are_exactly_80_and_95_percent(silver):
    rows = [(1, 80.0), (2, 15.0), (4, 2.5), (3, 2.5), (5, -1.0), (9, 9.0)]
    lines_df = silver("order_items", "product_id sale_price", *rows)
    assert rows_of(
        products.assign_abc_classes(
            lines_df, silver("products", "product_id", *zip(range(1, 7)))
        )
    ) == [
        (1, 8000, 1, 0.8, "A"),
        (2, 1500, 2, 0.95, "B"),
        (3, 250, 3, 0.975, "C"),
        (4, 250, 4, 1.0, "C"),
        (5, -100, None, None, "N"),
        (6, 0, None, None, "N"),
    ]


def test_revenue_overflow_is_clamped_to_max_bigint(silver):
    rows = [(product_id, 5, JUNE, 1e17) for product_id in (1, 1, 2)]
    lines_df = silver("order_items", "product_id user_id created_at sale_price", *rows)
    products_df = silver("products", "product_id", (1,), (2,))
    users_df = silver("users", "user_id", (5,))
    assert rows_of(products.assign_abc_classes(lines_df, products_df)) == [
        (1, MAX_BIGINT, 1, 0.5, "A"),
        (2, MAX_BIGINT, 2, 1.0, "A"),
    ]
    assert (
        rows_of(
            products.get_top_products_per_category(lines_df, products_df),
            "revenue_cents",
        )
        == [(MAX_BIGINT,)] * 2
    )
    assert rows_of(
        sales.compute_weekly_year_over_year(lines_df, products_df), "revenue_cents"
    ) == [(MAX_BIGINT,)]
    assert rows_of(
        customers.compute_rfm_scores(lines_df, users_df, JUNE), "spend_cents"
    ) == [(MAX_BIGINT,)]


def test_segment_sales_distinguish_null_attributes_from_subtotals(silver):
    users_df = silver(
        "users",
        "user_id country gender age",
        (1, "Peru", "F", 119),
        (2, "Peru", "F", 120),
    )
    lines_df = silver(
        "order_items",
        "user_id sale_price",
        (1, 1.0),
        (1, 2.0),
        (2, 4.0),
        (9, None),
        (None, None),
    )
    assert rows_of(
        customers.aggregate_sales_by_segment(lines_df, users_df).where(
            "rolled_up IN (0, 3, 7)"
        )
    ) == [
        (0, None, None, None, 2, 1, None),
        (0, "Peru", "F", None, 1, 1, 4.0),
        (0, "Peru", "F", 110, 2, 1, 3.0),
        (3, None, None, None, 2, 1, None),
        (3, "Peru", None, None, 3, 2, 7.0),
        (7, None, None, None, 5, 3, 7.0),
    ]


def test_lifetime_value_excludes_returns_and_keeps_users_without_orders(silver):
    rows = [
        (5, 1, 1, JUNE, None, 10.0),
        (5, 1, 9, JUNE, None, 4.0),
        (5, 2, 1, day(3), day(9), 10.0),
    ]
    rows.append((7, 3, 1, None, None, 1.0))
    lines_df = silver(
        "order_items",
        "user_id order_id product_id created_at returned_at sale_price",
        *rows,
    )
    products_df = silver("products", "product_id cost", (1, 3.0))
    users_df = silver("users", "user_id", (5,), (6,))
    expected = [
        (5, 2, 3, 1, JUNE, day(3), 14.0, 7.0),
        (6, 0, 0, 0, None, None, 0.0, 0.0),
    ]
    assert (
        rows_of(customers.lifetime_value(lines_df, products_df, users_df)) == expected
    )


def test_rfm_scores_count_only_strictly_lower_ranked_customers(silver):
    rows = [
        (1, 1, day(0), 1.0),
        (2, 2, day(1), 1.0),
        (3, 3, day(2), 2.0),
        (4, 4, day(2), 2.0),
        (4, 5, day(3), 1.0),
    ]
    lines_df = silver(
        "order_items",
        "user_id order_id created_at sale_price",
        *rows,
        (1, 6, day(4), 99.0),
    )
    assert rows_of(
        customers.compute_rfm_scores(
            lines_df, silver("users", "user_id", *zip(range(6))), day(3)
        )
    ) == [
        (1, 3, 1, 100, 1, 1, 1),
        (2, 2, 1, 100, 2, 1, 1),
        (3, 1, 1, 200, 3, 1, 3),
        (4, 0, 2, 300, 4, 4, 4),
    ]


def test_cohort_retention_uses_calendar_months(silver):
    rows = [
        (1, day(-1)),
        (1, JUNE),
        (1, day(1)),
        (2, day(-31)),
        (2, day(365)),
        (3, None),
        (None, JUNE),
    ]
    result_df = customers.compute_cohort_retention(
        silver("order_items", "user_id created_at", *rows)
    )
    may = day(-31)
    assert rows_of(result_df) == [
        (may, 0, 2, 2, 1.0),
        (may, 1, 1, 2, 0.5),
        (may, 13, 1, 2, 0.5),
    ]


def test_conversion_window_includes_day_30_and_excludes_day_31(silver):
    signups = [
        (user_id, "Ads" if user_id < 4 else None, parse_utc("2025-06-01 23:59"))
        for user_id in range(1, 5)
    ]
    users_df = silver(
        "users", "user_id traffic_source created_at", *signups, (5, "Ads", None)
    )
    rows = [(1, JUNE), (1, day(9)), (2, day(-1)), (2, day(30)), (3, day(31))]
    lines_df = silver("order_items", "user_id created_at", *rows)
    expected = [(None, JUNE, 1, 0, 0.0, None), ("Ads", JUNE, 3, 2, 2 / 3, 15.0)]
    assert_same_rows(
        rows_of(customers.compute_signup_conversion(lines_df, users_df)), expected
    )


def test_returns_by_center_groups_unknown_centers_into_one_row(silver):
    rows = [(1, JUNE, 5.0), (1, None, 1.0), (2, None, 1.0), (9, JUNE, None)]
    lines_df = silver("order_items", "product_id returned_at sale_price", *rows)
    products_df = silver(
        "products", "product_id distribution_center_id", (1, 7), (2, 404)
    )
    centers_df = silver(
        "distribution_centers", "distribution_center_id name", (7, "North"), (8, "Idle")
    )
    expected = [
        (None, None, 2, 1, 0.5, None),
        (7, "North", 2, 1, 0.5, 5.0),
        (8, "Idle", 0, 0, None, None),
    ]
    assert (
        rows_of(
            logistics.aggregate_returns_by_center(lines_df, products_df, centers_df)
        )
        == expected
    )


def test_lead_times_use_discrete_percentiles_and_count_negative_durations_separately(
    silver,
):
    rows = [(JUNE, day(days), None) for days in range(10)] + [(JUNE, day(-1), day(-2))]
    result_df = logistics.compute_lead_times(
        silver("order_items", "created_at shipped_at delivered_at", *rows),
        silver("products"),
    )
    assert rows_of(result_df) == [
        (None, "deliver", 0, 1, None, None, None),
        (None, "ship", 10, 1, 4.5, 4, 8),
    ]


def test_backlog_marks_lines_overdue_from_day_15_and_removes_them_on_delivery(silver):
    rows = [
        (JUNE, day(16)),
        (day(15), None),
        (day(2), day(2)),
        (day(3), day(1)),
        (None, day(5)),
    ]
    lines_df = silver("order_items", "shipped_at delivered_at", *rows)
    actual = rows_of(
        logistics.compute_in_transit_backlog(
            lines_df, silver("products"), day(1), day(16)
        )
    )
    assert len(actual) == 16 and actual[0] == (None, day(1), 1, 0, 1)
    assert actual[-3:] == [
        (None, day(14), 1, 0, 14),
        (None, day(15), 2, 1, 15),
        (None, day(16), 1, 0, 1),
    ]


def test_lane_distances_handle_antimeridian_and_are_weighted_by_line_count(silver):
    users_df = silver(
        "users",
        "user_id latitude longitude",
        (1, 0.0, -179.0),
        (2, 0.0, 174.0),
        (3, 91.0, 0.0),
    )
    centers_df = silver(
        "distribution_centers",
        "distribution_center_id latitude longitude",
        (7, 0.0, 179.0),
    )
    lines_df = silver(
        "order_items", "product_id user_id", (1, 1), (1, 1), (1, 2), (1, 3), (9, 1)
    )
    products_df = silver("products", "product_id distribution_center_id", (1, 7))
    km_per_degree = 6371 * math.pi / 180
    result_df = logistics.aggregate_distance_by_lane(
        lines_df, products_df, users_df, centers_df
    )
    assert_same_rows(
        rows_of(result_df), [(7, None, 3, 3 * km_per_degree, 5 * km_per_degree)]
    )


def test_empty_input_produces_empty_reports(silver):
    lines_df, products_df, users_df, centers_df = map(
        silver, ("order_items", "products", "users", "distribution_centers")
    )
    reports = [
        sales.compute_daily_trend(lines_df, products_df),
        sales.compute_weekly_year_over_year(lines_df, products_df),
        products.assign_abc_classes(lines_df, products_df),
        products.find_frequent_pairs(lines_df),
        products.find_frequent_product_sets(lines_df),
        customers.compute_rfm_scores(lines_df, users_df, JUNE),
        customers.compute_cohort_retention(lines_df),
        customers.compute_signup_conversion(lines_df, users_df),
        logistics.aggregate_returns_by_center(lines_df, products_df, centers_df),
        logistics.compute_lead_times(lines_df, products_df),
        logistics.compute_in_transit_backlog(lines_df, products_df, JUNE, day(9)),
    ]
    assert [report_df.count() for report_df in reports] == [0] * len(reports)
