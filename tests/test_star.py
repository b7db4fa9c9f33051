"""Test cleaning and star schema modelling rules on small inputs. All personal data is synthetic."""

from __future__ import annotations

import hashlib
import math
from datetime import date

import pytest

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans import calendar, extracts, gold, silver
from starloom.plans.shop import ShopTables
from starloom.queries import sql, star
from tests.support import (
    assert_matches_sql,
    parse_utc,
    rows_of,
    settings,
    make_source_tables,
)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.fixture
def source(spark):
    line = {"order_id": 1, "product_id": 10, "user_id": 5}
    return make_source_tables(
        spark,
        orders=[
            {"order_id": 1},
            {"order_id": 1, "created_at": parse_utc("2025-06-29 10:00")},
            {"order_id": 1, "created_at": parse_utc("2025-06-30 23:59:59.999999")},
            {"order_id": 2**40},
            {"created_at": parse_utc("2025-06-30")},
        ],
        order_items=[
            {**line, "id": 1, "status": "Processing", "sale_price": 99.0},
            {
                **line,
                "id": 1,
                "status": "Shipped",
                "sale_price": 20.0,
                "shipped_at": parse_utc("2025-07-01 08:00"),
            },
            {**line, "id": 2, "status": "Processing", "sale_price": 20.0},
            {
                "order_id": 2**40,
                "product_id": 404,
                "status": "",
                "sale_price": math.nan,
            },
            {"order_id": 3, "product_id": 10},
            {"order_id": 1},
            {"product_id": 10},
        ],
        products=[
            {
                "id": 10,
                "cost": 12.0,
                "name": "Cap",
                "brand": "",
                "distribution_center_id": 7,
            },
            {"cost": 1.0},
        ],
        users=[
            {"id": 5, "first_name": "", "age": 2**31},
            {"id": 6, "first_name": "Ann", "last_name": "Lee "},
        ],
        distribution_centers=[
            {"id": 7, "name": "North", "latitude": 91.0},
            {"id": 7, "name": "East"},
        ],
    )


def test_duplicate_orders_resolve_to_latest_date(source):
    assert rows_of(silver.get_order_dates(source["orders"])) == [(1, date(2025, 6, 30))]


def test_lines_deduplicate_to_most_advanced_state_and_require_matching_order(source):
    assert rows_of(ShopTables(source).lines) == [
        (1, 10, 5, "Shipped", date(2025, 7, 1), None, None, 20.0, date(2025, 6, 30), 1),
        (2**40, 404, None, None, None, None, None, None, None, 1),
    ]


def test_username_is_never_null_and_overflowing_age_becomes_null(source):
    assert rows_of(ShopTables(source).users, "user_id", "username", "age") == [
        (5, "", None),
        (6, "Ann Lee ", None),
    ]


def test_fact_has_surrogate_keys_and_totals_and_keeps_orphan_rows(source):
    surrogate_keys = (md5("10,12.0,Cap,7"), md5("5,"), md5("7,North,91.0"))
    assert rows_of(ShopTables(source).fact) == [
        (
            1,
            *surrogate_keys,
            "Shipped",
            20250630,
            20250701,
            None,
            None,
            12.0,
            1,
            20.0,
            12.0,
            20.0,
            8.0,
            date(2025, 6, 30),
        ),
        (2**40, *[None] * 9, 1, *[None] * 5),
    ]


def test_count_units_multiplies_totals_by_quantity(source):
    fact_df = gold.tables(silver.tables(source, count_units=True))[gold.FACT_TABLE]
    totals = rows_of(
        fact_df, "item_quantity", "total_cost", "total_sale_price", "profit"
    )
    assert totals == [(1, None, None, None), (2, 24.0, 40.0, 16.0)]


def test_stable_keys_hash_natural_key_in_fact_and_dimension(source):
    tables = gold.tables(silver.tables(source), stable_keys=True)
    assert rows_of(tables["dim_products"], "product_key") == [(md5("10"),)]
    assert rows_of(tables[gold.FACT_TABLE], "product_key", "user_key") == [
        (None, None),
        (md5("10"), md5("5")),
    ]


def test_silver_and_gold_tables_match_declared_schemas(source):
    silver_tables = silver.tables(source)
    for tables, definitions in (
        (silver_tables, DEFAULT_REGISTRY.silver),
        (gold.tables(silver_tables), DEFAULT_REGISTRY.gold),
    ):
        actual = {name: df.schema.simpleString() for name, df in tables.items()}
        assert actual == {
            name: table.schema.simpleString() for name, table in definitions.items()
        }


@pytest.mark.parametrize(
    ("day", "items"), [(None, 5), (date(2025, 6, 30), 4), (date(2025, 7, 1), 0)]
)
def test_duplicate_orders_do_not_fan_out_extracted_items(source, day, items):
    assert extracts.tables(source, day)["order_items"].count() == items


def test_fact_is_independent_of_time_zone_and_ansi_mode(spark, datasets):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        fact_df = star.fact_order_items(spark, datasets["odd"])
        assert_matches_sql(fact_df, datasets["odd"], sql.statement("fact_order_items"))


def test_date_dimension_covers_every_day_of_fifteen_years(spark, tmp_path):
    dates_df = calendar.dim_date(spark)
    assert dates_df.count() == 5479
    assert_matches_sql(dates_df, tmp_path, sql.statement("dim_date"))


def test_sunday_weeks_and_iso_weeks_differ_at_new_year(spark):
    dates_df = calendar.dim_date(spark, date(2016, 1, 2), date(2016, 1, 4))
    assert rows_of(
        dates_df, "date_key", "day_of_week", "week_of_year", "iso_year_week"
    ) == [
        (20160102, 7, 0, "2015-W53"),
        (20160103, 1, 1, "2015-W53"),
        (20160104, 2, 1, "2016-W01"),
    ]
