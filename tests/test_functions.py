"""Tests for column expressions, compared with plain Python reference results."""

from __future__ import annotations

import csv
import hashlib
import io
import math
from datetime import date

import hypothesis
import numpy as np
import pytest
from hypothesis import strategies
from pyspark.sql import Column
from pyspark.sql.functions import col, length, transform

from starloom.functions import csv_fields, geo, keys, times, values
from starloom.session import create_small_df
from tests.support import parse_utc, rows_of, settings


def evaluate_expression(spark, expression: Column, data_type: str, inputs) -> list:
    """Evaluate the expression for each input value, exposed as column ``x``."""
    df = create_small_df(spark, enumerate(inputs), f"number int, x {data_type}")
    return [result for _, result in rows_of(df.select("number", expression))]


def shortest_text(value: np.float32) -> str:
    if value == 0 or np.float32(1e-3) <= abs(value) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


def test_float_to_string_uses_shortest_round_trip_representation(spark):
    random_floats = (
        np.random.default_rng(3)
        .integers(0, 2**32, 4000, dtype=np.uint32)
        .view(np.float32)
    )
    edge_cases = np.float32(
        [0.0, -0.0, 12, 5e-4, 1e-3, 9999999, 1e7, 1.25e7, 2.0**-44, 2e23, 1e23]
    )
    floats = [*random_floats[np.isfinite(random_floats)], *edge_cases]
    assert evaluate_expression(
        spark, keys.float_to_string("x"), "float", map(float, floats)
    ) == list(map(shortest_text, floats))


def test_float_to_string_handles_infinity_and_null(spark):
    actual = evaluate_expression(
        spark, keys.float_to_string("x"), "float", [math.inf, -math.inf, None]
    )
    assert actual == ["Infinity", "-Infinity", None]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland", "America/Los_Angeles"])
def test_hashed_key_skips_nulls_and_ignores_session_time_zone(spark, zone):
    row = (7, None, 24.0, parse_utc("2024-03-10 10:00:09.25"), "")
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = create_small_df(
            spark,
            [row],
            "id bigint, city string, latitude float, seen timestamp, name string",
        )
        actual = df.select(keys.hashed_key(df, df.columns)).first()[0]
    assert actual == hashlib.md5(b"7,24.0,2024-03-10 10:00:09.25,").hexdigest()


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Auckland"])
def test_date_boundary_is_midnight_utc(spark, zone):
    timestamps = [
        parse_utc("2025-06-30 23:59:59.999999"),
        parse_utc("2025-07-01"),
        parse_utc("1969-12-31 23:59:59.5"),
        None,
    ]
    june_30 = date(2025, 6, 30)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        dates = evaluate_expression(spark, times.utc_date("x"), "timestamp", timestamps)
        in_range = evaluate_expression(
            spark,
            times.in_utc_date_range("x", june_30, june_30),
            "timestamp",
            timestamps,
        )
    assert dates == [june_30, date(2025, 7, 1), date(1969, 12, 31), None]
    assert in_range == [True, False, False, None]


def test_date_key_encodes_yyyymmdd(spark):
    dates = [date(2024, 2, 29), date(9999, 12, 31), date(1969, 1, 2), None]
    assert evaluate_expression(spark, times.date_key("x"), "date", dates) == [
        20240229,
        99991231,
        19690102,
        None,
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    prices = [0.125, -0.125, 19.99, 0.004, None, math.inf, -math.inf, math.nan]
    assert evaluate_expression(spark, values.to_cents("x"), "float", prices) == [
        13,
        -13,
        1999,
        0,
        0,
        0,
        0,
        0,
    ]


def test_normalized_only_trims_spaces_and_lowercases_ascii(spark):
    inputs = [" Ab C ", "ÉA", "\tA", "  ", None]
    assert evaluate_expression(spark, values.normalized("x"), "string", inputs) == [
        "ab c",
        "Éa",
        "\ta",
        None,
        None,
    ]


def test_regex_full_match_rejects_trailing_newline(spark):
    matches = evaluate_expression(
        spark,
        values.regex_full_match(col("x"), "a|ab"),
        "string",
        ["ab", "ab\n", "xab", None],
    )
    assert matches == [True, False, False, None]


@hypothesis.settings(max_examples=8, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    strategies.lists(
        strategies.lists(strategies.text('a ,"\\\r\né'), min_size=1), min_size=10
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    def to_csv_record(row: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    fields = transform(csv_fields.split_record(col("x")), csv_fields.unquote)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate_expression(spark, fields, "string", map(to_csv_record, records))
        == expected
    )


def test_split_record_rejects_malformed_quoting_and_preserves_long_fields(spark):
    # The first four records are intentionally malformed.
    records = ['a"b,c', '"open,c', '"a"b,c', ' "a",c', '"' + 'x""' * 100_000 + '",y']
    lengths = transform(
        csv_fields.split_record(col("x")),
        lambda field: length(csv_fields.unquote(field)),
    )
    assert evaluate_expression(spark, lengths, "string", records) == [
        None,
        None,
        None,
        None,
        [200_000, 1],
    ]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {"-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
            ["+7", " 7", "7\n", "4711.0", str(2**63)],
        ),
        (
            "float",
            {"1.5": 1.5, "-2E2": -200.0, "0" * 400 + "3": 3.0},
            ["n/a", "12,50", "1e39", "NaN", "1f", "1."],
        ),
        (
            "timestamp",
            {
                "2025-06-19 14:00:12": parse_utc("2025-06-19 14:00:12"),
                "2025-06-19 14:00:12.5 UTC": parse_utc("2025-06-19 14:00:12.5"),
                "2025-06-19 14:00:12+02:00": parse_utc("2025-06-19 12:00:12"),
            },
            [
                "2025-02-30 10:00:00",
                "2025-06-19",
                "2025-06-19T14:00:12",
                "2025-06-19 14:00:60",
            ],
        ),
    ],
)
def test_parse_value_is_strict(spark, kind, readable, unreadable):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = evaluate_expression(
            spark,
            csv_fields.parse_value(col("x"), kind),
            "string",
            [*readable, *unreadable],
        )
    assert actual == [*readable.values(), *[None] * len(unreadable)]


def test_distance_km_is_great_circle_and_null_for_invalid_coordinates(spark):
    routes = [
        (1, 0, 179.5, 0, -179.5),
        (2, 90, 0, -90, 0),
        (3, 10, 10, 10, 10),
        (4, 91, 0, 0, 0),
        (5, None, 0, 0, 0),
    ]
    df = create_small_df(spark, routes, "route int, a float, b float, c float, d float")
    actual = rows_of(
        df.select(
            "route",
            geo.distance_km(geo.to_unit_vector("a", "b"), geo.to_unit_vector("c", "d")),
        )
    )
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    assert [km for _, km in actual] == [
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        0.0,
        None,
        None,
    ]
