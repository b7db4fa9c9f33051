"""Tests for approximate reports, compared with exact results from pandas and NumPy."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from starloom.plans import calendar
from starloom.queries import analytics
from starloom.queries.sql import statement
from starloom.reports import estimates
from tests.support import rows_of, run_sql, unit_vector


@pytest.fixture(scope="module", params=["large", "odd"])
def data_dir(request, data_root, datasets) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else datasets["odd"]


@pytest.fixture(scope="module")
def lines(data_dir) -> pd.DataFrame:
    return run_sql(data_dir, statement("product_lines")).to_pandas()


def assert_close_count(
    line_count: int, approx_buyers: int, group_df: pd.DataFrame
) -> None:
    assert line_count == len(group_df)
    assert approx_buyers == pytest.approx(
        group_df.user_id.nunique(), rel=0.05, abs=2 if len(group_df) else 0
    )


def test_approx_distinct_buyers_by_month_and_category(spark, data_dir, lines):
    purchases_df = lines.dropna(subset=["user_id", "created_at"]).fillna(
        {"category": ""}
    )
    purchases_df = purchases_df.assign(
        month=[f"{day:%Y-%m}" for day in purchases_df.created_at], nothing=""
    )
    grouping_sets = {
        "month_category": ["month", "category"],
        "month": ["month", "nothing"],
        "category": ["nothing", "category"],
        "total": ["nothing", "nothing"],
    }
    groups = {
        (level, *key): group_df
        for level, columns in grouping_sets.items()
        for key, group_df in purchases_df.groupby(columns)
    }
    for level, month, category, *counts in rows_of(
        analytics.approx_distinct_buyers(spark, data_dir)
    ):
        assert_close_count(*counts, groups.pop((level, month or "", category or "")))
    assert not groups


def test_approx_rolling_30_day_active_buyers(spark, data_dir, lines):
    purchases_df = lines[["user_id", "created_at"]].dropna()
    purchases_df = purchases_df[
        purchases_df.created_at.between(calendar.FIRST_DAY, calendar.LAST_DAY)
    ]
    by_day_df = purchases_df.set_index("created_at").sort_index()
    actual = rows_of(analytics.approx_rolling_active_buyers(spark, data_dir))
    assert [day for day, *_ in actual] == list(
        pd.date_range(by_day_df.index[0], by_day_df.index[-1]).date
    )
    for day, *counts in actual:
        assert_close_count(*counts, by_day_df.loc[day - timedelta(days=29) : day])


def test_price_quantile_rank_error_is_within_half_percent(spark, data_dir, lines):
    prices_by_category = (
        lines[np.isfinite(lines.sale_price)]
        .fillna({"category": ""})
        .groupby("category")
        .sale_price
    )
    actual = rows_of(analytics.approx_price_quantiles(spark, data_dir))
    assert len(actual) == 5 * prices_by_category.ngroups
    for category, percentile, line_count, price in actual:
        prices = prices_by_category.get_group(category or "")
        assert line_count == len(prices) and (prices == price).any()
        assert (
            100 * (prices <= price).mean() >= percentile - 0.5
            and 100 * (prices < price).mean() <= percentile + 0.5
        )


def test_site_placement_matches_reference_spherical_k_means(spark, data_dir):
    def load_valid_locations(
        query_name: str, id_column: str
    ) -> tuple[list[int], np.ndarray]:
        df = run_sql(data_dir, statement(query_name)).to_pandas().sort_values(id_column)
        df = df[df.latitude.between(-90, 90) & df.longitude.between(-180, 180)]
        return list(df[id_column]), np.array(
            list(map(unit_vector, df.latitude, df.longitude))
        )

    (_, user_vectors), (center_ids, centroids) = load_valid_locations(
        "silver_users", "user_id"
    ), load_valid_locations("silver_centers", "distribution_center_id")
    for _ in range(10):
        assignments = (
            np.linalg.norm(user_vectors[:, None] - centroids, axis=2)
            .round(12)
            .argmin(axis=1)
        )
        for cluster in np.unique(assignments):
            vector_sum = user_vectors[assignments == cluster].sum(axis=0)
            centroids[cluster] = vector_sum / np.linalg.norm(vector_sum)

    actual = rows_of(analytics.center_site_placement(spark, data_dir))
    assert [(row[0], row[3]) for row in actual] == [
        (center_id, sum(assignments == n)) for n, center_id in enumerate(center_ids)
    ]
    np.testing.assert_allclose(
        [unit_vector(*row[1:3]) for row in actual], centroids, atol=1e-9
    )


def test_finds_hot_keys_among_many_rare_keys_in_any_partition(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id >= 98900 THEN -2 WHEN id % 3 != 0 THEN id END AS key"
    df = spark.range(100_000, numPartitions=7).selectExpr(key_expr, "id")
    assert rows_of(estimates.find_hot_keys(df, ["key", "id"])) == [
        ("key", -2, 1089, 100_000),
        ("key", -1, 1000, 100_000),
    ]
