"""Tests for the generic operators, compared with brute-force results on seeded random data with skewed keys."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, pairwise, permutations

import pytest
from pyspark.sql.functions import col, desc

from starloom.functions import geo
from starloom.operators import baskets, changes, timeline
from starloom.operators.components import connected_components
from starloom.operators.dedup import max_row_per_key
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.nearest import MAX_SITES, SiteIndex
from starloom.operators.running import fill_missing_days, running_totals
from starloom.session import create_small_df
from starloom.sources.scratch import stored
from tests.support import assert_same_rows, parse_utc, rows_of, settings, unit_vector


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_matches_standard_join(spark, how):
    df = create_small_df(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (1, None)],
        "id int, tag string",
    )
    lookup_df = create_small_df(
        spark,
        [(1, "a", 10), (None, "a", 20), (1, None, 30)],
        "id int, tag string, found int",
    )
    assert rows_of(lookup_join(df, lookup_df, ["id", "tag"], how)) == rows_of(
        df.join(lookup_df, ["id", "tag"], how)
    )


def test_max_row_per_key_keeps_entire_row_regardless_of_input_order(spark):
    rows = [
        (1, None, "z"),
        (1, 2.0, None),
        (1, 1.0, "y"),
        (2, -0.0, "a"),
        (2, 0.0, "a"),
        (None, 9.0, "n"),
    ]
    for ordered_rows in (rows, rows[::-1]):
        df = create_small_df(
            spark, ordered_rows, "id int, cost float, name string"
        ).coalesce(1)
        assert (
            str(rows_of(max_row_per_key(df, ["id"], ["cost", "name"])))
            == "[(1, 2.0, None), (2, 0.0, 'a')]"
        )


def test_diff_snapshots_reports_actions_and_changed_columns(spark):
    schema = "id int, size int, name string"
    old_df = create_small_df(spark, [(1, 1, None), (2, 2, "b"), (3, 3, "c")], schema)
    new_df = create_small_df(spark, [(1, 1, None), (2, None, "B"), (4, 4, "d")], schema)
    actual_df = changes.diff_snapshots(old_df, new_df, ["id"]).select(
        "action", changes.changed_columns(new_df.columns)
    )
    assert rows_of(actual_df) == [
        ("delete", []),
        ("insert", []),
        ("update", ["name", "size"]),
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(1).choices(range(-5, 50), k=400)
    df = create_small_df(spark, enumerate(amounts), "id int, amount bigint")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cumulative_df, totals = running_totals(
            df, [desc("id")], {"so_far": col("amount")}
        )
    assert [running_total for _, _, running_total in rows_of(cumulative_df)][
        ::-1
    ] == list(accumulate(amounts[::-1]))
    assert totals == {"so_far": sum(amounts)}


def test_fill_missing_days_covers_full_date_range_for_each_group(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    daily_df = create_small_df(
        spark,
        [("a", days[0], 1), (None, days[2], 2)],
        "shop string, day date, sold int",
    )
    sales = {("a", days[0]): 1, (None, days[2]): 2}
    expected = [
        (shop, day, sales.get((shop, day))) for shop in (None, "a") for day in days
    ]
    assert rows_of(fill_missing_days(daily_df, "day", "shop")) == expected


def test_connected_components_handles_long_chains_and_large_cliques(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100, 160), 60)
    clique = list(range(200, 400))
    edges = [
        (node, f"chain {step}")
        for step, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    edges += [(node, "crowd") for node in clique] + [
        (399, "side"),
        (-5, "side"),
        (7, "alone"),
        (7, "alone"),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, [*clique, -5])
        for node in component
    ]
    assert rows_of(
        connected_components(create_small_df(spark, edges, "node bigint, label string"))
    ) == sorted(expected)


@pytest.fixture
def contents() -> list[set[int]]:
    """Return overlapping large baskets, a four-item bundle, and too many small baskets for all to be leading baskets."""
    rng = random.Random(3)
    items = [*range(-3, 22), 2**40]
    small_baskets = [{0, *rng.sample(items[:9], rng.randrange(4))} for _ in range(120)]
    large_baskets = [set(rng.sample(items, size)) for size in (7, 8, 10, 10, 12)]
    bundle_baskets = [
        {40, 41, 42, 43, *extra} for extra in ([], [], [0], [15, 29], [1, 2, 3])
    ]
    return [
        *small_baskets,
        *large_baskets,
        *bundle_baskets,
        set(items),
        set(range(15, 30)),
        {0, 50},
        {99},
    ]


def make_basket_lines(spark, contents: list[set[int]]):
    lines = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    return create_small_df(spark, lines, "basket bigint, item bigint")


@pytest.mark.parametrize(("min_baskets", "max_size"), [(1, 2), (3, 2), (5, None)])
def test_frequent_itemsets_and_support_counts_match_brute_force(
    spark, contents, min_baskets, max_size
):
    expected, candidates = [], [(item,) for item in sorted(set().union(*contents))]
    while candidates and len(candidates[0]) <= (max_size or math.inf):
        support = {
            itemset: sum(basket.issuperset(itemset) for basket in contents)
            for itemset in candidates
        }
        frequent = [
            itemset for itemset in candidates if support[itemset] >= min_baskets
        ]
        expected += [(list(itemset), support[itemset]) for itemset in frequent]
        candidates = [
            (*a, b[-1]) for a, b in combinations(frequent, 2) if a[:-1] == b[:-1]
        ]
    itemset_dfs = baskets.find_frequent_itemsets(
        make_basket_lines(spark, contents), min_baskets, max_size
    )
    assert rows_of(union_all(itemset_dfs)) == sorted(expected)
    assert max(len(itemset) for itemset, _ in expected) >= (max_size or 4)


def test_neighbour_counts_and_page_rank_match_explicit_graph(spark, contents):
    graph = defaultdict(Counter)
    for basket in contents:
        for item, neighbour in permutations(basket, 2):
            graph[item][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(3):
        score_per_weight = {item: scores[item] / graph[item].total() for item in graph}
        contributions = {
            item: sum(
                score_per_weight[neighbour] * weight
                for neighbour, weight in graph[item].items()
            )
            for item in graph
        }
        scores = {
            item: 0.15 / len(graph) + 0.85 * contributions[item] for item in graph
        }

    baskets_df = stored(baskets.with_basket_sizes(make_basket_lines(spark, contents)))
    assert dict(rows_of(baskets.count_neighbours(baskets_df))) == {
        item: len(graph[item]) for item in graph
    }
    assert_same_rows(rows_of(baskets.page_rank(baskets_df, 3)), list(scores.items()))


def test_site_index_rejects_more_than_max_sites(spark):
    with pytest.raises(ValueError, match="more than"):
        SiteIndex(spark.range(MAX_SITES + 1).toDF("site_id"))


def test_nearest_site_is_exact_and_breaks_ties_by_lowest_id(spark):
    rng = random.Random(4)

    def generate_coordinates(count: int) -> list[tuple[float, float]]:
        return [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)]

    def make_positions_df(coordinates: list, id_column: str):
        df = create_small_df(
            spark,
            [(i, *point) for i, point in enumerate(coordinates)],
            f"{id_column} bigint, a double, b double",
        )
        return df.select(id_column, geo.to_unit_vector("a", "b").alias("position"))

    def find_nearest_site(point: tuple[float, float]) -> int:
        return min(
            range(len(sites)),
            key=lambda i: round(
                math.dist(unit_vector(*point), unit_vector(*sites[i])), 9
            ),
        )

    sites = [
        (0.0, 1.0),
        (0.0, -1.0),
        (0.0, 1.0),
        (5.0, -179.9),
        *generate_coordinates(20),
    ]
    points = [
        (0.0, 0.0),
        (0.0, 1.0),
        (5.0, 179.9),
        (90.0, 0.0),
        *generate_coordinates(80),
    ]
    actual_df = SiteIndex(make_positions_df(sites, "site_id")).with_nearest(
        make_positions_df([*points, (91.0, 0.0)], "id")
    )
    assert rows_of(actual_df.select("id", "nearest.site_id")) == list(
        enumerate([*map(find_nearest_site, points), None])
    )


def generate_event_times(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    start = parse_utc("1969-12-31 22:00:00")
    return [
        (rng.choice([1, 1, 2]), start + timedelta(seconds=5 * rng.randrange(2500)))
        for _ in range(count)
    ]


def test_asof_join_matches_latest_timestamp_within_tolerance(spark):
    left_rows = generate_event_times(5, 400)
    right_rows = generate_event_times(6, 300)
    tolerance = timedelta(seconds=30)

    def find_latest_match(key, left_ts):
        return max(
            (
                right_ts
                for right_key, right_ts in right_rows
                if right_key == key and left_ts - tolerance <= right_ts <= left_ts
            ),
            default=None,
        )

    dfs = create_small_df(spark, left_rows, "id int, seen timestamp"), create_small_df(
        spark, right_rows, "id int, mark timestamp"
    )
    actual_df = timeline.asof_join(*dfs, "id", "seen", "mark", tolerance)
    assert_same_rows(
        rows_of(actual_df),
        [(key, left_ts, find_latest_match(key, left_ts)) for key, left_ts in left_rows],
    )


def test_intervals_split_only_when_max_gap_is_exceeded(spark):
    events = generate_event_times(7, 500)
    max_gap = timedelta(seconds=60)
    expected = []
    for key, event_ts in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and event_ts - expected[-1][2] <= max_gap
        ):
            expected[-1] = (key, expected[-1][1], event_ts)
        else:
            expected.append((key, event_ts, event_ts))
    intervals_df = timeline.bucket_intervals(
        create_small_df(spark, events, "id int, seen timestamp"), "id", "seen", max_gap
    )
    assert rows_of(timeline.merge_intervals(intervals_df, "id", max_gap)) == expected
