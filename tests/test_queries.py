"""Tests that each query with a reference SQL statement matches its results on typical and edge-case data."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.queries import (
    analytics,
    audits,
    merges,
    raw_zone,
    runs,
    sql,
    star,
    streams,
)
from tests.support import assert_matches_sql

QUERIES = {
    name: query
    for module in (runs, streams, merges, analytics, audits, raw_zone, star)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and sql.has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    """Run the selected comparisons concurrently, since on small data each query mostly waits on short Spark jobs."""

    def compare(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, datasets[dataset]),
            datasets[dataset],
            sql.statement(name),
        )

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (params["name"], params["dataset"]): pool.submit(compare, **params)
        for params in selected_params
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["plain", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
