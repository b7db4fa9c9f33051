"""Launch a streaming job by name, reading from an input folder with one subfolder of Parquet files per feed."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.declarations import DEFAULT_REGISTRY
from starloom.plans.shop import ShopTables
from starloom.sources import files, zones
from starloom.sources.snapshot import Tables
from starloom.streaming.base import StreamJob
from starloom.streaming.facts import FactUpsertJob
from starloom.streaming.ingest import ItemDeduplicationJob
from starloom.streaming.orders import ItemOrderJoinJob, OrderBurstJob
from starloom.streaming.replay import read_feed
from starloom.streaming.totals import CategorySalesJob, UserQualityJob


class JobSpec(NamedTuple):
    """A job's streaming source tables, and a factory that builds the job from its folder and the static tables."""

    feeds: tuple[str, ...]
    build: Callable[[SparkSession, str, ShopTables], StreamJob]


JOBS = {
    "distinct_items": JobSpec(
        ("order_items",), lambda spark, folder, _: ItemDeduplicationJob(spark, folder)
    ),
    "live_fact": JobSpec(("order_items",), FactUpsertJob),
    "category_sales": JobSpec(
        ("order_items",),
        lambda spark, folder, shop: CategorySalesJob(spark, folder, shop.products),
    ),
    "items_meet_orders": JobSpec(
        ("order_items", "orders"),
        lambda spark, folder, _: ItemOrderJoinJob(spark, folder),
    ),
    "user_quality": JobSpec(
        ("users",), lambda spark, folder, _: UserQualityJob(spark, folder)
    ),
    "order_bursts": JobSpec(
        ("orders",), lambda spark, folder, _: OrderBurstJob(spark, folder)
    ),
}


def launch(
    spark: SparkSession,
    name: str,
    root: str,
    input_folder: str,
    source: Tables,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> tuple[StreamJob, StreamingQuery]:
    """Start or resume a job under ``<root>/streams/<name>``. Static tables are read from ``source``."""
    feeds, build = JOBS[name]
    job = build(spark, zones.stream_folder(root, name), ShopTables(source))
    streams = [
        read_feed(
            spark,
            files.join(input_folder, feed),
            DEFAULT_REGISTRY.source[feed].schema,
            files_per_batch,
        )
        for feed in feeds
    ]
    return job, job.start(*streams, interval=interval)
