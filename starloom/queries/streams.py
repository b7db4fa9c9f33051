"""Queries for the streaming jobs. ``run`` feeds each job its full input in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.queries import dataset
from starloom.streaming.facts import FactUpsertJob
from starloom.streaming.ingest import ItemDeduplicationJob, LandedItemIngestJob
from starloom.streaming.orders import ItemOrderJoinJob, OrderBurstJob
from starloom.streaming.replay import replay
from starloom.streaming.totals import CategorySalesJob, UserQualityJob

Runner = Callable[..., DataFrame]


def stream_landed_csv(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Load or quarantine landed order item records, and return record counts per file and outcome."""
    job = LandedItemIngestJob(
        spark,
        dataset.create_temp_root(spark),
        dataset.read_landed_files(spark, data_dir),
    )
    return run(job, dataset.read_landed_records(spark, data_dir))


def stream_dedup_order_items(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Deduplicate the order item stream by dropping redelivered rows."""
    return run(
        ItemDeduplicationJob(spark, dataset.create_temp_root(spark)),
        dataset.load_shop(spark, data_dir).source["order_items"],
    )


def stream_upsert_fact(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Upsert order line updates into the fact table as they arrive."""
    shop = dataset.load_shop(spark, data_dir)
    return run(
        FactUpsertJob(spark, dataset.create_temp_root(spark), shop),
        shop.source["order_items"],
    )


def stream_daily_category_sales(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Compute running totals of units and revenue per day and category."""
    shop = dataset.load_shop(spark, data_dir)
    return run(
        CategorySalesJob(spark, dataset.create_temp_root(spark), shop.products),
        shop.source["order_items"],
    )


def stream_items_meet_orders(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Left join each item to its order header from the preceding hour."""
    source = dataset.load_shop(spark, data_dir).source
    return run(
        ItemOrderJoinJob(spark, dataset.create_temp_root(spark)),
        source["order_items"],
        source["orders"],
    )


def stream_user_quality(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Count incoming user rows that would fail the gold quality checks, per sign-up month."""
    return run(
        UserQualityJob(spark, dataset.create_temp_root(spark)),
        dataset.load_shop(spark, data_dir).source["users"],
    )


def stream_order_bursts(
    spark: SparkSession, data_dir: str, run: Runner = replay
) -> DataFrame:
    """Group each user's orders that follow within 30 minutes and can be packed together."""
    return run(
        OrderBurstJob(spark, dataset.create_temp_root(spark)),
        dataset.load_shop(spark, data_dir).source["orders"],
    )
