"""Append-only streaming ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from starloom.declarations import DEFAULT_REGISTRY
from starloom.operators.joins import lookup_join, union_all
from starloom.session import create_small_df
from starloom.sources import files, landed
from starloom.sources.scratch import ScratchFolder
from starloom.streaming.base import StreamJob, deduplicate_stream
from starloom.streaming.logs import BatchLog

ITEMS = DEFAULT_REGISTRY.source["order_items"]
LOADED = "loaded"


class ItemDeduplicationJob(StreamJob):
    """Append a feed of order items to a table, dropping exact duplicates across all batches."""

    large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._items = BatchLog(spark, files.join(folder, ITEMS.name), ITEMS.schema)

    def transform(self, items: DataFrame) -> DataFrame:
        return deduplicate_stream(ITEMS.conform(items))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._items.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self._items.read()


class LandedItemIngestJob(StreamJob):
    """Load valid landed order item records into a typed table and quarantine the rest with their raw CSV text.

    A record's ``outcome`` is refused (its file's header doesn't match the declared one), malformed, null_key or loaded.
    """

    def __init__(self, spark: SparkSession, folder: str, landed_files: DataFrame):
        super().__init__(spark, folder)
        self._verdicts = landed.get_table_files(landed_files, ITEMS).drop("header")
        classified_df = self.transform(
            create_small_df(spark, [], landed.RECORDS_SCHEMA)
        )
        typed_df = classified_df.drop("csv_text", "outcome")
        rejected_df = classified_df.drop(*ITEMS.columns)
        self.loaded = BatchLog(spark, files.join(folder, ITEMS.name), typed_df.schema)
        self.quarantine = BatchLog(
            spark, files.join(folder, "quarantine"), rejected_df.schema
        )

    def transform(self, records: DataFrame) -> DataFrame:
        joined_df = lookup_join(records, self._verdicts, "file_path", "inner")
        parsed_df = landed.parse(
            joined_df, ITEMS, keep=[*landed.RECORDS_SCHEMA.names, "verdict"]
        )
        outcome = (
            when(col("verdict") != landed.OK, "refused")
            .when(col("malformed"), "malformed")
            .when(isnull("order_id") | isnull("product_id"), "null_key")
            .otherwise(LOADED)
        )
        classified_df = parsed_df.withColumn("outcome", outcome).drop(
            "verdict", "malformed"
        )
        return classified_df.withColumn(
            "csv_text", when(col("outcome") != LOADED, col("csv_text"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            classified_df = scratch.store(batch)
            self.loaded.append(classified_df.where(col("outcome") == LOADED), batch_id)
            self.quarantine.append(
                classified_df.where(col("outcome") != LOADED), batch_id
            )

    def result(self) -> DataFrame:
        """Return the record count and loaded revenue per file and outcome."""
        return (
            union_all(
                [
                    self.loaded.read().withColumn("outcome", lit(LOADED)),
                    self.quarantine.read(),
                ]
            )
            .groupBy("file_path", "outcome")
            .agg(count("*").alias("record_count"), F.sum("sale_price").alias("revenue"))
        )
