"""Shared streaming job logic: query startup, exactly-once commits and deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from starloom.declarations import TableDefinition
from starloom.functions.values import FLOAT_TYPES
from starloom.session import scoped_settings
from starloom.sources import files
from starloom.sources.scratch import ScratchFolder
from starloom.sources.warehouse import Warehouse

# State never expires, so use RocksDB to keep it on disk instead of on the executor heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query and its output tables. After a crash, Spark replays the last micro-batch to ``store``."""

    large_state = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan. Its new and updated rows are passed to ``store``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has stored so far."""

    def fold(self) -> None:
        """Compact the output, if supported, to speed up ``result`` without changing it. Run roughly daily."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with a trigger ``interval`` like ``"1 minute"``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", files.join(self.folder, "progress"))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self.store)
        )
        with scoped_settings(
            self.spark, _LARGE_STATE_SETTINGS if self.large_state else {}
        ):
            return writer.start()


class MergingJob(StreamJob):
    """A job that updates stored rows. Each micro-batch is one commit, which records the batch ID."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Iterable[TableDefinition]
    ):
        super().__init__(spark, folder)
        self.tables = Warehouse(spark, files.join(folder, "tables"), tables)

    @abstractmethod
    def merge(
        self, df: DataFrame, load_ids: dict[str, int], scratch: ScratchFolder
    ) -> None:
        """Commit a micro-batch's rows, recording ``load_ids`` in the commit."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Fully compute even a replayed batch, because that is what advances the query's state.
        with ScratchFolder(self.spark) as scratch:
            df = scratch.store(batch)
            if not self.tables.current().holds("batch", batch_id):
                self.merge(df, {"batch": batch_id}, scratch)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas partial aggregation first reduces them
    to one per task. The state tracks each row's first and latest batch timestamps; the row is new if they are equal.
    """
    # Grouping normalizes -0.0 to 0.0, so take float values from the rows rather than from the grouping key.
    float_aliases = {
        name: f"_{name}" for name, dtype in stream.dtypes if dtype in FLOAT_TYPES
    }
    original_values = (
        F.max(name).alias(alias) for name, alias in float_aliases.items()
    )
    aggregated_df = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(_batch_time) = max(_batch_time) AS _is_new"), *original_values)
    )
    return aggregated_df.where("_is_new").select(
        *(col(float_aliases.get(name, name)).alias(name) for name in stream.columns)
    )
