"""Replay stored tables through a streaming job to backfill history or rebuild its tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources import files
from starloom.streaming.base import StreamJob


def read_feed(
    spark: SparkSession,
    input_folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with an explicit schema."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    # By default Spark silently skips files that are more than a week older than the newest one.
    return (
        spark.readStream.schema(schema)
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(input_folder)
    )


def write_feed(df: DataFrame, folder: str, batches: int) -> int:
    """Write ``df`` unchanged into enough files for ``batches`` micro-batches. Return the number of files per batch."""
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
        folder
    )
    return math.ceil(len(files.list_folder(df.sparkSession, folder)) / batches)


def replay(job: StreamJob, *tables: DataFrame, batches: int = 3) -> DataFrame:
    """Run a new job over full tables, one per input stream, and return its result."""
    streams = []
    for index, df in enumerate(tables):
        folder = files.join(job.folder, f"feed-{index}")
        streams.append(
            read_feed(
                df.sparkSession, folder, df.schema, write_feed(df, folder, batches)
            )
        )
    job.start(*streams).awaitTermination()
    return job.result()
