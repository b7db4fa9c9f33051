"""Read and write Parquet tables, optionally partitioned by day."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from starloom.functions.keys import pack_keys, unpack_keys
from starloom.session import scoped_settings
from starloom.sources import files

# Used unless the session sets a codec. Unlike Spark's default, zstd compresses hex-encoded hash keys to half size.
CODEC = "zstd"


def require_finished(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist or holds an incomplete write."""
    if not files.exists(spark, path):
        raise files.MissingInputError(
            f"{path} does not exist; run the job that writes it first"
        )
    if not files.is_folder(spark, path) or files.exists(
        spark, files.join(path, "_SUCCESS")
    ):
        return
    # A killed write leaves ``_temporary`` behind, and a failed write leaves an empty directory.
    if files.exists(spark, files.join(path, "_temporary")) or not files.list_folder(
        spark, path
    ):
        raise files.MissingInputError(
            f"{path} was never finished; run the job that writes it again"
        )


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files if none is given."""
    require_finished(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    with _partition_listing_settings(spark):
        return spark.read.schema(schema).parquet(path)


def read_partitions(
    spark: SparkSession, base_path: str, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read only the given partition directories under ``base_path`` in a single scan."""
    with _partition_listing_settings(spark):
        return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


def write(
    rows: DataFrame, path: str, partition: str | None = None, by_day: bool = False
) -> int:
    """Overwrite the entire table at ``path`` and return the number of rows written.

    If a ``partition`` column is given, ``rebalance_by_day`` is applied first. Set ``by_day`` to skip this step when
    the rows are already distributed by day.
    """
    spark = rows.sparkSession
    observation = Observation()
    if partition and not by_day:
        rows = rebalance_by_day(rows, partition)
    writer = rows.observe(observation, count("*").alias("rows")).write.option(
        "partitionOverwriteMode", "static"
    )
    with parallel_write_settings(spark) if partition else nullcontext():
        writer.parquet(path, "overwrite", partition, get_codec(spark))
    return observation.get["rows"]


def get_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, falling back to ``CODEC``."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or CODEC


def rebalance_by_day(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance rows for writing, so skewed date partitions span multiple files and small ones get a single file."""
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name != partition
    ]
    return unpack_keys(
        pack_keys(rows, string_columns).hint("rebalance", partition), string_columns
    )


def parallel_write_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the AQE minimum partition size to keep writes parallel.

    Each file has a fixed overhead regardless of row count, so partition coalescing must not leave cores idle.
    """
    return scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def _partition_listing_settings(spark: SparkSession) -> AbstractContextManager:
    """Limit partition discovery to one task per core instead of Spark's default of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )
