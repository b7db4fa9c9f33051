"""Append-only tables in which each micro-batch writes its own folders. A replayed batch overwrites only those."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starloom.session import create_small_df
from starloom.sources import files, parquet


class BatchLog:
    """An append-only table with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self._schema.names).write.parquet(
            self._path("batch", batch_id), mode="overwrite"
        )
        _write_commit_marker(self._spark, self._folder, "batch", batch_id)

    def read(self) -> DataFrame:
        return self._through(_get_last_committed(self._spark, self._folder, "batch"))

    def fold(self, reducer: Callable[[DataFrame], DataFrame]) -> None:
        """Compact all committed rows into a snapshot using ``reducer``. The superseded folders are no longer read."""
        last_batch_id = _get_last_committed(self._spark, self._folder, "batch")
        if last_batch_id > _get_last_committed(self._spark, self._folder, "fold"):
            parquet.write(
                reducer(self._through(last_batch_id)).select(*self._schema.names),
                self._path("fold", last_batch_id),
            )
            _write_commit_marker(self._spark, self._folder, "fold", last_batch_id)

    def _through(self, last_batch_id: int) -> DataFrame:
        last_compacted_id = _get_last_committed(self._spark, self._folder, "fold")
        paths = [
            self._path("batch", batch_id)
            for batch_id in range(last_compacted_id + 1, last_batch_id + 1)
        ]
        if last_compacted_id >= 0:
            paths.append(self._path("fold", last_compacted_id))
        if not paths:
            return create_small_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _path(self, kind: str, batch_id: int) -> str:
        return files.join(self._folder, f"{kind}={batch_id}")


class PeriodLog:
    """An append-only table of ``columns`` plus an integer ``period``, partitioned by period and then by batch."""

    def __init__(self, spark: SparkSession, folder: str, columns: str):
        self._spark, self._folder = spark, folder
        self._schema = StructType.fromDDL(f"{columns}, period bigint, batch bigint")

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = (
            df.withColumn("batch", lit(batch_id))
            .select(*self._schema.names)
            .hint("rebalance", "period")
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            "period", "batch"
        )
        with parquet.parallel_write_settings(df.sparkSession):
            writer.parquet(self._folder, mode="overwrite")
        _write_commit_marker(self._spark, self._folder, "batch", batch_id)

    def read(
        self, periods: Iterable[int] | None = None, before_batch_id: int | None = None
    ) -> DataFrame:
        """Read ``periods`` (default: all) from batches earlier than ``before_batch_id`` (default: all committed)."""
        partition_names = set(files.list_folder(self._spark, self._folder))
        if periods is not None:
            partition_names &= {f"period={period}" for period in periods}
        if not partition_names:
            return create_small_df(self._spark, [], self._schema).drop("batch")
        if before_batch_id is None:
            before_batch_id = (
                _get_last_committed(self._spark, self._folder, "batch") + 1
            )
        folders = [files.join(self._folder, name) for name in sorted(partition_names)]
        df = parquet.read_partitions(self._spark, self._folder, folders, self._schema)
        return df.where(col("batch") < before_batch_id).drop("batch")


def _write_commit_marker(
    spark: SparkSession, folder: str, kind: str, batch_id: int
) -> None:
    files.make_folder(spark, files.join(folder, f"_finished_{kind}", str(batch_id)))


def _get_last_committed(spark: SparkSession, folder: str, kind: str) -> int:
    return max(
        map(int, files.list_folder(spark, files.join(folder, f"_finished_{kind}"))),
        default=-1,
    )
