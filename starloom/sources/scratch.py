"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import files, parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary directory for intermediate tables, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = files.ManagedFolder(spark, get_checkpoint_dir(spark)).create()
        self._folder.remove_at_exit()
        self.path = self._folder.path

    def store(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Materialize ``rows`` and read them back, truncating lineage and giving Spark accurate size statistics.

        ``compact`` uses the same compression codec as persistent tables, which is worthwhile for hashed keys.
        """
        path = files.join(self.path, files.unique_name())
        rows.write.parquet(
            path, compression=parquet.get_codec(self._spark) if compact else None
        )
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that keeps only the latest iteration on disk."""

    def __init__(self) -> None:
        self._scratch: ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which must not be read again."""
        previous_scratch, self._scratch = self._scratch, ScratchFolder(
            rows.sparkSession
        )
        rows = self._scratch.store(rows)
        if previous_scratch:
            previous_scratch.remove()
        return rows


def stored(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` in a scratch directory that is kept until the application exits."""
    return ScratchFolder(rows.sparkSession).store(rows, compact)
