"""Helpers for processing Arrow batches in Python workers with bounded memory and checkpointing intermediate results."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from starloom.session import scoped_settings
from starloom.sources import files
from starloom.sources.scratch import ScratchFolder

Batches = Iterator[pa.RecordBatch]

# Spark's default limit allows very large batches of long texts, and each batch is copied several times off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Kernels allocate several 8-byte values per character, so input is sliced to keep these in the CPU cache.
SLICE_BYTES = 1 << 17

_lock = threading.Lock()
_initialized_sessions: weakref.WeakSet = weakref.WeakSet()


class StepCheckpoints(ScratchFolder):
    """Checkpoints for the steps of a job. A step's shuffle files are cleaned up as soon as it is materialized."""

    def store(self, df: DataFrame) -> DataFrame:
        with scoped_settings(
            df.sparkSession,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            return super().store(df)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` after making this library importable on the workers."""
    _prepare(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per argument."""
    _prepare(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply, return_type)


def make_expanding_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but take a binary column and a second argument, and yield the much larger output in slices."""
    _prepare(spark)

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for chunk in slice_batches(
            (pa.record_batch(list(pair), ["content", "other"]) for pair in batches),
            "content",
        ):
            yield func(*chunk.columns)

    return arrow_udf(apply, return_type)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches on row boundaries into slices containing about ``target_bytes`` bytes of ``column``."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes) // target_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], batch_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of arrays until the first array reaches ``batch_size`` entries or the input is exhausted."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= batch_size:
            batch = tuple(map(np.concatenate, zip(*buffer)))
            buffer = []
            count = 0
            yield batch
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain their peak allocation between jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _prepare(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship the library to the executors once."""
    with _lock:
        if spark.conf.get(BATCH_SETTING, None) is None:
            spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        if spark.sparkContext not in _initialized_sessions:
            path = files.join(
                ScratchFolder(spark).path, f"starloom-{files.unique_name()}.zip"
            )
            files.write_bytes(spark, path, _build_library_archive())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _initialized_sessions.add(spark.sparkContext)


def _build_library_archive() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()
