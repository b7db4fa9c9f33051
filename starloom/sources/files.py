"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_RECORD_FILE_NAME = "record.json"


class MissingInputError(FileNotFoundError):
    """A job's input isn't there, or was never finished."""


def join(root: str, *parts: str) -> str:
    return posixpath.join(str(root), *parts)


def unique_name() -> str:
    return uuid.uuid4().hex


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isDirectory(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if ``folder`` is not a directory."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, destination)[1]):
        raise OSError(f"cannot move {source} to {destination}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with the scheme and authority Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise MissingInputError(f"{path} does not exist")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Return the content written to ``path`` by ``create_record``, or None if there is no record."""
    envelope = _read_envelope(spark, path)
    return envelope and envelope["content"]


def create_record(spark: SparkSession, path: str, content: dict) -> bool:
    """Atomically create a small JSON document at ``path`` if absent, and return whether this call created it.

    The document is written to a temporary directory, which is then renamed. A rename never replaces a non-empty
    directory, so exactly one concurrent writer succeeds and readers never see a partial write.
    """
    writer_id = unique_name()
    fs, temp_dir = _resolve(spark, join(posixpath.dirname(path), f"_draft-{writer_id}"))
    with closing(fs.create(temp_dir.suffix(f"/{_RECORD_FILE_NAME}"))) as stream:
        stream.write(json.dumps({"writer": writer_id, "content": content}).encode())
    fs.rename(temp_dir, _resolve(spark, path)[1])
    envelope = _read_envelope(spark, path)
    if envelope is None:
        raise OSError(f"cannot create {path}")
    return envelope["writer"] == writer_id


class ManagedFolder:
    """A uniquely named directory owned by one run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, owner: str | None = None):
        """``owner`` is an ID from ``unique_name``; a resumed run passes its original ID."""
        self._spark = spark
        self._owner = uuid.UUID(owner).hex if owner else unique_name()
        self.path = join(parent, f"starloom-{self._owner}")

    def create(self) -> ManagedFolder:
        make_folder(self._spark, self.path)
        return self

    def remove_at_exit(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def _read_envelope(spark: SparkSession, path: str) -> dict | None:
    fs, hadoop_path = _resolve(spark, join(path, _RECORD_FILE_NAME))
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
