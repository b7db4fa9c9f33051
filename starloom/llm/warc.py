"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with two parts. ``bundles`` holds ``.warc.zst`` files, which any Zstandard tool can
decompress to plain WARC; each is a sequence of independent frames of whole records, followed by a seek table.
``index`` is a Parquet table that maps every record id to its bundle, frame and offset within the frame, so reading
a record decompresses only one frame.

Tasks write uniquely named bundles, and Spark commits the index. The index is the source of truth: orphaned bundles
from failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    nvl,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from starloom.llm.seekable import FrameReader, FrameWriter
from starloom.llm.workers import Batches, StepCheckpoints, map_batches
from starloom.operators.joins import lookup_join
from starloom.sources import files, parquet

# The standard WARC profile for a revisit whose payload is identical to that of the record it refers to.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
BYTES_PER_READ_TASK = 128 << 20

_INDEX_COLUMNS = {
    "record_id": "string",
    "bundle": "string",
    "frame": "long",
    "offset": "long",
    "length": "long",
}
_RECORD_COLUMNS = {
    "record_id": "string",
    "record_type": "string",
    "refers_to": "string",
    "page_id": "long",
    "url": "string",
    "payload_digest": "string",
    "payload": "binary",
}
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row. An existing archive is never overwritten.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    is written as a response, and the others as revisits of it. Null html becomes an empty payload and a null URL
    becomes ``about:blank``; spaces, control characters and non-ASCII characters in URLs are percent-encoded.
    Duplicate rows produce duplicate records with the same id. Records are never split, so a frame may exceed
    ``frame_bytes`` by one record and a bundle may exceed ``bundle_bytes`` by one frame.
    """
    spark = pages.sparkSession
    df = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    df = df.withColumn("name", F.md5(to_json(struct("page_id", "url", "content"))))
    payload_groups = df.where(length("payload") >= min_revisit_bytes).groupBy("content")
    original_key = F.min(struct(isnull("page_id"), "page_id", "name"))["name"]
    originals = payload_groups.agg(
        original_key.alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    df = lookup_join(df, originals, "content").drop("content", "copies")

    bundles = files.qualify_path(spark, files.join(folder, "bundles"))
    files.make_folder(spark, bundles)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Batches:
        frames = _group_into_frames(
            (
                _build_page_record(row, date)
                for batch in batches
                for row in batch.to_pylist()
            ),
            frame_bytes,
        )
        for frame in frames:
            yield from _write_bundle(
                bundles, chain([frame], frames), date, bundle_bytes
            )

    map_batches(df, write_partition, _schema(_INDEX_COLUMNS)).write.parquet(
        files.join(folder, "index")
    )


def read_records(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive's page records, optionally filtered to those whose ``record_id`` is in ``record_ids``.

    A revisit has a null ``payload``, and its ``refers_to`` is the record id of the original response. A corrupt
    frame or a payload digest mismatch fails the job.
    """
    index = parquet.read(spark, files.join(folder, "index"))
    if record_ids is not None:
        index = StepCheckpoints(spark).store(
            index.join(record_ids.select("record_id"), "record_id", "left_semi")
        )
    # The index is far smaller than the data it references, so Spark can't size these partitions automatically.
    num_partitions = math.ceil(
        (index.agg(F.sum("length")).first()[0] or 0) / BYTES_PER_READ_TASK
    )
    locations = index.repartitionByRange(
        max(num_partitions, spark.sparkContext.defaultParallelism), "bundle", "frame"
    )
    locations = locations.drop("record_id").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    bundles = files.qualify_path(spark, files.join(folder, "bundles"))
    return map_batches(
        locations, partial(_read_indexed_records, bundles), _schema(_RECORD_COLUMNS)
    )


def build_catalogue(records: DataFrame) -> DataFrame:
    """Return each record's page id, full payload size and digest, type and, for revisits, the original page id."""
    records = records.withColumn("payload_bytes", length("payload").cast("long")).drop(
        "payload", "url"
    )
    records = StepCheckpoints(records.sparkSession).store(records)
    responses = records.where("record_type = 'response'")
    responses = responses.selectExpr(
        "record_id AS holder", "page_id AS holder_page", "payload_bytes"
    ).distinct()
    records = records.drop("payload_bytes").withColumn(
        "holder", nvl("refers_to", "record_id")
    )
    resolved = lookup_join(records, responses, "holder")
    original_page_id = when(isnotnull("refers_to"), col("holder_page"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.alias("refers_to"),
    )


def _build_page_record(row: dict, date: str) -> tuple[str, bytes]:
    payload = row["payload"]
    is_revisit = row["original"] not in (None, row["name"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(row["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Profile": SAME_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(row["original"]) if is_revisit else None,
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return headers["WARC-Record-ID"], _serialize_record(
        headers, http_header if is_revisit else http_header + payload
    )


def _build_warcinfo_record(bundle_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": bundle_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: starloom\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        lines.encode(),
        len(block),
        block,
    )


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if headers["WARC-Type"] == "response":
        payload = body[: int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
        if _digest(payload) != digest:
            raise ValueError(
                f"the payload of {headers['WARC-Record-ID']} doesn't match its digest"
            )
    return {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to": headers.get("WARC-Refers-To"),
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _group_into_frames(
    records: Iterable[tuple[str, bytes]], frame_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    frame, size = [], 0
    for record in records:
        frame.append(record)
        if (size := size + len(record[1])) >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    bundles: str,
    frames: Iterator[list[tuple[str, bytes]]],
    date: str,
    bundle_bytes: int,
) -> Batches:
    """Write frames to a new bundle until it reaches ``bundle_bytes``, yielding their index rows."""
    (fs, folder), bundle_name = (
        _resolve_file_system(bundles),
        f"{files.unique_name()}.warc.zst",
    )
    with fs.open_output_stream(
        files.join(folder, bundle_name), compression=None
    ) as stream:
        writer = FrameWriter(stream)
        writer.add(_build_warcinfo_record(bundle_name, date))
        for records in frames:
            frame_number, offset, index_rows = (
                writer.add(b"".join(record for _, record in records)),
                0,
                [],
            )
            for record_id, record in records:
                index_rows.append(
                    dict(
                        zip(
                            _INDEX_COLUMNS,
                            (record_id, bundle_name, frame_number, offset, len(record)),
                        )
                    )
                )
                offset += len(record)
            yield _to_record_batch(index_rows, _INDEX_COLUMNS)
            if stream.tell() >= bundle_bytes:
                break
        writer.finish()


def _read_indexed_records(bundles: str, batches: Batches) -> Batches:
    fs, folder = _resolve_file_system(bundles)
    for bundle_name, locations in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    ):
        with fs.open_input_file(files.join(folder, bundle_name)) as stream:
            reader = FrameReader(stream)
            for frame_number, frame_locations in groupby(
                locations, itemgetter("frame")
            ):
                frame = reader.frame(frame_number)
                yield _to_record_batch(
                    [
                        _parse_record(
                            frame[loc["offset"] : loc["offset"] + loc["length"]]
                        )
                        for loc in frame_locations
                    ],
                    _RECORD_COLUMNS,
                )


def _resolve_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path. Arrow needs an encoded URI, and ``s3`` for ``s3a``."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _to_record_batch(rows: list[dict], columns: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    )
