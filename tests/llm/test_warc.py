"""Tests for WARC bundles: lossless round trips, file format, random access, and task retries."""

from __future__ import annotations

import io
import re
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from starloom.llm import queries, warc
from starloom.llm.seekable import FrameReader
from starloom.session import create_small_df
from tests.llm.corpus import assert_matches_statement, make_text
from tests.support import parse_utc, rows_of

EMPTY_SHA1 = "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
# Synthetic payload that mimics the boundary between two WARC records.
FORGED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"


def make_pages_df(spark, rows):
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)


@pytest.fixture
def archive(spark, root) -> str:
    pages_df = make_pages_df(
        spark, ((n, f"https://example.com/{n}", make_text(300, n)) for n in range(60))
    )
    warc.write_archive(
        pages_df, root, parse_utc("2025-06-30"), frame_bytes=6000, bundle_bytes=15_000
    )
    return root


def test_edge_case_pages_round_trip_and_duplicates_refer_to_lowest_id(spark, tmp_path):
    archive_dir = str(tmp_path / "my 100% archive")
    long_text = make_text(200_000, "long")
    rows = [
        (3, "https://example.com/ä b\r\nX: y", FORGED_WARC_HEADER),
        (2, None, FORGED_WARC_HEADER),
        (None, "u", FORGED_WARC_HEADER),
    ]
    rows += [(4, "u", None), (4, "u", None), (5, "u", ""), (6, "u", long_text)]
    warc.write_archive(
        make_pages_df(spark, rows).withColumn("payload", lit(1)), archive_dir
    )

    records_df = warc.read_records(spark, archive_dir)
    assert rows_of(records_df, "page_id", "url", "payload") == [
        (None, "u", None),
        (2, "about:blank", FORGED_WARC_HEADER.encode()),
        (3, "https://example.com/%C3%A4%20b%0D%0AX:%20y", None),
        *[(4, "u", b"")] * 2,
        (5, "u", None),
        (6, "u", long_text.encode()),
    ]
    catalogue_rows = rows_of(warc.build_catalogue(records_df))
    assert [(row[0], row[1], *row[3:]) for row in catalogue_rows[:3]] == [
        (None, 37, "revisit", 2),
        (2, 37, "response", None),
        (3, 37, "revisit", 2),
    ]
    assert catalogue_rows[3:6] == [
        *[(4, 0, EMPTY_SHA1, "response", None)] * 2,
        (5, 0, EMPTY_SHA1, "revisit", 4),
    ]


def test_payloads_below_size_threshold_are_not_deduplicated(spark, root):
    warc.write_archive(
        make_pages_df(
            spark, [(1, "u", "a"), (2, "u", "a"), (3, "u", "é"), (4, "u", "é")]
        ),
        root,
        None,
        2,
    )
    assert rows_of(
        warc.read_records(spark, root).where("record_type = 'revisit'"), "page_id"
    ) == [(4,)]


def test_bundle_is_standard_zstd_warc_with_trailing_seek_table(archive):
    bundle_paths = sorted(Path(archive, "bundles").glob("*.warc.zst"))
    record_types = []
    for content in map(Path.read_bytes, bundle_paths):
        frame_count, _, magic = struct.unpack("<IBI", content[-9:])
        frame_sizes = list(
            struct.iter_unpack("<II", content[-9 - 8 * frame_count : -9])
        )
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .readall()
        )
        assert magic == 0x8F92EAB1 and list(map(sum, zip(*frame_sizes))) == [
            len(content) - 17 - 8 * frame_count,
            len(decompressed),
        ]
        while decompressed:
            header = re.match(
                rb"(?s)WARC/1.1\r\nWARC-Type: (\w+).*?Content-Length: (\d+)\r\n\r\n",
                decompressed,
            )
            record_types.append(header[1])
            decompressed = decompressed[header.end() + int(header[2]) :].removeprefix(
                b"\r\n\r\n"
            )
    assert (
        record_types.count(b"response") == 60
        and record_types.count(b"warcinfo") == len(bundle_paths) > 2
    )


def test_record_lookup_reads_only_its_frame(spark, archive):
    index_df = spark.read.parquet(f"{archive}/index")
    target = index_df.where("frame = 2 AND offset > 0").first()
    # The first two frames are corrupted on purpose.
    bundle_path = Path(archive, "bundles", target["bundle"])
    bundle_path.write_bytes(bytes(1000) + bundle_path.read_bytes()[1000:])

    (record,) = warc.read_records(
        spark, archive, index_df.where(col("record_id") == target["record_id"])
    ).collect()
    assert (
        record["record_id"] == target["record_id"]
        and record["payload"] == make_text(300, record["page_id"]).encode()
    )
    with pytest.raises(PythonException):
        warc.read_records(spark, archive).collect()


def test_output_of_failed_task_attempts_is_ignored(spark, root):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    pages_df = make_pages_df(spark, ((n, "u", make_text(50, n)) for n in range(20)))
    warc.write_archive(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), root, frame_bytes=100
    )
    Path(root, "bundles", "left-behind.warc.zst").write_bytes(b"half a frame")
    assert rows_of(warc.read_records(spark, root), "page_id") == [
        (n,) for n in range(20)
    ]


def test_frame_reader_rejects_file_without_seek_table():
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(zstandard.compress(b"just one frame")))


def test_empty_input_produces_empty_archive(spark, root):
    warc.write_archive(make_pages_df(spark, []), root)
    assert warc.build_catalogue(warc.read_records(spark, root)).isEmpty()


def test_archive_round_trip_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_matches_statement(
        queries.archive_round_trip(spark, str(data_dir)),
        data_dir,
        queries.PAGE_REVISITS_SQL,
    )
