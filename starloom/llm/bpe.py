"""BPE encoding and decoding, with deduplication of text shared between documents.

Texts are split by content-defined chunking with a rolling hash, so identical passages produce identical chunks at any
offset. Chunks that occur in multiple documents are encoded once per corpus and joined back to those documents. A chunk
boundary may fall inside a word, so each boundary is repaired by re-encoding a growing window around it until the
window's tokens match the neighbouring tokens at both ends. The result is identical to encoding the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    struct,
    xxhash64,
)

from starloom.llm import text
from starloom.llm.vocabularies import BpeTokenizerFile
from starloom.llm.workers import (
    Batches,
    StepCheckpoints,
    make_arrow_udf,
    make_expanding_udf,
    map_batches,
)
from starloom.operators.joins import lookup_join

# In characters: rolling hash window, minimum chunk size, and mean distance from that minimum to the next boundary.
HASH_WINDOW, MIN_CHUNK, CUT_SPACING = 32, 256, 512
INITIAL_REPAIR_WINDOW = 8
_HASH_BASE = 0x9E3779B1

# A word ends before a space or line feed. Split patterns, Unicode composition and special tokens never cross that point.
_LAST_WORD_END = re.compile(r"(?s).*\S(?=[ \n])")
_NEXT_WORD_END = re.compile(r"\S(?=[ \n])")


def encode(
    documents: DataFrame, tokenizer: BpeTokenizerFile, with_decoded: bool = False
) -> DataFrame:
    """Replace the ``text`` column with token ``ids``, optionally adding the round-tripped text as ``decoded``.

    Null or empty text produces no ids. Rows need no key and may be duplicated. Other columns are preserved unless
    their names collide with the output columns.
    """
    spark = documents.sparkSession
    tokenizers = spark.sparkContext.broadcast(tokenizer)
    shared_chunks = _encode_shared_chunks(
        documents.select(xxhash64("text").alias("key"), "text"), tokenizers
    )

    # Compress the text before the join, which shrinks the largest shuffle by a third.
    df = documents.select(
        struct("*").withField("text", lit(0)).alias("row"),
        xxhash64("text").alias("key"),
        make_arrow_udf(spark, _compress, "binary")("text").alias("packed"),
    )
    assemble_udf = make_expanding_udf(
        spark,
        partial(_assemble_encodings, tokenizers, with_decoded),
        "ids array<int>, decoded string",
    )
    # Force a sort-merge join: a broadcast would run both Python steps in one task, doubling each executor's workers from then on.
    df = lookup_join(df, shared_chunks.hint("merge"), "key").select(
        "row", assemble_udf("packed", "chunks").alias("result")
    )
    row = col("row").withField("ids", col("result.ids")).dropFields("text")
    if with_decoded:
        row = row.withField("decoded", col("result.decoded"))
    return df.select(row.alias("row")).select("row.*")


def decode(df: DataFrame, tokenizer: BpeTokenizerFile) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Null arrays count as empty; unknown ids are skipped."""
    tokenizers = df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [tokenizers.value.decode(ids.values.to_numpy()) for ids in id_lists],
            pa.string(),
        )

    ids = coalesce(array_compact("ids"), array())
    return df.withColumn(
        "decoded", make_arrow_udf(df.sparkSession, decode_batch, "string")(ids)
    )


def split_into_chunks(content: str) -> Iterator[str]:
    """Split where the rolling hash is below a threshold and its window contains a word end, which keeps repairs short."""
    start = 0
    for boundary in (
        np.flatnonzero(_rolling_hashes(content)[:-1] < (1 << 32) // CUT_SPACING)
        + HASH_WINDOW
    ).tolist():
        if boundary - start >= MIN_CHUNK and _NEXT_WORD_END.search(
            content, boundary - HASH_WINDOW, boundary
        ):
            yield content[start:boundary]
            start = boundary
    yield content[start:]


def encode_text(
    content: str, tokenizer: BpeTokenizerFile, chunk_cache: Mapping[bytes, bytes]
) -> bytearray:
    """Encode one text as packed token ids. ``chunk_cache`` maps chunk digests to precomputed ids."""
    ids, offset = bytearray(), 0
    for chunk in split_into_chunks(content):
        _append(
            ids,
            chunk_cache.get(_digest(chunk)) or tokenizer.encode(chunk),
            content,
            offset,
            offset + len(chunk),
            tokenizer,
        )
        offset += len(chunk)
    return ids


def _rolling_hashes(content: str) -> np.ndarray:
    """Compute the polynomial hash of every window. Each step combines two adjacent windows, doubling the width."""
    hashes = text.code_points(content) * np.uint32(_HASH_BASE)
    width = 1
    while width < HASH_WINDOW:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    return hashes


def _append(
    ids: bytearray,
    chunk_ids: bytes,
    content: str,
    boundary: int,
    end: int,
    tokenizer: BpeTokenizerFile,
) -> None:
    """Append ``chunk_ids``, the encoding of ``content[boundary:end]``, to ``ids`` in place and repair the boundary."""
    if boundary == 0:
        ids += chunk_ids
        return
    radius = INITIAL_REPAIR_WINDOW
    id_size = tokenizer.id_type.itemsize
    while True:
        before = _LAST_WORD_END.match(content, 0, boundary - radius)
        after = _NEXT_WORD_END.search(content, boundary + radius, end)
        start = before.end() if before else 0
        stop = after.end() if after else end
        left_ids, right_ids, window_ids = map(
            tokenizer.encode,
            (content[start:boundary], content[boundary:stop], content[start:stop]),
        )
        left_matches = start == 0 or (
            ids.endswith(left_ids) and window_ids[:id_size] == left_ids[:id_size]
        )
        right_matches = stop == end or (
            chunk_ids.startswith(right_ids)
            and window_ids[-id_size:] == right_ids[-id_size:]
        )
        if left_matches and right_matches:
            ids[len(ids) - len(left_ids) :] = window_ids + chunk_ids[len(right_ids) :]
            return
        radius *= 2


def _encode_shared_chunks(texts: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Return the encoded ``chunks`` each text shares with others, by ``key``. Key collisions only merge chunk lists."""

    def extract_chunks(batches: Batches) -> Batches:
        for batch in batches:
            chunk_sets = [
                set(split_into_chunks(content))
                for content in text.as_strings(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "chunk": pa.array(
                        [chunk for chunk_set in chunk_sets for chunk in chunk_set],
                        pa.string(),
                    )
                }
            )

    def encode_chunks(batches: Batches) -> Batches:
        for batch in batches:
            chunks = batch["chunk"].to_pylist()
            columns = [
                pa.array(list(map(func, chunks)), pa.binary())
                for func in (_digest, tokenizers.value.encode)
            ]
            yield pa.record_batch(columns, ["digest", "ids"])

    def hash_chunks(contents: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(_digest, split_into_chunks(content)))
                for content in text.as_strings(contents)
            ],
            pa.list_(pa.binary()),
        )

    spark = texts.sparkSession
    with StepCheckpoints(spark) as checkpoints:
        duplicate_chunks = (
            map_batches(texts.select("text"), extract_chunks, "chunk string")
            .groupBy("chunk")
            .count()
            .where("count > 1")
        )
        encoded_chunks = checkpoints.store(
            map_batches(
                duplicate_chunks.select("chunk"),
                encode_chunks,
                "digest binary, ids binary",
            )
        )
        chunk_refs = texts.select(
            "key",
            explode_outer(make_arrow_udf(spark, hash_chunks, "array<binary>")("text")),
        )
        chunk_refs = lookup_join(
            chunk_refs.toDF("key", "digest").distinct(),
            encoded_chunks,
            "digest",
            "inner",
        )
        return StepCheckpoints(spark).store(
            chunk_refs.groupBy("key").agg(
                collect_list(struct("digest", "ids")).alias("chunks")
            )
        )


def _digest(chunk: str) -> bytes:
    return hashlib.sha256(chunk.encode()).digest()[:16]


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        list(map(zstandard.ZstdCompressor(level=1).compress, text.as_bytes(texts))),
        pa.binary(),
    )


def _assemble_encodings(
    tokenizers: Broadcast, with_decoded: bool, packed: pa.Array, shared: pa.Array
) -> pa.Array:
    tokenizer = tokenizers.value
    decompress = zstandard.ZstdDecompressor().decompress
    encoded = []
    for compressed, chunk_cache in zip(text.as_bytes(packed), shared.to_pylist()):
        chunk_cache = {chunk["digest"]: chunk["ids"] for chunk in chunk_cache or ()}
        ids = encode_text(
            decompress(compressed).decode(errors="replace"), tokenizer, chunk_cache
        )
        encoded.append(np.frombuffer(ids, tokenizer.id_type).astype(np.int32))
    decoded = [tokenizer.decode(ids) if with_decoded else None for ids in encoded]
    columns = [pa.array(encoded, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
    return pa.StructArray.from_arrays(columns, ["ids", "decoded"])
