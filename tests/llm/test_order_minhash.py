"""Tests that Order MinHash matches a reference implementation and is sensitive to edits, reordering and repetition."""

from __future__ import annotations

import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import avg, col, lit

from starloom.llm.order_minhash import (
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)
from starloom.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_text,
)
from tests.support import rows_of


def spark_hash(*parts: bytes) -> int:
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_signature(text: str | None, method: OrderMinHash) -> list[int | None]:
    def apply_salt(value: int, salt: int) -> int:
        return (
            value ^ spark_hash(struct.pack("<q", value), struct.pack("<i", salt)) >> 32
        )

    words = (text or "").encode().split()
    kmer_counts = Counter()
    occurrence_hashes = []
    signature = []
    for start in range(max(len(words) - method.kmer_words, 0) + 1):
        kmer = spark_hash(*words[start : start + method.kmer_words]) >> 32
        occurrence_hashes.append(
            apply_salt(kmer, kmer_counts[kmer]) if kmer_counts[kmer] else kmer
        )
        kmer_counts[kmer] += 1
    for permutation in range(method.orders):
        ranked = sorted(
            (apply_salt(kmer, -1 - permutation), position)
            for position, kmer in enumerate(occurrence_hashes)
        )
        for bin_index in range(method.bins):
            bin_ranks = [
                rank
                for rank, entry in enumerate(ranked)
                if (entry[0] + 2**31) * method.bins >> 32 == bin_index
            ]
            selected = (
                (ranked[bin_ranks[0] :] + ranked[: bin_ranks[0]])[: method.tuple_size]
                if bin_ranks
                else []
            )
            in_text_order = (
                struct.pack("<q", value << 32)
                for value, _ in sorted(selected, key=lambda entry: entry[1])
            )
            signature.append(spark_hash(*in_text_order) % 2**32 if selected else None)
    return signature


@pytest.mark.parametrize(
    "method",
    [OrderMinHash(), OrderMinHash(kmer_words=1, tuple_size=3, orders=5, bins=1)],
)
def test_signatures_match_reference_implementation(spark, method):
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(200, 1),
        make_text(200, 1),
        "la la di da " * 100,
        make_text(30_000, "long"),
        "x " * 30_000,
    ]
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", method.signature("text"))
        .collect()
    )
    assert [signature for _, signature in sorted(actual)] == [
        reference_signature(text, method) for text in texts
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    first = make_text(300, 1)
    second = make_text(300, 2)
    text = f"{first} {second}"
    signature = OrderMinHash().signature
    variants = [
        text,
        replace_words(text, 6, 0),
        replace_words(text, 60, 0),
        make_text(600, 3),
        f"{second} {first}",
        f"{text} {text}",
    ]
    similarity_df = make_documents_df(spark, enumerate(variants)).select(
        "doc_id", signature_similarity(signature("text"), signature(lit(text)))
    )
    identical, few_edits, many_edits, unrelated, swapped, doubled = (
        value for _, value in rows_of(similarity_df)
    )
    assert 1 == identical > few_edits > 0.8 > many_edits > unrelated == 0
    assert 0.3 < swapped < 0.7 and 0.1 < doubled < 0.5


@pytest.mark.parametrize("size", [20, 40])
def test_swapping_halves_reduces_similarity_of_short_texts(spark, size):
    halves = [
        (make_text(size // 2, n), make_text(size // 2, -n)) for n in range(1, 101)
    ]
    pairs_df = create_small_df(
        spark,
        [(f"{a} {b}", f"{b} {a}") for a, b in halves],
        "text string, swapped string",
    )
    signature = OrderMinHash().signature
    assert (
        0.3
        < pairs_df.agg(
            avg(signature_similarity(signature("text"), signature("swapped")))
        ).first()[0]
        < 0.55
    )


def test_empty_bins_render_as_dashes_and_are_ignored_if_both_are_empty(spark):
    signatures_df = create_small_df(
        spark,
        [([255, None, None, 7], [255, None, 1, 8])],
        "a array<bigint>, b array<bigint>",
    )
    assert rows_of(
        signatures_df.select(signature_to_hex("a"), signature_similarity("a", "b"))
    ) == [(f"000000ff{'-' * 16}00000007", 1 / 3)]


def test_handles_empty_input_without_python_udfs_or_shuffle(spark, capsys):
    signatures_df = spark.range(0).select(
        OrderMinHash().signature(col("id").cast("string"))
    )
    signatures_df.explain()
    assert signatures_df.isEmpty() and not {"Exchange", "ArrowEvalPython"} & set(
        capsys.readouterr().out.split()
    )
