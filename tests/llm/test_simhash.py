"""Tests for SimHash near-deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap, col, expr, lit

from starloom.llm import queries, simhash
from starloom.llm.simhash import RangeJoin
from starloom.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    make_documents_df,
    replace_words,
    make_text,
    reference_connected_components,
)
from tests.support import rows_of, settings


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(texts: dict, max_distance: int = 3) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in sorted(
            reference_connected_components(fingerprints, edges).items()
        )
    ]


@pytest.mark.parametrize(
    "join",
    [
        RangeJoin(tile_points=4),
        RangeJoin(max_distance=5, segment_bits=8, exact_blocks=2),
    ],
)
def test_components_match_brute_force(spark, join):
    variants = [
        replace_words(make_text(150, seed), n % 6, n)
        for seed in "ab"
        for n in range(60)
    ]
    texts = dict(
        enumerate([*variants, *EDGE_CASE_TEXTS, make_text(30_000, "long")], -5)
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = rows_of(
            simhash.find_near_duplicates(
                make_documents_df(spark, texts.items()), join=join
            )
        )
    expected = brute_force_clusters(texts, join.max_distance)
    assert [
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in actual
    ] == expected
    assert (
        8 < len({row[2] for row in expected}) < len({row[1] for row in expected}) - 20
    )


def test_exact_blocks_increase_with_corpus_size():
    assert [
        RangeJoin().sized_for(num_points).exact_blocks
        for num_points in (0, 10**8, 10**9, 10**11)
    ] == [3, 3, 4, 7]


@pytest.mark.parametrize(
    "join", [RangeJoin(), RangeJoin().sized_for(10**11), RangeJoin(segment_bits=8)]
)
def test_fingerprints_within_max_hamming_distance_share_a_cell(spark, join):
    rng = random.Random(0)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    pairs = [
        (
            value - 2**63,
            (value ^ sum(1 << bit for bit in rng.sample(range(64), 3))) - 2**63,
        )
        for value in values
    ]
    points_df = create_small_df(spark, pairs, "a bigint, b bigint").select(
        *(join.point(col(c)).alias(c) for c in "ab")
    )
    assert set(
        rows_of(
            points_df.select(arrays_overlap(join.cells(col("a")), join.cells(col("b"))))
        )
    ) == {(True,)}


def test_dedup_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    duplicate_rows = [(2, "a b c"), (1, "A  B c"), (1, "A  B c"), (4, None), (3, "")]
    same_id_rows = [(5, "d e f"), (5, "D e f"), (5, "g h i"), (5, "a b c")]
    null_id_rows = [(None, "x y z"), (None, "x y z"), (None, "u v w"), (None, "g h i")]
    docs_df = make_documents_df(spark, [*duplicate_rows, *same_id_rows, *null_id_rows])
    docs_df = docs_df.select(
        lit("mine").alias("fingerprint"), "*", expr("map(1, 2) AS row")
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        deduped_df = simhash.drop_near_duplicates(docs_df)
        actual = rows_of(deduped_df, "doc_id", "text", "fingerprint")
    expected = [
        (None, "u v w"),
        (None, "x y z"),
        (1, "A  B c"),
        (3, ""),
        (5, "D e f"),
        (5, "g h i"),
    ]
    assert (
        actual == [(*row, "mine") for row in expected]
        and deduped_df.dtypes == docs_df.dtypes
    )


def test_removes_near_duplicates_with_same_id(spark):
    texts = dict(
        enumerate(replace_words(make_text(400, "family"), 1, n) for n in range(30))
    )
    expected = brute_force_clusters(texts)
    deduped_df = simhash.drop_near_duplicates(
        make_documents_df(spark, ((7, text) for text in texts.values()))
    )
    assert (
        deduped_df.count()
        == len({row[2] for row in expected})
        < len({row[1] for row in expected})
    )


def test_clusters_rows_with_null_ids(spark):
    docs_df = make_documents_df(spark, [(None, "a b c"), (9, "a b c"), (None, "x y z")])
    assert rows_of(simhash.find_near_duplicates(docs_df), "doc_id", "component_id") == [
        (None, None),
        (None, 9),
        (9, 9),
    ]


def test_empty_input_has_no_components(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_too_large_for_segment_count():
    with pytest.raises(ValueError):
        RangeJoin(max_distance=3, segment_bits=16, exact_blocks=2)


def test_components_query_returns_hex_fingerprints(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = brute_force_clusters(
        dict(rows_of(queries.table(spark, data_dir, "documents"), "doc_id", "text"))
    )
    actual = rows_of(queries.near_duplicate_components(spark, data_dir))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
