"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import lit

from starloom.llm.line_dedup import LineSimilarity, dedup_lines, find_first_occurrences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    FORCE_SHUFFLE_SETTINGS,
    make_documents_df,
    replace_words,
    make_text,
    reference_connected_components,
)
from tests.support import rows_of, settings


def shingles(line: str) -> set[str]:
    size = LineSimilarity().shingle_chars
    return {line[start : start + size] for start in range(max(len(line) - size + 1, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_keeps_first_line_of_each_brute_force_component(spark):
    """Many variants fall just below the threshold, so buckets are large and their representatives often match few members."""
    lines = [replace_words(make_text(50, n % 2), 3, n) for n in range(80)]
    lines += (
        [replace_words(line, 1 + n % 3, n + 100) for n, line in enumerate(lines)]
        + lines[:20]
        + ["a", "b", "a"]
    )
    random.Random(0).shuffle(lines)
    shingle_sets = {
        divmod(index, 7): shingles(line) for index, line in enumerate(lines)
    }
    edges = (
        pair
        for pair in combinations(shingle_sets, 2)
        if jaccard(shingle_sets[pair[0]], shingle_sets[pair[1]]) >= 0.8
    )
    expected = sorted(set(reference_connected_components(shingle_sets, edges).values()))

    docs_df = make_documents_df(
        spark,
        (
            (start // 7, "\n".join(lines[start : start + 7]))
            for start in range(0, len(lines), 7)
        ),
    )
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert (
            rows_of(find_first_occurrences(docs_df, LineSimilarity(bands=12, rows=1)))
            == expected
        )
    assert 60 < len(expected) < 140


def test_finds_matches_across_tiles_of_oversized_bucket(spark):
    """All lines share a template, but each has exactly one near-duplicate."""
    template = make_text(40, "template")
    lines = [
        f"{template} {make_text(10, n)}{suffix}" for n in range(1200) for suffix in ".!"
    ]
    docs_df = make_documents_df(spark, enumerate(lines))
    assert rows_of(
        find_first_occurrences(docs_df, LineSimilarity(bands=3, rows=1))
    ) == [(n, 0) for n in range(0, len(lines), 2)]


def test_tile_match_matrix_agrees_with_pairwise_jaccard():
    lines = [replace_words(make_text(900, "long"), 8 * n, n) for n in range(14)] + [
        "a",
        "a",
        "x" * 50,
    ]
    expected = [
        [jaccard(shingles(left), shingles(right)) >= 0.8 for right in lines]
        for left in lines[3:]
    ]
    assert (
        LineSimilarity().alike_across(lines, np.arange(3, len(lines))).tolist()
        == expected
    )


def test_lsh_banding_has_high_recall_at_threshold_and_excludes_unrelated_lines():
    similarity = LineSimilarity()
    pairs = [
        (line := make_text(size, n), replace_words(line, size // 18, n))
        for size in (18, 36, 180)
        for n in range(400)
    ]
    borderline_pairs = [
        pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85
    ]
    left_keys, right_keys = (
        similarity.band_keys(side) for side in zip(*borderline_pairs, strict=True)
    )
    assert (
        len(borderline_pairs) > 300
        and (left_keys == right_keys).any(axis=1).mean() > 0.99
    )
    assert not (
        left_keys
        == similarity.band_keys(
            [make_text(30, -n - 1) for n in range(len(borderline_pairs))]
        )
    ).any()


def test_verification_threshold_is_inclusive():
    assert LineSimilarity().alike(
        ["0123456789", "012345678"], ["0123456789a", "012345678a"]
    ).tolist() == [True, False]


def test_preserves_columns_and_blank_lines_in_edge_case_rows(spark):
    long_line = make_text(40_000, "long")
    menu = "Home | About us | Contact | Imprint"
    rows = [
        (1, f"{menu}\n\nonce\nonce\n"),
        (2, f"{menu}!\n \nnew"),
        (3, menu),
        (4, long_line),
    ]
    rows += [
        (5, replace_words(long_line, 9, 1)),
        (6, "twice"),
        (6, "twice"),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    deduped_df = dedup_lines(
        make_documents_df(spark, rows).withColumns({"lines": lit(7), "row": lit(8)}),
        count_as="gone",
    )
    assert deduped_df.columns == ["doc_id", "text", "lines", "row", "gone"]
    assert rows_of(
        deduped_df.where("lines = 7 AND row = 8"), "doc_id", "text", "gone"
    ) == [
        (None, "no id", 0),
        (1, f"{menu}\n\nonce\n", 1),
        (2, " \nnew", 1),
        (3, "", 1),
        (4, long_line, 0),
        (5, "", 1),
        *[(6, "twice", 0)] * 2,
        *((doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)),
    ]


def test_empty_input_produces_empty_output(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
