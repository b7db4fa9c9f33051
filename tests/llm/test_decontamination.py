"""Tests that decontamination detects injected leaks, ignores clean texts and matches reference Smith-Waterman scores."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starloom.llm import decontamination, queries
from starloom.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_text,
    words,
)
from tests.support import rows_of

BENCHMARK_ITEM = words(40, "item")
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def items(spark, *rows: tuple):
    return create_small_df(spark, rows, "item_id bigint, text string")


def reference_alignment_score(item: list, passage: list) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@examples(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_returns_optimal_score_and_span(item, passage):
    score, start, end = decontamination.smith_waterman(
        np.array(item), np.array(passage)
    )
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@examples(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 63), st.sampled_from([4, 16, 200]))
def test_score_bound_equals_capped_optimal_score_at_any_item_offset(
    item, passage, offset, score_cap
):
    position_masks = [
        sum(
            1 << (offset + n) % 64
            for n, item_word in enumerate(item)
            if item_word == word
        )
        for word in passage
    ]
    bounds = decontamination.compute_score_bounds(
        np.array(position_masks, np.uint64).view(np.int64), score_cap
    )
    assert bounds.max(initial=0) == min(
        reference_alignment_score(item, passage), score_cap
    )


def test_finds_spans_of_verbatim_edited_and_partial_copies(spark):
    copies = {
        1: " ".join(BENCHMARK_ITEM),
        2: ",\n".join(BENCHMARK_ITEM).upper(),
        3: " ".join(
            "other" if n % 4 == 3 else word
            for n, word in enumerate(BENCHMARK_ITEM[:39])
        ),
        4: " ".join(
            [
                *BENCHMARK_ITEM[:10],
                "added",
                "words",
                *BENCHMARK_ITEM[10:20],
                *BENCHMARK_ITEM[23:],
            ]
        ),
        5: " ".join(BENCHMARK_ITEM[20:33]),
    }
    clean = {6: " ".join(BENCHMARK_ITEM[20:27]), 7: " ".join(reversed(BENCHMARK_ITEM))}
    texts = {
        n: f"🙂 {make_text(30, n)}. {copy}! {make_text(30, -n)}"
        for n, copy in (copies | clean).items()
    }
    texts[1] = f"{make_text(50_000, 'long')} {texts[1]}"
    docs_df = make_documents_df(
        spark, [*texts.items(), (2, texts[2]), *enumerate(EDGE_CASE_TEXTS, 10)]
    ).withColumn("score", lit("x"))
    benchmark_df = items(
        spark,
        (9, " ".join(BENCHMARK_ITEM)),
        (9, " ".join(BENCHMARK_ITEM)),
        (8, None),
        (7, "two Words"),
        (6, make_text(30, "z")),
    )

    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    actual = rows_of(leaks_df, "doc_id", "item_id", "score", "start", "end")
    assert [row[:3] for row in actual] == [
        (1, 9, 80),
        (2, 9, 80),
        (3, 9, 60 - 9),
        (4, 9, 74 - 5),
        (5, 9, 26),
    ]
    assert {
        doc_id: texts[doc_id][start:end] for doc_id, _, _, start, end in actual
    } == copies
    clean_rows = rows_of(
        decontamination.drop_contaminated(docs_df, leaks_df), "doc_id", "score"
    )
    assert clean_rows == [
        (doc_id, "x") for doc_id in (6, 7, *range(10, 10 + len(EDGE_CASE_TEXTS)))
    ]


def test_skips_common_phrase_seeds_but_detects_widely_leaked_item(spark):
    question = f"which of the {make_text(20, 'question')}"
    leaked_item = make_text(20, "everywhere")
    rows = [
        (n, f"{make_text(9, n)} which of the {make_text(9, -n)} {leaked_item}")
        for n in range(1, 200)
    ]
    rows.append((None, leaked_item))
    alignments_df = decontamination.compute_alignments(
        make_documents_df(spark, rows), items(spark, (1, question), (None, leaked_item))
    )
    assert rows_of(alignments_df.groupBy("item_id", "likeness").count()) == [
        (None, 1.0, 200)
    ]


@pytest.mark.parametrize("verbatim", [0, 1])
def test_detects_thousands_of_identically_edited_copies(spark, verbatim):
    # Deliberately corrupted: the first copy keeps ten of the item's trigrams, the second only one.
    copies = [
        " ".join(
            "other" if n % 4 == 3 else word for n, word in enumerate(BENCHMARK_ITEM)
        ),
        " ".join(
            "other" if n and n % 3 == 0 else word
            for n, word in enumerate(BENCHMARK_ITEM)
        ),
    ]
    texts = copies * 2000 + [" ".join(BENCHMARK_ITEM)] * verbatim
    rows = [(n, f"page {n} {copy} ends {n}") for n, copy in enumerate(texts)]
    leaks_df = decontamination.find_leaks(
        make_documents_df(spark, rows), items(spark, (1, " ".join(BENCHMARK_ITEM)))
    )
    assert rows_of(leaks_df.groupBy("score").count()) == [
        (54 - 12, 2000),
        (60 - 9, 2000),
        *[(80, 1)] * verbatim,
    ]


def test_common_ngram_seeding_matches_brute_force_on_pairs_sharing_an_ngram(spark):
    def extract_trigrams(text: str) -> set:
        return set(zip(*(text.split()[start:] for start in range(3))))

    # Corrupt the copies so that their scores fall on both sides of every threshold.
    benchmark = {size: make_text(size, f"item {size}") for size in (5, 12, 20, 40, 150)}
    copies = [
        replace_words(item, size * n // 20, n)
        for size, item in benchmark.items()
        for n in range(4, 13)
    ]
    expected = []
    for doc_id, copy in enumerate(copies):
        for size, item in benchmark.items():
            score = reference_alignment_score(item.split(), copy.split())
            if extract_trigrams(item) & extract_trigrams(copy) and score >= min(
                2 * size, 26, max(size, 16)
            ):
                expected.append((doc_id, size, score))
    docs_df = make_documents_df(spark, enumerate(copies))
    all_common_config = decontamination.SeedConfig(rare_count=-1000)
    leaks_df = decontamination.find_leaks(
        docs_df, items(spark, *benchmark.items()), seeding=all_common_config
    )
    assert (
        expected and sorted(rows_of(leaks_df, "doc_id", "item_id", "score")) == expected
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert decontamination.find_leaks(
        make_documents_df(spark, []), items(spark, (1, "a b c d"))
    ).isEmpty()
    assert decontamination.find_leaks(
        make_documents_df(spark, [(1, "a b c d")]), items(spark)
    ).isEmpty()


def test_leaks_query_finds_documents_containing_benchmark_items(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = rows_of(queries.table(spark, data_dir, "documents"), "doc_id", "text")
    benchmark = rows_of(queries.table(spark, data_dir, "benchmark"), "item_id", "text")
    verbatim_leaks = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in benchmark
        if item in text
    }
    actual = set(rows_of(queries.benchmark_leaks(spark, data_dir), "doc_id", "item_id"))
    assert (
        verbatim_leaks
        and verbatim_leaks <= actual
        and len(actual) <= 1.2 * len(verbatim_leaks)
    )
