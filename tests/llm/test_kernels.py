"""Tests for the word tokenization, batch slicing and union-find helpers shared by several operators."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from starloom.llm import text, union_find
from starloom.llm.workers import slice_batches
from starloom.session import create_small_df
from tests.llm.corpus import FORCE_SHUFFLE_SETTINGS, reference_connected_components
from tests.support import rows_of, settings


def test_words_ignore_case_and_punctuation_and_track_offsets():
    texts = ["Ärger, ÄRGER!", "", "日本go 4x🙂ärger"]
    words = text.Words(texts)
    actual = [
        texts[text_index][start:end]
        for text_index, start, end in zip(
            words.owner, words.start, words.end, strict=True
        )
    ]
    assert actual == ["Ärger", "ÄRGER", "日", "本", "go", "4x", "ärger"]
    assert (words.hashes() == words.hashes()[0]).tolist() == [
        True,
        True,
        False,
        False,
        False,
        False,
        True,
    ]
    assert words.hashes(prefix=3)[0] == text.Words(["ärg"]).hashes()[0]
    assert words.ngrams(3)[0].tolist() == [2, 3, 4]


def test_word_hash_is_stable_at_large_offsets():
    assert (
        text.Words(["ab " * 400_000 + "end"]).hashes()[-1]
        == text.Words(["end"]).hashes()[0]
    )


@examples(deadline=None)
@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 40))
def test_slice_batches_yields_every_row_once(texts, max_size):
    batches = list(
        slice_batches(
            [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", max_size
        )
    )
    assert [value for batch in batches for value in batch["text"].to_pylist()] == texts
    assert all(0 < len(batch) <= max_size for batch in batches)


@examples(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_local_stars_are_rooted_at_smallest_node(edges):
    expected = reference_connected_components(range(-20, 21), edges)
    (stars,) = union_find.build_local_stars([tuple(np.array(edges).T)])
    assert {row["node"]: row["root"] for row in stars.to_pylist()} == {
        node: root for node, root in expected.items() if node != root
    }


def test_long_chain_forms_one_component_across_partitions(spark):
    chain = random.Random(1).sample(range(-150, 150), 300)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [(1000, 999)]
    with settings(spark, FORCE_SHUFFLE_SETTINGS):
        actual = rows_of(
            union_find.find_roots(create_small_df(spark, edges, union_find.STAR_SCHEMA))
        )
    assert actual == [*((node, -150) for node in range(-149, 150)), (1000, 999)]
