"""Tests comparing chunked BPE encoding with whole-text encoding by the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer, models

from starloom.llm import bpe, queries
from starloom.llm.vocabularies import BpeTokenizerFile, tokenizer_path
from starloom.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text
from tests.support import assert_same_rows, measured, rows_of

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\v",
    "\x1c",
    "\x85",
    "\xa0",
    "　",
    "́",
    "ᄀ",
    "ᅡ",
]
FRAGMENTS += (
    "e Σ İ the ing 's ' ll 42 ... 日本 🙂 <|endoftext|> <|startoftext|> <|".split()
)


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path(name)))


def encode_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_chunked(text: str, tokenizer: BpeTokenizerFile) -> list[int]:
    return np.frombuffer(
        bpe.encode_text(text, tokenizer, {}), tokenizer.id_type
    ).tolist()


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_repairs_chunk_boundaries_in_adversarial_text(name):
    text = "".join(random.Random(name).choices(FRAGMENTS, k=100_000))
    assert len(list(bpe.split_into_chunks(text))) > 200
    assert encode_chunked(
        text, BpeTokenizerFile(tokenizer_path(name))
    ) == encode_reference(load_reference_tokenizer(name), text)


def test_unicode_letters_and_punctuation_match_reference_ids():
    rng = random.Random(0)
    letters = [
        chr(code_point) for code_point in range(0x600) if chr(code_point).isalpha()
    ]
    words = (
        "".join(rng.choices(letters, k=3) + rng.choices(".,!?'s", k=rng.randrange(3)))
        for _ in range(30_000)
    )
    text = " ".join(words)
    assert encode_chunked(
        text, BpeTokenizerFile(tokenizer_path(WORDS))
    ) == encode_reference(load_reference_tokenizer(WORDS), text)


def test_repair_window_expands_when_merges_span_words(tmp_path):
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("a a ", "a a "),
        ("b", " "),
        ("b ", "a "),
        (" ", "b"),
        ("a a a a ", "b "),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    reference = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    reference.save(str(tmp_path / "phrases.json"))
    text = "".join(
        random.Random(0).choices(["a " * 15, "a ", "b ", "a", " "], k=20_000)
    )
    assert len(list(bpe.split_into_chunks(text))) > 20
    assert encode_chunked(
        text, BpeTokenizerFile(tmp_path / "phrases.json")
    ) == encode_reference(reference, text)


def test_chunk_boundaries_are_content_defined():
    passage = make_text(5000, "shared")
    standalone, embedded = (
        list(bpe.split_into_chunks(text))
        for text in (passage, f"{make_text(77, 1)} {passage} {make_text(9, 2)}")
    )
    assert (
        "".join(standalone) == passage
        and len(set(standalone) - set(embedded)) <= 3 < len(standalone) / 8
    )


def test_duplicate_chunks_are_encoded_once(spark):
    passage = make_text(1000, "shared")
    tokenizer = BpeTokenizerFile(tokenizer_path(WORDS))
    with measured(spark) as metrics:
        encoded_df = bpe.encode(
            make_documents_df(
                spark, enumerate([*[passage] * 50, make_text(1000, "alone")])
            ),
            tokenizer,
        )
    assert [num_rows for operator, num_rows in metrics if "Insert" in operator] == [
        len(list(bpe.split_into_chunks(passage))),
        1,
    ]
    assert (
        rows_of(encoded_df.where("doc_id < 50"), "ids")
        == [(encode_reference(load_reference_tokenizer(WORDS), passage),)] * 50
    )


def test_edge_case_rows_round_trip_exactly(spark):
    passage = make_text(2000, "shared")
    tokenizer = BpeTokenizerFile(tokenizer_path(BYTES))
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"Before. {passage} After.",
        make_text(50_000, "long"),
        "ab" * 50_000,
    ]
    docs_df = make_documents_df(
        spark, ((None if text else 1, text) for text in texts)
    ).withColumn("key", col("text"))
    decoded_df = bpe.decode(
        bpe.encode(docs_df.withColumn("ids", lit("old")), tokenizer), tokenizer
    )
    assert decoded_df.columns == ["doc_id", "key", "ids", "decoded"]
    reference = load_reference_tokenizer(BYTES)
    assert_same_rows(
        rows_of(decoded_df.drop("doc_id")),
        [(text, encode_reference(reference, text), text or "") for text in texts],
    )


def test_empty_input_and_invalid_ids_produce_empty_output(spark):
    tokenizer = BpeTokenizerFile(tokenizer_path(BYTES))
    assert bpe.encode(make_documents_df(spark, []), tokenizer).isEmpty()
    ids_df = create_small_df(
        spark, [(None,), ([],), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert rows_of(bpe.decode(ids_df, tokenizer), "decoded") == [("",)] * 3


def test_round_trip_query_matches_reference_digests(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reference = load_reference_tokenizer(WORDS)

    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encode_reference(reference, text)
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in texts),
        )

    expected = [
        build_expected_row(*row)
        for row in rows_of(
            queries.table(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert rows_of(queries.token_round_trip(spark, data_dir)) == expected
