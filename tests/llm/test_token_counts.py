"""Tests for the token ledger against hand-computed totals. Each word in those totals encodes to one token."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from starloom.llm.token_counts import TokenLedger, count_tokens
from starloom.llm.vocabularies import (
    BpeTokenizerFile,
    SentencePieceFile,
    BpeRanksFile,
    tokenizer_path,
)
from starloom.session import create_small_df
from starloom.sources import files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_text
from tests.support import rows_of


@pytest.fixture
def ranks() -> BpeRanksFile:
    return BpeRanksFile(tokenizer_path("byte_bpe_50k.tiktoken"))


def make_batch_df(spark, *rows: tuple):
    df = create_small_df(
        spark, rows, "doc_id bigint, source string, text string"
    ).coalesce(1)
    return df.withColumns({"lang": lit(None), "tokens": lit("not a count")})


def totals(ledger: TokenLedger) -> list[tuple]:
    return rows_of(ledger.totals(), "source", "documents", "chars", "tokens")


def test_upserts_and_deletes_update_totals_exactly_once(spark, root, ranks):
    ledger = TokenLedger(spark, root, [ranks])
    assert totals(ledger) == [] and ledger.commit("nothing", make_batch_df(spark))
    first_batch_df = make_batch_df(
        spark,
        (1, "web", "a b c"),
        (2, "web", None),
        (3, "news", "a"),
        (3, "news", "a"),
        (None, None, "a b"),
    )
    assert ledger.commit("first", first_batch_df)
    assert totals(ledger) == [(None, 1, 3, 2), ("news", 2, 2, 2), ("web", 2, 5, 3)]

    deletes_df = create_small_df(
        spark, [(1,), (3,), (3,), (404,), (None,)], "doc_id bigint"
    )
    assert ledger.commit(
        "second", make_batch_df(spark, (1, "books", "a b"), (4, "web", "a")), deletes_df
    )
    assert not TokenLedger(spark, root, [ranks]).commit("first", first_batch_df)
    assert totals(ledger) == [("books", 1, 3, 2), ("web", 2, 1, 1)]

    assert ledger.commit("third", deletes=deletes_df)
    assert totals(ledger) == [("web", 2, 1, 1)]


def test_recounted_documents_move_to_new_tokenizer_version(spark, root, ranks):
    new_tokenizer = SentencePieceFile(tokenizer_path("piece_bpe_32k.model"))
    TokenLedger(spark, root, [ranks]).commit(
        "first", make_batch_df(spark, (1, "web", "a b"), (2, "web", "a b c"))
    )
    ledger = TokenLedger(spark, root, [new_tokenizer])
    ledger.commit("recount", make_batch_df(spark, (1, "web", "a b")))
    assert rows_of(ledger.totals(), "tokenizer", "tokens") == [
        (ranks.version, 3),
        (new_tokenizer.version, 2),
    ]


def test_batch_is_applied_exactly_once_after_crash_or_commit_conflict(
    spark, root, ranks, monkeypatch
):
    ledger = TokenLedger(spark, root, [ranks])
    batch_df = make_batch_df(spark, (1, "web", "a b"))

    def simulate_crash(*_):
        raise OSError("the power went off")

    def simulate_concurrent_commit(*args):
        monkeypatch.undo()
        TokenLedger(spark, root, [ranks]).commit(
            "rival", make_batch_df(spark, (1, "news", "a"), (2, "news", "a"))
        )
        return files.create_record(*args)

    monkeypatch.setattr(files, "create_record", simulate_crash)
    with pytest.raises(OSError):
        ledger.commit("mine", batch_df)
    assert totals(ledger) == []
    monkeypatch.setattr(files, "create_record", simulate_concurrent_commit)
    assert ledger.commit("mine", batch_df)
    assert totals(ledger) == [("news", 1, 1, 1), ("web", 1, 3, 2)]


def test_token_counts_match_across_vocabulary_formats_for_edge_case_and_long_texts(
    spark, ranks
):
    texts = [*EDGE_CASE_TEXTS, make_text(50_000, "long"), "a" + "\n" * 1_100_000]
    json_tokenizer = BpeTokenizerFile(tokenizer_path("byte_bpe_50k.json"))
    counts = count_tokens(
        make_batch_df(spark, *((n, "web", text) for n, text in enumerate(texts))),
        [ranks, json_tokenizer],
    )
    counts = [row[2] for row in rows_of(counts, "doc_id", "tokenizer", "tokens")]
    assert (
        counts[::2] == counts[1::2] and counts[:4] == [0] * 4 and counts[-1] == 550_001
    )
