"""End-to-end tests for the corpus pipeline, using a small synthetic corpus with one case per stage."""

from __future__ import annotations

import random

import corpus_pipeline
from starloom.session import create_small_df
from starloom.sources.scratch import stored
from tests.llm.corpus import make_text, words
from tests.support import rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
BENCHMARK_ITEM = make_text(30, "item")


def write_tables(spark, data_dir, texts: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": (
            [
                (doc_id, text, None, "web", len(text or ""), "mine")
                for doc_id, text in texts
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (labels, "doc_id bigint, toxic int"),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_small_df(spark, rows, schema).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path):
    vocabulary = words(300, "everyday")
    long_text = make_text(30_000, "long")
    clean = {
        n: " ".join(random.Random(n).choices(vocabulary, k=40)) for n in range(200)
    } | {200: long_text, 201: None}
    toxic = {n: f"{clean[n - 300]} you worthless idiot" for n in range(300, 330)}
    uppercased = clean[2].encode().upper().decode()
    cases = {
        400: f"{clean[1]}!\nA line of its own.",
        401: uppercased,
        402: clean[3],
        403: f"See: {BENCHMARK_ITEM}",
        404: "",
    }
    texts = [*(clean | toxic | cases).items(), (5, clean[5])]
    data_dir = write_tables(
        spark, tmp_path, texts, [(n, int(n in toxic)) for n in range(0, 330, 2)]
    )

    docs_df, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, data_dir))
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in set(rows_of(input_df, "doc_id"))
            - set(rows_of(docs_df, "doc_id"))
        }
        assert docs_df.dtypes == input_df.dtypes or stage is corpus_pipeline.encode
    assert list(dropped_ids.values()) == [
        set(toxic),
        set(),
        {401, 402, 404},
        {403},
        set(),
    ]
    assert docs_df.where("doc_id = 5").count() == 1
    trimmed_rows = rows_of(
        docs_df.where("doc_id = 400"), "n_chars", "score", "n_tokens", "decoded"
    )
    assert trimmed_rows == [
        (18, "mine", 6, "a</w> line</w> of</w> its</w> own</w> .</w>")
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
