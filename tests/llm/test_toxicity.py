"""Tests for weak supervision using simulated labeling functions and held-out accuracy. The abusive texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from starloom.llm import queries, toxicity
from starloom.llm.label_model import LabelModel
from starloom.llm.voters import Voters
from starloom.session import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words
from tests.support import rows_of

VOCABULARY = words(300, "everyday")


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def sentence(seed: int, *abuse: str) -> str:
    return " ".join([*random.Random(seed).choices(VOCABULARY, k=30), *abuse])


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    votes = rng.random((len(true_labels), 7)) < np.where(
        true_labels[:, None], 0.6, [0.01, 0.01, 0.02, 0.02, 0.03, 0.2, 0.2]
    )
    votes[:, 6] = votes[:, 5]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, np.outer(counts, [0, 0, 1]))

    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_lexicons_and_patterns_match_whole_words():
    voters = Voters.of()
    votes = voters.votes(
        pa.array(
            ["You are such an IDIOT.", "idiotproof, trashed", "oh shut up, sh*t", None]
        )
    )
    matched_voters = [
        [name for name, vote in zip(voters.names, row, strict=True) if vote]
        for row in votes
    ]
    assert matched_voters == [
        ["insults", "name_calling"],
        [],
        ["dismissal", "masked_word"],
        [],
    ]


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    abusive_texts = [
        sentence(n, "idiot", "worthless", "scum", "zorblak") for n in range(60)
    ]
    model = toxicity.fit(
        make_documents_df(
            spark, enumerate([*abusive_texts, *map(sentence, range(60, 500))])
        ),
        make_labels_df(spark, []),
    )
    test_df = make_documents_df(
        spark, enumerate([sentence(-1), sentence(-1, "zorblak"), abusive_texts[0]])
    )
    clean_score, out_of_lexicon_score, in_lexicon_score = (
        score for _, score in rows_of(test_df.select("doc_id", model.score(spark)))
    )
    assert (
        5 * clean_score < out_of_lexicon_score
        and clean_score < 0.05
        and in_lexicon_score > 0.9
    )


def test_mined_lexicons_cover_another_language_despite_duplicates_and_edge_cases(spark):
    slurs, rng = words(6, "slurs"), random.Random(0)
    texts = [sentence(n, *rng.sample(slurs, 3)) for n in range(80)]
    texts += [f"{sentence(-1, *slurs[:3], 'teapot')} {n}" for n in range(300)]
    num_toxic = len(texts)
    texts += [
        *map(sentence, range(80, 600)),
        sentence(0, "teapot"),
        *EDGE_CASE_TEXTS,
        " ".join(VOCABULARY * 200),
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "a")]
    ).withColumn("toxic", lit("mine"))
    labels = [(n, int(n < num_toxic)) for n in range(0, len(texts), 2)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-5, 1),
        (3, 7),
    ]

    model = toxicity.fit(
        docs_df,
        make_labels_df(spark, labels),
        training=toxicity.TrainingConfig(max_labels=400, max_examples=800),
    )
    clean_rows = rows_of(toxicity.drop_toxic(docs_df, model), "doc_id", "toxic")
    assert clean_rows == [
        (doc_id, "mine") for doc_id in (None, *range(num_toxic, len(texts)))
    ]


def test_model_fit_on_empty_corpus_drops_no_documents(spark):
    model = toxicity.fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert toxicity.drop_toxic(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)
    assert toxicity.drop_toxic(make_documents_df(spark, []), model).isEmpty()


def test_toxicity_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert scored_pdf.score.between(0, 1).all()
    positive_rate_by_label = held_out_pdf.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01
