"""Toxicity scoring with weak supervision.

1. The supplied lexicons and patterns are supplemented with lexicons mined from any available labels, to cover
   languages and words that they miss.
2. Each lexicon and pattern is a voter (labeling function) applied to every document. A generative label model
   estimates voter accuracies and correlations from the votes, and assigns each document a posterior probability
   of being toxic.
3. A logistic regression on words and stems is trained on those posteriors. Only this classifier is used for
   scoring, and its only input is the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from starloom.llm.label_model import LabelModel, sigmoid
from starloom.llm.voters import TermIndex, Terms, Voters
from starloom.llm.workers import (
    Batches,
    StepCheckpoints,
    make_arrow_udf,
    rebatch_arrays,
    map_batches,
    slice_batches,
)

# Bounds the label model's input, which holds three counts per distinct vote pattern.
MAX_VOTERS = 20
# A term is predictive if at least MIN_PRECISION of the texts containing it are toxic, with a p-value of at most e^-8.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 8.0
MAX_CANDIDATES = 50_000
_TERMS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters. The label model is not limited: it counts votes on all documents.

    Lexicons are mined from at most ``max_labels`` labeled documents. The classifier is fitted on at most
    ``max_examples`` distinct texts with their posteriors, and uses at most ``max_terms`` terms in addition to the
    lexicon terms. Both samples are drawn deterministically by taking the smallest hashes.
    """

    max_labels: int = 200_000
    max_examples: int = 50_000
    max_terms: int = 2048
    mined_lexicons: int = 8
    ridge: float = 0.05


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the toxicity probability. Texts with no model terms, including null and empty texts, score lowest."""
        vocabulary = TermIndex(self.terms)
        weights = self.weights
        bias = self.bias

        def score_slice(texts: pa.Array) -> np.ndarray:
            text_indices, term_indices = Terms(texts).among(vocabulary)
            return sigmoid(
                bias + np.bincount(text_indices, weights[term_indices], len(texts))
            )

        return _make_sliced_udf(spark, score_slice, "double")(text_col)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``documents`` and a possibly empty ``labels`` table with ``doc_id`` and ``toxic`` columns.

    Labels that are null, are not 0 or 1, or match no document are ignored. Conflicting labels resolve to toxic.
    """
    spark, voters = documents.sparkSession, voters or Voters.of()
    if not 0 < len(voters.names) + training.mined_lexicons <= MAX_VOTERS:
        raise ValueError(
            f"there must be 1 to {MAX_VOTERS} voters, the mined lexicons included"
        )
    with StepCheckpoints(spark) as checkpoints:
        labels = labels.select("doc_id", col("toxic").cast("double")).where(
            "doc_id IS NOT NULL AND toxic IN (0, 1)"
        )
        labels = checkpoints.store(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        labels = labels.where(
            _hash_sample_condition(labels, xxhash64("doc_id"), training.max_labels)
        )
        texts_df = (
            documents.select("doc_id", "text")
            .join(broadcast(labels), "doc_id", "left")
            .drop("doc_id")
        )

        mined_terms = _select_predictive_terms(
            checkpoints.store(_deduplicate_texts(texts_df.where("toxic IS NOT NULL"))),
            3,
            training.max_terms,
        )
        tiers = (
            np.array_split(mined_terms, training.mined_lexicons)
            if training.mined_lexicons
            else []
        )
        voters = Voters(
            {**voters.lexicons, **{f"mined_{n}": tier for n, tier in enumerate(tiers)}},
            voters.patterns,
        )
        label_model = _fit_label_model(texts_df, voters)

        sample = _deduplicate_texts(
            texts_df.where(
                _hash_sample_condition(
                    documents, xxhash64("text"), training.max_examples
                )
            )
        )
        posterior_udf = _make_sliced_udf(
            spark, lambda texts: label_model.posterior(voters.votes(texts)), "double"
        )
        examples = checkpoints.store(
            sample.withColumn("toxic", coalesce("toxic", posterior_udf("text")))
        )
        terms = np.union1d(
            voters.terms, _select_predictive_terms(examples, 12, training.max_terms)
        )
        return ToxicityModel(
            voters,
            label_model,
            terms,
            *_fit_classifier(examples, terms, training.ridge),
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving all columns and duplicates."""
    return documents.where(model.score(documents.sparkSession) < threshold)


def _make_sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], np.ndarray], result_type: str
) -> Callable[..., Column]:
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return make_arrow_udf(spark, apply_to_slices, result_type)


def _hash_sample_condition(df: DataFrame, hash_col: Column, limit: int) -> Column:
    """Return a predicate matching at most ``limit`` distinct hashes, or all of them if they fit within the limit."""
    bucket_col = floor(log2(shiftrightunsigned(hash_col, 2) + 1) * 16)
    max_bucket, cumulative_count = -1, 0
    for bucket, count in sorted(
        df.groupBy(bucket_col).agg(count_distinct(hash_col)).collect()
    ):
        if (cumulative_count := cumulative_count + count) <= limit:
            max_bucket = bucket
    return bucket_col <= max_bucket


def _deduplicate_texts(df: DataFrame) -> DataFrame:
    return df.groupBy("text").agg(avg("toxic").alias("toxic"))


def _select_predictive_terms(
    examples: DataFrame, terms_per_text: int, limit: int
) -> np.ndarray:
    """Return at most ``limit`` terms that predict ``toxic``, in descending order of smoothed precision.

    Every rare word in a widely copied toxic text also correlates with the label. A term therefore qualifies only if
    it ranks in the top ``terms_per_text`` of some toxic text, and the terms that do so most often are selected.
    """
    base_rate = examples.agg(avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return np.empty(0, np.int64)
    counts = map_batches(
        examples, _count_terms, "term bigint, texts bigint, toxic double"
    ).groupBy("term")
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    text_count = col("texts")
    toxic_count = col("toxic")
    outcomes = (
        (toxic_count, text_count * base_rate),
        (text_count - toxic_count, text_count * (1 - base_rate)),
    )
    log_likelihood_ratio = sum(
        observed * log(greatest(observed, lit(1e-9)) / expected)
        for observed, expected in outcomes
    )
    candidates = counts.where(
        (toxic_count >= text_count * max(MIN_PRECISION, base_rate))
        & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    candidates = candidates.orderBy(
        F.round(toxic_count / (text_count + 2), 9).desc(), "term"
    ).limit(MAX_CANDIDATES)
    candidates = TermIndex(candidates.toArrow()["term"].to_numpy())

    def select_top_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            text_indices, ranks = Terms(batch["text"]).among(candidates)
            yield pa.record_batch(
                {
                    "place": pd.Series(ranks)
                    .groupby(text_indices)
                    .head(terms_per_text)
                    .to_numpy()
                }
            )

    top_term_counts = (
        map_batches(examples.where("toxic >= 0.5"), select_top_terms, "place bigint")
        .groupBy("place")
        .count()
        .collect()
    )
    selected = sorted(top_term_counts, key=lambda row: (-row["count"], row["place"]))[
        :limit
    ]
    return candidates.places.to_numpy()[sorted(row["place"] for row in selected)]


def _count_terms(batches: Batches) -> Batches:
    def extract_term_labels(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        text_indices, terms = Terms(batch["text"]).distinct()
        return terms, batch["toxic"].to_numpy()[text_indices]

    for terms, labels in rebatch_arrays(
        map(extract_term_labels, slice_batches(batches, "text")), _TERMS_PER_BATCH
    ):
        codes, unique_terms = pd.factorize(terms)
        yield pa.record_batch(
            {
                "term": unique_terms,
                "texts": np.bincount(codes),
                "toxic": np.bincount(codes, labels),
            }
        )


def _fit_label_model(df: DataFrame, voters: Voters) -> LabelModel:
    voter_bits = 1 << np.arange(len(voters.names))
    pattern_udf = _make_sliced_udf(
        df.sparkSession, lambda texts: voters.votes(texts) @ voter_bits, "bigint"
    )
    label_count_exprs = (
        count_if(col("toxic").eqNullSafe(label)) for label in (0, 1, None)
    )
    counts = (
        df.select(pattern_udf("text").alias("pattern"), "toxic")
        .groupBy("pattern")
        .agg(*label_count_exprs)
    )
    patterns, *counts = (
        column.to_numpy() for column in counts.toArrow().sort_by("pattern").columns
    )
    return LabelModel.fit(patterns[:, None] & voter_bits != 0, np.stack(counts, axis=1))


def _fit_classifier(
    examples: DataFrame, terms: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by minimizing cross-entropy. Weights are non-negative, so added text can't mask abuse."""
    vocabulary = TermIndex(terms)

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            text_indices, term_indices = Terms(batch["text"]).among(vocabulary)
            offsets = np.append(
                0, np.cumsum(np.bincount(text_indices, minlength=len(batch)))
            ).astype(np.int32)
            features = pa.ListArray.from_arrays(offsets, term_indices.astype(np.int32))
            yield pa.record_batch({"places": features, "toxic": batch["toxic"]})

    # Aggregate examples with identical terms, notably those with no terms, into one weighted row.
    grouped = map_batches(
        examples, extract_features, "places array<int>, toxic double"
    ).groupBy("places")
    features, text_counts, toxic_counts = (
        grouped.agg(F.count("*"), F.round(F.sum("toxic"), 6)).toArrow().columns
    )
    columns = (
        pc.list_flatten(features),
        pc.list_value_length(features),
        text_counts,
        toxic_counts,
    )
    term_indices, sizes, text_counts, toxic_counts = (
        column.to_numpy() for column in columns
    )
    row_indices = np.repeat(np.arange(len(sizes)), sizes)

    # Adagrad, with the bias as the last parameter. One synthetic non-toxic example keeps it defined on empty input.
    params = np.zeros(len(terms) + 1)
    squared_gradient_sum = np.full(len(terms) + 1, 1e-9)
    for _ in range(600):
        errors = (
            text_counts
            * sigmoid(
                params[-1] + np.bincount(row_indices, params[term_indices], len(sizes))
            )
            - toxic_counts
        )
        gradient = (
            np.bincount(term_indices, errors[row_indices], len(terms))
            + ridge * params[:-1]
        )
        gradient = np.append(gradient, errors.sum() + sigmoid(params[-1]))
        squared_gradient_sum += gradient**2
        params -= 2 * gradient / np.sqrt(squared_gradient_sum)
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])
