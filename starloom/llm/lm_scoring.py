"""Document likelihood under a subword unigram model, marginalized over all segmentations.

Text is split into words on ASCII whitespace, with A-Z lowercased and one end token appended. Subword pieces never
span words, so a text's marginal probability is the product of its word and end-token probabilities. The pieces and
their initial weights come from an existing vocabulary. Fitting keeps the pieces fixed and adapts their weights to
the training texts by expectation maximization (EM). A word-level model with add-one smoothing serves as a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from starloom.llm import text
from starloom.llm.lattice import END, Lattice, UnigramModel
from starloom.llm.workers import (
    Batches,
    StepCheckpoints,
    make_arrow_udf,
    map_batches,
    slice_batches,
)
from starloom.operators.joins import lookup_join

# Maximum number and byte length of the frequent words whose counts are broadcast. Other words are looked up by join.
FREQUENT_WORDS, FREQUENT_WORD_BYTES = 300_000, 32
_TEXT_STATS_SCHEMA = "words bigint, known bigint, log_counts double, log_prob double, others array<string>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Fitted subword weights, the ``count`` of each training ``word``, and corpus totals including the end token."""

    unigrams: UnigramModel
    words: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def fit(
    documents: DataFrame,
    vocabulary: UnigramModel,
    iterations: int = 1,
    prior_weight: float = 10_000,
) -> LanguageModel:
    """Fit a model on the ``text`` of all rows, including duplicates. ``iterations=0`` keeps the initial weights."""
    partial_counts = map_batches(
        documents.select("text"), _count_words, "word string, count bigint"
    )
    word_counts = StepCheckpoints(documents.sparkSession).store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_texts, (num_words, num_distinct) = (
        documents.count(),
        word_counts.agg(F.sum("count"), F.count("*")).first(),
    )
    unigrams = vocabulary
    for _ in range(iterations):
        expected_counts = _expected_counts(word_counts, unigrams)
        expected_counts[END] = num_texts
        unigrams = vocabulary.updated(expected_counts, prior_weight)
    return LanguageModel(
        unigrams,
        word_counts,
        num_texts,
        (num_words or 0) + num_texts,
        num_distinct + (num_texts > 0),
    )


def score(
    documents: DataFrame,
    model: LanguageModel,
    keep: Sequence[str] = ("doc_id",),
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score every row, passing through the columns in ``keep``. Ids may be null or duplicated.

    ``n_tokens`` counts the words plus the end token, and ``n_known`` counts those seen in training. ``score`` is the
    marginal probability and ``base_score`` the baseline probability, both as log10. Null or empty text is scored as
    just the end token.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.unigrams, _get_frequent_words(model, frequent_words))
    )
    stats_udf = make_arrow_udf(
        spark, partial(_compute_text_stats, broadcast_model), _TEXT_STATS_SCHEMA
    )
    stats = documents.select(
        struct(*keep).alias("kept"), stats_udf("text").alias("tally")
    )
    stats = StepCheckpoints(spark).store(
        stats.select("kept", "tally.*", monotonically_increasing_id().alias("row"))
    )

    rare_stats = lookup_join(
        stats.select("row", explode("others").alias("word")),
        model.words,
        "word",
        "inner",
    )
    rare_stats = rare_stats.groupBy("row").agg(
        F.count("*").alias("found"), F.sum(log10(col("count") + 1)).alias("logs")
    )
    n_tokens = col("words") + 1
    log_counts = (
        col("log_counts") + coalesce("logs", lit(0.0)) + math.log10(model.texts + 1)
    )
    return stats.join(rare_stats, "row", "left").select(
        "kept.*",
        n_tokens.alias("n_tokens"),
        (col("known") + coalesce("found", lit(0)) + int(model.texts > 0)).alias(
            "n_known"
        ),
        lit(model.tokens).cast("long").alias("train_tokens"),
        (
            log_counts - n_tokens * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        ((col("log_prob") + float(model.unigrams.log_probs[END])) / math.log(10)).alias(
            "score"
        ),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the index of the text each word came from."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    non_empty = pc.not_equal(word_lists.flatten(), "")
    return (
        word_lists.flatten().filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            pc.value_counts(_split_words(batch["text"])[0]).flatten(), ["word", "count"]
        )


def _expected_counts(word_counts: DataFrame, unigrams: UnigramModel) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(unigrams)
    vocab_size = len(unigrams.log_probs)

    def run_e_step(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size)
        for batch in slice_batches(batches, "word"):
            counts += Lattice(
                text.as_strings(batch["word"]), broadcast_model.value
            ).expected_counts(batch["count"].to_numpy())
        yield pa.record_batch(
            {"unit": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    # Collects at most one row per vocabulary piece to the driver.
    piece_ids, totals = (
        map_batches(word_counts, run_e_step, "unit bigint, count double")
        .groupBy("unit")
        .sum("count")
        .toArrow()
        .columns
    )
    return np.bincount(piece_ids.to_numpy(), totals.to_numpy(), vocab_size).astype(
        float
    )


def _log_probs(words: pa.Array, unigrams: UnigramModel) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"word": words})], "word")
    return np.concatenate(
        [
            [],
            *(
                Lattice(text.as_strings(batch["word"]), unigrams).log_probs()
                for batch in batches
            ),
        ]
    )


def _get_frequent_words(model: LanguageModel, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, with their ``count`` and ``log_prob``."""
    spark = model.words.sparkSession
    short_words = model.words.where(octet_length("word") <= FREQUENT_WORD_BYTES)
    short_words = short_words.withColumn("level", floor(log2("count") * 8))
    min_level, cumulative_count = math.inf, 0
    for level, count in sorted(
        short_words.groupBy("level").agg(F.count("*")).collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) <= limit:
            min_level = level
    broadcast_model = spark.sparkContext.broadcast(model.unigrams)
    log_prob_udf = make_arrow_udf(
        spark,
        lambda words: pa.array(_log_probs(words, broadcast_model.value)),
        "double",
    )
    return (
        short_words.where(col("level") >= min_level)
        .select("word", "count", log_prob_udf("word").alias("log_prob"))
        .toArrow()
    )


def _compute_text_stats(shared: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's lattice log probability, baseline sums over its frequent words, and its remaining words."""
    unigrams, frequent_words = shared.value
    words, text_indices = _split_words(texts)
    lookup_indices = pc.index_in(words, frequent_words["word"]).fill_null(-1).to_numpy()
    is_frequent = lookup_indices >= 0
    rare_words = words.filter(lookup_indices < 0)

    def sum_by_text(mask: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices[mask], values, len(texts)).astype(
            np.int64 if values is None else float
        )

    encoded = rare_words.dictionary_encode()
    num_frequent = sum_by_text(is_frequent)
    num_rare = sum_by_text(~is_frequent)
    log_prob = sum_by_text(
        is_frequent, frequent_words["log_prob"].to_numpy()[lookup_indices[is_frequent]]
    )
    log_prob += sum_by_text(
        ~is_frequent,
        _log_probs(encoded.dictionary, unigrams)[encoded.indices.to_numpy()],
    )
    columns = {
        "words": num_frequent + num_rare,
        "known": num_frequent,
        "log_counts": sum_by_text(
            is_frequent,
            np.log10(frequent_words["count"].to_numpy() + 1)[
                lookup_indices[is_frequent]
            ],
        ),
        "log_prob": log_prob,
        "others": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(num_rare)).astype(np.int32), rare_words
        ),
    }
    return pa.record_batch(columns).to_struct_array()
