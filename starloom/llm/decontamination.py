"""Detect benchmark items that leaked into training documents, verbatim or edited.

The first pass counts the benchmark's word n-grams in the corpus and selects the rare ones as seeds. The second pass
extracts the passages around seeds. These are joined to the items with the seed as the join key, and each pair is
scored by word-level Smith-Waterman alignment. Case and punctuation are ignored.

A common n-gram may be boilerplate, or part of a copy that appears in many documents. It is treated as a candidate,
like a seed, unless an upper bound on the nearby alignment scores rules out a copy. A copy that retains one n-gram of
its item is therefore detected regardless of its frequency.

Both passes prefilter n-grams with a size-bounded Bloom filter, so only those that may be in the benchmark are
shuffled. The joins remove false positives, so a benchmark too large for the filter affects run time but not results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from starloom.llm import text
from starloom.llm.workers import Batches, StepCheckpoints, map_batches, slice_batches
from starloom.operators.joins import lookup_join

# Alignment score for a matching word, and penalty for a substitution, insertion or deletion.
MATCH, PENALTY = 2, 1
# Maximum length of an alignment with a positive score, as a multiple of the item length.
_MAX_SPAN_FACTOR = 1 + MATCH // PENALTY
_NGRAM_SCHEMA = "item bigint, position bigint, gram bigint"
_PASSAGE_SCHEMA = "doc_id bigint, offset bigint, passage string, grams array<bigint>, positions array<bigint>"
_ALIGNMENT_SCHEMA = "doc_id bigint, item bigint, item_words bigint, score bigint, start bigint, end bigint"
# Batch size, in words, for looking up the context around common n-grams.
_MAX_CELLS = 1 << 16


@dataclass(frozen=True)
class SeedConfig:
    """Seed thresholds: an n-gram is rare if its count is at most ``rare_count`` plus ``rare_share`` of the corpus total.

    A heavily leaked item has no rare n-grams, so the threshold is raised by twice the minimum count in each group of
    ``block`` consecutive n-grams. With the defaults, any 13-word span of an item contains a seed, for any corpus.
    """

    ngram_words: int = 3
    rare_count: int = 10
    rare_share: float = 1e-7
    block: int = 6


def compute_alignments(
    documents: DataFrame,
    benchmark: DataFrame,
    seeding: SeedConfig = SeedConfig(),
    min_words: int = 8,
) -> DataFrame:
    """Return the best alignment for each ``doc_id`` and ``item_id`` pair that shares an n-gram.

    Pairs sharing only common n-grams must reach the score of ``min_words`` matches. A complete item always has a seed.

    ``score`` is the Smith-Waterman score, ``likeness`` is its ratio to a verbatim copy's score, and ``start`` and
    ``end`` are the code point offsets of the aligned passage; ties resolve to the earliest. Texts that are null or
    shorter than an n-gram never match. Rows with the same id, including null, count as one document or item.
    """
    checkpoints = StepCheckpoints(documents.sparkSession)
    size = seeding.ngram_words
    documents = documents.select(col("doc_id").cast("long"), "text")
    items = benchmark.select("item_id", "text").distinct()
    items = checkpoints.store(items.withColumn("item", monotonically_increasing_id()))
    ngrams = checkpoints.store(
        map_batches(items, partial(_extract_item_ngrams, size), _NGRAM_SCHEMA)
    )
    shared_ngrams = checkpoints.store(
        _find_shared_ngrams(documents, ngrams, seeding, checkpoints)
    )

    margin = _MAX_SPAN_FACTOR * ((ngrams.agg(F.max("position")).first()[0] or 0) + size)
    selector = _CandidateSelector(shared_ngrams, items, margin, MATCH * min_words)
    passages = map_batches(
        documents,
        partial(_extract_candidate_passages, selector, size, margin),
        _PASSAGE_SCHEMA,
    )
    passages = checkpoints.store(
        passages.withColumn("number", monotonically_increasing_id())
    )
    hits = passages.select(
        "number", inline(arrays_zip("grams", "positions")).alias("gram", "position")
    )
    pairs = lookup_join(hits, shared_ngrams, "gram", "inner").groupBy("number", "item")
    min_score = when(bool_or("rare"), 0).otherwise(MATCH * min_words)
    pairs = pairs.agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        min_score.alias("needed"),
    )
    pairs = lookup_join(pairs, passages.drop("grams", "positions"), "number", "inner")
    aligned = map_batches(
        lookup_join(pairs, items.drop("item_id"), "item", "inner"),
        _align_pairs,
        _ALIGNMENT_SCHEMA,
    )

    aligned = lookup_join(aligned, items.drop("text"), "item").groupBy(
        "doc_id", "item_id"
    )
    best = aligned.agg(
        F.min(struct(-col("score"), "start", "end", "item_words", "score")).alias(
            "best"
        )
    )
    best = best.select(
        "doc_id", "item_id", "best.score", "best.item_words", "best.start", "best.end"
    )
    return best.withColumn("likeness", col("score") / (MATCH * col("item_words")))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    min_words: int = 8,
    long_match_words: int = 13,
    seeding: SeedConfig = SeedConfig(),
) -> DataFrame:
    """Return the rows of ``compute_alignments`` that indicate a leak.

    An alignment qualifies if it matches the whole item, reaches the score of ``long_match_words`` matching words, or
    reaches both ``min_similarity`` and the score of ``min_words`` matching words.
    """
    score = col("score")
    similarity = col("likeness")
    is_fuzzy_match = (similarity >= min_similarity) & (score >= MATCH * min_words)
    alignments = compute_alignments(
        documents, benchmark, seeding, min(min_words, long_match_words)
    )
    return alignments.where(
        (similarity == 1) | (score >= MATCH * long_match_words) | is_fuzzy_match
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose id appears in ``leaks``, the output of ``find_leaks``. All columns are preserved."""
    leaked_ids = StepCheckpoints(documents.sparkSession).store(
        leaks.select("doc_id").distinct()
    )
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score, and its start and end in ``passage``.

    Each cell packs its score and alignment start as ``score * scale + start``, so only one row is stored and no
    traceback is needed. Gaps along the row are computed with a running maximum.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    row = initial_row
    gap_costs = initial_row * PENALTY * scale
    best = (0, 0, 0)
    for word in item:
        cells = np.maximum(row - PENALTY * scale, initial_row)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, MATCH * scale, -PENALTY * scale),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_costs) - gap_costs
        if row.max() // scale > best[0]:
            end = int(np.argmax(row // scale))
            best = (*divmod(int(row[end]), scale), end)
    return best


def compute_score_bounds(position_masks: np.ndarray, score_cap: int) -> np.ndarray:
    """Return a score per passage word. The maximum is an upper bound on the best alignment score, capped at ``score_cap``.

    ``position_masks`` has a bit set for each position, modulo 64, where the word occurs in the item. Smith-Waterman
    runs against a ring of 64 positions until the scores converge, so the bound holds for items of any length.
    """
    dtype = np.min_scalar_type(-score_cap - MATCH - PENALTY)
    octets = [(position_masks >> shift).astype(np.uint8) for shift in range(0, 64, 8)]
    match_masks = (octet & (1 << bit) != 0 for octet in octets for bit in range(8))
    substitution_scores = [
        mask.astype(dtype) * (MATCH + PENALTY) - PENALTY for mask in match_masks
    ]
    gaps = [1 << power for power in range(((score_cap - 1) // PENALTY).bit_length())]
    floor = np.zeros(len(position_masks), dtype)
    ceiling = np.full(len(position_masks), score_cap, dtype)
    previous_row = None
    row = floor
    best = floor.copy()
    while not np.array_equal(previous_row, row):
        previous_row = row
        for scores in substitution_scores:
            cells = np.maximum(np.maximum(row - PENALTY, scores), floor)
            np.maximum(cells[1:], row[:-1] + scores[1:], out=cells[1:])
            row = np.minimum(cells, ceiling)
            for gap in gaps:
                np.maximum(row[gap:], row[:-gap] - gap * PENALTY, out=row[gap:])
            np.maximum(best, row, out=best)
    return best


class _NgramBloomFilter:
    """A broadcast Bloom filter over a ``gram`` column, built by a Spark aggregation and limited to 32 MB."""

    SHIFTS, BITS_PER_GRAM, MAX_BITS = (0, 18, 36), 256, 1 << 28

    def __init__(self, ngrams: DataFrame):
        self._mask = (
            min(
                1 << (self.BITS_PER_GRAM * (ngrams.count() + 1)).bit_length(),
                self.MAX_BITS,
            )
            - 1
        )
        slots = array(
            *(shiftright("gram", shift).bitwiseAND(self._mask) for shift in self.SHIFTS)
        )
        grouped_slots = ngrams.select(explode(slots).alias("slot")).groupBy(
            expr("slot div 64")
        )
        indexes, values = (
            grouped_slots.agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
            .columns
        )
        bits = np.zeros(self._mask // 64 + 1, np.int64)
        bits[indexes.to_numpy()] = values.to_numpy()
        self._bits = ngrams.sparkSession.sparkContext.broadcast(bits)

    def passing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indexes of the n-grams that may be in the set."""
        indexes = np.arange(len(ngrams))
        for shift in self.SHIFTS:
            slots = (ngrams[indexes] >> shift) & self._mask
            indexes = indexes[(self._bits.value[slots >> 6] >> (slots & 63)) & 1 == 1]
        return indexes


class _WordPositionIndex:
    """A broadcast hash table, limited to 32 MB, of a word's positions in the items that contain a given n-gram.

    Positions are stored as a bitmask, modulo 64. Hash collisions only add bits, so there are no false negatives.
    """

    SHIFTS, SLOTS_PER_KEY, MAX_SLOTS = (0, 32), 4, 1 << 22

    def __init__(self, ngrams: DataFrame, items: DataFrame):
        words = map_batches(
            items, partial(_extract_item_ngrams, 1), _NGRAM_SCHEMA
        ).groupBy("item", col("gram").alias("word"))
        words = words.agg(expr("bit_or(shiftleft(1L, int(position % 64))) AS places"))
        keys = lookup_join(ngrams, words, "item", "inner").selectExpr(
            "gram ^ word AS key", "places"
        )
        self._mask = (
            min(1 << (self.SLOTS_PER_KEY * keys.count()).bit_length(), self.MAX_SLOTS)
            - 1
        )
        slots = array(
            *(shiftright("key", shift).bitwiseAND(self._mask) for shift in self.SHIFTS)
        )
        slot_masks = (
            keys.select(explode(slots).alias("slot"), "places")
            .groupBy("slot")
            .agg(bit_or("places"))
        )
        indexes, values = slot_masks.toArrow().columns
        table = np.zeros(self._mask + 1, np.int64)
        table[indexes.to_numpy()] = values.to_numpy()
        self._table = ngrams.sparkSession.sparkContext.broadcast(table)

    def of(self, ngrams: np.ndarray, words: np.ndarray) -> np.ndarray:
        keys = ngrams ^ words
        return np.bitwise_and(
            *(self._table.value[(keys >> shift) & self._mask] for shift in self.SHIFTS)
        )


class _CandidateSelector:
    """Selects candidate n-grams: all seeds, plus common n-grams whose context could reach ``min_score``."""

    def __init__(
        self, shared_ngrams: DataFrame, items: DataFrame, margin: int, min_score: int
    ):
        common_ngrams = shared_ngrams.where("NOT rare")
        self._seeds = _NgramBloomFilter(shared_ngrams.where("rare"))
        self._common = _NgramBloomFilter(common_ngrams)
        self._places = _WordPositionIndex(common_ngrams, items)
        self._margin = margin
        self._needed = min_score

    def among(
        self, words: text.Words, ngram_starts: np.ndarray, ngrams: np.ndarray
    ) -> np.ndarray:
        """Return the sorted indexes of the candidates in ``ngrams``. ``ngram_starts`` holds each n-gram's first word index."""
        candidates = [self._seeds.passing(ngrams)]
        common_hits = self._common.passing(ngrams)
        if not len(common_hits):
            return candidates[0]
        hashes = words.ngrams(1)[1]
        doc_indexes = words.owner[ngram_starts[common_hits]]
        window_starts = np.maximum(
            ngram_starts[common_hits] - self._margin, words.offsets[doc_indexes]
        )
        window_sizes = (
            np.minimum(
                ngram_starts[common_hits] + self._margin, words.offsets[doc_indexes + 1]
            )
            - window_starts
        )
        for batch in np.split(
            np.arange(len(common_hits)),
            np.flatnonzero(np.diff(np.cumsum(window_sizes) // _MAX_CELLS)) + 1,
        ):
            counts = window_sizes[batch]
            offsets = np.cumsum(counts) - counts
            context_indexes = np.repeat(
                window_starts[batch] - offsets, counts
            ) + np.arange(counts.sum())
            position_masks = self._places.of(
                np.repeat(ngrams[common_hits[batch]], counts), hashes[context_indexes]
            )
            bounds = np.maximum.reduceat(
                compute_score_bounds(position_masks, self._needed), offsets
            )
            candidates.append(common_hits[batch][bounds >= self._needed])
        return np.unique(np.concatenate(candidates))


def _extract_item_ngrams(size: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        words = text.Words(text.as_strings(batch["text"]))
        ngram_starts, ngrams = words.ngrams(size)
        item = batch["item"].take(words.owner[ngram_starts])
        position = ngram_starts - words.offsets[words.owner[ngram_starts]]
        yield pa.record_batch({"item": item, "position": position, "gram": ngrams})


def _find_shared_ngrams(
    documents: DataFrame,
    ngrams: DataFrame,
    seeding: SeedConfig,
    checkpoints: StepCheckpoints,
) -> DataFrame:
    """Return each ``gram`` of an ``item`` that occurs in the corpus, flagged ``rare`` if it qualifies as a seed."""
    bloom_filter = _NgramBloomFilter(ngrams)

    def count_ngrams(batches: Batches) -> Batches:
        """Count the n-grams that pass the Bloom filter, and emit the total n-gram count under a null ``gram``."""
        for batch in slice_batches(batches, "text"):
            _, doc_ngrams = text.Words(text.as_strings(batch["text"])).ngrams(
                seeding.ngram_words
            )
            distinct, counts = np.unique(
                doc_ngrams[bloom_filter.passing(doc_ngrams)], return_counts=True
            )
            keys = pa.array([*distinct.tolist(), None], pa.int64())
            yield pa.record_batch(
                {"gram": keys, "count": np.append(counts, len(doc_ngrams))}
            )

    counts = map_batches(
        documents.select("text"), count_ngrams, "gram bigint, count bigint"
    )
    counts = checkpoints.store(
        counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    total = counts.where("gram IS NULL").agg(F.sum("count")).first()[0] or 0
    block_min_count = F.min("count").over(
        Window.partitionBy("item", F.floor(col("position") / seeding.block))
    )
    ngram_stats = lookup_join(ngrams, counts, "gram").fillna(0, "count")
    ngram_stats = ngram_stats.withColumn(
        "most", seeding.rare_count + seeding.rare_share * total + 2 * block_min_count
    )
    return (
        ngram_stats.where("count > 0")
        .groupBy("gram", "item")
        .agg(expr("bool_or(count <= most) AS rare"))
    )


def _extract_candidate_passages(
    leads: _CandidateSelector, size: int, margin: int, batches: Batches
) -> Batches:
    """Yield the passages within ``margin`` words of a candidate n-gram, with their candidates and word positions."""
    for batch in slice_batches(batches, "text"):
        texts = text.as_strings(batch["text"])
        words = text.Words(texts)
        ngram_starts, ngrams = words.ngrams(size)
        if not len(hits := leads.among(words, ngram_starts, ngrams)):
            continue
        is_boundary = (np.diff(words.owner[ngram_starts[hits]]) != 0) | (
            np.diff(ngram_starts[hits]) > 2 * margin
        )
        rows = []
        for run in np.split(hits, np.flatnonzero(is_boundary) + 1):
            doc_index = words.owner[ngram_starts[run[0]]]
            first_word = max(ngram_starts[run[0]] - margin, words.offsets[doc_index])
            last_word = min(
                ngram_starts[run[-1]] + margin, words.offsets[doc_index + 1] - 1
            )
            passage = texts[doc_index][words.start[first_word] : words.end[last_word]]
            rows.append(
                (
                    doc_index,
                    words.start[first_word],
                    passage,
                    ngrams[run],
                    ngram_starts[run] - first_word,
                )
            )
        doc_indexes, *columns = map(pa.array, zip(*rows))
        names = ["doc_id", "offset", "passage", "grams", "positions"]
        yield pa.record_batch([batch["doc_id"].take(doc_indexes), *columns], names)


def _align_pairs(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "passage"):
        passages, items = (
            text.Words(text.as_strings(batch[name])) for name in ("passage", "text")
        )
        passage_words, item_words = passages.hashes(), np.split(
            items.hashes(), items.offsets[1:-1]
        )
        item_lengths = np.diff(items.offsets)
        passage_starts = passages.offsets[:-1]
        window_starts = passage_starts + np.maximum(
            batch["first"].to_numpy() - _MAX_SPAN_FACTOR * item_lengths, 0
        )
        window_ends = np.minimum(
            passage_starts + batch["last"].to_numpy() + _MAX_SPAN_FACTOR * item_lengths,
            passages.offsets[1:],
        )
        alignments = [
            smith_waterman(item, passage_words[start:end])
            for item, start, end in zip(item_words, window_starts, window_ends)
        ]
        scores, starts, ends = np.array(alignments).T.copy()
        offsets = batch["offset"].to_numpy()
        min_scores = batch["needed"].to_numpy()
        spans = {
            "start": offsets + passages.start[window_starts + starts],
            "end": offsets + passages.end[window_starts + ends - 1],
        }
        pair_ids = {"doc_id": batch["doc_id"], "item": batch["item"]}
        yield pa.record_batch(
            {**pair_ids, "item_words": item_lengths, "score": scores, **spans}
        ).filter(scores >= min_scores)
