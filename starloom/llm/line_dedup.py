"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are removed first. Each distinct line gets a MinHash signature of its character shingles, and lines
that match on an LSH band share a bucket. Candidate pairs are verified by exact Jaccard similarity and clustered with
union-find. Only the first occurrence in each connected component is kept.

Buckets are not expanded into all pairs. Each line is verified against its bucket's representative, which connects a
cluster of near duplicates in a linear number of comparisons. A second pass compares only lines that share a bucket
but are still in different components, using bounded-size tiles whose intersections take one matrix product each.
The resulting components are the same as if every pair in every bucket had been verified.

The trade-off is that the number of tiles is quadratic in the size of a group of dissimilar lines that share buckets.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from starloom.llm import text, union_find
from starloom.llm.workers import (
    Batches,
    StepCheckpoints,
    rebatch_arrays,
    map_batches,
    slice_batches,
)
from starloom.operators.joins import lookup_join

KEYS_PER_BATCH = 1 << 20
# Target number of lines per tile. A tile holds fewer lines if they would exceed the byte budget.
TILE_LINES, TILE_BYTES = 512, 1 << 19
_SHINGLES_PER_BATCH = 2048
_NO_SHINGLE = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Matching is case- and whitespace-sensitive, and a line shorter than a shingle counts as one shingle. A pair with
    similarity s becomes a candidate with probability 1 - (1 - s^rows)^bands: by default 99.8% at 0.8 and 99.99% at
    0.85.
    """

    threshold: float = 0.8
    shingle_chars: int = 7
    bands: int = 20
    rows: int = 6

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return one row of ``bands`` LSH bucket keys per line."""
        signatures = self._signatures(lines).reshape(len(lines), self.rows, self.bands)
        keys = text.mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = text.mix_bits(keys + signatures[:, row])
        return keys.view(np.int64)

    def alike(self, left: Sequence[str], right: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the pairs whose exact Jaccard similarity meets the threshold."""
        lines = list({*left, *right})
        hashes, counts = self._shingles(lines)
        sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
        shingle_sets = {
            line: values[text.mark_run_starts(values)]
            for line, values in zip(lines, sorted_hashes)
        }

        def jaccard(left_line: str, right_line: str) -> float:
            merged = np.sort(
                np.concatenate([shingle_sets[left_line], shingle_sets[right_line]]),
                kind="stable",
            )
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return intersection_size / (len(merged) - intersection_size)

        return (
            np.fromiter(map(jaccard, left, right), float, len(left)) >= self.threshold
        )

    def alike_across(
        self, lines: Sequence[str], query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute ``alike`` between the lines at ``query_indices`` and all lines, using a shingle incidence matrix."""
        hashes, counts = self._shingles(lines)
        shingle_ids, _ = pd.factorize(hashes)
        entries = np.sort(shingle_ids << 32 | np.repeat(np.arange(len(lines)), counts))
        entries = entries[text.mark_run_starts(entries)]
        shingle_ids = entries >> 32
        line_indices = entries & 0xFFFFFFFF
        set_sizes = np.bincount(line_indices)
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        columns = np.cumsum(text.mark_run_starts(shingle_ids[is_shared])) - 1
        line_indices = line_indices[is_shared]

        intersections = np.zeros((len(query_indices), len(lines)))
        num_columns = columns.max(initial=-1) + 1
        for start in range(0, num_columns, _SHINGLES_PER_BATCH):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH])
            )
            matrix = np.zeros(
                (len(lines), min(_SHINGLES_PER_BATCH, num_columns - start)), np.float32
            )
            matrix[line_indices[chunk], columns[chunk] - start] = 1
            intersections += matrix[query_indices] @ matrix.T
        intersections[np.arange(len(query_indices)), query_indices] = set_sizes[
            query_indices
        ]
        return (
            intersections / (set_sizes[query_indices, None] + set_sizes - intersections)
            >= self.threshold
        )

    def _shingles(
        self, lines: Sequence[str], dtype: type = np.uint64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes in line order, including duplicates, and the number of hashes per line."""
        padded = [line.ljust(self.shingle_chars, "\n") for line in lines]
        tail_offsets = np.arange(1, self.shingle_chars)
        code_points = text.code_points(
            "".join([*padded, "\n" * len(tail_offsets)])
        ).astype(dtype, copy=False)
        hashes = text.rolling_hashes(code_points, self.shingle_chars)
        line_lengths = text.lengths(padded)
        # Replace windows that cross a line boundary with that line's last shingle.
        line_ends = np.cumsum(line_lengths)[:, None]
        hashes[line_ends - tail_offsets] = hashes[line_ends - self.shingle_chars]
        return hashes, line_lengths

    def _signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute one-permutation MinHash signatures by binning shingle hashes and keeping the minimum per bin.

        An empty bin copies the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal
        Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        (hashes, counts), num_bins = (
            self._shingles(lines, np.uint32),
            self.bands * self.rows,
        )
        bins = np.repeat(np.arange(len(lines), dtype=np.uint32) * num_bins, counts) + (
            (hashes >> 16) * num_bins >> 16
        )
        min_hashes = np.full(len(lines) * num_bins, _NO_SHINGLE, np.uint32)
        np.minimum.at(min_hashes, bins.astype(np.intp), hashes)

        signatures = min_hashes.copy()
        empty_bins = np.flatnonzero(min_hashes == _NO_SHINGLE)
        for offsets in self._donor_offsets:
            if not len(empty_bins):
                break
            signatures[empty_bins] = donor_hashes = min_hashes[
                empty_bins + offsets[empty_bins % num_bins]
            ]
            empty_bins = empty_bins[donor_hashes == _NO_SHINGLE]
        return signatures

    @cached_property
    def _donor_offsets(self) -> np.ndarray:
        num_bins = self.bands * self.rows
        sort_keys = text.mix_bits(
            text.mix_bits(np.arange(num_bins * num_bins, dtype=np.uint64))
        ).reshape(num_bins, num_bins)
        return np.argsort(sort_keys, axis=0) - np.arange(num_bins)


def dedup_lines(
    documents: DataFrame,
    likeness: LineSimilarity = LineSimilarity(),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate the lines in ``text``, keeping the first of each component. All rows and columns are preserved.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. Blank lines are always
    kept, null text stays null, and a document whose lines are all removed gets an empty string. Rows that share an
    id keep the union of their retained line numbers, so duplicate rows produce identical output. If set,
    ``count_as`` names a column to add or replace with the number of lines removed.
    """
    retained = (
        find_first_occurrences(documents, likeness)
        .groupBy("doc_id")
        .agg(collect_set("line_no").alias("numbers"))
    )
    df = documents.select(
        struct("*").alias("row"), "doc_id", split("text", "\n").alias("lines")
    )
    df = df.join(retained, df["doc_id"].eqNullSafe(retained["doc_id"]), "left")

    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(_is_blank(line), line_no))
    )
    retained_line_nos = sort_array(
        array_union(coalesce("numbers", array()), blank_line_nos)
    )
    df = df.withColumn(
        "left", transform(retained_line_nos, lambda line_no: get("lines", line_no))
    )
    row = col("row").withField(
        "text", when(isnotnull("lines"), array_join("left", "\n"))
    )
    if count_as:
        row = row.withField(
            count_as,
            zeroifnull(array_size("lines") - array_size(array_compact("left"))),
        )
    return df.select(row.alias("row")).select("row.*")


def find_first_occurrences(
    documents: DataFrame, likeness: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for the first line of each component, ignoring blank lines."""
    spark = documents.sparkSession
    with StepCheckpoints(spark) as checkpoints:
        lines = checkpoints.store(_distinct_lines(documents))
        members = checkpoints.store(_find_shared_buckets(lines, likeness))
        candidates = checkpoints.store(
            lines.join(members.select("node").distinct(), "node", "left_semi")
        )

        representatives = members.groupBy("bucket").agg(
            F.min("node").alias("other"), count("*").alias("size")
        )
        pairs = checkpoints.store(
            lookup_join(members, representatives, "bucket").where("node != other")
        )
        roots = union_find.find_roots(
            _verify_candidate_pairs(pairs, candidates, likeness)
        )
        tiles = _split_buckets(
            pairs.where("size > 2").select("bucket", "node"),
            candidates,
            roots,
            checkpoints,
        )
        tile_edges = map_batches(
            tiles, partial(_link_tiles, likeness), union_find.STAR_SCHEMA
        )
        roots = union_find.find_roots(tile_edges.unionByName(roots))

        components = lookup_join(candidates.drop("line"), roots, "node").groupBy(
            coalesce("root", "node")
        )
        duplicates = candidates.select("node").join(
            components.agg(min_by("node", "place").alias("node")), "node", "left_anti"
        )
        return StepCheckpoints(spark).store(
            lines.join(duplicates, "node", "left_anti").select("place.*")
        )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(string.whitespace)) == ""


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with its first occurrence (``place``) and a ``node`` id.

    The ids are nondeterministic until the result is checkpointed.
    """
    lines = documents.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(~_is_blank(col("line"))).groupBy("line")
    first_occurrences = lines.agg(F.min(struct("doc_id", "line_no")).alias("place"))
    return first_occurrences.withColumn("node", monotonically_increasing_id())


def _find_shared_buckets(lines: DataFrame, likeness: LineSimilarity) -> DataFrame:
    """Return ``bucket`` and ``node`` for the buckets that contain more than one line.

    Nearly all buckets are singletons, so one row per key would be wasteful until those are filtered out. Keys are
    shuffled as arrays instead, across enough shards that each receives about ``KEYS_PER_BATCH``.
    """
    min_shards = math.ceil(lines.count() * likeness.bands / KEYS_PER_BATCH)
    shards = max(min_shards, lines.sparkSession.sparkContext.defaultParallelism)
    schema = "shard bigint, buckets array<bigint>, nodes array<bigint>, known boolean"
    packed_keys = map_batches(
        lines.select("node", "line"), partial(_pack_keys, likeness, shards), schema
    )
    return packed_keys.groupBy("shard").applyInArrow(
        _unpack_shared_buckets, "bucket bigint, node bigint"
    )


def _pack_keys(likeness: LineSimilarity, shards: int, batches: Batches) -> Batches:
    """Pack bucket keys and node ids into per-shard arrays.

    Two lines within a task are enough to show that a bucket is shared. Its remaining lines are flagged as ``known``
    and salted by node id to spread them across shards.
    """
    keys = (
        (
            likeness.band_keys(text.as_strings(batch["line"])).ravel(),
            np.repeat(batch["node"].to_numpy(), likeness.bands),
        )
        for batch in slice_batches(batches, "line")
    )
    for buckets, nodes in rebatch_arrays(keys, KEYS_PER_BATCH):
        order, known_shared = np.argsort(buckets), np.zeros(len(buckets), bool)
        buckets, nodes = buckets[order], nodes[order]
        known_shared[2:] = buckets[2:] == buckets[:-2]
        group_ids = (
            (buckets + nodes * known_shared) % shards * 2 + known_shared
        ).astype(np.min_scalar_type(2 * shards))
        order = np.argsort(group_ids, kind="stable")
        starts = np.flatnonzero(text.mark_run_starts(group_ids[order]))
        offsets, unique_ids = np.append(starts, len(order)).astype(np.int32), group_ids[
            order[starts]
        ].astype(np.int64)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (buckets, nodes)
        ]
        yield pa.record_batch(
            [unique_ids // 2, *list_arrays, unique_ids % 2 == 1],
            ["shard", "buckets", "nodes", "known"],
        )


def _unpack_shared_buckets(packs: pa.Table) -> pa.Table:
    buckets, nodes = (packs[name].combine_chunks() for name in ("buckets", "nodes"))
    is_shared = np.repeat(packs["known"].to_numpy(), buckets.value_lengths().to_numpy())
    buckets = buckets.flatten().to_numpy()
    nodes = nodes.flatten().to_numpy()
    order = np.argsort(buckets)
    duplicate_indices = np.flatnonzero(~text.mark_run_starts(buckets[order]))
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices - 1]] = True
    return pa.table({"bucket": buckets[is_shared], "node": nodes[is_shared]})


def _split_buckets(
    members: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    checkpoints: StepCheckpoints,
) -> DataFrame:
    """Build ``lines`` lists that cover every pair of lines in the same bucket but in different components.

    Lines outside a bucket's largest component are flagged as ``stray`` and assigned to the first tiles, and the
    largest component fills the remaining tiles. Each list pairs a ``stray`` tile with any tile, so the largest
    component is never compared with itself.
    """
    tile_fraction = greatest(
        lit(1 / TILE_LINES), octet_length("line") / TILE_BYTES
    ).alias("share")
    nodes = lookup_join(
        candidates.select("node", tile_fraction), roots, "node"
    ).withColumn("root", coalesce("root", "node"))
    members = checkpoints.store(lookup_join(members, nodes, "node"))
    component_sizes = (
        members.groupBy("bucket", "root")
        .agg(F.sum("share").alias("share"))
        .groupBy("bucket")
    )
    tile_counts = component_sizes.agg(
        F.max(struct("share", "root")).alias("largest"), F.sum("share").alias("total")
    )
    tile_counts = tile_counts.where("total > largest.share").selectExpr(
        "bucket",
        "largest.root AS largest",
        "ceil(total - largest.share) AS first",
        "ceil(largest.share) AS rest",
    )
    assignments = lookup_join(
        lookup_join(members, tile_counts, "bucket", "inner"),
        candidates,
        "node",
        "inner",
    ).selectExpr(
        "bucket",
        "struct(node, line, root != largest AS stray) AS line",
        "if(root != largest, pmod(xxhash64(node), first), first + pmod(xxhash64(node), rest)) AS own",
        "explode(sequence(0L, if(root != largest, first + rest, first) - 1)) AS other",
    )
    tiles = assignments.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    )
    return tiles.agg(collect_list("line").alias("lines")).select("lines")


def _link_tiles(likeness: LineSimilarity, batches: Batches) -> Batches:
    def find_edges(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        nodes, lines, outside_largest = tile.values.flatten()
        nodes = nodes.to_numpy()
        query_indices = np.flatnonzero(outside_largest)
        match_rows, match_columns = np.nonzero(
            likeness.alike_across(text.as_strings(lines), query_indices)
        )
        return nodes[query_indices[match_rows]], nodes[match_columns]

    return union_find.build_local_stars(
        find_edges(tile) for batch in batches for tile in batch["lines"]
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: LineSimilarity
) -> DataFrame:
    """Build star graphs from the (``node``, ``other``) pairs whose lines meet the similarity threshold."""
    pairs = lookup_join(
        pairs.select("node", "other").distinct(),
        candidates.select("node", "line"),
        "node",
        "inner",
    )
    pairs = lookup_join(
        pairs,
        candidates.selectExpr("node AS other", "line AS other_line"),
        "other",
        "inner",
    )

    def find_edges(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_batches(batches, "line"):
            is_similar = likeness.alike(
                text.as_strings(batch["line"]), text.as_strings(batch["other_line"])
            )
            yield batch["node"].to_numpy()[is_similar], batch["other"].to_numpy()[
                is_similar
            ]

    return map_batches(
        pairs,
        lambda batches: union_find.build_local_stars(find_edges(batches)),
        union_find.STAR_SCHEMA,
    )
