"""Near-duplicate document detection using SimHash and a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming distance between
their fingerprints. A range join on the points therefore has no false negatives, and its candidate pairs are then
verified by exact Hamming distance.

The range join is grid-based. A single grid would have to probe thousands of neighbouring cells in this many
dimensions, so the axes are assigned round-robin to blocks, with one grid per combination of ``max_distance`` blocks.
A grid's cells span those axes entirely and are one unit wide on all others. Points within range differ on at most
``max_distance`` axes, so they share a cell in at least one grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

from starloom.llm import text, union_find
from starloom.llm.workers import Batches, StepCheckpoints, make_arrow_udf, map_batches
from starloom.operators.joins import lookup_join

HASH_SEED = 42
# Maximum average number of unrelated points in a point's cell. Above this, adding grids is cheaper.
EXPECTED_RANDOM_NEIGHBOURS = 32


@dataclass(frozen=True)
class RangeJoin:
    """Configuration of the fingerprint range join. Only ``max_distance`` affects the result.

    Short segments preserve most of a fingerprint's entropy, and increasing ``exact_blocks`` gives more grids with
    sparser cells. Cells that are still oversized are processed in tiles of ``tile_points``.
    """

    max_distance: int = 3
    segment_bits: int = 2
    exact_blocks: int = 3
    tile_points: int = 512

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segments have 2, 4, 8 or 16 bits")
        if (
            self.max_distance < 0
            or not 0 < self.exact_blocks <= 64 // self.segment_bits - self.max_distance
        ):
            raise ValueError(
                "there must be a segment for each differing bit and for each exact block"
            )

    def sized_for(self, num_points: int) -> RangeJoin:
        """Return a copy with enough ``exact_blocks`` that comparisons per point don't grow with corpus size."""
        num_segments = len(self._shifts)
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        for num_exact in range(self.exact_blocks, num_segments - self.max_distance + 1):
            if (
                num_points
                * collision_prob
                ** (num_segments * num_exact / (num_exact + self.max_distance))
                <= EXPECTED_RANDOM_NEIGHBOURS
            ):
                break
        return replace(self, exact_blocks=num_exact)

    def point(self, fingerprint: Column) -> Column:
        """Embed a fingerprint as a point by replacing each segment with its popcount."""
        popcounts = (
            shiftleft(
                bit_count(fingerprint.bitwiseAND(self._mask([shift]))).cast("long"),
                shift,
            )
            for shift in self._shifts
        )
        return sum(popcounts, lit(0))

    def cells(self, point: Column) -> Column:
        """Return the point's cell key in each grid."""
        num_blocks = self.max_distance + self.exact_blocks
        masks = (
            self._mask(
                [
                    shift
                    for axis, shift in enumerate(self._shifts)
                    if axis % num_blocks in exact_block_ids
                ]
            )
            for exact_block_ids in combinations(range(num_blocks), self.exact_blocks)
        )
        return array(
            *(
                xxhash64(lit(grid), point.bitwiseAND(mask))
                for grid, mask in enumerate(masks)
            )
        )

    def coordinates(self, points: np.ndarray) -> np.ndarray:
        return (
            (points[:, None] >> np.array(self._shifts)) & ((1 << self.segment_bits) - 1)
        ).astype(np.int8)

    @property
    def _shifts(self) -> range:
        return range(0, 64, self.segment_bits)

    def _mask(self, shifts: list[int]) -> int:
        bits = sum(((1 << self.segment_bits) - 1) << shift for shift in shifts)
        return bits - (bits >> 63 << 64)


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` for every row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes. Text with too few words counts as one shingle, and text with no words has fingerprint zero.
    """
    fingerprint = _fingerprint_column(documents.sparkSession, shingle_words)
    return documents.select(
        col("doc_id").cast("long"), fingerprint.alias("fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Rows with null or empty text, or with a null id, are matched like any other. A component containing only null ids
    has a null ``component_id``. Duplicate rows are preserved, and rows that share an id but differ in text are
    matched independently.
    """
    checkpoints = StepCheckpoints(documents.sparkSession)
    fingerprints = checkpoints.store(compute_fingerprints(documents, shingle_words))
    members = _cluster_fingerprints(fingerprints, join, checkpoints)
    labels = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(members, labels, "root").selectExpr(
        "node AS fingerprint", "component_id"
    )
    return lookup_join(fingerprints, components, "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the row with the smallest id, nulls last.

    Ties are broken by the smallest fingerprint, then by the smallest JSON serialization of the row, so identical
    rows are deduplicated too.
    """
    spark = documents.sparkSession
    checkpoints = StepCheckpoints(spark)
    fingerprints = checkpoints.store(compute_fingerprints(documents, shingle_words))
    min_key = F.min(struct(isnull("first_id"), "first_id", "node")).alias("first")
    retained = (
        _cluster_fingerprints(fingerprints, join, checkpoints)
        .groupBy("root")
        .agg(min_key)
        .select("first.first_id", "first.node")
    )

    # Ids are almost always unique. Only rows with a duplicate or null id are fingerprinted again to disambiguate them.
    ambiguous_ids = (
        fingerprints.groupBy(col("doc_id").alias("first_id"))
        .count()
        .where("count > 1 OR first_id IS NULL")
    )
    ambiguous_ids = checkpoints.store(ambiguous_ids.drop("count"))
    full_rows = documents.select("doc_id", struct("*").alias("row"))
    unique_id_rows = lookup_join(
        full_rows,
        retained.join(ambiguous_ids, "first_id", "left_anti").toDF("doc_id", "node"),
        "doc_id",
        "left_semi",
    )

    ambiguous_rows = full_rows.join(
        ambiguous_ids, expr("doc_id <=> first_id"), "left_semi"
    ).withColumn("text", col("row.text"))
    ambiguous_rows = ambiguous_rows.withColumn(
        "fingerprint", _fingerprint_column(spark, shingle_words)
    )
    ambiguous_rows = checkpoints.store(
        ambiguous_rows.groupBy("doc_id", "fingerprint").agg(
            min_by("row", to_json("row")).alias("row")
        )
    )
    ambiguous_rows = ambiguous_rows.join(
        retained, expr("doc_id <=> first_id AND fingerprint = node"), "left_semi"
    )
    return unique_id_rows.select("row.*").union(ambiguous_rows.select("row.*"))


def _cluster_fingerprints(
    fingerprints: DataFrame, join: RangeJoin, checkpoints: StepCheckpoints
) -> DataFrame:
    """Return each distinct fingerprint (``node``) with its component ``root`` and its smallest id (``first_id``)."""
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = checkpoints.store(nodes.withColumn("point", join.point(col("node"))))
    join = join.sized_for(nodes.count())
    roots = union_find.find_roots(
        map_batches(
            _build_tiles(nodes, join),
            partial(_link_tiles, join),
            union_find.STAR_SCHEMA,
        )
    )
    return checkpoints.store(
        lookup_join(nodes, roots, "node").selectExpr(
            "node", "nvl(root, node) AS root", "first_id"
        )
    )


def _fingerprint_column(spark: SparkSession, shingle_words: int) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(content, shingle_words)
                for content in text.as_bytes(texts)
            ],
            pa.int64(),
        )

    return make_arrow_udf(spark, hash_texts, "bigint")("text")


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _build_tiles(points: DataFrame, join: RangeJoin) -> DataFrame:
    """Build lists that cover every pair of points in the same cell. An oversized cell yields one list per tile pair."""
    assignments = points.select(
        "node", "point", explode(join.cells(col("point"))).alias("cell")
    )
    shared_cells = assignments.groupBy("cell").count().where("count > 1")
    assignments = lookup_join(
        assignments,
        shared_cells.selectExpr("cell", f"ceil(count / {join.tile_points}) AS tiles"),
        "cell",
        "inner",
    )
    assignments = assignments.selectExpr(
        "*",
        "pmod(xxhash64(node), tiles) AS own",
        "explode(sequence(0L, tiles - 1)) AS other",
    )
    tiles = assignments.groupBy("cell", least("own", "other"), greatest("own", "other"))
    return tiles.agg(collect_list(struct("node", "point")).alias("points")).select(
        "points"
    )


def _link_tiles(join: RangeJoin, batches: Batches) -> Batches:
    return union_find.build_local_stars(
        edges for batch in batches for edges in _find_links(batch["points"], join)
    )


def _find_links(
    tiles: pa.ListArray, join: RangeJoin
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the node pairs within ``max_distance`` bits, comparing all pairs in each list one offset at a time."""
    nodes, points = (field.to_numpy() for field in tiles.flatten().flatten())
    coordinates = join.coordinates(points)
    sizes = tiles.value_lengths().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    left = np.arange(len(nodes))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < ends[left]]
        candidates = left[
            np.abs(coordinates[left] - coordinates[left + offset]).sum(axis=1)
            <= join.max_distance
        ]
        hamming_distances = (
            np.unpackbits(
                (nodes[candidates] ^ nodes[candidates + offset]).view(np.uint8)
            )
            .reshape(-1, 64)
            .sum(axis=1)
        )
        matches = candidates[hamming_distances <= join.max_distance]
        yield nodes[matches], nodes[matches + offset]
