"""Distributed union-find (connected components) over integer nodes.

Each task reduces its edges to star graphs, each rooted at its smallest node. Two steps then alternate until
convergence: repoint every node to its grandparent (pointer jumping), and union the parents that different tasks
assigned to the same node. A node has at most one parent per task and a root's children are never collected in one
task, so components can be arbitrarily large. A chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, nvl

from starloom.llm.workers import Batches, rebatch_arrays, map_batches
from starloom.operators.joins import lookup_join
from starloom.sources.scratch import IterationCheckpoint

STAR_SCHEMA = "node bigint, root bigint"
LINKS_PER_BATCH = 1 << 20


def build_local_stars(edges: Iterable[tuple[np.ndarray, np.ndarray]]) -> Batches:
    """Reduce a task's ``edges`` to ``STAR_SCHEMA`` rows with the same connectivity."""
    for src, dst in rebatch_arrays(edges, LINKS_PER_BATCH):
        yield pa.record_batch(list(_union_links(src, dst)), ["node", "root"])


def find_roots(stars: DataFrame) -> DataFrame:
    """Merge all tasks' ``build_local_stars`` output, mapping each non-root node to its component's smallest node."""
    checkpoint = IterationCheckpoint()
    stars = checkpoint.store(stars.withColumn("unsettled", lit(True)))
    while not stars.where("unsettled").isEmpty():
        grandparents = stars.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        parents = lookup_join(stars, grandparents, "root").groupBy("node")
        parents = parents.agg(
            collect_set(nvl("above", "root")).alias("roots"),
            count("above").alias("moves"),
        )
        stars = checkpoint.store(
            map_batches(parents, _union_parents, f"{STAR_SCHEMA}, unsettled boolean")
        )
    return stars.drop("unsettled")


def _union_parents(batches: Batches) -> Batches:
    def extract_edges(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        parent_counts = batch["roots"].value_lengths().to_numpy()
        changed = (parent_counts > 1) | (batch["moves"].to_numpy() > 0)
        return (
            np.repeat(batch["node"].to_numpy(), parent_counts),
            batch["roots"].flatten().to_numpy(),
            changed,
        )

    for nodes, parents, changed in rebatch_arrays(
        map(extract_edges, batches), LINKS_PER_BATCH
    ):
        node, root = _union_links(nodes, parents)
        yield pa.record_batch(
            {"node": node, "root": root, "unsettled": np.full(len(node), changed.any())}
        )


def _union_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized union-find with path compression, rooting each component at its smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
