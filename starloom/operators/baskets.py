"""Exact market basket analysis without enumerating all item pairs in large baskets.

All functions take distinct rows of ``basket`` and ``item``. A basket of n items has about n * n / 2 pairs, so one
bulk order can dominate the cost. To avoid this, baskets are ranked by descending size, and an item's top few are
its ``leading`` baskets. Within a basket, items whose leading baskets match up to that one form a *prefix group*
(the ``circle`` column). Baskets shared by two prefixes are shared by all their items, so groups are paired instead
of items, and a pair of groups is expanded only if its items belong in the result. An item is paired directly only
in its remaining, smallest baskets.

The cost is still quadratic for a basket whose items nearly all have different prefixes. That self-join is split
into tiles of bounded size and aggregated before anything is materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starloom.operators.joins import lookup_join, union_all
from starloom.sources.scratch import IterationCheckpoint, ScratchFolder, stored

LEADING_BASKETS = 16
# Approximate number of rows per join key on each side of the tiled self-join.
TILE_ROWS = 512

_BASKET = ["stem", "basket"]
_PAIR = ["stem", "item", "partner"]


def find_frequent_itemsets(
    lines: DataFrame, min_baskets: int, max_size: int | None = None
) -> list[DataFrame]:
    """Find all itemsets that occur in at least ``min_baskets`` baskets.

    Returns one DataFrame per itemset size, with the sorted ``items`` and their support count in ``baskets``.
    Itemsets grow one item at a time. Two frequent itemsets that differ only in their last item share a ``stem``,
    and their union is counted as a pair of items within that stem.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    scratch = ScratchFolder(lines.sparkSession)
    checkpoint = IterationCheckpoint()
    is_frequent = col("baskets") >= min_baskets

    frequent_items = scratch.store(
        lines.groupBy("item").agg(count("*").alias("baskets")).where(is_frequent)
    )
    levels = [frequent_items.select(array("item").alias("items"), "baskets")]
    occurrences = lookup_join(lines, frequent_items, "item", "left_semi").withColumn(
        "stem", F.slice(array("item"), 1, 0)
    )

    while len(levels) != max_size:
        cooccurrences = _find_cooccurrences(
            checkpoint.store(
                _with_basket_prefixes(
                    checkpoint.store(with_basket_sizes(occurrences, _BASKET))
                )
            ),
            min_baskets,
        )
        pairs = cooccurrences.groupBy(*_PAIR).agg(
            (F.max(size("leading")) + count("basket")).alias("baskets")
        )
        pairs = scratch.store(pairs.where(is_frequent))
        levels.append(
            pairs.select(
                concat("stem", array("item", "partner")).alias("items"), "baskets"
            )
        )
        if (
            len(levels) == max_size
            or pairs.groupBy("stem", "item").count().where("count > 1").isEmpty()
        ):
            break
        occurrences = lookup_join(cooccurrences, pairs, _PAIR, "left_semi").selectExpr(
            "array_append(stem, item) AS stem",
            "partner AS item",
            "explode(array_compact(array_append(leading, basket))) AS basket",
        )
        occurrences = occurrences.distinct()
    return levels


def count_neighbours(sized_lines: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` that share a basket with each ``item``.

    ``sized_lines`` is the output of ``with_basket_sizes``. Each pair of prefix groups is counted only in the first
    basket they share, where each group adds the other's size to its neighbour count.
    """
    prefixed_lines = stored(
        _with_basket_prefixes(sized_lines.withColumn("stem", lit(0)))
    )
    contributions = _pair_basket_prefixes(prefixed_lines, 1).selectExpr(
        "stack(2, circle, partner_members, partner_circle, if(item = partner, -1L, members)) AS (circle, met)"
    )
    prefix_counts = lookup_join(
        prefixed_lines,
        contributions.groupBy("circle").agg(F.sum("met").alias("met")),
        "circle",
        "inner",
    )

    direct_pairs = _pair_items_directly(prefixed_lines).where(
        "NOT arrays_overlap(leading, partner_leading)"
    )
    direct_pairs = direct_pairs.selectExpr(
        "least(item, partner) AS low", "greatest(item, partner) AS high"
    ).distinct()
    counts = [
        prefix_counts.select("item", "met"),
        direct_pairs.selectExpr("explode(array(low, high)) AS item", "1L AS met"),
    ]
    return union_all(counts).groupBy("item").agg(F.sum("met").alias("neighbours"))


def page_rank(
    sized_lines: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``item`` in the co-occurrence graph, weighted by shared basket count.

    Edges are never materialized. Each item receives its baskets' total score per unit of edge weight, minus its own
    contribution, so an iteration is linear in the row count. ``sized_lines`` is the output of ``with_basket_sizes``.
    """
    checkpoint = IterationCheckpoint()
    item_aggs = (F.sum(col("size") - 1).alias("weight"), count("*").alias("baskets"))
    nodes = checkpoint.store(sized_lines.groupBy("item").agg(*item_aggs))
    uniform_score = 1 / max(nodes.count(), 1)
    lines = sized_lines.select("basket", "item")
    contribution = col("score") / col("weight")

    scores = nodes.withColumn("score", lit(uniform_score))
    for _ in range(iterations):
        outgoing = lookup_join(
            lines, scores.select("item", contribution.alias("rate")), "item", "inner"
        )
        basket_totals = outgoing.groupBy("basket").agg(F.sum("rate").alias("pot"))
        incoming = (
            lookup_join(lines, basket_totals, "basket", "inner")
            .groupBy("item")
            .agg(F.sum("pot").alias("drawn"))
        )
        score = (1 - damping) * uniform_score + damping * (
            col("drawn") - col("baskets") * contribution
        )
        scores = checkpoint.store(
            scores.join(incoming, "item").select(*nodes.columns, score.alias("score"))
        )
    return scores.select("item", "score")


def with_basket_sizes(lines: DataFrame, keys: Sequence[str] = ("basket",)) -> DataFrame:
    """Add each basket's ``size`` and drop baskets with fewer than two items."""
    sizes = lines.groupBy(*keys).agg(count("*").alias("size")).where("size > 1")
    return lookup_join(lines, sizes, keys, "inner")


def _with_basket_prefixes(sized_lines: DataFrame) -> DataFrame:
    """Add each item's ``leading`` baskets and their prefix up to and including the row's basket (``circle``).

    The prefix is empty if the row's basket is not a leading one. Spark applies the rank limit within each task
    before the shuffle, so a popular item's baskets are never all sent to one partition.
    """
    size_window = Window.partitionBy("stem", "item").orderBy(desc("size"), "basket")
    top_baskets = sized_lines.withColumn("rank", row_number().over(size_window)).where(
        col("rank") <= LEADING_BASKETS
    )
    sorted_baskets = sort_array(collect_list(struct("rank", "basket")))["basket"]
    joined = lookup_join(
        sized_lines.drop("size"),
        top_baskets.groupBy("stem", "item").agg(sorted_baskets.alias("leading")),
        ["stem", "item"],
    )
    return joined.withColumn(
        "circle", expr("slice(leading, 1, int(array_position(leading, basket)))")
    )


def _find_cooccurrences(prefixed_lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return co-occurring pairs where ``item < partner``, with their shared ``leading`` baskets.

    A pair has one row for every other shared ``basket``, plus a row with a null basket if its shared leading
    baskets alone reach ``min_baskets``.
    """
    pairs = _pair_basket_prefixes(prefixed_lines, min_baskets).select(
        "stem", "circle", "partner_circle"
    )
    pairs = lookup_join(
        prefixed_lines.drop("basket"), pairs, ["stem", "circle"], "inner"
    )
    pairs = lookup_join(
        pairs,
        _rename_as_partner(prefixed_lines).drop("basket"),
        ["stem", "partner_circle"],
        "inner",
    )
    return union_all(
        [
            pairs.where("circle != partner_circle OR item < partner"),
            _pair_items_directly(prefixed_lines),
        ]
    ).selectExpr(
        "stem",
        "least(item, partner) AS item",
        "greatest(item, partner) AS partner",
        "array_intersect(leading, partner_leading) AS leading",
        "basket",
    )


def _pair_basket_prefixes(prefixed_lines: DataFrame, num_shared: int) -> DataFrame:
    """Return each basket's unique prefix pairs, including self-pairs, that share exactly ``num_shared`` baskets."""
    prefix_groups = prefixed_lines.where(size("circle") >= num_shared).groupBy(
        *_BASKET, "circle"
    )
    prefix_groups = prefix_groups.agg(
        F.min("item").alias("item"), count("*").alias("members")
    )
    return _pair_in_tiles(prefix_groups, lit(True)).where(
        size(array_intersect("circle", "partner_circle")) == num_shared
    )


def _pair_items_directly(prefixed_lines: DataFrame) -> DataFrame:
    """Return each basket's unique item pairs where the basket is non-leading for at least one of the items."""
    return _pair_in_tiles(prefixed_lines, size("circle") == 0).where("item != partner")


def _pair_in_tiles(df: DataFrame, is_active: Column) -> DataFrame:
    """Join rows matching ``is_active`` to all rows in the same basket, returning unique pairs including self-pairs.

    The join key is salted with a 2D tile grid per basket, with its width based on the active row count and its height
    on the total row count. A sort-merge join is forced because Spark chooses to broadcast based on input size,
    which greatly underestimates the work in this join.
    """
    df = df.withColumn("active", is_active)
    grid_dims = (
        ceil(count_if("active") / TILE_ROWS).alias("across"),
        ceil(count("*") / TILE_ROWS).alias("down"),
    )
    df = lookup_join(
        df, df.groupBy(*_BASKET).agg(*grid_dims).where("across > 0"), _BASKET, "inner"
    )

    def assign_tiles(side: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        salt = pmod(xxhash64("item"), hash_axis)
        all_salts = expr(f"explode(sequence(0L, {replicate_axis} - 1))")
        return side.withColumns({hash_axis: salt, replicate_axis: all_salts})

    join_keys = [*_BASKET, "across", "down"]
    partners = _rename_as_partner(assign_tiles(df, "down", "across"), join_keys).hint(
        "merge"
    )
    pairs = assign_tiles(df.where("active"), "across", "down").join(partners, join_keys)
    return pairs.where("item <= partner OR NOT partner_active").drop(
        "across", "down", "active", "partner_active"
    )


def _rename_as_partner(
    df: DataFrame, shared_cols: Sequence[str] = tuple(_BASKET)
) -> DataFrame:
    renames = {
        name: f"partner_{name}" for name in df.columns if name not in shared_cols
    }
    return df.withColumnsRenamed(renames | {"item": "partner"})
