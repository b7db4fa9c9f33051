"""Popularity-based product recommendations, weighted by each user's affinity for product groups.

A product group (the ``aisle`` column) is the whole catalogue, a department, or a category within a department.
A product's score for a user is its share of all purchases times the user's maximum lift across its groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from starloom.functions.values import normalized
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.running import running_totals
from starloom.sources.scratch import stored

# Purchase count above which a user's own history outweighs the global popularity prior.
_PRIOR_PURCHASES = 10
_BLOCK_SIZE = 32
_ROWS_PER_TASK = 500_000


def recommend_products(
    lines: DataFrame, products: DataFrame, cutoff: date, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products each buyer has not yet purchased, based on order lines before ``cutoff``.

    This avoids a cross join of users and products. Within a group, the score is proportional to popularity, so the
    only candidates needed for an exact result are its top ``count + n`` products, where the user has purchased n.
    """
    train_df = lines.where(col("created_at") < cutoff).where("user_id IS NOT NULL")
    history = stored(train_df.select("user_id", "product_id").distinct())
    attributes = products.select(
        "product_id", normalized("department"), normalized("category")
    )
    catalogue = stored(
        history.groupBy("product_id")
        .agg(F.count("*").alias("buyers"))
        .join(attributes, "product_id", "left")
        .selectExpr(
            "product_id",
            "buyers",
            "array(array(), array(department), array(department, category)) AS aisles",
        )
    )

    # Assign global ranks so that each group occupies a contiguous range, ordered by descending popularity.
    product_groups = catalogue.select(
        "product_id", "buyers", explode("aisles").alias("aisle")
    )
    ranked_products, _ = running_totals(
        product_groups,
        [asc("aisle"), desc("buyers"), asc("product_id")],
        {"place": lit(1)},
    )
    purchase_count = history.count()
    ranked_products = stored(
        ranked_products.withColumn("share", col("buyers") / purchase_count)
    )
    group_stats = ranked_products.groupBy("aisle").agg(
        F.min("place").alias("start"),
        F.max("place").alias("end"),
        F.sum("share").alias("aisle_share"),
    )

    owned_count = col("count")
    user_groups = lookup_join(history, catalogue, "product_id", "inner").select(
        "user_id", explode("aisles").alias("aisle")
    )
    user_group_counts = _repartition_and_group(
        user_groups, 3 * purchase_count, "user_id", "aisle"
    ).count()
    candidate_ranges = stored(
        lookup_join(user_group_counts, stored(group_stats), "aisle", "inner").select(
            "user_id",
            "start",
            least("end", col("start") + owned_count + count - 1).alias("end"),
            (1 + owned_count / (_PRIOR_PURCHASES * col("aisle_share"))).alias("lift"),
        )
    )
    candidates = _expand_rank_ranges(candidate_ranges, ranked_products).selectExpr(
        "user_id", "product_id", "share * lift AS score"
    )
    candidate_count = (
        candidate_ranges.selectExpr("sum(end - start + 1)").first()[0] or 0
    )
    pairs = union_all([candidates, history.withColumn("bought", lit(True))])
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        _repartition_and_group(
            pairs, candidate_count + purchase_count, "user_id", "product_id"
        )
        .agg(F.max("score").alias("score"), F.max("bought").alias("bought"))
        .where("bought IS NULL")
        .withColumn("position", row_number().over(score_window))
        .where(col("position") <= count)
        .select("user_id", "position", "product_id", "score")
    )


def _repartition_and_group(df: DataFrame, row_count: int, *keys: str) -> GroupedData:
    """Group by ``keys`` in partitions sized by row count. Spark sizes by shuffle bytes, a poor fit for narrow rows."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK + 1
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _expand_rank_ranges(ranges: DataFrame, ranked_products: DataFrame) -> DataFrame:
    """Expand each range into one row per product ranked from ``start`` to ``end``.

    The range join uses blocks of ranks as its key. This avoids joining one row per rank and spreads long ranges,
    such as a reseller's, across many tasks.
    """
    block_products = collect_list(struct("place", "product_id", "share")).alias("stock")
    blocks = ranked_products.groupBy(
        expr(f"place DIV {_BLOCK_SIZE}").alias("block")
    ).agg(block_products)
    range_blocks = ranges.withColumn(
        "block",
        explode(expr(f"sequence(start DIV {_BLOCK_SIZE}, end DIV {_BLOCK_SIZE})")),
    )
    expanded = lookup_join(range_blocks, blocks, "block", "inner").select(
        *ranges.columns, inline("stock")
    )
    return expanded.where(col("place").between(col("start"), col("end")))
