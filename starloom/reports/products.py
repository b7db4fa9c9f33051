"""Product reports: revenue rankings and market basket analysis."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, row_number, size, when

from starloom.functions.values import null_to_zero, sum_cents
from starloom.operators import baskets
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.running import running_totals
from starloom.sources.scratch import stored

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def get_top_products_per_category(
    lines: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue in each category, breaking ties by lowest product ID.

    Spark applies the limit within each task before the shuffle, so large categories don't cause skew.
    """
    rank_window = Window.partitionBy("category").orderBy(
        desc("revenue_cents"), "product_id"
    )
    return (
        products.join(_aggregate_sales_by_product(lines), "product_id")
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= count)
        .select(
            "category",
            "position",
            "product_id",
            "name",
            "brand",
            "line_count",
            "revenue_cents",
        )
    )


def assign_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative share. Zero or negative revenue gets class N."""
    product_revenue = stored(
        products.join(_aggregate_sales_by_product(lines), "product_id", "left").select(
            "product_id", null_to_zero("revenue_cents").alias("revenue_cents")
        )
    )
    # Use decimals to keep sums and comparisons exact where 64-bit integers would overflow.
    ranked, totals = running_totals(
        product_revenue.where("revenue_cents > 0"),
        order=[desc("revenue_cents"), asc("product_id")],
        amounts={
            "position": lit(1),
            "so_far": col("revenue_cents").cast("decimal(19)"),
        },
    )
    preceding_revenue = col("so_far") - col("revenue_cents")
    total_revenue = lit(Decimal(totals["so_far"]))
    abc_class = coalesce(
        *(
            when(preceding_revenue * 100 < total_revenue * threshold, name)
            for name, threshold in ABC_THRESHOLDS.items()
        )
    )
    classified = ranked.select(
        "product_id",
        "revenue_cents",
        "position",
        (col("so_far") / total_revenue.cast("double")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )
    return union_all(
        [
            classified,
            product_revenue.where("revenue_cents <= 0").withColumn(
                "abc_class", lit("N")
            ),
        ]
    )


def find_frequent_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = _build_baskets(lines)
    frequent_items, pairs = baskets.find_frequent_itemsets(
        basket_items, min_orders, max_size=2
    )
    pair_counts = pairs.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_orders"
    )
    for side in "ab":
        item_counts = frequent_items.selectExpr(
            f"items[0] AS product_{side}", f"baskets AS orders_{side}"
        )
        pair_counts = lookup_join(pair_counts, item_counts, f"product_{side}")
    confidence = col("pair_orders") / col("orders_a")
    return pair_counts.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        confidence.alias("confidence"),
        (confidence * _count_orders(basket_items) / col("orders_b")).alias("lift"),
    )


def find_frequent_product_sets(lines: DataFrame, min_orders: int = 10) -> DataFrame:
    """Find frequent itemsets of any size that occur in at least ``min_orders`` orders."""
    basket_items = _build_baskets(lines)
    return union_all(baskets.find_frequent_itemsets(basket_items, min_orders)).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("baskets").alias("order_count"),
        (col("baskets") / _count_orders(basket_items)).alias("support"),
    )


def compute_copurchase_rank(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each product's degree and PageRank in the co-purchase graph, excluding products only bought alone."""
    sized_baskets = stored(baskets.with_basket_sizes(_build_baskets(lines)))
    ranked = baskets.count_neighbours(sized_baskets).join(
        baskets.page_rank(sized_baskets, iterations), "item"
    )
    return ranked.selectExpr(
        "item AS product_id", "neighbours AS neighbour_count", "score"
    )


def _aggregate_sales_by_product(lines: DataFrame) -> DataFrame:
    aggregates = (
        F.count("*").alias("line_count"),
        sum_cents("sale_price").alias("revenue_cents"),
    )
    return lines.groupBy("product_id").agg(*aggregates)


def _build_baskets(lines: DataFrame) -> DataFrame:
    return stored(lines.selectExpr("order_id AS basket", "product_id AS item"))


def _count_orders(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
