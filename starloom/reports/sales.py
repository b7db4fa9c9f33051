"""Sales and profit reports by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    month,
    quarter,
    struct,
    weekofyear,
    when,
    year,
)

from starloom.functions.keys import pack_key_sql
from starloom.functions.times import is_weekend, iso_year, month_start
from starloom.functions.values import null_to_zero, sum_cents
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.running import fill_missing_days
from starloom.plans.calendar import in_calendar
from starloom.reports.common import label_months, with_product_attributes
from starloom.session import create_small_df

# Calendar rollup levels and their grouping columns.
_LEVELS = {
    "month": ("year", "quarter", "month_number"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "total": (),
}
# Maps each date column of the fact table to its order line event.
_MILESTONES = {
    "created_at": "ordered",
    "shipped_at": "shipped",
    "delivered_at": "delivered",
    "returned_at": "returned",
}

# Spark SQL query over the warehouse tables for monthly profit by department, country and distribution center.
STAR_PROFIT_SQL = f"""
WITH fact AS (
    SELECT day.yyyy_mm, center.name AS center_name, sold.total_sale_price, sold.profit,
        {pack_key_sql("sold.product_key")} AS product_key, {pack_key_sql("sold.user_key")} AS user_key
    FROM fact_order_items sold
    JOIN dim_date day ON sold.created_at = day.date_key
    LEFT JOIN dim_distributions center USING (distribution_center_key)
),
product AS (SELECT {pack_key_sql("product_key")} AS product_key, department FROM dim_products),
buyer AS (SELECT {pack_key_sql("user_key")} AS user_key, user_id, country FROM dim_users)
SELECT fact.yyyy_mm, product.department, buyer.country, fact.center_name, count(*) AS fact_rows,
    count(DISTINCT buyer.user_id) AS buyer_count, sum(fact.total_sale_price) AS revenue, sum(fact.profit) AS profit
FROM fact
LEFT JOIN product USING (product_key)
LEFT JOIN buyer USING (user_key)
GROUP BY ALL
"""


def profit_by_month_category(
    fact: DataFrame, dim_products: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Run ``compute_monthly_profit`` on a star schema. Fact rows with no matching product get a null category."""
    return compute_monthly_profit(
        lookup_join(
            fact, dim_products.select("product_key", "category"), "product_key"
        ),
        dim_date,
    )


def compute_monthly_profit(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate units, orders, revenue, cost and profit by month and ``category`` for dates in ``dim_date``."""
    month_lookup = dim_date.select(col("date_key").alias("created_at"), "yyyy_mm")
    return (
        lookup_join(fact, month_lookup, "created_at", "inner")
        .groupBy("yyyy_mm", "category")
        .agg(
            F.sum("item_quantity").alias("units"),
            count_distinct("order_id").alias("order_count"),
            F.sum("total_sale_price").alias("revenue"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("profit").alias("profit"),
        )
    )


def compute_calendar_activity(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count the lines ordered, shipped, delivered and returned on each date in ``dim_date``."""
    stack_args = ", ".join(
        f"'{event}', {column}" for column, event in _MILESTONES.items()
    )
    events = fact.selectExpr(
        f"stack({len(_MILESTONES)}, {stack_args}) AS (event, date_key)"
    )
    count_exprs = (
        count_if(col("event") == event).alias(f"{event}_lines")
        for event in _MILESTONES.values()
    )
    daily_counts = events.groupBy("date_key").agg(*count_exprs)
    return dim_date.join(daily_counts, "date_key", "left").fillna(
        0, daily_counts.columns[1:]
    )


def compute_calendar_subtotals(lines: DataFrame) -> DataFrame:
    """Compute line count, revenue and exact distinct order and buyer counts by month, quarter, year and grand total.

    Each order and buyer is pre-aggregated by month and counted only in its first active month of each period.
    All four levels then become simple sums; a rollup with two distinct counts would expand every line twelve times.
    """
    entities = lines.where(in_calendar("created_at")).select(
        year("created_at").alias("year"),
        quarter("created_at").alias("quarter"),
        month("created_at").alias("month_number"),
        expr(
            "stack(2, true, order_id, sale_price, false, user_id, NULL) AS (is_order, party, price)"
        ),
    )
    monthly_activity = (
        entities.where("party IS NOT NULL")
        .groupBy("is_order", "party", *_LEVELS["month"])
        .agg(count_if("is_order").alias("line_count"), F.sum("price").alias("revenue"))
    )
    entity_window = Window.partitionBy("is_order", "party").orderBy(*_LEVELS["month"])
    monthly_activity = monthly_activity.withColumn(
        "previous", lag(struct(*_LEVELS["month"])).over(entity_window)
    )

    def build_period_sql(level: str) -> str:
        columns = (
            f"{name if name in _LEVELS[level] else 'int(NULL)'} AS {name}"
            for name in _LEVELS["month"]
        )
        is_first_sql = " OR ".join(
            [
                "previous IS NULL",
                *(f"previous.{name} != {name}" for name in _LEVELS[level]),
            ]
        )
        return f"struct('{level}' AS level, {', '.join(columns)}, {is_first_sql} AS is_first)"

    explode_levels_sql = f"inline(array({', '.join(map(build_period_sql, _LEVELS))}))"
    periods = monthly_activity.selectExpr(
        explode_levels_sql, "is_order", "line_count", "revenue"
    )
    default_total_df = create_small_df(
        lines.sparkSession, [("total", 0)], "level string, line_count bigint"
    )
    return (
        union_all([periods, default_total_df])
        .groupBy("level", *_LEVELS["month"])
        .agg(
            F.sum("line_count").alias("line_count"),
            expr("count_if(is_first AND is_order)").alias("order_count"),
            expr("count_if(is_first AND NOT is_order)").alias("buyer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def compute_daily_trend(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute daily revenue by department, with a 7-day moving average and a month-to-date total."""
    daily_sales = (
        with_product_attributes(
            lines.where(in_calendar("created_at")), products, "department"
        )
        .groupBy("department", col("created_at").alias("date_actual"))
        .agg(count("*").alias("line_count"), F.sum("sale_price").alias("revenue"))
    )
    revenue = null_to_zero("revenue")
    rolling_window = (
        Window.partitionBy("department")
        .orderBy("date_actual")
        .rowsBetween(-6, Window.currentRow)
    )
    month_to_date_window = Window.partitionBy(
        "department", month_start("date_actual")
    ).orderBy("date_actual")
    return fill_missing_days(daily_sales, "date_actual", "department").select(
        "department",
        "date_actual",
        is_weekend("date_actual").alias("is_weekend"),
        null_to_zero("line_count").alias("line_count"),
        revenue.alias("revenue"),
        avg(revenue).over(rolling_window).alias("average_7d"),
        F.sum(revenue).over(month_to_date_window).alias("month_to_date"),
    )


def compute_weekly_year_over_year(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each category's revenue per ISO week with the same week of the prior year."""
    weekly_sales = (
        with_product_attributes(
            lines.where(in_calendar("created_at")), products, "category"
        )
        .withColumns(
            {
                "iso_year": iso_year("created_at"),
                "iso_week_of_year": weekofyear("created_at"),
            }
        )
        .groupBy("category", "iso_year", "iso_week_of_year")
        .agg(sum_cents("sale_price").alias("revenue_cents"))
    )
    prior_year_window = (
        Window.partitionBy("category", "iso_week_of_year")
        .orderBy("iso_year")
        .rangeBetween(-1, -1)
    )
    comparison_df = weekly_sales.withColumn(
        "prior_cents", F.max("revenue_cents").over(prior_year_window)
    )
    return comparison_df.withColumn(
        "ratio", expr("if(prior_cents > 0, revenue_cents / prior_cents, NULL)")
    )


def compute_profit_at_historic_cost(
    lines: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Compute monthly profit at the current cost and at the cost in effect on each line's order date.

    A product's first version in ``product_history`` also applies to all earlier dates.
    """
    product_window = Window.partitionBy("product_id")
    cost_versions = product_history.select(
        "product_id",
        when(
            col("valid_from") > F.min("valid_from").over(product_window),
            col("valid_from"),
        ).alias("since"),
        col("valid_to").alias("until"),
        col("cost").alias("historic_cost"),
        F.max(when(col("is_current"), col("cost")))
        .over(product_window)
        .alias("current_cost"),
    ).where("historic_cost IS NOT NULL AND current_cost IS NOT NULL")
    valid_lines = lines.where("created_at IS NOT NULL AND sale_price IS NOT NULL")
    return label_months(
        lookup_join(valid_lines, cost_versions, "product_id", "inner")
        .where(
            "(since IS NULL OR since <= created_at) AND (until IS NULL OR created_at < until)"
        )
        .groupBy(month_start("created_at").alias("month"))
        .agg(
            count("*").alias("line_count"),
            expr("count_if(current_cost != historic_cost)").alias("restated_lines"),
            expr("sum(double(sale_price) - current_cost)").alias("current_profit"),
            expr("sum(double(sale_price) - historic_cost)").alias("historic_profit"),
        )
    )
