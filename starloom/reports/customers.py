"""Customer reports: segmentation, lifetime value, retention, conversion and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    forall,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    months_between,
    transform,
    when,
)

from starloom.functions.times import month_start, utc_date
from starloom.functions.values import normalized, null_to_zero, sum_cents
from starloom.operators.components import connected_components
from starloom.operators.running import running_totals
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import stored

# Maps each score column to its SQL measure. Higher is better, so recency is negated.
_RFM_MEASURES = {
    "r_score": "-bigint(recency_days)",
    "f_score": "order_count",
    "m_score": "spend_cents",
}
_RFM_GRADES = 5


def aggregate_sales_by_segment(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate sales over a cube of country, gender and age band.

    ``rolled_up`` is the grouping ID: a bitmask with 4, 2 and 1 for the respective rolled-up columns. Lines are
    pre-aggregated to one row per buyer, so subtotals don't need a distinct count.
    """
    user_totals = lines.groupBy("user_id").agg(
        count("*").alias("lines"), F.sum("sale_price").alias("spent")
    )
    age_band = "if(age BETWEEN 0 AND 119, age - age % 10, NULL) AS age_band"
    return (
        user_totals.join(
            users.selectExpr("user_id", "country", "gender", age_band),
            "user_id",
            "left",
        )
        .cube("country", "gender", "age_band")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("lines").alias("line_count"),
            count("user_id").alias("buyer_count"),
            F.sum("spent").alias("revenue"),
        )
        .select(
            "rolled_up",
            "country",
            "gender",
            "age_band",
            "line_count",
            "buyer_count",
            "revenue",
        )
    )


def lifetime_value(
    lines: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute each user's order and return counts, plus revenue and profit excluding returned lines."""
    not_returned = isnull("returned_at")
    user_totals = (
        with_product_attributes(lines, products, "cost")
        .groupBy("user_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("line_count"),
            count("returned_at").alias("returned_lines"),
            F.min("created_at").alias("first_order"),
            F.max("created_at").alias("last_order"),
            F.sum(when(not_returned, col("sale_price"))).alias("kept_revenue"),
            F.sum(when(not_returned, expr("double(sale_price) - cost"))).alias(
                "kept_profit"
            ),
        )
    )
    measures = (
        "order_count",
        "line_count",
        "returned_lines",
        "kept_revenue",
        "kept_profit",
    )
    return (
        users.select("user_id")
        .join(user_totals, "user_id", "left")
        .withColumns({name: null_to_zero(name) for name in measures})
    )


def compute_rfm_measures(lines: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Compute days since last order, order count and spend for each known buyer, up to and including ``as_of``."""
    return (
        lines.where(col("created_at") <= as_of)
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("created_at")).alias("recency_days"),
            count_distinct("order_id").alias("order_count"),
            sum_cents("sale_price").alias("spend_cents"),
        )
        .join(users.select("user_id"), "user_id")
    )


def compute_rfm_scores(lines: DataFrame, users: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact fraction of buyers who rank strictly lower.

    Only distinct values are ranked, which gives the lower bound of each score. Buyers are then scored against
    this small set of thresholds.
    """
    buyers = stored(compute_rfm_measures(lines, users, as_of))
    values = buyers.selectExpr(
        f"posexplode(array({', '.join(_RFM_MEASURES.values())})) AS (measure, value)"
    )
    ranked, totals = running_totals(
        values.groupBy("measure", "value").count(),
        [asc("measure"), asc("value")],
        {"so_far": col("count")},
    )
    buyer_count = max(totals["so_far"] // len(_RFM_MEASURES), 1)
    quintile = expr(
        f"int(1 + {_RFM_GRADES} * (so_far - count - measure * {buyer_count}L) DIV {buyer_count}L)"
    )
    thresholds = ranked.groupBy("measure", quintile).agg(F.min("value")).collect()

    def score_measure(index: int, measure: str) -> Column:
        candidate_scores = (
            when(expr(measure) >= lower_bound, score)
            for measure_index, score, lower_bound in thresholds
            if measure_index == index
        )
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns(
        {
            name: score_measure(index, _RFM_MEASURES[name])
            for index, name in enumerate(_RFM_MEASURES)
        }
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    # collect_set is bounded by the number of calendar months, however many lines a user has.
    cohort_activity = (
        lines.where("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id")
        .agg(collect_set(month_start("created_at")).alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_users",
        cohort_users.alias("cohort_users"),
        (col("active_users") / cohort_users).alias("retention"),
    )


def compute_signup_conversion(
    lines: DataFrame, users: DataFrame, within_days: int = 30
) -> DataFrame:
    """Compute the ``within_days``-day conversion rate and mean days to convert per traffic source and sign-up month."""
    signups = users.where("created_at IS NOT NULL").select(
        "user_id", "traffic_source", utc_date("created_at").alias("signup_day")
    )
    # collect_set is bounded by the number of calendar days, however many lines a user has.
    order_days = lines.groupBy("user_id").agg(
        collect_set("created_at").alias("order_days")
    )
    days_since_signup = transform("order_days", lambda day: datediff(day, "signup_day"))
    days_to_convert = array_min(
        F.filter(days_since_signup, lambda days: days.between(0, within_days))
    )
    return (
        signups.join(order_days, "user_id", "left")
        .select(
            "traffic_source",
            month_start("signup_day").alias("signup_month"),
            days_to_convert.alias("wait"),
        )
        .groupBy("traffic_source", "signup_month")
        .agg(
            count("*").alias("user_count"),
            count("wait").alias("converted_users"),
            (count("wait") / count("*")).alias("conversion_rate"),
            avg("wait").alias("mean_days"),
        )
    )


def find_identity_clusters(users: DataFrame) -> DataFrame:
    """Cluster accounts linked transitively by email or full address, using the smallest user ID as the cluster ID."""
    email = normalized("email")
    address = array(*map(normalized, ("street_address", "postal_code", "country")))
    match_keys = array(
        when(email.contains("@"), array(email)),
        when(forall(address, isnotnull), address),
    )
    memberships = users.select(
        col("user_id").alias("node"), explode(match_keys).alias("label")
    )
    components = connected_components(
        memberships.where("label IS NOT NULL")
    ).withColumnRenamed("node", "user_id")
    return users.join(components, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(component, user_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
