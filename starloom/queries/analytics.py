"""Analytics reports over the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import calendar, gold
from starloom.queries import dataset, merges
from starloom.queries.dataset import LATEST_DAY
from starloom.reports import customers, estimates, logistics, products, sales
from starloom.sources.scratch import stored


def profit_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units, revenue, cost and profit from the sales fact table by calendar month and product category."""
    shop = dataset.load_shop(spark, data_dir)
    # The cost lookup also adds the category, so a second join on the product key is not needed.
    facts = gold.fact_without_buyer(shop.lines, shop.products)
    return sales.compute_monthly_profit(facts, calendar.dim_date(spark))


def calendar_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily counts of lines ordered, shipped, delivered and returned."""
    return sales.compute_calendar_activity(
        gold.with_date_keys(dataset.load_shop(spark, data_dir).lines),
        calendar.dim_date(spark),
    )


def sales_calendar_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, orders and buyers by month, with quarter, year and grand totals."""
    return sales.compute_calendar_subtotals(dataset.load_shop(spark, data_dir).lines)


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per department, with a weekly average and a month-to-date total."""
    shop = dataset.load_shop(spark, data_dir)
    return sales.compute_daily_trend(shop.lines, shop.products)


def weekly_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue year over year by category and ISO week."""
    shop = dataset.load_shop(spark, data_dir)
    return sales.compute_weekly_year_over_year(shop.lines, shop.products)


def profit_at_historic_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much monthly profit is restated when sales are valued at current instead of historic cost."""
    return sales.compute_profit_at_historic_cost(
        dataset.load_shop(spark, data_dir).lines,
        merges.product_history(spark, data_dir),
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    shop = dataset.load_shop(spark, data_dir)
    return products.get_top_products_per_category(shop.lines, shop.products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative share."""
    shop = dataset.load_shop(spark, data_dir)
    return products.assign_abc_classes(shop.lines, shop.products)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with confidence and lift."""
    return products.find_frequent_pairs(dataset.load_shop(spark, data_dir).lines)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets that appear in at least ten orders, as candidates for product bundles."""
    return products.find_frequent_product_sets(dataset.load_shop(spark, data_dir).lines)


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return products.compute_copurchase_rank(dataset.load_shop(spark, data_dir).lines)


def sales_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country, gender and age band, with all subtotals."""
    shop = dataset.load_shop(spark, data_dir)
    return customers.aggregate_sales_by_segment(shop.lines, shop.users)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, returns, net revenue and net profit per user."""
    shop = dataset.load_shop(spark, data_dir)
    return customers.lifetime_value(shop.lines, shop.products, shop.users)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    shop = dataset.load_shop(spark, data_dir)
    return customers.compute_rfm_scores(shop.lines, shop.users, LATEST_DAY)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(dataset.load_shop(spark, data_dir).lines)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who order within 30 days of signup, by traffic source."""
    shop = dataset.load_shop(spark, data_dir)
    return customers.compute_signup_conversion(shop.lines, shop.users)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into individuals or households by shared emails and addresses."""
    return customers.find_identity_clusters(dataset.load_shop(spark, data_dir).users)


def returns_by_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rates and returned revenue per distribution center."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.aggregate_returns_by_center(
        shop.lines, shop.products, shop.centers
    )


def fulfilment_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact shipping, delivery and return lead times in days per distribution center."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.compute_lead_times(shop.lines, shop.products)


def daily_in_transit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines shipped but not yet delivered, per day and distribution center."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.compute_in_transit_backlog(
        shop.lines, shop.products, calendar.FIRST_DAY, LATEST_DAY
    )


def shipping_distance_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipping distance by distribution center and destination country."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.aggregate_distance_by_lane(
        shop.lines, shop.products, shop.users, shop.centers
    )


def nearest_center_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest distribution center for each user."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.find_nearest_centers(shop.users, shop.centers)


def center_site_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize distribution center locations by moving each toward the users it would serve."""
    shop = dataset.load_shop(spark, data_dir)
    return logistics.optimize_site_placement(shop.users, shop.centers)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and category, with totals, from materialized sketches."""
    shop = dataset.load_shop(spark, data_dir)
    return estimates.estimate_distinct_buyers(
        stored(estimates.build_buyer_sketches(shop.lines, shop.products))
    )


def approx_rolling_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers for each day over a rolling 30-day window."""
    return estimates.estimate_rolling_active_buyers(
        dataset.load_shop(spark, data_dir).lines
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale price quantiles per category."""
    shop = dataset.load_shop(spark, data_dir)
    return estimates.estimate_price_quantiles(shop.lines, shop.products)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the product, user and order ids that each account for at least 1% of order item rows."""
    items = dataset.load_shop(spark, data_dir).source["order_items"]
    return estimates.find_hot_keys(items, ("product_id", "user_id", "order_id"))
