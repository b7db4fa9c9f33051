"""Compute reports, audits and predictions from a day's tables and write them to its reports folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starloom.declarations import DEFAULT_REGISTRY, SchemaRegistry
from starloom.functions.times import DAY
from starloom.jobs import catalog, extract
from starloom.jobs.clean import read_silver
from starloom.jobs.history import read_product_history
from starloom.jobs.load import open_warehouse
from starloom.jobs.model import read_calendar, read_gold
from starloom.models import buyers, catalogue, fulfilment, recommend
from starloom.plans import calendar, gold
from starloom.quality import silver_audits, source_audits, warehouse_audits
from starloom.reports import customers, estimates, logistics, products, sales
from starloom.session import run_together
from starloom.sources import parquet
from starloom.sources.snapshot import Tables
from starloom.sources.zones import DayZones

FORECAST_SPAN = 30 * DAY
REPEAT_PURCHASE_SPAN = 91 * DAY
# The fulfilment models train on data older than this and score the rest.
SCORED_SPAN = 180 * DAY


class PartialExtract(ValueError):
    """Raised when a report would be silently incomplete because the day's extract is incremental or filtered."""


class ReportInputs:
    """Lazily loaded report inputs: the tables written by a day's run, and the warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        day: date,
        declared: SchemaRegistry = DEFAULT_REGISTRY,
        allow_partial: bool = False,
    ):
        self._spark = spark
        self._root = root
        self.declared = declared
        self._allow_partial = allow_partial
        self.day, self.next_day = day, day + DAY
        self.dim_date = read_calendar(spark, root)

    lines = property(lambda self: self.silver["order_items"])
    products = property(lambda self: self.silver["products"])
    users = property(lambda self: self.silver["users"])
    centers = property(lambda self: self.silver["distribution_centers"])
    fact = property(lambda self: self.star[gold.FACT_TABLE])
    dim_products = property(lambda self: self.star[gold.PRODUCTS.name])

    @cached_property
    def raw(self) -> Tables:
        return self._of_day(extract.read_raw)

    @cached_property
    def silver(self) -> Tables:
        return self._of_day(read_silver)

    @cached_property
    def star(self) -> Tables:
        return self._of_day(read_gold)

    def _of_day(self, read_tables: Callable[..., Tables]) -> Tables:
        if not (
            self._allow_partial
            or extract.read_extract_scope(self._spark, self._root, self.day).is_whole
        ):
            raise PartialExtract(
                f"the extract of {self.day} is incremental or filtered; report on a whole snapshot, query the "
                "warehouse, or allow a partial report"
            )
        return read_tables(self._spark, self._root, self.day, self.declared)

    def warehouse_query(self, statement: str) -> DataFrame:
        return catalog.query(self._spark, self._root, statement, self.declared)

    @cached_property
    def warehouse_fact(self) -> DataFrame:
        return (
            open_warehouse(self._spark, self._root, self.declared)
            .current()[gold.FACT_TABLE]
            .scan()
        )

    @cached_property
    def product_history(self) -> DataFrame:
        return read_product_history(self._spark, self._root)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "profit_by_month_category": lambda t: sales.profit_by_month_category(
        t.fact, t.dim_products, t.dim_date
    ),
    "warehouse_profit": lambda t: t.warehouse_query(sales.STAR_PROFIT_SQL),
    "calendar_activity": lambda t: sales.compute_calendar_activity(t.fact, t.dim_date),
    "calendar_subtotals": lambda t: sales.compute_calendar_subtotals(t.lines),
    "daily_trend": lambda t: sales.compute_daily_trend(t.lines, t.products),
    "year_over_year": lambda t: sales.compute_weekly_year_over_year(
        t.lines, t.products
    ),
    "profit_at_historic_cost": lambda t: sales.compute_profit_at_historic_cost(
        t.lines, t.product_history
    ),
    "top_products": lambda t: products.get_top_products_per_category(
        t.lines, t.products
    ),
    "abc_classes": lambda t: products.assign_abc_classes(t.lines, t.products),
    "bought_together": lambda t: products.find_frequent_pairs(t.lines),
    "frequent_sets": lambda t: products.find_frequent_product_sets(t.lines),
    "copurchase_rank": lambda t: products.compute_copurchase_rank(t.lines),
    "sales_by_segment": lambda t: customers.aggregate_sales_by_segment(
        t.lines, t.users
    ),
    "lifetime_value": lambda t: customers.lifetime_value(t.lines, t.products, t.users),
    "rfm_scores": lambda t: customers.compute_rfm_scores(t.lines, t.users, t.day),
    "cohort_retention": lambda t: customers.compute_cohort_retention(t.lines),
    "signup_conversion": lambda t: customers.compute_signup_conversion(
        t.lines, t.users
    ),
    "identity_clusters": lambda t: customers.find_identity_clusters(t.users),
    "returns_by_center": lambda t: logistics.aggregate_returns_by_center(
        t.lines, t.products, t.centers
    ),
    "lead_times": lambda t: logistics.compute_lead_times(t.lines, t.products),
    "in_transit_backlog": lambda t: logistics.compute_in_transit_backlog(
        t.lines, t.products, calendar.FIRST_DAY, t.day
    ),
    "distance_by_lane": lambda t: logistics.aggregate_distance_by_lane(
        t.lines, t.products, t.users, t.centers
    ),
    "nearest_centers": lambda t: logistics.find_nearest_centers(t.users, t.centers),
    "site_placement": lambda t: logistics.optimize_site_placement(t.users, t.centers),
    "buyer_sketches": lambda t: estimates.build_buyer_sketches(t.lines, t.products),
    "active_buyers": lambda t: estimates.estimate_rolling_active_buyers(t.lines),
    "price_quantiles": lambda t: estimates.estimate_price_quantiles(
        t.lines, t.products
    ),
    "hot_keys": lambda t: estimates.find_hot_keys(
        t.raw["order_items"], ("product_id", "user_id", "order_id")
    ),
    "column_profile": lambda t: source_audits.profile_columns(t.raw),
    "repeated_ids": lambda t: source_audits.repeated_ids(t.raw),
    "dangling_links": lambda t: source_audits.audit_foreign_keys(t.raw),
    "order_disagreements": lambda t: source_audits.find_order_mismatches(
        t.raw["orders"], t.raw["order_items"]
    ),
    "implausible_lines": lambda t: silver_audits.find_invalid_lines(t.lines),
    "spelling_variants": lambda t: silver_audits.find_spelling_variants(t.silver),
    "rejected_users": lambda t: warehouse_audits.get_rejected_rows(
        t.star["dim_users"], t.declared.suites["dim_users"]
    ),
    "reconciliation": lambda t: warehouse_audits.reconcile(t.warehouse_fact, t.fact),
    "star_links": lambda t: warehouse_audits.audit_dimension_references(t.star),
    "match_prospects": lambda t: warehouse_audits.audit_merge_eligibility(t.fact),
    "return_risk": lambda t: fulfilment.predict_return_risk(
        t.lines, t.products, t.users, t.day - SCORED_SPAN
    ),
    "delivery_time": lambda t: fulfilment.predict_delivery_time(
        t.lines, t.products, t.users, t.centers, t.day - SCORED_SPAN
    ),
    "repeat_purchase": lambda t: buyers.predict_repeat_purchase(
        t.lines, t.users, t.next_day, t.day + REPEAT_PURCHASE_SPAN
    ),
    "segments": lambda t: buyers.segment_buyers(
        customers.compute_rfm_measures(t.lines, t.users, t.day)
    ),
    "estimated_costs": lambda t: catalogue.estimate_costs(
        t.products, t.raw["products"]
    ),
    "demand_forecast": lambda t: catalogue.forecast_demand(
        t.lines, t.products, t.next_day, t.day + FORECAST_SPAN
    ),
    "recommendations": lambda t: recommend.recommend_products(
        t.lines, t.products, t.next_day
    ),
}


def write_reports(
    spark: SparkSession,
    root: str,
    day: date,
    names: Iterable[str],
    declared: SchemaRegistry = DEFAULT_REGISTRY,
    allow_partial: bool = False,
) -> dict[str, int]:
    """Overwrite the named reports for a day that has been cleaned and modelled, and return their row counts.

    Reporting on an incremental or filtered extract raises ``PartialExtract`` unless ``allow_partial`` is set.
    """
    report_builders = {name: REPORTS[name] for name in names}
    inputs = ReportInputs(spark, root, day, declared, allow_partial)
    zones = DayZones(root, day)
    return run_together(
        spark,
        lambda name: parquet.write(report_builders[name](inputs), zones.report(name)),
        report_builders,
    )
