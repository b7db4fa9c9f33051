"""Streaming jobs that maintain running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from starloom.declarations import DEFAULT_REGISTRY, TableDefinition
from starloom.functions.times import month_start, utc_date
from starloom.functions.values import blanks_to_null, finite_or_null
from starloom.operators.merge import null_safe_join
from starloom.quality.checks import Check, any_check_failed
from starloom.reports.common import with_product_attributes
from starloom.sources.scratch import ScratchFolder, stored
from starloom.sources.stored_table import PendingVersion, StoredTable
from starloom.streaming.base import MergingJob, deduplicate_stream

# Maps each invalid-row metric to the columns whose checks it covers.
_COLUMNS_BY_METRIC = {
    "bad_email": ("email",),
    "bad_gender": ("gender",),
    "bad_position": ("latitude", "longitude"),
    "bad_rows": ("email", "gender", "latitude", "longitude"),
}
# These tables grow with the date range, not with input volume, so each batch overwrites them in full.
CATEGORY_SALES = TableDefinition.of(
    "daily_category_sales",
    {"sale_date": "date", "category": "string", "units": "bigint", "revenue": "double"},
)
USER_QUALITY = TableDefinition.of(
    "user_quality",
    {
        "signup_month": "date",
        **dict.fromkeys(("row_count", *_COLUMNS_BY_METRIC), "bigint"),
    },
)


class CategorySalesJob(MergingJob):
    """Aggregate units and revenue by day and product category. Duplicates and later states of an item count once."""

    large_state = True

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame):
        super().__init__(spark, folder, [CATEGORY_SALES])
        self._products = stored(products.select("product_id", "category"))

    def transform(self, items: DataFrame) -> DataFrame:
        sales = items.where("created_at IS NOT NULL").select(
            "id", "product_id", "created_at", "sale_price"
        )
        return deduplicate_stream(sales)

    def merge(
        self, df: DataFrame, load_ids: dict[str, int], scratch: ScratchFolder
    ) -> None:
        sales = with_product_attributes(df, self._products, "category").select(
            utc_date("created_at").alias("sale_date"),
            "category",
            lit(1).alias("units"),
            finite_or_null("sale_price").alias("revenue"),
        )

        def update_totals(totals: StoredTable) -> PendingVersion:
            grouped = totals.read().unionByName(sales).groupBy("sale_date", "category")
            return totals.replace(
                grouped.agg(
                    F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
                )
            )

        self.tables.commit({CATEGORY_SALES.name: update_totals}, load_ids)

    def result(self) -> DataFrame:
        return self.tables.current()[CATEGORY_SALES.name].read()


class UserQualityJob(MergingJob):
    """Count incoming user rows that would fail the gold quality checks, by signup month, before they block a load."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        suite: Sequence[Check] = DEFAULT_REGISTRY.suites["dim_users"],
    ):
        super().__init__(spark, folder, [USER_QUALITY])
        self._suite = suite

    def transform(self, users: DataFrame) -> DataFrame:
        def count_invalid_rows(metric: str) -> Column:
            return count_if(
                any_check_failed(
                    check
                    for check in self._suite
                    if check.column in _COLUMNS_BY_METRIC[metric]
                )
            ).alias(metric)

        users_by_month = blanks_to_null(users).groupBy(
            month_start(utc_date("created_at")).alias("signup_month")
        )
        return users_by_month.agg(
            count("*").alias("row_count"), *map(count_invalid_rows, _COLUMNS_BY_METRIC)
        )

    def merge(
        self, df: DataFrame, load_ids: dict[str, int], scratch: ScratchFolder
    ) -> None:
        def upsert_counts(counts: StoredTable) -> PendingVersion:
            unchanged_df = null_safe_join(
                counts.read(), df, ["signup_month"], "left_anti"
            )
            return counts.replace(unchanged_df.unionByName(df))

        self.tables.commit({USER_QUALITY.name: upsert_counts}, load_ids)

    def result(self) -> DataFrame:
        return self.tables.current()[USER_QUALITY.name].read()
