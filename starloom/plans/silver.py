"""Silver layer: clean, cast and deduplicate source rows to one row per key.

The source enforces no constraints, so an id can have conflicting duplicates. Deduplication keeps the entire row
that sorts highest, which makes the result deterministic.

``bulk`` produces the same rows with less shuffling and is intended for jobs that write full tables. Run those jobs
with ``BULK_SETTINGS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from starloom.functions.times import utc_date
from starloom.functions.values import blanks_to_null
from starloom.operators.dedup import deduplicate_wide_rows, max_row_per_key
from starloom.operators.joins import lookup_join
from starloom.sources.snapshot import Tables

LINE_KEY = ("order_id", "product_id")
# When an order line has duplicates, keep the row at the most advanced fulfilment stage.
LINE_PRECEDENCE_COLUMNS = (
    "returned_at",
    "delivered_at",
    "shipped_at",
    "sale_price",
    "status",
    "user_id",
)
# Rows with a null in any of these source columns are dropped.
REQUIRED_COLUMNS = {
    "orders": ("order_id", "created_at"),
    "order_items": LINE_KEY,
    "products": ("id",),
    "users": ("id",),
    "distribution_centers": ("id",),
}
KEYS = {
    "order_items": LINE_KEY,
    "products": ("product_id",),
    "users": ("user_id",),
    "distribution_centers": ("distribution_center_id",),
}
# Let AQE split join partitions skewed by a huge order, even though the following aggregation then needs its own shuffle.
BULK_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def tables(
    source: Tables,
    count_units: bool = False,
    orders: DataFrame | None = None,
    bulk: bool = False,
) -> dict[str, DataFrame]:
    """Build the four silver tables. ``orders`` only supplies order dates and defaults to the deduplicated source orders."""
    return {
        "order_items": build_order_lines(
            source["order_items"],
            orders or deduplicate_orders(source["orders"]),
            count_units,
            bulk,
        ),
        "products": products(source["products"], bulk),
        "users": users(source["users"], bulk),
        "distribution_centers": centers(source["distribution_centers"]),
    }


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order id with the UTC date of its latest ``created_at``, or null if it has none."""
    latest_date = utc_date(F.max("created_at")).alias("created_at")
    return orders.where("order_id IS NOT NULL").groupBy("order_id").agg(latest_date)


def get_order_dates(orders: DataFrame) -> DataFrame:
    """Return one date per order, excluding orders without a ``created_at``."""
    return deduplicate_orders(orders.where("created_at IS NOT NULL"))


def build_order_lines(
    items: DataFrame,
    order_dates: DataFrame,
    count_units: bool = False,
    bulk: bool = False,
) -> DataFrame:
    """Build one line per order and product for the orders in ``order_dates``, with the order date attached.

    The quantity is 1, or the line's distinct item id count if ``count_units`` is set. With ``bulk``, which requires
    one row per order, the date join and deduplication share a single shuffle.
    """
    typed = blanks_to_null(items).withColumns(
        {
            **{
                name: utc_date(name)
                for name in ("shipped_at", "delivered_at", "returned_at")
            },
            "sale_price": col("sale_price").cast("float"),
        }
    )
    # Wrap the id in a struct so that null counts as a distinct value.
    quantity = count_distinct(struct("id")).cast("int") if count_units else lit(1)
    quantity = quantity.alias("item_quantity")
    if bulk:
        # As in ``lookup_join``, force a separate shuffle of the orders; without it, AQE never splits a skewed join.
        date_lookup = order_dates.selectExpr(
            "greatest(order_id, order_id) AS order_id", "created_at"
        )
        joined = typed.drop("created_at").join(date_lookup, "order_id")
        lines = max_row_per_key(
            joined,
            LINE_KEY,
            LINE_PRECEDENCE_COLUMNS,
            quantity,
            F.max("created_at").alias("created_at"),
        )
    else:
        lines = lookup_join(
            max_row_per_key(typed, LINE_KEY, LINE_PRECEDENCE_COLUMNS, quantity),
            order_dates,
            "order_id",
            "inner",
        )
    return lines.select(
        *LINE_KEY,
        "user_id",
        "status",
        "shipped_at",
        "delivered_at",
        "returned_at",
        "sale_price",
        "created_at",
        "item_quantity",
    )


def products(source: DataFrame, bulk: bool = False) -> DataFrame:
    """Deduplicate products and drop the list price. Null costs and unknown center ids are left unchanged."""
    return _deduplicate_by_id(
        source,
        "id AS product_id",
        "float(cost) AS cost",
        "category",
        "name",
        "brand",
        "department",
        "sku",
        "distribution_center_id",
        bulk=bulk,
    )


def users(source: DataFrame, bulk: bool = False) -> DataFrame:
    """Deduplicate users and combine first and last name into ``username``. Validation is left to the gold checks."""
    return _deduplicate_by_id(
        source,
        "id AS user_id",
        "email",
        "try_cast(age AS int) AS age",
        "gender",
        "state",
        "street_address",
        "postal_code",
        "city",
        "country",
        "float(latitude) AS latitude",
        "float(longitude) AS longitude",
        "traffic_source",
        "created_at",
        "concat_ws(' ', first_name, last_name) AS username",
        bulk=bulk,
    )


def centers(source: DataFrame) -> DataFrame:
    """Deduplicate distribution centers and drop the geometry text, which is redundant with the coordinates."""
    return _deduplicate_by_id(
        source,
        "id AS distribution_center_id",
        "name",
        "float(latitude) AS latitude",
        "float(longitude) AS longitude",
    )


def _deduplicate_by_id(
    source: DataFrame, *expressions: str, bulk: bool = False
) -> DataFrame:
    """Deduplicate on the first expression, keeping the row that sorts highest by the remaining expressions."""
    typed = blanks_to_null(source).selectExpr(*expressions)
    key, *attributes = typed.columns
    return (
        deduplicate_wide_rows(typed, key, attributes)
        if bulk
        else max_row_per_key(typed, [key], attributes)
    )
