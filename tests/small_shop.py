"""A two-order dataset that passes every data quality check. The user is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from starloom.declarations import DEFAULT_REGISTRY
from starloom.sources.snapshot import STORED_NAMES
from tests.odd_shop import write_rows
from tests.support import parse_utc

DAY = date(2025, 6, 30)
ROWS = {
    "orders": [
        {"order_id": 1, "user_id": 5, "created_at": parse_utc("2025-06-29 10:00")},
        {"order_id": 2, "user_id": 5, "created_at": parse_utc("2025-06-30 10:00")},
    ],
    "order_items": [
        {"id": 1, "order_id": 1, "product_id": 10, "user_id": 5, "sale_price": 20.0},
        {"id": 2, "order_id": 2, "product_id": 10, "user_id": 5, "sale_price": 20.0},
        {"id": 3, "order_id": 2, "product_id": 10, "user_id": 5, "sale_price": 20.0},
        # The product is unknown, so the standard merge inserts this line every time it runs.
        {"id": 4, "order_id": 2, "product_id": 404, "user_id": 5, "sale_price": 5.0},
    ],
    "products": [
        {
            "id": 10,
            "cost": 12.0,
            "category": "Hats",
            "name": 'Cap, "red"',
            "distribution_center_id": 7,
        }
    ],
    "users": [
        {
            "id": 5,
            "email": "ann@example.com",
            "gender": "F",
            "latitude": 48.0,
            "longitude": 11.0,
        }
    ],
    "distribution_centers": [
        {"id": 7, "name": "North", "latitude": 53.0, "longitude": 10.0}
    ],
}
GOLD_ROW_COUNTS = {
    "fact_order_items": 3,
    "dim_products": 1,
    "dim_users": 1,
    "dim_distributions": 1,
}


def write_small_shop(output_dir: Path, prefix: str = "") -> None:
    for table_name, rows in ROWS.items():
        write_rows(
            output_dir / f"{prefix}{STORED_NAMES[table_name]}.parquet",
            DEFAULT_REGISTRY.source[table_name].schema,
            rows,
        )
