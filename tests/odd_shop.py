"""A small dataset made up almost entirely of edge cases. All names, emails and records are synthetic."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.declarations import DEFAULT_REGISTRY
from starloom.sources import landed
from starloom.sources.snapshot import STORED_NAMES
from tests.support import parse_utc

INT32_OVERFLOW_ID = 2**33 + 1
ORDER_IDS = [*range(1, 31), 1, 1, 1, -1, INT32_OVERFLOW_ID, None]
PRODUCT_IDS = [*range(9), 1, 1, 1, 2, 2, 2, 3, 3, INT32_OVERFLOW_ID, None]
USER_IDS = [*range(1, 25), 1, 1, 1, 1, INT32_OVERFLOW_ID, None]
CENTER_IDS = [1, 2, 3, 4, 5, 6, INT32_OVERFLOW_ID, None]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "a,b",
    'q"q',
    "back\\",
    "l\nf",
    "cr\r\nlf",
    "null",
    "\uffee",
    "\U0001f455",
]
NAMES = [None, "", "Jeans", "Jeans", "jeans ", "Socks"]
MONEY = [
    None,
    math.nan,
    0.0,
    -0.0,
    0.125,
    -0.125,
    5e-4,
    1.25e7,
    19.99,
    19.99,
    7.5,
    40.0,
    12.0,
]
LATITUDES = [None, math.nan, 0.0, 1e-5, 90.0, 91.0, 48.1, -36.8, 40.7, 35.6]
LONGITUDES = [None, math.inf, 0.0, 179.9, -179.5, 180.000001, 11.6, -74.0, 139.7]
DAYS = (
    "2014-12-31 23:30:00",
    "2024-06-17 08:00:09.25",
    "2024-12-30 12:00:00",
    "2025-03-31 23:00:00",
    "2025-05-31 23:29:59.999999",
    "2025-06-16 00:00:00",
    "2025-06-30 23:00:00",
)
TIME_OFFSETS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(hours=1, microseconds=1),
]
TIMESTAMPS = [
    None,
    None,
    *(parse_utc(day) + offset for day in DAYS for offset in TIME_OFFSETS),
]
FULFILMENT_VALUES = {
    "status": [None, "", "Shipped", "shipped ", "Returned"],
    "created_at": TIMESTAMPS,
    "shipped_at": TIMESTAMPS,
    "delivered_at": TIMESTAMPS + [None] * 10,
    "returned_at": TIMESTAMPS + [None] * 90,
}
COORDINATE_VALUES = {"latitude": LATITUDES, "longitude": LONGITUDES}
EMAILS = [
    None,
    "",
    "ann@example.com",
    " ANN@example.com",
    "ann@example.com\n",
    "nobody",
    "bo@example.org",
    "@",
]

# Row count and per-column value pools for each table. Unlisted columns are sampled from TEXTS.
TABLE_SPECS = {
    "orders": (
        50,
        {
            "order_id": ORDER_IDS,
            "user_id": [1, 1, 2, 3, None],
            "num_of_item": [None, 1, 4, 9],
            **FULFILMENT_VALUES,
        },
    ),
    "order_items": (
        320,
        {
            "id": [*range(200), *[None] * 20],
            "order_id": ORDER_IDS,
            "user_id": USER_IDS,
            "product_id": PRODUCT_IDS,
            "inventory_item_id": [None, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1],
            "sale_price": MONEY * 5 + [math.inf],
            **FULFILMENT_VALUES,
        },
    ),
    "products": (
        24,
        {
            "id": PRODUCT_IDS,
            "cost": MONEY,
            "retail_price": [*MONEY, math.inf],
            "category": NAMES,
            "department": NAMES,
            "distribution_center_id": CENTER_IDS,
        },
    ),
    "users": (
        45,
        {
            "id": USER_IDS,
            "email": EMAILS,
            "age": [None, -1, 0, 34, 119, 120, INT32_OVERFLOW_ID],
            "gender": [None, "", "M", "F", "f"],
            "street_address": [None, "1 Elm St", " 1 ELM ST", 'Flat "2",\r\nOak Rd'],
            "postal_code": ["", "00123", "00123"],
            "country": [None, "Fiji", "fiji", "Peru"],
            "traffic_source": [None, "Search", "Email"],
            "created_at": [*TIMESTAMPS, parse_utc("1969-12-31 23:59:59.5")],
            **COORDINATE_VALUES,
        },
    ),
    "distribution_centers": (12, {"id": CENTER_IDS, **COORDINATE_VALUES}),
}

# Raw CSV field values for each data type, as (valid, malformed).
CSV_FIELD_SAMPLES = {
    "bigint": (
        ["7", "-7", '"8"', "007", ""],
        ["+7", " 7", "4711.0", "9" * 20, "\u0663"],
    ),
    "double": (
        ["1.5", "-2", "1e3", '"2.5E-2"', ""],
        ["n/a", '"12,50"', "1e39", "NaN", ".5", "1.5f"],
    ),
    "string": (
        ["a", '""', '"a,b"', '"q""q"', " a ", "back\\", '"two\nlines"'],
        ['bro"ken', '"open', '"a"b'],
    ),
    "timestamp": (
        [
            "2025-06-19 14:00:12",
            "2025-06-19 14:00:12.5+02:00",
            "2025-06-19 14:00:12.123456 UTC",
            "",
        ],
        [
            "2025-02-30 10:00:00",
            "2025-06-19T14:00:12",
            "2025-06-19 24:00:00",
            "2025-06-19 14:00:12.1234567",
        ],
    ),
}


def write_edge_case_shop(output_dir: Path, seed: int = 1) -> None:
    """Write both snapshots and the landed files in the layout that ``starloom.queries.dataset`` reads."""
    rng = random.Random(seed)
    for table_name, table in DEFAULT_REGISTRY.source.items():
        previous, current = _generate_snapshots(rng, table_name)
        write_rows(
            output_dir / f"prev_{STORED_NAMES[table_name]}.parquet",
            table.schema,
            previous,
        )
        write_rows(
            output_dir / f"shop_{STORED_NAMES[table_name]}.parquet",
            table.schema,
            current,
        )
    files, records = _generate_landed_data(rng)
    write_rows(output_dir / "raw_files.parquet", landed.FILES_SCHEMA, files)
    write_rows(output_dir / "raw_records.parquet", landed.RECORDS_SCHEMA, records)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def _generate_snapshots(
    rng: random.Random, table_name: str
) -> tuple[list[dict], list[dict]]:
    """Generate previous and current snapshots that differ by deletes, inserts, duplicates and single-column updates."""
    row_count, value_pools = TABLE_SPECS[table_name]
    columns = DEFAULT_REGISTRY.source[table_name].columns

    def sample_values(selected_columns: list[str]) -> dict:
        return {
            column: rng.choice(value_pools.get(column, TEXTS))
            for column in selected_columns
        }

    previous = [sample_values(columns) for _ in range(row_count)]
    current = [
        row | sample_values(rng.sample(columns, rng.choice([0, 0, 0, 1])))
        for row in previous[row_count // 10 :]
    ]
    return previous + previous[:2], current + current[:3] + [
        sample_values(columns) for _ in range(row_count // 6)
    ]


def _generate_landed_data(rng: random.Random) -> tuple[list[dict], list[dict]]:
    invalid_paths = (
        "raw/2025/02/30/orders.csv",
        "raw/2025/6/1/order_items.csv",
        "raw/2025/06/01/products.csv\n",
    )
    files, records = [
        {"file_path": path, "header_line": "id"} for path in invalid_paths
    ], []
    for table_name, table in DEFAULT_REGISTRY.source.items():
        column_types, columns = {
            field.name: field.dataType.simpleString() for field in table.schema
        }, table.columns
        headers = [
            columns,
            columns,
            columns[::-1],
            columns[1:],
            [*columns, columns[0]],
            [*columns, "ID"],
            [],
        ]
        for day, header in zip((1, 2, 3, 5, 6, 7, 8), headers, strict=True):
            path = f"raw/2025/06/{day:02d}/{table_name}.csv"
            files.append({"file_path": path, "header_line": ",".join(header) or None})
            csv_rows = [
                ",".join(
                    rng.choice(
                        CSV_FIELD_SAMPLES[column_types.get(column, "string")][
                            rng.random() < 0.08
                        ]
                    )
                    for column in header
                )
                for _ in range(30)
            ]
            csv_rows += [None, "", "7", f"{csv_rows[0]},surplus", ",".join(header)]
            records += [{"file_path": path, "csv_text": text} for text in csv_rows]
    return files, [
        record | {"record_id": record_id} for record_id, record in enumerate(records)
    ]
