"""Streaming upserts into the sales fact table from a feed of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from starloom.declarations import DEFAULT_REGISTRY
from starloom.operators.dedup import max_row_per_key
from starloom.plans import gold, silver
from starloom.plans.shop import ShopTables
from starloom.session import run_together
from starloom.sources import files
from starloom.sources.scratch import stored
from starloom.streaming.base import StreamJob
from starloom.streaming.logs import BatchLog

# product_id distinguishes order lines with unknown products, and user_id is the final tiebreaker between states.
_ID_COLUMNS = ("product_id", "user_id")
_FACT = DEFAULT_REGISTRY.gold[gold.FACT_TABLE]
_STATE_SCHEMA = StructType(
    [*_FACT.schema, *(StructField(name, LongType()) for name in _ID_COLUMNS)]
)


class FactUpsertJob(StreamJob):
    """Upsert one fact row per order and product. A late-arriving older state never overwrites a newer one.

    Each micro-batch appends its own facts, however late, without modifying existing ones. The latest state of each
    order line is selected on read or during compaction. Orders, products, users and centers come from ``shop`` and
    must not change for the lifetime of the job's folder.
    """

    def __init__(self, spark: SparkSession, folder: str, shop: ShopTables):
        super().__init__(spark, folder)
        self._states = BatchLog(spark, files.join(folder, "facts"), _STATE_SCHEMA)
        static_tables = run_together(
            spark, stored, [shop.orders, shop.fact_keys.products, shop.fact_keys.users]
        )
        self._orders, *lookups = static_tables.values()
        self._keys = gold.FactLookups(*lookups)

    def transform(self, items: DataFrame) -> DataFrame:
        return items.select(*silver.LINE_KEY, *silver.LINE_PRECEDENCE_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._states.append(
            gold.fact(
                silver.build_order_lines(batch, self._orders),
                self._keys,
                keep=_ID_COLUMNS,
            ),
            batch_id,
        )

    def fold(self) -> None:
        self._states.fold(_get_latest_states)

    def result(self) -> DataFrame:
        measures = (name for name in _FACT.columns if name not in silver.LINE_KEY)
        return _get_latest_states(self._states.read()).select(
            *silver.LINE_KEY, *measures
        )


def _get_latest_states(states: DataFrame) -> DataFrame:
    derived_columns = (
        name
        for name in states.columns
        if name not in (*silver.LINE_KEY, *silver.LINE_PRECEDENCE_COLUMNS)
    )
    return max_row_per_key(
        states, silver.LINE_KEY, [*silver.LINE_PRECEDENCE_COLUMNS, *derived_columns]
    )
