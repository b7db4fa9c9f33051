"""Event-time jobs that join items to their order headers and sessionize each user's orders.

Spark's stream-stream joins and session windows keep all state for a key in one task, which a hot key such as a
reseller or a bulk order would overload. These jobs use the stored tables as state instead. The tables are partitioned
into periods of ``period_days`` days, a value that must not change for the lifetime of a job's folder. Each micro-batch
reads only the periods that its rows can affect and appends only its changes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from starloom.functions.times import DAY, to_microseconds, time_bucket
from starloom.operators.joins import lookup_join, union_all
from starloom.operators.timeline import merge_intervals, asof_join, bucket_intervals
from starloom.sources import files
from starloom.sources.scratch import ScratchFolder
from starloom.streaming.base import StreamJob
from starloom.streaming.logs import PeriodLog

_ITEM_COLUMNS = ["id", "order_id", "item_created_at"]
_BURST_COLUMNS = ["user_id", "first_at", "last_at", "order_count"]


class _PeriodJob(StreamJob):
    def __init__(self, spark: SparkSession, folder: str, period_days: int):
        super().__init__(spark, folder)
        self._period = period_days * DAY

    def _log(self, name: str, columns: str) -> PeriodLog:
        return PeriodLog(self.spark, files.join(self.folder, name), columns)

    def _dated(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withColumn("period", time_bucket(time_col, self._period))

    def _spanned(
        self, df: DataFrame, start: Column | str, end: Column | str
    ) -> DataFrame:
        """Explode each row into one row per ``period`` that its interval overlaps."""
        return df.withColumn(
            "period",
            explode(
                sequence(*(time_bucket(bound, self._period) for bound in (start, end)))
            ),
        )

    def _periods(
        self, df: DataFrame, start: Column | str, end: Column | str
    ) -> list[int]:
        """Collect the distinct periods that the rows' intervals overlap. Their count is bounded by the date range."""
        return [
            row[0]
            for row in self._spanned(df, start, end)
            .select("period")
            .distinct()
            .collect()
        ]


class ItemOrderJoinJob(_PeriodJob):
    """As-of join each item to the latest header of its order created at most ``tolerance`` before the item.

    Either side may arrive first. An item is stored even if unmatched, and again whenever a later header matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(hours=1),
        period_days: int = 7,
    ):
        super().__init__(spark, folder, period_days)
        self._patience = tolerance
        header_ddl = "order_id bigint, order_created_at timestamp"
        self._headers = self._log("headers", header_ddl)
        self._matches = self._log(
            "matches", f"id bigint, item_created_at timestamp, {header_ddl}"
        )

    def transform(self, items: DataFrame, orders: DataFrame) -> DataFrame:
        item_events = items.selectExpr(
            "id", "order_id", "created_at AS item_created_at"
        ).dropna()
        headers = orders.selectExpr(
            "order_id", "created_at AS order_created_at"
        ).dropna()
        return union_all([item_events, headers])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            df = scratch.store(batch)
            event_time = coalesce("item_created_at", "order_created_at")
            periods = self._periods(
                df,
                _shift_timestamp(event_time, -self._patience),
                _shift_timestamp(event_time, self._patience),
            )
            headers = (
                df.where("id IS NULL").select("order_id", "order_created_at").distinct()
            )

            items_to_rematch = _semi_join(
                self._matches.read(periods, batch_id), headers, "order_id"
            )
            items = union_all([df.where("id IS NOT NULL"), items_to_rematch]).groupBy(
                _ITEM_COLUMNS
            )
            items = scratch.store(
                items.agg(
                    F.max("order_created_at").alias("had"),
                    count("period").alias("stored"),
                )
            )
            candidate_headers = union_all(
                [
                    headers,
                    _semi_join(
                        self._headers.read(periods, batch_id), items, "order_id"
                    ),
                ]
            )
            matches = asof_join(
                items,
                candidate_headers,
                "order_id",
                "item_created_at",
                "order_created_at",
                self._patience,
            )
            upserts = matches.where(
                "stored = 0 OR NOT greatest(had, order_created_at) <=> had"
            )

            self._headers.append(self._dated(headers, "order_created_at"), batch_id)
            self._matches.append(self._dated(upserts, "item_created_at"), batch_id)

    def result(self) -> DataFrame:
        matches = (
            self._matches.read()
            .groupBy(_ITEM_COLUMNS)
            .agg(F.max("order_created_at").alias("order_created_at"))
        )
        return matches.withColumn("matched", isnotnull("order_created_at"))


class OrderBurstJob(_PeriodJob):
    """Sessionize each user's orders into bursts of consecutive orders within ``gap``. A late order can merge two bursts.

    A burst is written to every period it overlaps with sign 1, and retracted with sign -1 once merged into a larger one.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        period_days: int = 7,
    ):
        super().__init__(spark, folder, period_days)
        self._gap = gap
        self._placed = self._log(
            "placed", "user_id bigint, order_id bigint, created_at timestamp"
        )
        burst_ddl = (
            "user_id bigint, first_at timestamp, last_at timestamp, order_count bigint"
        )
        self._bursts = self._log("bursts", f"{burst_ddl}, sign int")

    def transform(self, orders: DataFrame) -> DataFrame:
        return orders.select("user_id", "order_id", "created_at").dropna()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            df = scratch.store(batch)
            event_time = col("created_at")
            periods = self._periods(
                df,
                _shift_timestamp(event_time, -self._gap),
                _shift_timestamp(event_time, self._gap),
            )
            existing_bursts = scratch.store(
                _get_active_bursts(
                    _semi_join(self._bursts.read(periods, batch_id), df, "user_id")
                )
            )
            intervals = union_all(
                [
                    existing_bursts,
                    bucket_intervals(df, "user_id", "created_at", self._gap),
                ]
            )
            merged_bursts = merge_intervals(
                intervals,
                "user_id",
                self._gap,
                expr("bool_or(order_count IS NULL) AS has_grown"),
            )
            changed_bursts = scratch.store(
                merged_bursts.where("has_grown").drop("has_grown")
            )

            orders = union_all(
                [
                    df,
                    self._placed.read(
                        self._periods(changed_bursts, "first_at", "last_at"), batch_id
                    ),
                ]
            )
            additions = self._within(
                orders, "created_at", changed_bursts, "inner"
            ).groupBy("user_id", "first_at", "last_at")
            additions = additions.agg(
                count_distinct("order_id").alias("order_count"), lit(1).alias("sign")
            )
            retractions = self._within(
                existing_bursts, "first_at", changed_bursts, "left_semi"
            ).select(*_BURST_COLUMNS, lit(-1).alias("sign"))

            self._placed.append(self._dated(df.distinct(), "created_at"), batch_id)
            self._bursts.append(
                self._spanned(
                    additions.unionByName(retractions), "first_at", "last_at"
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return _get_active_bursts(self._bursts.read())

    def _within(
        self, df: DataFrame, time_col: str, bursts: DataFrame, how: str
    ) -> DataFrame:
        """Join rows to the burst containing their timestamp. A gap-sized bucket overlaps at most one burst per user."""
        buckets = explode(
            sequence(
                time_bucket("first_at", self._gap), time_bucket("last_at", self._gap)
            )
        )
        bucketed_df = df.withColumn("slot", time_bucket(time_col, self._gap))
        return lookup_join(
            bucketed_df, bursts.withColumn("slot", buckets), ["user_id", "slot"], how
        )


def _get_active_bursts(bursts: DataFrame) -> DataFrame:
    return (
        bursts.groupBy(_BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign > 0")
        .drop("sign")
    )


def _semi_join(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    return lookup_join(left, right.select(join_key).distinct(), join_key, "left_semi")


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(offset))
