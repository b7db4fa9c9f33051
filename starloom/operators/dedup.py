"""Deterministic deduplication, independent of row order and task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, xxhash64

from starloom.functions.values import FLOAT_TYPES
from starloom.operators.sieve import build_bloom_filter, split_by_bloom_filter


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_cols`` of the maximum row per non-null key, comparing columns in order with nulls lowest.

    Uses an aggregate instead of a window, so partial aggregation leaves one row per key per task before the shuffle.
    ``aggregates`` are computed over all of a key's rows in the same pass.
    """
    dtypes = dict(df.dtypes)
    # 0.0 and -0.0 compare equal but hash to different keys, so use the sign as the final tiebreaker.
    tiebreakers = [
        expr(f"`{name}` = 0 AND string(`{name}`) = '0.0'")
        for name in order_cols
        if dtypes[name] in FLOAT_TYPES
    ]
    grouped = df.where(" AND ".join(f"`{key}` IS NOT NULL" for key in keys)).groupBy(
        *keys
    )
    max_rows = grouped.agg(
        F.max(struct(*order_cols, *tiebreakers)).alias("_best"), *aggregates
    )
    return max_rows.select(
        *keys,
        *(f"_best.`{name}`" for name in order_cols),
        *max_rows.columns[len(keys) + 1 :],
    )


def deduplicate_wide_rows(
    df: DataFrame, key: str, order_cols: Sequence[str]
) -> DataFrame:
    """Apply ``max_row_per_key`` to wide rows, scanning three times but shuffling full rows only for likely duplicates."""
    df = df.where(f"`{key}` IS NOT NULL").select(key, *order_cols)
    key_hash = xxhash64(key)
    duplicate_keys = (
        df.groupBy(key).agg(count("*").alias("_copies")).where("_copies > 1")
    )
    possible_duplicates, unique_rows = split_by_bloom_filter(
        df, build_bloom_filter(duplicate_keys, key_hash), key_hash
    )
    return unique_rows.unionByName(
        max_row_per_key(possible_duplicates, [key], order_cols)
    )
