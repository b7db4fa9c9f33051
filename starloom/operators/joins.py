"""Joins and unions of large tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    ``how`` is left, inner or left_semi. No join hints are used: adaptive query execution broadcasts ``lookup_df`` if
    it is small, and otherwise splits skewed partitions across tasks. Spark skips the skew join optimization when an
    upstream or downstream operator shares the join's partitioning, such as an aggregation on the same key. Joining
    on ``greatest(key, key)``, which equals the key, gives the join its own partitioning.
    """
    key_aliases = {
        key: f"_{key}_found" for key in ([keys] if isinstance(keys, str) else keys)
    }
    condition = " AND ".join(
        f"greatest(`{a}`, `{a}`) = greatest(`{b}`, `{b}`)"
        for a, b in key_aliases.items()
    )
    if how != "left":
        condition += "".join(f" AND `{key}` IS NOT NULL" for key in key_aliases)
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
