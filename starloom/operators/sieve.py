"""Bloom filters that exclude non-matching rows from a join's shuffle.

The filter is stored as a DataFrame. It has no false negatives but can have false positives, so an exact join must
follow. Its size is bounded, which makes it safe to broadcast: more keys only raise the false positive rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
)

# Maximum number of rows in a filter, each holding one 64-bit word.
_WORDS = 2**20
# Hash offsets that select a key's bits, chosen not to overlap the word index. With a single bit per key, false
# positives would grow with the key count times the row count, even in a nearly empty filter.
_BIT_OFFSETS = (0, 32, 40, 48)


def build_bloom_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the keys of ``rows``. ``key_hash`` must be a non-null 64-bit hash of the key."""
    return rows.groupBy(_word(key_hash).alias("_word")).agg(
        bit_or(_mask(key_hash)).alias("_bits")
    )


def split_by_bloom_filter(
    rows: DataFrame, words: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and non-matches of the Bloom filter ``words``, without shuffling them.

    Hashes are type-dependent, so the key must have the same type as the one used to build the filter.
    """
    hash_col = col("_hash")
    temp_cols = ("_hash", *words.columns)
    joined = rows.withColumn("_hash", key_hash).join(
        broadcast(words), _word(hash_col) == col("_word"), "left"
    )
    might_match = coalesce("_bits", lit(0)).bitwiseAND(_mask(hash_col)) == _mask(
        hash_col
    )
    return joined.where(might_match).drop(*temp_cols), joined.where(~might_match).drop(
        *temp_cols
    )


def _word(key_hash: Column) -> Column:
    return shiftright(key_hash, 6).bitwiseAND(_WORDS - 1)


def _mask(key_hash: Column) -> Column:
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (_bit_mask(shiftright(key_hash, offset)) for offset in _BIT_OFFSETS),
    )


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
