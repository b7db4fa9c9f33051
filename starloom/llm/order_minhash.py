"""Order MinHash: signatures that reflect edit distance, built entirely from Spark expressions.

Each word k-mer is tagged with its occurrence number, so duplicates are distinct. The few smallest k-mers under a
random permutation are selected, sorted by position in the text, and hashed as a tuple. Two texts match on a tuple
only if they select the same k-mers in the same order, so moved and repeated passages lower the similarity, which
plain MinHash cannot detect (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019). As in
one-permutation hashing, each permutation's range is split into bins that produce one tuple each, so 64 tuples take
only two sorts. A bin with too few k-mers completes its tuple with the next k-mers in the permutation, wrapping
around at the end, so the tuples of short texts are order-sensitive too.

Each k-mer is packed into a long, with its hash in the high 32 bits and its position in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    nvl,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

_POSITION, _HASH = (1 << 32) - 1, -(1 << 32)


@dataclass(frozen=True)
class OrderMinHash:
    kmer_words: int = 2
    tuple_size: int = 2
    orders: int = 2
    bins: int = 32

    def signature(self, text: Column | str) -> Column:
        """Return ``orders * bins`` tuple hashes, with null for empty bins. The result depends only on the text.

        Words are split on ASCII whitespace. Text with too few words, including null or empty text, is one k-mer.
        """
        words = array_remove(split(coalesce(text, lit("")), r"\s+"), "")
        return _evaluate_once(
            _evaluate_once(
                _evaluate_once(words, self._sorted_kmers), _number_repeated_kmers
            ),
            self._tuples,
        )

    def _sorted_kmers(self, words: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            kmer_hash = xxhash64(
                *(get(words, position + offset) for offset in range(self.kmer_words))
            )
            return kmer_hash.bitwiseAND(_HASH).bitwiseOR(position)

        last_position = greatest(size(words) - self.kmer_words, lit(0))
        return sort_array(transform(sequence(lit(0), last_position), encode_kmer))

    def _tuples(self, kmers: Column) -> Column:
        bin_width = (1 << 32) // self.bins << 32
        lower_bounds = array(
            *(lit(i * bin_width - (1 << 63)).cast("long") for i in range(self.bins))
        )

        def hash_bin(
            permuted: Column, lower_bound: Column, bin_index: Column
        ) -> Column:
            def hash_tuple_at(start: Column) -> Column:
                non_empty = get(permuted, start) <= nvl(
                    get(lower_bounds, bin_index + 1) - 1, lit((1 << 63) - 1)
                )
                selected = array(
                    *(
                        permuted[(start + offset) % size(permuted)]
                        for offset in range(self.tuple_size)
                    )
                )
                return when(
                    non_empty, _tuple_hash(F.slice(selected, 1, size(permuted)))
                )

            return _evaluate_once(_count_below(permuted, lower_bound), hash_tuple_at)

        def hash_permutation(seed: Column) -> Column:
            permuted = sort_array(
                transform(kmers, lambda kmer: _rehash_kmer(kmer, seed))
            )
            return _evaluate_once(
                permuted,
                lambda values: transform(
                    lower_bounds, lambda bound, i: hash_bin(values, bound, i)
                ),
            )

        return flatten(
            transform(sequence(lit(-1), lit(-self.orders)), hash_permutation)
        )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching tuples among the bins that are non-empty in either signature."""
    matches = zip_with(
        left, right, lambda a, b: when(coalesce(a, b).isNotNull(), a.eqNullSafe(b))
    )
    return _evaluate_once(
        array_compact(matches),
        lambda flags: size(array_remove(flags, False)) / size(flags),
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as eight hexadecimal digits per tuple, with dashes for empty bins."""
    digits = transform(signature, lambda value: lpad(lower(F.hex(value)), 8, "0"))
    return array_join(digits, "", "-" * 8)


def _number_repeated_kmers(kmers: Column) -> Column:
    """Rehash each duplicate in the sorted ``kmers`` with its occurrence number (its offset within its run)."""

    def rehash_if_duplicate(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH)
        is_duplicate = get(kmers, index - 1) >= kmer_hash
        return when(
            is_duplicate, _rehash_kmer(kmer, index - _count_below(kmers, kmer_hash))
        ).otherwise(kmer)

    return transform(kmers, rehash_if_duplicate)


def _rehash_kmer(kmer: Column, salt: Column) -> Column:
    return xxhash64(shiftright(kmer, 32), salt).bitwiseAND(_HASH).bitwiseXOR(kmer)


def _tuple_hash(selected: Column) -> Column:
    by_position = transform(
        selected,
        lambda kmer: shiftleft(kmer, 32).bitwiseOR(shiftrightunsigned(kmer, 32)),
    )
    kmer_hashes = transform(
        sort_array(by_position), lambda swapped: shiftleft(swapped, 32)
    )
    return xxhash64(kmer_hashes).bitwiseAND(_POSITION)


def _count_below(sorted_values: Column, value: Column) -> Column:
    """Count the elements less than ``value`` by binary search. The array must be sorted and non-empty."""

    def advance(count: Column, exponent: Column) -> Column:
        probe_index = count + call_function("shiftleft", lit(1), exponent)
        return when(
            try_element_at(sorted_values, probe_index) < value, probe_index
        ).otherwise(count)

    return aggregate(
        sequence(log2(size(sorted_values) + 0.5).cast("int"), lit(0), lit(-1)),
        lit(0),
        advance,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use in a lambda."""
    return transform(array(value), lambda x: func(x))[0]
