"""Vectorized conversion of text batches to bytes, code points, words and hashes. Nulls are treated as empty strings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
# Kana and ideographs, which are written without spaces.
_CJK_CODE_POINTS = range(0x2E80, 0xA000)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 32- or 64-bit integers."""
    half_bits = values.dtype.type(4 * values.itemsize)
    values = (values ^ (values >> half_bits)) * _hash_base_power(values.dtype, 1)
    return values ^ (values >> half_bits)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling hash of each window of ``window_size`` values, in the input's unsigned dtype.

    Each step combines two windows into one of up to twice the width.
    """
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = values[:-step] * _hash_base_power(values.dtype, width) + values[step:]
        width += step
    return mix_bits(values)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


class Words:
    """A batch of texts tokenized into words: lowercased alphanumeric runs or single CJK characters.

    For each word, ``owner`` is the index of its text, and ``start`` and ``end`` are code point offsets in that text.
    """

    def __init__(self, texts: Sequence[str]):
        case_folded = _case_folding_table().take(code_points(f" {' '.join(texts)} "))
        is_alnum = case_folded != 0
        is_non_cjk_alnum = is_alnum & (
            (case_folded < _CJK_CODE_POINTS.start)
            | (case_folded >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_non_cjk_alnum[1:] & is_non_cjk_alnum[:-1])
        self._from = np.flatnonzero(is_alnum[1:] & is_boundary)
        self._to = np.flatnonzero(is_alnum[:-1] & is_boundary)

        text_starts = np.concatenate([[0], np.cumsum(lengths(texts) + 1)])
        self.offsets = np.searchsorted(self._from, text_starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.start, self.end = (
            self._from - text_starts[self.owner],
            self._to - text_starts[self.owner],
        )

        # A substring's polynomial hash is the difference of two prefix sums, normalized for its start offset.
        powers, inverse_powers = _get_power_tables(len(case_folded))
        self._sums, self._scale = (
            np.cumsum(case_folded * powers[: len(case_folded)]),
            inverse_powers[self._from],
        )

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` characters."""
        ends = self._to if prefix is None else np.minimum(self._to, self._from + prefix)
        return mix_bits((self._sums[ends] - self._sums[self._from]) * self._scale)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word's index and the signed hash of each ``size``-word n-gram. N-grams never span texts."""
        hashes = rolling_hashes(self.hashes(), size)
        start_indices = np.flatnonzero(
            self.owner[: len(hashes)] == self.owner[size - 1 :]
        )
        return start_indices, hashes[start_indices].view(np.int64)


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to zero if it is not alphanumeric."""
    table = np.arange(0x110000, dtype=np.uint32)
    is_alnum = np.char.isalnum(table.view("U1"))
    uppercase = np.flatnonzero(np.char.isupper(table.view("U1")))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table * is_alnum


def _hash_base_power(dtype: np.dtype, exponent: int) -> np.unsignedinteger:
    return dtype.type(pow(_HASH_BASE, exponent, 1 << 8 * dtype.itemsize))


def _get_power_tables(count: int) -> tuple[np.ndarray, ...]:
    """Return at least ``count`` powers of the hash base and its modular inverse. Only the default size is cached."""
    default_size = 1 << 19
    return (
        _build_power_tables(default_size)
        if count <= default_size
        else _build_power_tables.__wrapped__(count)
    )


@cache
def _build_power_tables(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
