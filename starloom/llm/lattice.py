"""The lattice of all segmentations of words into the pieces of a unigram vocabulary."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from starloom.llm import text

WORD_START = "▁"
# Two special tokens follow the pieces: byte fallback for out-of-vocabulary characters, and end of text.
BYTE, END = -2, -1
_BYTE_SHARE, _END_SHARE = 1e-4, 1e-3
_CODE_POINTS = 0x110000


@dataclass(frozen=True, eq=False)
class UnigramModel:
    """A unigram vocabulary with natural log probabilities for each piece, ``BYTE`` and ``END``."""

    pieces: tuple[str, ...]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> UnigramModel:
        """Build a model from log probabilities. If all scores are integers, treat them as ranks and apply Zipf's law."""
        values = np.fromiter(scores.values(), float)
        if np.array_equal(values, np.round(values)):
            values = -np.log1p(np.searchsorted(np.sort(-values), -values))
        values += math.log1p(-_BYTE_SHARE - _END_SHARE) - np.logaddexp.reduce(values)
        return cls(tuple(scores), np.append(values, np.log([_BYTE_SHARE, _END_SHARE])))

    def updated(self, counts: np.ndarray, prior_weight: float) -> UnigramModel:
        """Return a model re-estimated from ``counts``, with the current one as a prior of ``prior_weight`` pseudo-counts."""
        counts = counts + prior_weight * np.exp(self.log_probs)
        return UnigramModel(self.pieces, np.log(counts / counts.sum()))

    @cached_property
    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's (node, character) transitions and the piece id each completes. Transition n leads to node n + 1."""
        transitions, terminal_ids = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node * _CODE_POINTS + ord(character), len(transitions) + 1
                )
            terminal_ids[node] = piece_id
        return pd.Index(list(transitions)), np.array(
            [terminal_ids.get(node, BYTE) for node in transitions.values()]
        )


class Lattice:
    """A segmentation lattice for a batch of words, with a node per character boundary and an edge per matching piece."""

    def __init__(self, words: Sequence[str], model: UnigramModel):
        node_counts = text.lengths(words) + 2
        code_points = text.code_points(
            "".join(f"{WORD_START}{word} " for word in words)
        )
        self._last = np.cumsum(node_counts) - 1
        self._first = self._last - node_counts + 1
        self._word = np.repeat(np.arange(len(words)), node_counts)
        self._unit_count = len(model.log_probs)

        source, target, token_ids = self._edges(code_points, *model.trie)
        depth = (target - self._first[self._word[source]]).astype(
            np.min_scalar_type(node_counts.max(initial=0))
        )
        order = np.argsort(depth, kind="stable")
        self._source = source[order]
        self._target = target[order]
        self._unit = token_ids[order]
        starts = np.flatnonzero(text.mark_run_starts(depth[order])).tolist()
        self._layers = list(map(slice, starts, [*starts[1:], len(order)]))

        is_byte_fallback = self._unit == BYTE
        self._uses = np.ones(len(order))
        self._uses[is_byte_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[self._source[is_byte_fallback]], "right"
        )
        self._weight = self._uses * (
            model.log_probs[self._unit] - is_byte_fallback * math.log(256)
        )

    def log_probs(self) -> np.ndarray:
        """Return each word's log probability, marginalized over all its segmentations."""
        return self._forward()[self._last]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute each token's expected count with the forward-backward algorithm, weighting words by ``frequencies``."""
        forward = self._forward()
        word_indexes = self._word[self._source]
        backward = self._sweep(
            self._last, self._target, self._source, self._layers[::-1]
        )
        posteriors = np.exp(
            forward[self._source]
            + self._weight
            + backward[self._target]
            - forward[self._last][word_indexes]
        )
        return np.bincount(
            self._unit % self._unit_count,
            posteriors * self._uses * frequencies[word_indexes],
            self._unit_count,
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(self._first, self._source, self._target, self._layers)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        layers: list[slice],
    ) -> np.ndarray:
        """Run a forward or backward pass in log space for all words at once. A layer holds the edges ending at one offset."""
        log_probs = np.full(len(self._word), -np.inf)
        log_probs[start_nodes] = 0
        for layer in layers:
            np.logaddexp.at(
                log_probs, target[layer], log_probs[source[layer]] + self._weight[layer]
            )
        return log_probs

    def _edges(
        self, code_points: np.ndarray, transitions: pd.Index, terminal_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the edges by traversing the trie from every character at once. A single character always has an edge."""
        word_ends = self._last[self._word]
        source = np.flatnonzero(np.arange(len(code_points)) < word_ends)
        node = np.zeros(len(source), np.int64)
        length = 0
        edges = []
        while len(source) or not edges:
            transition = transitions.get_indexer(
                node * _CODE_POINTS + code_points[source + length]
            )
            token_ids = np.where(transition >= 0, terminal_ids[transition], BYTE)
            length = length + 1
            has_edge = (token_ids != BYTE) | (length == 1)
            edges.append(
                (source[has_edge], source[has_edge] + length, token_ids[has_edge])
            )
            is_active = (transition >= 0) & (source + length < word_ends[source])
            source = source[is_active]
            node = transition[is_active] + 1
        return tuple(map(np.concatenate, zip(*edges)))
