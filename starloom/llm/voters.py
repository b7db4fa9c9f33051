"""Lexicon and regex labeling functions (voters) that label a text toxic or abstain. They may be noisy or correlated."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm import text

# Common abusive English words, by category.
LEXICONS = {
    "insults": "clown cretin dimwit dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting pathetic repulsive revolting ugly useless vile worthless",
    "dehumanizing": "cockroaches filth garbage parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking shit",
}
# Patterns for abusive phrasing and tone, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|pathetic)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will) (?:kill|hurt|beat|destroy) you\b|\bkill yourself\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    "masked_word": r"(?i)\b(?:f\*+c?k|sh[*1!]t|b[*1!]tch|a\$\$hole|1di[o0]t|id1[o0]t|stup1d|m0r[o0]n|l0ser)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!!",
}
STEM_CHARS = (4, 6)
# Bits reserved to pack a text's index within its slice alongside a term id. The term id's lowest bit flags repetition.
_TEXT_BITS = 18


class TermIndex:
    """A lookup index over distinct term ids that preserves their order."""

    def __init__(self, terms: np.ndarray):
        self.places = pd.Index(terms)
        self.unrepeated = pd.Index(np.unique(terms & ~1))


class Terms:
    """Hashed words and stems (fixed-length word prefixes) for a slice of texts.

    A word or stem that occurs more than once in a text also produces a second term with the repetition flag set.
    """

    def __init__(self, texts: pa.Array):
        words = text.Words(text.as_strings(texts))
        text_indices = [words.owner]
        hashes = [words.hashes()]
        for stem_length in STEM_CHARS:
            long_enough = words.end - words.start >= stem_length
            text_indices.append(words.owner[long_enough])
            hashes.append(~words.hashes(stem_length)[long_enough])
        self._owner = np.concatenate(text_indices)
        self._terms = _hash_to_term_id(np.concatenate(hashes))

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs."""
        return _distinct_pairs(self._owner, self._terms)

    def among(self, vocabulary: TermIndex) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, vocabulary index) pairs for terms found in ``vocabulary``."""
        is_candidate = vocabulary.unrepeated.get_indexer(self._terms) >= 0
        text_indices, terms = _distinct_pairs(
            self._owner[is_candidate], self._terms[is_candidate]
        )
        term_indices = vocabulary.places.get_indexer(terms)
        order = np.lexsort([term_indices, text_indices])
        order = order[term_indices[order] >= 0]
        return text_indices[order], term_indices[order]


@dataclass(frozen=True, eq=False)
class Voters:
    """Term lexicons and regular expressions used as labeling functions, keyed by name."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ) -> Voters:
        """Build voters from lexicons, each given as a string of words, and regex patterns."""
        return cls(
            {
                name: _hash_to_term_id(text.Words([words]).hashes())
                for name, words in lexicons.items()
            },
            patterns,
        )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @cached_property
    def terms(self) -> np.ndarray:
        return np.unique(
            np.concatenate([np.empty(0, np.int64), *self.lexicons.values()])
        )

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per text in the slice and one column per voter."""
        votes = np.zeros((len(texts), len(self.names)), bool)
        text_indices, term_indices = Terms(texts).among(self._index)
        for voter_index, lexicon in enumerate(self.lexicons.values()):
            votes[
                text_indices[np.isin(self.terms[term_indices], lexicon)], voter_index
            ] = True
        for voter_index, pattern in enumerate(
            self.patterns.values(), len(self.lexicons)
        ):
            votes[:, voter_index] = pc.match_substring_regex(texts, pattern).fill_null(
                False
            )
        return votes

    @cached_property
    def _index(self) -> TermIndex:
        return TermIndex(self.terms)


def _hash_to_term_id(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(_TEXT_BITS + 1)).astype(np.int64) & ~1


def _distinct_pairs(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(terms << _TEXT_BITS | text_indices)
    pairs[~text.mark_run_starts(pairs)] |= 1 << _TEXT_BITS
    pairs = pairs[text.mark_run_starts(pairs)]
    return pairs & ((1 << _TEXT_BITS) - 1), pairs >> _TEXT_BITS
