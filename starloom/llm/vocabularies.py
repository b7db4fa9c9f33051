"""Pretrained tokenizer files. Each file is read once, sent to the executors as bytes, and parsed there lazily."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE vocabularies.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_WORDS = 600_000
REMEMBERED_WORD_BYTES = 32

# Scripts whose letters never compose with each other (Latin, Greek, Cyrillic, Armenian); common trailing punctuation.
_UNCOMPOSED_SCRIPTS = range(0x590)
_MARKS = ".,;:!?"


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class TokenizerFile:
    """Base class holding a tokenizer file's bytes and a ``version`` derived from its name and content hash."""

    def __init__(self, path: str | Path):
        self.content = Path(path).read_bytes()
        self.version = (
            f"{Path(path).name}@{hashlib.sha256(self.content).hexdigest()[:12]}"
        )

    def count(self, text: str) -> int:
        """Count the tokens in ``text`` without adding BOS or EOS tokens."""
        raise NotImplementedError


class BpeTokenizerFile(TokenizerFile):
    """A BPE tokenizer in the JSON format of the ``tokenizers`` library, with truncation and padding disabled."""

    def encode(self, text: str) -> bytes:
        """Encode ``text`` as token ids, packed as ``id_type`` values."""
        if self._words.parted_by_spaces:
            return b"".join(map(self._words.__getitem__, text.encode().split()))
        return self._words.encode(text)

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text, keeping special tokens and skipping out-of-vocabulary ids."""
        ids = ids[(ids >= 0) & (ids < len(self._tokens))]
        if self._tokenizer.decoder is None:
            return " ".join(filter(None, self._tokens[ids].tolist()))
        return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def count(self, text: str) -> int:
        return len(self.encode(text)) // self.id_type.itemsize

    @cached_property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self._tokens) - 1)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _tokens(self) -> np.ndarray:
        token_ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        return np.array(list(map(self._tokenizer.id_to_token, token_ids)), object)

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self._tokenizer, self.id_type.char)


class BpeRanksFile(TokenizerFile):
    """A byte-level BPE vocabulary in tiktoken format: one base64-encoded token and its rank per line."""

    def count(self, text: str) -> int:
        # tiktoken's regex engine overflows on very long runs, so pre-tokenize long texts here.
        if len(text) > 1 << 18:
            return sum(
                len(self._unsplit.encode_ordinary(match[0]))
                for match in regex.finditer(BYTE_LEVEL_SPLIT, text)
            )
        return len(self._splitting.encode_ordinary(text))

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(BYTE_LEVEL_SPLIT)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.content.splitlines())
        }
        return tiktoken.Encoding(
            self.version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )


class SentencePieceFile(TokenizerFile):
    """A SentencePiece model."""

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def scores(self) -> dict[str, float]:
        """Return the score of each piece, excluding control, unknown, unused and byte pieces."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        )
        return {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


class _WordCache(dict):
    """A cache of packed token ids for short words. Eviction is LIFO, since frequent words tend to appear early.

    Normalization and pre-tokenization cost more than the BPE merges. Each letter's normalized form is therefore
    precomputed, and words consisting only of those letters are passed directly to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._id_code = typecode
        self.parted_by_spaces = all(
            self._pieces(f"i{space}n") == ["i", "n"] for space in " \t\n\v\f\r"
        )

        # Disable the fast path if a special token starts with a letter or one of _MARKS: it could occur inside a word.
        first_chars = {
            token.content[:1] for token in tokenizer.get_added_tokens_decoder().values()
        }
        disable_fast_path = any(
            char.isalpha() or char in _MARKS for char in first_chars
        )
        letters = [] if disable_fast_path else map(chr, _UNCOMPOSED_SCRIPTS)
        padding = "n" * REMEMBERED_WORD_BYTES
        probes = {
            letter: self._pieces(f"i{letter}{padding}")
            for letter in letters
            if letter.isalpha()
        }
        normalized = {
            letter: pieces[0][1 : -len(padding)]
            for letter, pieces in probes.items()
            if len(pieces) == 1
        }
        self._letters = frozenset(normalized)
        self._spelling = str.maketrans(normalized)
        self._marks = "".join(
            mark for mark in _MARKS if self._pieces(f"in{mark}") == ["in", mark]
        ).encode()

    def encode(self, text: str) -> bytes:
        return array(
            self._id_code, self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > REMEMBERED_WORD_BYTES:
            return self.encode(word.decode())
        stripped = word.rstrip(self._marks)
        letters = stripped.decode()
        if not letters or not self._letters.issuperset(letters):
            ids = self.encode(word.decode())
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = array(
                self._id_code,
                [token.id for token in self._merge(letters.translate(self._spelling))],
            ).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            for _ in range(REMEMBERED_WORDS // 4):
                self.popitem()
        self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, returning the pieces the BPE model would receive."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )
