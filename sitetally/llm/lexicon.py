"""Tokenize each distinct word of a corpus once, and assemble documents from the cached token ids.

A *word* ends before a run of whitespace, or between a letter and a punctuation mark. The standard
byte-level BPE pre-tokenization pattern never matches across these boundaries and has no lookbehind,
so a text's token ids are exactly the concatenation of its words' token ids.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitetally.llm.buffers import (
    byte_class,
    concatenate_lists,
    to_binary_array,
    flatten,
    iter_row_slices,
)

CACHE_BYTES = 32 << 20
NEW_WORD_BYTES = 1 << 20
SEPARATORS = byte_class(rb"[ \n]")
PUNCTUATION = byte_class(rb"[!-/:-@]")
LETTERS = byte_class(rb"[A-Za-z]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = byte_class(rb"[\xC2\x80\x81\x9A\xA0]")


class Lexicon:
    """Encodes texts with ``encode_words``, caching up to about ``known_bytes`` of per-word results."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        known_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._known_bytes = known_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_with_leading_spaces(texts)
        encoded = words.dictionary_encode()
        # This argument order builds the hash table on the smaller side.
        codes = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(encoded.dictionary), -1)
        cache_idx[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = encoded.dictionary.filter(is_miss)
        self._words = pa.concat_arrays([self._words, new_words])
        batches = (
            new_words[row_slice]
            for row_slice in iter_row_slices(flatten(new_words)[1], NEW_WORD_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._uses = np.append(self._uses, np.zeros(len(new_words), np.int64))
        self._uses[cache_idx] += np.bincount(
            encoded.indices.to_numpy(), minlength=len(cache_idx)
        )

        token_ids = concatenate_lists(
            self._ids.take(cache_idx).take(encoded.indices), offsets
        )
        while self._words.nbytes + self._ids.nbytes > self._known_bytes:
            self._forget_rarest()
        return token_ids

    def _forget_rarest(self) -> None:
        retained_idx = np.argsort(-self._uses, kind="stable")[
            : len(self._uses) * 3 // 4
        ]
        self._words, self._ids = self._words.take(retained_idx), self._ids.take(
            retained_idx
        )
        self._uses = self._uses[retained_idx]


def split_with_leading_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace, and return the words and per-text offsets."""
    data, text_offsets = flatten(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data < ord("A"))
    is_boundary[candidates[is_word_boundary(data, candidates)]] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )


def is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether a word is guaranteed to end just before each position."""
    prev_byte, prev_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    may_follow_space = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & UNICODE_SPACE_BYTES[prev_prev_byte]
    )
    current_byte = data[positions]
    return (
        SEPARATORS[current_byte] & ~may_follow_space
        | PUNCTUATION[current_byte] & LETTERS[prev_byte]
    )
