"""Per-document text statistics, computed in a single pass without a shuffle.

Words are split on ASCII whitespace and are case-sensitive. Lines are split on line feeds, and blank
lines are ignored. Words, lines and word n-grams (windows) are compared exactly, not by hash.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sitetally.llm.buffers import (
    Words,
    byte_class,
    count_per_row,
    flatten,
    offsets_to_row_indices,
    split_words,
)
from sitetally.llm.tasks import MIB, map_texts

WINDOW_WORDS = 8

SIGNALS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that equal an earlier line",
    "n_repeat_words": "words in windows that occur twice or more, the first time included",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "characters of A-Z",
    "n_exclamations": "exclamation marks",
    "n_letterless_words": "words without a letter",
    "n_commonest_word": "occurrences of the most frequent word",
    "n_echoes": "words that equal the word before",
    "n_sentences": "words that end a sentence",
    "n_lines": "lines",
    "n_open_lines": "lines whose last word ends no sentence",
}

# Byte classes for the character counts. A multi-byte character is counted by its leading byte.
CHAR_CLASSES = {
    "word_chars": byte_class(rb"[^\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_exclamations": byte_class(rb"!"),
}
NON_NEWLINE = byte_class(rb"[^\n]")
SENTENCE_END = r"""[.!?…。！？؟।]["')\]”’»」]*$"""


def text_signals(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``SIGNALS`` counts for each input row. All are 0 for a null or empty text."""

    def compute_batch(texts: pa.Array) -> list[np.ndarray]:
        counts = _compute_signals(texts)
        return [counts[name] for name in SIGNALS]

    result_ddl = ", ".join(f"{name} long" for name in SIGNALS)
    return map_texts(docs, "text", compute_batch, result_ddl, carry, MIB)


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts, lower=False)
    lines = split_words(texts, NON_NEWLINE, lower=False)
    data, word_offsets = flatten(words.values)
    masks = {name: char_class[data] for name, char_class in CHAR_CLASSES.items()}
    counts = {
        name: count_per_row(mask, word_offsets[words.bounds])
        for name, mask in masks.items()
    }

    encoded_words = words.values.dictionary_encode()
    word_ids = encoded_words.indices.to_numpy()
    row_indices = offsets_to_row_indices(words.bounds)
    codes = _factorize_pairs(row_indices, word_ids)
    vocabulary = encoded_words.dictionary.view(pa.large_string())
    ends_sentence = pc.match_substring_regex(vocabulary, SENTENCE_END).to_numpy(False)[
        word_ids
    ]
    has_no_letters = count_per_row(masks["n_letters"], word_offsets) == 0
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, row_indices, np.bincount(codes)[codes])
    return (
        counts
        | _count_lines(lines, words, ends_sentence)
        | {
            "n_words": np.diff(words.bounds),
            "n_repeat_words": count_per_row(_in_repeated_window(codes), words.bounds),
            "n_letterless_words": count_per_row(has_no_letters, words.bounds),
            "n_commonest_word": max_word_freq,
            "n_echoes": count_per_row(np.diff(codes, prepend=-1) == 0, words.bounds),
            "n_sentences": count_per_row(ends_sentence, words.bounds),
        }
    )


def _count_lines(
    lines: Words, words: Words, ends_sentence: np.ndarray
) -> dict[str, np.ndarray]:
    first_words = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    non_blank = np.flatnonzero(np.diff(first_words))
    offsets = np.searchsorted(non_blank, lines.bounds)
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    codes = _factorize_pairs(offsets_to_row_indices(offsets), line_ids[non_blank])
    is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": count_per_row(is_duplicate, offsets),
        "n_open_lines": count_per_row(
            ~ends_sentence[first_words[non_blank + 1] - 1], offsets
        ),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign a unique integer code to each distinct pair, in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _in_repeated_window(codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams by prefix doubling. Codes are per text, so repeats are too."""
    ngram_ids, width = codes, 1
    while step := min(width, WINDOW_WORDS - width):
        ngram_ids = _factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        width = width + step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    coverage_deltas = np.zeros(len(codes) + 1, np.int8)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + WINDOW_WORDS] -= 1
    return np.cumsum(coverage_deltas[:-1]) > 0
