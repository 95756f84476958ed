"""Vectorized text operations on a contiguous byte buffer, avoiding per-word Python loops.

``offsets`` always has ``n_rows + 1`` entries: row ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match ``pattern``."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """Words in a batch of texts, with per-text offsets (``bounds``) and each word's start byte."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` of any item size. Zero-copy inverse of ``flatten``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists into one list per range in ``offsets``."""
    values, inner_offsets = flatten_list_array(lists)
    return to_list_array(values, inner_offsets[offsets])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z only. In UTF-8 these bytes never occur inside a multi-byte character."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def split_words(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = True
) -> Words:
    """Split each text into maximal runs of ``word_bytes``, lowercasing A-Z first by default."""
    data, offsets = flatten(texts)
    if lower:
        data = lower_ascii(data)
    in_word = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    values = to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
    return Words(values, np.searchsorted(starts, offsets), starts)


def iter_row_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
