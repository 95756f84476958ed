"""Shingling, MinHash signatures, and pairwise similarity checks for small groups of documents."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from sitetally.llm.buffers import (
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
)

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum false negative rate of the signature filter for a pair exactly at the threshold.
VERIFICATION_RISK = 1e-7
SLAB_CELLS = 1 << 22


@dataclass(frozen=True)
class MinHash:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` shares no LSH band with probability
    ``(1 - s**band_hashes)**bands``: by default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_hashes: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_hashes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent at most 100")

    @property
    def hashes(self) -> int:
        return self.bands * self.band_hashes

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of equal signature values required of a candidate pair.

        A true match falls below it with probability at most ``VERIFICATION_RISK``.
        """
        n, s = self.hashes, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * s**k * (1 - s) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= VERIFICATION_RISK for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``shingle_words`` words yields a single shingle.
        """
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        vocab_hashes = map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False))
        word_hashes = np.fromiter(vocab_hashes, np.uint64)[encoded.indices.to_numpy()]

        # Zero-pad each text so that shingles don't cross document boundaries.
        pad_width = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(words.bounds[1:], pad_width), 0)
        shingles = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
        for offset in range(self.shingle_words):
            shingles = (shingles ^ (shingles >> 29)) * HASH_MULTIPLIER + padded[
                offset:
            ][: len(shingles)]

        sets = []
        for row, (start, end) in enumerate(pairwise(words.bounds.tolist())):
            n_shingles = max(end - start - pad_width, min(end - start, 1))
            doc_shingles = np.sort(shingles[start + row * pad_width :][:n_shingles])
            sets.append(
                np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )
            )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute a MinHash signature for each shingle set, keeping the low byte of each minimum.

        The hash functions are ``(a * x + b) mod 2**32`` with odd ``a``.
        """
        sizes = np.array([len(doc_shingles) for doc_shingles in sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        values = ((np.concatenate(sets) * HASH_MULTIPLIER) >> 32).astype(np.uint32)
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.hashes, 2)
        )
        hashed = np.empty_like(values)
        minima = np.empty((self.hashes, len(starts)), np.uint32)
        for (a, b), row in zip(coefficients.astype(np.uint32), minima):
            np.multiply(values, a | 1, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(sets), self.hashes), np.uint8)
        signatures[sizes > 0] = minima.T.astype(np.uint8)
        return signatures

    def plausible(self, signatures: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of candidate pairs passing the signature and set size filters."""
        n_docs = len(signatures)
        match_counts = np.zeros((n_docs, n_docs), np.min_scalar_type(self.hashes))
        by_hash = np.ascontiguousarray(signatures.T)
        chunk_size = max(1, SLAB_CELLS // n_docs**2)
        for start in range(0, self.hashes, chunk_size):
            chunk = by_hash[start : start + chunk_size]
            matches = (chunk[:, :, None] == chunk[:, None, :]).view(np.uint8)
            match_counts += matches.sum(axis=0, dtype=match_counts.dtype)
        meets_size_ratio = 100 * sizes[:, None] >= self.percent * sizes
        return (
            (match_counts >= self.least_agreement)
            & meets_size_ratio
            & meets_size_ratio.T
        )

    def linked(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.array([len(doc_shingles) for doc_shingles in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        doc_indices = offsets_to_row_indices(lengths_to_offsets(sizes))[order]
        is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
        is_shared = is_duplicate | np.append(is_duplicate[1:], False)
        col_indices = np.cumsum(~is_duplicate[is_shared]) - 1
        doc_indices = doc_indices[is_shared]

        # Intersection sizes are the document-by-shared-shingle incidence matrix times its transpose.
        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        n_cols = col_indices.max(initial=-1) + 1
        chunk_size = max(1, SLAB_CELLS // len(sets))
        for start in range(0, n_cols, chunk_size):
            chunk_slice = slice(
                *np.searchsorted(col_indices, [start, start + chunk_size])
            )
            incidence = np.zeros(
                (len(sets), min(chunk_size, n_cols - start)), np.float32
            )
            incidence[doc_indices[chunk_slice], col_indices[chunk_slice] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        return 100 * intersection_sizes >= self.percent * (
            sizes[:, None] + sizes - intersection_sizes
        )
