"""Exact inner-product threshold joins, based on L2AP (Anastasiu and Karypis, 2014).

By Cauchy-Schwarz, a suffix of the dimensions contributes at most the product of the two vectors'
suffix norms (``tail_norms``). A query's suffix is therefore left out of the inverted index if it
cannot reach the query's threshold alone. Rows accumulate partial scores from the posting lists, and
a pair is scored exactly only if its partial score and suffix norms do not rule out a match.

Each query has its own threshold, which is why the queries are indexed and the rows are streamed.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Fraction of each score window covered by each pass, before a final pass down to its lower bound.
THRESHOLD_RELAXATION_STEPS = (0.5, 0.75)
SLAB_CELLS = 1 << 19
# Upper bound on any absolute score, provided no squared norm exceeds it.
SCORE_LIMIT = 1 << 61

# Maps query indices and row indices to a boolean mask of the pairs that are eligible to match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Matches(NamedTuple):
    """(window, row) pairs with their exact scores. Windows are numbered across all queries."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray


class BandedVectors:
    """Integer vectors split into *bands* of dimensions, with one posting list per band.

    Bounds are computed in single precision, and ``margin`` covers the rounding error.
    """

    def __init__(self, vectors: np.ndarray, band_width: int) -> None:
        self.exact = vectors
        starts = range(0, vectors.shape[1], band_width)
        self.bands = [
            vectors[:, start : start + band_width].astype(np.float32)
            for start in starts
        ]
        band_sq_norms = [np.square(band).sum(axis=1) for band in reversed(self.bands)]
        tail_sq_norms = np.cumsum(
            [np.zeros(len(vectors), np.float32), *band_sq_norms], axis=0
        )[::-1]
        self.tail_norms = np.sqrt(tail_sq_norms)
        self.longest_tails = self.tail_norms.max(axis=1)
        self.margin = 4 * (vectors.shape[1] + 8) * float(np.finfo(np.float32).eps)


class PrefixIndex:
    """Inverted index from each band to the selected queries that need it to reach their thresholds."""

    def __init__(
        self,
        queries: BandedVectors,
        query_idx: np.ndarray,
        thresholds: np.ndarray,
        rows: BandedVectors,
    ) -> None:
        upper_bounds = queries.tail_norms[:, query_idx] * rows.longest_tails[:, None]
        in_prefix = upper_bounds[:-1] >= thresholds
        self.postings = []
        for band, mask in zip(queries.bands, in_prefix):
            posting_list = np.flatnonzero(mask & band[query_idx].any(axis=1))
            self.postings.append((posting_list, band[query_idx[posting_list]]))
        self._rows = rows
        self._cuts = in_prefix.sum(axis=0)
        self._omitted = queries.tail_norms[self._cuts, query_idx]
        self._slack = rows.margin * upper_bounds[0]

    def candidates(
        self, chunk: slice, least: np.ndarray, most: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (indexed query, row) pairs that may score between ``least`` and ``most``."""
        tail_bounds = self._rows.tail_norms[self._cuts, chunk] * self._omitted[:, None]
        partial_scores = np.zeros_like(tail_bounds)
        for (posting_list, weights), band in zip(self.postings, self._rows.bands):
            partial_scores[posting_list] += weights @ band[chunk].T
        min_scores = (least - self._slack).astype(np.float32)
        pairs = np.nonzero(partial_scores + tail_bounds >= min_scores[:, None])
        within_max = (
            partial_scores[pairs] - tail_bounds[pairs] <= (most + self._slack)[pairs[0]]
        )
        return pairs[0][within_max], pairs[1][within_max] + chunk.start


def top_k_per_window(
    queries: BandedVectors,
    rows: BandedVectors,
    low: np.ndarray,
    high: np.ndarray,
    count: int,
    pair_filter: PairPredicate,
) -> Matches:
    """Return the top ``count`` rows per score window, breaking ties by lowest row index.

    ``low`` and ``high`` are inclusive bounds, with one row per query and one column per window.
    Thresholds start high, where the index is small and most pairs are pruned. Only queries whose
    windows are not yet full are joined again, over the next lower score range.
    """
    upper = np.minimum(high, queries.tail_norms[0][:, None] * rows.longest_tails[0])
    span = np.maximum(upper - np.maximum(low, 0), 0)
    thresholds = [
        *(
            (upper - step * span).astype(np.int64)
            for step in THRESHOLD_RELAXATION_STEPS
        ),
        low,
    ]
    matches = Matches(*np.zeros((3, 0), np.int64))
    floor = low.copy()
    ceiling = high

    for threshold in thresholds:
        is_active = np.maximum(threshold, floor) <= ceiling
        active_idx = np.flatnonzero(is_active.any(axis=1))
        min_scores = np.maximum(threshold, floor).min(
            1, where=is_active, initial=SCORE_LIMIT
        )[active_idx]
        max_scores = ceiling.max(1, where=is_active, initial=-SCORE_LIMIT)[active_idx]
        index = PrefixIndex(queries, active_idx, min_scores, rows)
        for chunk in _chunk_slices(len(rows.exact), len(active_idx)):
            min_scores = np.maximum(threshold, floor)
            query_min_scores = min_scores.min(1, where=is_active, initial=SCORE_LIMIT)[
                active_idx
            ]
            query_idx, row_idx = index.candidates(chunk, query_min_scores, max_scores)
            eligible = pair_filter(active_idx[query_idx], row_idx)
            query_idx = active_idx[query_idx[eligible]]
            row_idx = row_idx[eligible]
            scores = _inner_products(queries.exact, query_idx, rows.exact, row_idx)[
                :, None
            ]
            pair, window = np.nonzero(
                (min_scores[query_idx] <= scores) & (scores <= ceiling[query_idx])
            )
            new = Matches(
                query_idx[pair] * low.shape[1] + window, row_idx[pair], scores[pair, 0]
            )
            matches, is_kth = _best(matches, new, count)
            # Once a window is full, it only accepts scores above its k-th best.
            floor.flat[matches.windows[is_kth]] = matches.scores[is_kth] + 1
        ceiling = np.minimum(ceiling, threshold - 1)
    return matches


def _chunk_slices(length: int, cells_per_item: int) -> list[slice]:
    """Split ``length`` items into slices of bounded cell count, or none if there are no cells."""
    size = max(1, SLAB_CELLS // max(cells_per_item, 1))
    return [
        slice(start, start + size)
        for start in range(0, length if cells_per_item else 0, size)
    ]


def _inner_products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    scores = np.zeros(len(left_idx), np.int64)
    for chunk in _chunk_slices(len(scores), left.shape[1]):
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return scores


def _best(existing: Matches, new: Matches, count: int) -> tuple[Matches, np.ndarray]:
    """Return the merged top ``count`` matches per window and a mask of each full window's last match."""
    windows, rows, scores = map(np.concatenate, zip(existing, new))
    order = np.lexsort((rows, -scores, windows))
    ranks = np.arange(len(order)) - np.searchsorted(windows[order], windows[order])
    order = order[ranks < count]
    ranks = ranks[ranks < count]
    return Matches(windows[order], rows[order], scores[order]), ranks == count - 1
