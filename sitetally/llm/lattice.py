"""Sum over all subword segmentations of words using the forward algorithm in log space."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from sitetally.llm.buffers import flatten

DEAD, ROOT = 0, 1
# The backward pass keeps the edges of this many steps in memory and recomputes earlier ones.
BLOCK_STEPS = 4096


class Lattice:
    """Segmentation lattice with a node at every byte boundary of a word and an edge per matching piece.

    Every segmentation splits between two bytes that are never adjacent in a piece, so a word's
    marginal factorizes over the *spans* between such splits. All spans in an array are processed
    together, one byte per step, which keeps the step count low even for scripts without spaces.
    Every single byte must be a piece, so that every node is reachable.
    """

    def __init__(self, pieces: Sequence[bytes], log_weights: np.ndarray) -> None:
        self._log_weights = log_weights
        self._longest_piece = max(map(len, pieces))
        prefixes = {b"": ROOT}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                prefixes.setdefault(piece[:length], len(prefixes) + 1)
        self._trie = np.zeros(
            (len(prefixes) + 1, 256), np.min_scalar_type(len(prefixes))
        )
        self._neighbours = np.zeros((256, 256), bool)
        for prefix, state in prefixes.items():
            if prefix:
                self._trie[prefixes[prefix[:-1]], prefix[-1]] = state
            if len(prefix) > 1:
                self._neighbours[prefix[-2], prefix[-1]] = True
        self._piece_at = np.full(len(self._trie), -1, np.int32)
        self._piece_at[[prefixes[piece] for piece in pieces]] = np.arange(len(pieces))

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        data, offsets, word_idx = self._stretches(words)
        forward = self._forward(data, offsets, len(data))
        return np.bincount(word_idx, forward[_last_node_indices(offsets)], len(words))

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
        data, offsets, word_idx = self._stretches(words)
        block_starts = range(0, np.diff(offsets).max(initial=1), BLOCK_STEPS)
        forward = self._forward(data, offsets, block_starts[-1])
        node_counts = np.zeros(len(forward))
        node_counts[_last_node_indices(offsets)] = word_counts[word_idx]
        piece_counts = np.zeros(len(self._log_weights))
        for start in reversed(block_starts):
            steps = list(
                self._advance(data, offsets, forward, start, start + BLOCK_STEPS)
            )
            for sources, targets, pieces, edge_probs in reversed(steps):
                edge_counts = node_counts[targets] * edge_probs
                node_counts[sources] += edge_counts
                np.add.at(piece_counts, pieces, edge_counts)
        return piece_counts

    def _forward(self, data: np.ndarray, offsets: np.ndarray, steps: int) -> np.ndarray:
        """Compute each node's forward log probability for the first ``steps`` bytes of each span."""
        forward = np.zeros(len(data) + len(offsets) - 1)
        for _ in self._advance(data, offsets, forward, 0, steps):
            pass
        return forward

    def _stretches(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split words into spans, returning the flattened bytes, span offsets and each span's word index."""
        data, word_offsets = flatten(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._neighbours[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        span_offsets = np.flatnonzero(is_boundary)
        return (
            data,
            span_offsets,
            np.searchsorted(word_offsets, span_offsets[:-1], "right") - 1,
        )

    def _advance(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        forward: np.ndarray,
        start: int,
        end: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Fill ``forward`` for a range of steps, yielding edges and their probabilities given the target node.

        The scan looks back by the longest piece length to include pieces that begin before ``start``.
        """
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        byte_offsets = offsets[longest_first]
        node_offsets = byte_offsets + longest_first
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))

        # Track the span, source node and trie state of each partial piece match.
        span = source = state = np.zeros(0, np.int64)
        scan_start = max(0, start - self._longest_piece + 1)
        for step, n_spans in enumerate(
            active_counts[:-1][scan_start:end].tolist(), scan_start
        ):
            nodes = node_offsets[:n_spans] + step
            is_active = (state != DEAD) & (span < n_spans)
            span = np.concatenate([span[is_active], np.arange(n_spans)])
            source = np.concatenate([source[is_active], nodes])
            state = np.concatenate([state[is_active], np.full(n_spans, ROOT)])
            state = self._trie[state, data[byte_offsets[:n_spans] + step][span]]
            if step < start:
                continue

            piece = self._piece_at[state]
            match_idx = np.flatnonzero(piece >= 0)
            matched_spans = span[match_idx]
            sources = source[match_idx]
            piece = piece[match_idx]
            path_scores = forward[sources] + self._log_weights[piece]
            max_scores = np.full(n_spans, -np.inf)
            np.maximum.at(max_scores, matched_spans, path_scores)
            scaled = np.exp(path_scores - max_scores[matched_spans])
            total = np.bincount(matched_spans, scaled, n_spans)
            forward[nodes + 1] = max_scores + np.log(total)
            yield sources, nodes[matched_spans] + 1, piece, scaled / total[
                matched_spans
            ]


def _last_node_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[1:] + np.arange(len(offsets) - 1)
