"""Vectorised byte-pair encoding (BPE), using an inverted index from token pairs to positions."""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from sitetally.llm.buffers import flatten, to_list_array

SENTINEL = -1


class MergeReplay:
    """BPE encoder that merges adjacent tokens whose concatenated bytes have a rank.

    Merges are applied lowest rank first, then left to right. All words share one linked list of
    tokens. Each step takes the lowest rank in the batch, merges its occurrences, and re-indexes
    only the neighbouring pairs.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ranks = zip(*merges, (np.iinfo(np.int64).max, SENTINEL))
        self._pairs = np.array(pair_keys)
        self._merged = np.array(merged_ranks, np.int32)
        self._byte_pairs = self._rank_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty."""
        data, offsets = flatten(words)
        # A shared sentinel node with no token precedes and follows every word.
        sentinel_pos = len(data)
        tokens = np.append(self._byte_ids[data], np.int32(SENTINEL))
        next_pos = np.arange(1, sentinel_pos + 2, dtype=np.int32)
        prev_pos = next_pos - 2
        next_pos[offsets - 1] = prev_pos[offsets] = sentinel_pos

        index = _PairIndex(sentinel_pos + 1)
        pair_starts = np.flatnonzero(next_pos != sentinel_pos).astype(np.int32)
        index.put(
            pair_starts, self._byte_pairs[data[pair_starts], data[pair_starts + 1]]
        )
        for rank, candidates in index:
            is_ready = self._ready(
                rank, candidates, tokens, prev_pos, next_pos, offsets
            )
            merge_pos = candidates[is_ready]
            if len(merge_pos) < len(candidates):
                index.put(
                    candidates[~is_ready],
                    np.full(len(candidates) - len(merge_pos), rank),
                )
            removed_pos = next_pos[merge_pos]
            tokens[merge_pos], tokens[removed_pos], index.rank_at[removed_pos] = (
                rank,
                SENTINEL,
                SENTINEL,
            )
            next_pos[merge_pos] = next_pos[removed_pos]
            prev_pos[next_pos[merge_pos]] = merge_pos
            affected_pos = np.concatenate([prev_pos[merge_pos], merge_pos])
            index.put(
                affected_pos,
                self._rank_of(tokens[affected_pos], tokens[next_pos[affected_pos]]),
            )

        remaining_pos = np.flatnonzero(tokens != SENTINEL)
        return to_list_array(
            tokens[remaining_pos], np.searchsorted(remaining_pos, offsets)
        )

    def _ready(
        self,
        rank: int,
        candidates: np.ndarray,
        tokens: np.ndarray,
        prev_pos: np.ndarray,
        next_pos: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates that sequential BPE would merge next in each word."""
        word_indices = np.searchsorted(offsets, candidates, "right")
        if (np.diff(word_indices) > 0).all():
            return np.ones(len(candidates), bool)

        # When pairs overlap, as in "aaaa", merge every other one.
        indices = np.arange(len(candidates))
        overlaps = np.append(False, next_pos[candidates[:-1]] == candidates[1:])
        is_ready = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0

        # If a merge creates a lower-rank pair, defer the remaining merges in that word.
        merge_pos = candidates[is_ready]
        word_indices = word_indices[is_ready]
        following_pos = next_pos[next_pos[merge_pos]]
        follows_merge = np.append(False, following_pos[:-1] == merge_pos[1:])
        merged_tokens = np.full(len(merge_pos), rank)
        left_ranks = self._rank_of(
            np.where(follows_merge, merged_tokens, tokens[prev_pos[merge_pos]]),
            merged_tokens,
        )
        right_ranks = self._rank_of(merged_tokens, tokens[following_pos])
        creates_lower_rank = ((left_ranks != SENTINEL) & (left_ranks < rank)) | (
            (right_ranks != SENTINEL) & (right_ranks < rank)
        )
        last_blocked_word = np.maximum.accumulate(
            np.where(creates_lower_rank, word_indices, 0)
        )
        is_ready[is_ready] = np.append(True, last_blocked_word[:-1] != word_indices[1:])
        return is_ready

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], SENTINEL
        )


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Stale entries are skipped on read."""

    def __init__(self, n_positions: int) -> None:
        self.rank_at = np.full(n_positions, SENTINEL, np.int32)
        self._postings: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def put(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        self.rank_at[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == SENTINEL) :]
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=SENTINEL)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._postings:
                self._postings[rank] = []
                heapq.heappush(self._ranks, rank)
            self._postings[rank].append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield the lowest rank with its sorted positions until the index is empty."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._postings.pop(rank))
            positions = np.sort(positions[self.rank_at[positions] == rank])
            if len(positions):
                yield rank, positions[np.append(True, positions[1:] != positions[:-1])]
