"""A generalised suffix automaton: the minimal automaton for all substrings of a set of sequences.

It is stored in flat integer arrays, with all transitions in one hash table, using about 70 bytes
per token. This layout also allows vectorised traversal by thousands of cursors at once.
"""

from array import array
from itertools import pairwise

import numpy as np

ROOT = 0
NO_STATE = -1
# Number of tokens between the start positions of consecutive cursors in a stream.
CURSOR_SPACING = 64
# Prime multipliers for hashing a transition's (state, token) key to a slot.
STATE_FACTOR = 2_654_435_761
TOKEN_FACTOR = 805_306_457


class SuffixAutomaton:
    """Each state represents the substrings that share the same set of end positions.

    These are suffixes of one string, with lengths from ``longest[link[state]] + 1`` to
    ``longest[state]`` tokens. A state and a length therefore identify a substring.

    The input sequences are ``tokens``, which must be non-negative, split at ``offsets``.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        builder = _Builder(len(tokens))
        for start, end in pairwise(offsets.tolist()):
            state = ROOT
            for token in tokens[start:end].tolist():
                state = builder.extend(state, token)
        self.link = np.asarray(builder.link)
        self.longest = np.asarray(builder.longest)
        self._keys = np.asarray(builder.keys)
        self._targets = np.asarray(builder.targets)

    def move(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, token) pair, or ``NO_STATE`` if there is none."""
        states = states.astype(np.int64)
        tokens = tokens.astype(np.int64)
        keys = states << 32 | tokens
        slots = (states * STATE_FACTOR + tokens * TOKEN_FACTOR) % len(self._keys)
        pending = np.arange(len(keys))
        while len(pending):
            probed_keys = self._keys[slots[pending]]
            pending = pending[
                (probed_keys != keys[pending]) & (probed_keys != NO_STATE)
            ]
            slots[pending] -= 1
        return self._targets[slots]

    def stream(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest substring match ending at each token.

        Negative tokens never match. Every cursor starts at the root, so its first matches may be
        too short. The preceding cursor corrects them by continuing while it finds longer matches.
        """
        states = np.zeros(len(tokens), np.int32)
        lengths = np.full(len(tokens), -1, np.int32)
        # Reverse the cursors so that when two reach the same token, the longer match writes last.
        pos = np.arange(0, len(tokens), CURSOR_SPACING)[::-1]
        state = length = np.zeros(len(pos), np.int32)
        while len(pos):
            target = self.move(state, tokens[pos])
            matched = target != NO_STATE
            consumed = matched | (state == ROOT)
            state = np.where(matched, target, np.maximum(self.link[state], ROOT))
            length = np.where(matched, length + 1, self.longest[state])
            improved = consumed & (length > lengths[pos])
            states[pos[improved]], lengths[pos[improved]] = (
                state[improved],
                length[improved],
            )
            pos = pos + consumed
            active = (improved | ~consumed) & (pos < len(tokens))
            pos = pos[active]
            state = state[active]
            length = length[active]
        return states, lengths

    def inherited(self, values: np.ndarray) -> np.ndarray:
        """Return the first non-negative entry of ``values`` on each state's suffix link path."""
        ancestors = np.where(
            values >= 0, np.arange(len(values), dtype=np.int32), self.link
        )
        ancestors[ROOT] = ROOT
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return values[ancestors]


class _Builder:
    """Online construction (Blumer et al., 1985). A state's transition slots form a linked list."""

    def __init__(self, n_tokens: int) -> None:
        # There are fewer than three transitions per token.
        n_slots = 7 * n_tokens // 2 + 1
        self.keys = array("q", [NO_STATE]) * n_slots
        self.targets = array("i", [NO_STATE]) * n_slots
        self.earlier_slot = array("i", [NO_STATE]) * n_slots
        self.link = array("i")
        self.longest = array("i")
        self.last_slot = array("i")
        self._add_state(NO_STATE, 0)

    def extend(self, last: int, token: int) -> int:
        state, slot = last, self._slot(last, token)
        if self.targets[slot] != NO_STATE:
            return self._successor(last, token, slot)
        new_state = self._add_state(ROOT, self.longest[last] + 1)
        while self.targets[slot] == NO_STATE:
            self._add_move(slot, state, token, new_state)
            if (state := self.link[state]) == NO_STATE:
                return new_state
            slot = self._slot(state, token)
        self.link[new_state] = self._successor(state, token, slot)
        return new_state

    def _successor(self, state: int, token: int, slot: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``token``."""
        target = self.targets[slot]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self.link[target] = self._add_state(
            self.link[target], self.longest[state] + 1
        )
        src_slot = self.last_slot[target]
        while src_slot != NO_STATE:
            next_token = self.keys[src_slot] & 0xFFFFFFFF
            self._add_move(
                self._slot(clone, next_token), clone, next_token, self.targets[src_slot]
            )
            src_slot = self.earlier_slot[src_slot]
        while self.targets[slot] == target:
            self.targets[slot] = clone
            if (state := self.link[state]) == NO_STATE:
                break
            slot = self._slot(state, token)
        return clone

    def _slot(self, state: int, token: int) -> int:
        """Find this transition's slot by linear probing, or the empty slot to insert it into."""
        keys, key = self.keys, state << 32 | token
        slot = (state * STATE_FACTOR + token * TOKEN_FACTOR) % len(keys)
        while NO_STATE != keys[slot] != key:
            slot -= 1
        return slot % len(keys)

    def _add_move(self, slot: int, state: int, token: int, target: int) -> None:
        self.keys[slot], self.targets[slot] = state << 32 | token, target
        self.earlier_slot[slot], self.last_slot[state] = self.last_slot[state], slot

    def _add_state(self, link: int, max_length: int) -> int:
        self.link.append(link)
        self.longest.append(max_length)
        self.last_slot.append(NO_STATE)
        return len(self.link) - 1
