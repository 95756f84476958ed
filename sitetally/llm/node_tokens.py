"""Feature hashing for words in element names and headings, with a learned weight per token.

There are no hard-coded keywords. Each word produces several tokens, based on its attribute, tag and
position in the name, so ``comments`` can penalize a ``div`` with that name yet be neutral in
``has-comments``. The sum of a node's token weights is a single feature of the boosted trees, which
lets them make use of thousands of tokens.
"""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np

from sitetally.llm.buffers import lengths_to_offsets, offsets_to_row_indices
from sitetally.llm.dom import (
    BLOCK_TAGS,
    FIGURE,
    HEADING,
    INLINE,
    TITLE,
    Forest,
    ElementLabel,
)

NUM_HASH_BUCKETS = 1 << 18
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HEADING_WORD = re.compile(r"[^\W\d_]+|\d+")
TRAINING_STEPS = 150
LEARNING_RATE = 1.0
L2_PENALTY = 0.5


class Tokens(NamedTuple):
    """Lists of hashed tokens, stored as a flat ``buckets`` array with offsets in ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            offsets_to_row_indices(self.bounds),
            weights[self.buckets],
            len(self.bounds) - 1,
        )


def tokenize_nodes(forest: Forest) -> tuple[Tokens, np.ndarray]:
    """Return token lists for element names and heading text, and each node's index into them."""
    token_lists = [list(_name_tokens(label)) for label in forest.labels]
    list_indices = forest.label.copy()
    in_heading = (forest.inherited & HEADING).tolist()
    for node, _, text in forest.runs:
        if in_heading[node]:
            list_indices[node] = len(token_lists)
            token_lists.append(list(_heading_tokens(text)))
    hashed = [
        {crc32(token.encode()) % NUM_HASH_BUCKETS for token in tokens}
        for tokens in token_lists
    ]
    buckets = np.fromiter(chain.from_iterable(map(sorted, hashed)), np.int32)
    return Tokens(buckets, lengths_to_offsets(list(map(len, hashed)))), list_indices


def id_matches_heading(forest: Forest) -> np.ndarray:
    """Return a mask of elements whose id has exactly the same words as their leading heading."""
    id_words = [
        NAME_WORD.findall(dict(label.names).get("id", "").lower())
        for label in forest.labels
    ]
    in_heading = (forest.inherited & (HEADING | TITLE)).tolist()
    matches, start = np.zeros(len(in_heading), bool), 0
    for node, _, text in forest.runs:
        if in_heading[node] and (words := NAME_WORD.findall(text.lower())):
            matches[start:node] = [
                id_words[label_index] == words
                for label_index in forest.label[start:node]
            ]
        start = node + 1
    return matches & (forest.in_subtree(forest.chars) > 0)


def fit_token_weights(
    tokens: Tokens, labels: np.ndarray, node_kinds: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression with AdaGrad, using one intercept per node kind.

    The intercepts are excluded from the result, so an unseen name scores 0.
    """
    feature_ids, columns = np.unique(
        np.append(tokens.buckets, NUM_HASH_BUCKETS + node_kinds), return_inverse=True
    )
    rows = np.append(offsets_to_row_indices(tokens.bounds), np.arange(len(labels)))
    weights = np.zeros(len(feature_ids))
    squared_grad_sum = np.ones(len(feature_ids))
    for _ in range(TRAINING_STEPS):
        predictions = 1 / (1 + np.exp(-np.bincount(rows, weights[columns])))
        gradient = (
            np.bincount(columns, (labels - predictions)[rows]) - L2_PENALTY * weights
        )
        squared_grad_sum += gradient**2
        weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return np.bincount(feature_ids, weights, NUM_HASH_BUCKETS)[
        :NUM_HASH_BUCKETS
    ].astype(np.float32)


def _name_tokens(label: ElementLabel) -> Iterator[str]:
    """Yield tokens per tag family, as inline elements, headings and tables are named unlike containers."""
    kind = BLOCK_TAGS.get(label.tag, INLINE)
    family = kind & (INLINE | HEADING | TITLE | FIGURE)
    for attribute, value in label.names:
        for words in filter(None, map(NAME_WORD.findall, value.split())):
            for word in map(str.lower, words):
                yield from (f"{family}:{word}", f"{kind}:{attribute}={word}")
            yield from (
                f"{family}:{a} {b}".lower() for a, b in pairwise(["^", *words, "$"])
            )


def _heading_tokens(text: str) -> Iterator[str]:
    words = [
        "0" if word.isdigit() else word for word in HEADING_WORD.findall(text.lower())
    ]
    yield from (f"#{word}" for word in words)
    yield from (f"#{first} {second}" for first, second in pairwise(["^", *words, "$"]))
