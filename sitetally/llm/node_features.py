"""DOM node features: tags, names, text density, siblings and position in the page.

Position is measured relative to four *landmarks*: the page's title, its *core* (the element with
the most prose directly under it), their lowest common ancestor, and the most likely article or main
region. Each is only a heuristic, so the boosted trees are left to learn when to rely on which.
"""

from collections.abc import Iterator

import numpy as np

from sitetally.llm import dom
from sitetally.llm.buffers import lengths_to_offsets
from sitetally.llm.dom import Forest
from sitetally.llm.node_tokens import id_matches_heading

# Each tag's contribution to the log weight of its text during landmark detection, and the range
# that a name's contribution is clipped to.
TAG_WEIGHTS = {
    dom.ARTICLE: 1.0,
    dom.MAIN: 1.0,
    dom.HEADER: -0.5,
    dom.FORM: -1.0,
    dom.ASIDE: -5.0,
}
NAME_SCORE_RANGE = (-4.0, 0.5)
FLOAT16_MAX = float(np.finfo(np.float16).max)
TEXT_BLOCKS = dom.PARAGRAPH | dom.HEADING | dom.TITLE


def compute_node_features(forest: Forest, token_scores: np.ndarray) -> np.ndarray:
    """Return an (n_features, n_nodes) matrix in float16, which is precise enough for tree models."""
    features = np.array(
        list(_FeatureBuilder(forest, token_scores).features()), np.float32
    )
    return np.clip(features, -FLOAT16_MAX, FLOAT16_MAX).astype(np.float16)


class _FeatureBuilder:
    def __init__(self, forest: Forest, token_scores: np.ndarray) -> None:
        self.forest = forest
        is_text = forest.has(dom.TEXT)
        self.name = np.where(is_text, 0, token_scores)
        self.is_topic = id_matches_heading(forest)
        self.chars = forest.in_subtree(forest.chars)
        self.runs = forest.in_subtree(is_text)
        self.share = self.chars / np.maximum(self.chars[forest.root], 1)
        self.links = forest.in_subtree(forest.link_chars) / np.maximum(self.chars, 1)
        self.density = self.chars / np.maximum(self.runs, 1)
        self.before = lengths_to_offsets(forest.chars)
        # The element a text node takes its features from, and its enclosing block element.
        self.own = np.where(is_text, forest.parent, forest.nodes)
        self.block = forest.least_above(forest.has(dom.TEXT | dom.INLINE))
        first_text_score = np.append(token_scores[is_text], 0)[
            lengths_to_offsets(is_text)[:-1]
        ]
        self.heading = np.where(self.runs > 0, first_text_score, 0)
        self._guess_landmarks()

    def _guess_landmarks(self) -> None:
        forest = self.forest
        log_weight = np.clip(self.name, *NAME_SCORE_RANGE) / (1 + 3 * self.is_topic)
        for trait, tag_weight in TAG_WEIGHTS.items():
            log_weight += tag_weight * forest.has(trait)
        # Use integers so that cumulative sums do not carry rounding errors across pages.
        weight = np.exp(
            np.clip(forest.along_path(np.rint(8 * log_weight).astype(int)) / 8, -12, 6)
        )
        text_score = np.ceil((forest.chars - forest.link_chars) * weight * 1024).astype(
            int
        )
        container = np.where(forest.has(TEXT_BLOCKS), forest.parent, forest.nodes)[
            self.block
        ]
        core_score = np.bincount(container, text_score, len(text_score))
        core_score += (
            np.bincount(forest.parent[container], text_score, len(text_score)) / 2
        )

        self.core = forest.greatest_in_page(core_score)
        self.title = self._best(
            forest.has(dom.TITLE) * weight * (2 - self.links) * (self.runs > 0)
        )
        self.holds_core = forest.holds(forest.nodes, self.core)
        contains_title = forest.holds(forest.nodes, self.title)
        self.story = self._best(self.holds_core & contains_title)
        article_score = (forest.in_subtree(text_score) + self.runs) * (
            1 + 3 * contains_title
        )
        self.article = self._best(
            article_score * (8 * forest.has(dom.ARTICLE) + forest.has(dom.MAIN))
        )

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """Return each page's highest-scoring node, or its root if no score is positive."""
        best = self.forest.greatest_in_page(scores)
        return np.where(scores[best] > 0, best, self.forest.root)

    def features(self) -> Iterator[np.ndarray]:
        forest, element = self.forest, self.own
        parent = forest.parent[element]
        yield from (
            (forest.traits | forest.traits[element]) & trait > 0
            for trait in dom.TRAIT_FLAGS
        )
        yield from (forest.inherited & trait > 0 for trait in dom.TRAIT_FLAGS[2:-1])
        yield forest.along_path(np.ones_like(element))
        yield self.chars / np.maximum(self.chars[self.block], 1)

        # The ancestor with the lowest name score, the same off the core's path, and where paths diverge.
        worst_ancestor = forest.least_above(self.name)
        worst_off_core = forest.least_above(np.where(self.holds_core, 0, self.name))
        branch = forest.least_above(~self.holds_core[forest.parent])
        boilerplate = forest.least_above(
            ~forest.has(dom.HEADER | dom.ASIDE | dom.FORM | dom.PAGE)
        )
        for node in (element, parent, worst_off_core, branch):
            yield from (
                metric[node]
                for metric in (self.name, self.share, self.links, self.density)
            )
        for node in (element, worst_off_core, branch):
            yield from (self.runs[node], self.heading[node], self.is_topic[node])
        for node in (worst_off_core, branch):
            yield from (
                forest.has(kind)[node]
                for kind in (dom.INLINE, TEXT_BLOCKS, dom.SECTION)
            )
        yield from (self.name[worst_ancestor], self.is_topic[worst_ancestor])
        yield from (self.chars, self.chars[self.core], self.links[self.core])
        yield self.chars[branch] / np.maximum(self.chars[self.core], 1)
        yield self.chars[worst_off_core] / np.maximum(
            self.chars[self.block[worst_off_core]], 1
        )
        for node in (worst_ancestor, boilerplate):
            yield from (
                self.share[node],
                self.holds_core[node],
                forest.holds(node, self.title),
            )
            yield forest.holds(node, self.article)
        yield forest.holds(branch, self.title)
        yield forest.holds(self.article, self.title)
        yield forest.has(dom.ARTICLE)[self.article]
        yield from self._places()
        yield from self._siblings()

    def _places(self) -> Iterator[np.ndarray]:
        forest, nodes = self.forest, self.forest.nodes
        for landmark in (self.title, self.core, self.story, self.article):
            exists = (landmark != forest.root) | (landmark == self.core)
            yield exists
            yield exists & forest.holds(nodes, landmark)
            yield exists & forest.holds(landmark, nodes)
            yield exists & (nodes >= forest.end[landmark])
            yield exists & (forest.end <= landmark)
        core_end = self.before[forest.end[self.core]]
        yield np.clip(
            (core_end - self.before[forest.end]) / (self.chars[self.core] + 1), -1, 2
        )

    def _siblings(self) -> Iterator[np.ndarray]:
        forest = self.forest
        element = self.own
        off_core_path = ~self.holds_core
        n_children = np.bincount(forest.parent, self.chars > 0, len(element))
        n_siblings = np.maximum(n_children[forest.parent[element]] - 1, 1)
        yield from (n_children[element], n_siblings)
        yield (self.chars[forest.parent[element]] - self.chars[element]) / n_siblings

        # Comments and teasers are repeated records: same-label siblings, each with several text nodes.
        is_record = off_core_path & (self.runs > 1) & ~forest.has(TEXT_BLOCKS)
        _, sibling_group = np.unique(
            forest.parent * len(forest.labels) + forest.label, return_inverse=True
        )
        n_records = np.bincount(sibling_group, is_record)[sibling_group] * is_record
        yield n_records[forest.least_above(-n_records)]

        # A heading's score applies to the element it starts and to its siblings up to the next heading.
        heading_chars = forest.in_subtree(
            forest.chars * (forest.inherited & dom.HEADING > 0)
        )
        is_heading = (heading_chars == self.chars) & (self.chars > 0)
        order = np.argsort(forest.parent, kind="stable")
        last_heading = np.empty_like(order)
        last_heading[order] = order[
            np.maximum.accumulate(forest.nodes * is_heading[order])
        ]
        has_sibling_heading = is_heading[last_heading] & (
            forest.parent[last_heading] == forest.parent
        )
        heading_scores = np.minimum(
            self.heading, self.heading[last_heading] * has_sibling_heading
        )
        for scores in (heading_scores, heading_scores * off_core_path):
            yield scores[forest.least_above(scores)]
