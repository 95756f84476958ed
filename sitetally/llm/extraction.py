"""Extract the main text of web pages using boosted trees over DOM nodes and hierarchical decoding.

The trees predict the log-odds that each node contains main text. Classifying nodes independently
could keep a paragraph but drop its parent element, so decoding instead finds the most likely
selection in which the parent of every selected node is also selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sitetally.llm.boosting import BoostedTrees, fit_boosted_trees
from sitetally.llm.buffers import lengths_to_offsets, to_binary_array, flatten
from sitetally.llm.dom import ARTICLE, ASIDE, FORM, INLINE, MAIN, TEXT, TITLE, Forest
from sitetally.llm.node_features import compute_node_features
from sitetally.llm.node_tokens import Tokens, fit_token_weights, tokenize_nodes
from sitetally.llm.page_layouts import made_up_page
from sitetally.llm.sampling import bounded_sample
from sitetally.llm.tasks import MIB, map_texts, chunk_text_batches
from sitetally.runtime import materialize, releasing_intermediates

SAMPLE_PAGES = 200
SAMPLE_BYTES = 4 * MIB
SYNTHETIC_PAGES = 2500
PARSE_BATCH_BYTES = MIB // 2
BLOCK_SEPARATOR = "\n\n"
TOKEN_EXAMPLE_SCHEMA = "tokens binary, kind long, half long, label boolean"
NODE_EXAMPLE_SCHEMA = "features binary, label boolean"


@dataclass(frozen=True)
class Extractor:
    """Weights for hashed attribute and heading tokens, and the boosted trees that use them."""

    token_weights: np.ndarray
    trees: BoostedTrees

    def main_texts(self, htmls: Sequence[bytes]) -> list[str]:
        forest = Forest(htmls)
        tokens, token_rows = tokenize_nodes(forest)
        features = compute_node_features(
            forest, tokens.scores(self.token_weights)[token_rows]
        )
        log_odds = self.trees.log_odds(features) * (forest.in_subtree(forest.chars) > 0)
        return _join_blocks(
            forest, decode_tree(forest.parent.tolist(), log_odds.tolist())
        )


@releasing_intermediates()
def fit_extractor(
    pages: DataFrame,
    main_text: str | None = None,
    sample_pages: int = SAMPLE_PAGES,
    sample_bytes: int = SAMPLE_BYTES,
    made_up_pages: int = SYNTHETIC_PAGES,
) -> Extractor:
    """Train on synthetic pages plus a sample bounded by ``sample_pages`` and ``sample_bytes``.

    ``main_text`` names a column with each page's expected text. Pages without expected text are
    labelled from their semantic tags, never class or id names, and only where those tags are
    unambiguous.

    Token weights are fitted on each of two folds, and the trees are trained on out-of-fold token
    scores, so they learn how reliable attribute tokens are on unseen pages.
    """
    expected_text = col(main_text) if main_text else lit(None).cast("string")
    input_pages = pages.select(
        expected_text.alias("main_text"), col("html").cast("binary")
    )
    sample = bounded_sample(
        input_pages.dropna(subset="html"), "html", sample_pages, sample_bytes
    )
    synthetic = pages.sparkSession.range(made_up_pages).mapInArrow(
        _generate_synthetic_pages, input_pages.schema
    )
    training = materialize(sample.union(synthetic))

    fold_weights = _fit_fold_weights(
        _collect_sorted(
            training.mapInArrow(_build_token_examples, TOKEN_EXAMPLE_SCHEMA)
        )
    )
    node_examples = training.mapInArrow(
        partial(_build_node_examples, fold_weights), NODE_EXAMPLE_SCHEMA
    )
    return Extractor(
        (fold_weights[0] + fold_weights[1]) / 2,
        _fit_trees(_collect_sorted(node_examples)),
    )


def extract_main_text(
    pages: DataFrame,
    model: Extractor,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per input row, with the main ``text`` of its ``html`` or an empty string.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line in document order. Null pages are treated as empty, and malformed markup is
    parsed on a best-effort basis. Rows are processed independently, so null and duplicate ids pass
    through.
    """
    broadcast_weights = pages.sparkSession.sparkContext.broadcast(model.token_weights)
    trees = model.trees

    def extract_batch(htmls: pa.Array) -> list[list[str]]:
        return [Extractor(broadcast_weights.value, trees).main_texts(htmls.to_pylist())]

    return map_texts(
        pages, "html", extract_batch, "text string", passthrough_cols, PARSE_BATCH_BYTES
    )


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the node mask that maximizes total log-odds and includes each selected node's parent.

    Parents must precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _join_blocks(forest: Forest, is_selected: list[bool]) -> list[str]:
    page_by_node = forest.page.tolist()
    blocks: list[list[str]] = [[] for _ in forest.bounds[1:]]
    runs = (
        (page_by_node[node], block, text)
        for node, block, text in forest.runs
        if is_selected[node]
    )
    for (page, _), block_runs in groupby(runs, itemgetter(0, 1)):
        blocks[page].append(
            _normalize_whitespace("".join(text for _, _, text in block_runs))
        )
    return [BLOCK_SEPARATOR.join(page_blocks) for page_blocks in blocks]


def _generate_synthetic_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        htmls, texts = zip(*map(made_up_page, batch["id"].to_pylist()))
        yield pa.record_batch(
            {"main_text": texts, "html": pa.array(htmls, pa.binary())}
        )


class _LabelledPages:
    """Parsed pages with a per-node main-text ``label``, ``known`` mask and fold (``half``)."""

    def __init__(self, pages: pa.RecordBatch) -> None:
        htmls = pages["html"].to_pylist()
        expected_texts = pages["main_text"]
        self.forest = forest = Forest(htmls)
        self.half = np.array([crc32(html) % 2 for html in htmls])[forest.page]
        has_expected_text = expected_texts.is_valid().to_numpy(False)[forest.page]
        tag_labels, is_ambiguous = self._by_tags()
        is_main = np.where(
            has_expected_text, self._by_text(expected_texts.to_pylist()), tag_labels
        )
        self.label = forest.in_subtree(is_main & forest.has(TEXT)) > 0
        is_unambiguous = (
            forest.in_subtree(is_ambiguous & ~has_expected_text & forest.has(TEXT)) == 0
        )
        self.known = (self.label | is_unambiguous) & (
            forest.in_subtree(forest.chars) > 0
        )

    def _by_text(self, expected_texts: list[str | None]) -> np.ndarray:
        """Label the text runs that form an expected block, with or without named inline elements."""
        forest = self.forest
        expected_blocks = [
            set((text or "").split(BLOCK_SEPARATOR)) for text in expected_texts
        ]
        is_main = np.zeros(len(forest.nodes), bool)
        has_inline_parent = forest.has(INLINE)[forest.parent]
        for _, (*runs,) in groupby(forest.runs, itemgetter(1)):
            page_blocks = expected_blocks[forest.page[runs[0][0]]]
            for candidate in (
                runs,
                [run for run in runs if not has_inline_parent[run[0]]],
            ):
                if (
                    _normalize_whitespace("".join(text for _, _, text in candidate))
                    in page_blocks
                ):
                    is_main[[node for node, _, _ in candidate]] = True
        return is_main

    def _by_tags(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of main-text runs and ambiguous runs, based on semantic tags.

        Only pages with exactly one article or main landmark can be labelled. Titles outside the
        landmark and smaller containers inside it are ambiguous.
        """
        forest = self.forest
        subtree_chars = self.forest.in_subtree(self.forest.chars)
        landmark_trait = np.where(
            forest.in_subtree(forest.has(ARTICLE))[forest.root], ARTICLE, MAIN
        )
        is_landmark = (forest.traits & landmark_trait > 0) & (
            forest.inherited & ASIDE == 0
        )
        landmark = forest.greatest_in_page(is_landmark)
        has_one_landmark = forest.in_subtree(is_landmark)[forest.root] == 1
        boilerplate_depth = forest.along_path(forest.has(ASIDE | FORM))
        in_landmark = forest.holds(landmark, forest.nodes) & (
            boilerplate_depth == boilerplate_depth[landmark]
        )
        container = forest.parent[forest.least_above(forest.has(TEXT | INLINE))]
        is_main = (
            has_one_landmark
            & in_landmark
            & (2 * subtree_chars[container] > subtree_chars[landmark])
        )
        return is_main, ~is_main & (
            ~has_one_landmark | in_landmark | (forest.inherited & TITLE > 0)
        )


def _build_token_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training examples for headings and named elements not already excluded by context."""
    for pages in map(_LabelledPages, chunk_text_batches(batches, PARSE_BATCH_BYTES)):
        forest = pages.forest
        tokens, token_rows = tokenize_nodes(forest)
        is_candidate = forest.has(TEXT) | pages.label[forest.parent] & (
            forest.inherited & ASIDE == 0
        )
        is_example = (
            pages.known & is_candidate & (np.diff(tokens.bounds)[token_rows] > 0)
        )
        columns = {"kind": forest.traits, "half": pages.half, "label": pages.label}
        packed = to_binary_array(*tokens).take(token_rows[is_example]).cast(pa.binary())
        yield pa.record_batch(
            {"tokens": packed}
            | {name: values[is_example] for name, values in columns.items()}
        )


def _build_node_examples(
    halves: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pages in map(_LabelledPages, chunk_text_batches(batches, PARSE_BATCH_BYTES)):
        tokens, token_rows = tokenize_nodes(pages.forest)
        scores = np.where(
            pages.half, *(tokens.scores(weights)[token_rows] for weights in halves)
        )
        features = compute_node_features(pages.forest, scores).T[pages.known]
        packed = to_binary_array(
            features.ravel(), lengths_to_offsets(np.full(*features.shape))
        ).cast(pa.binary())
        yield pa.record_batch({"features": packed, "label": pages.label[pages.known]})


def _collect_sorted(examples: DataFrame) -> pa.Table:
    return examples.toArrow().sort_by(
        [(name, "ascending") for name in examples.columns]
    )


def _fit_fold_weights(examples: pa.Table) -> list[np.ndarray]:
    fold_weights = []
    for fold in range(2):
        fold_examples = examples.filter(examples["half"].to_numpy() == fold)
        data, offsets = flatten(fold_examples["tokens"].combine_chunks())
        tokens = Tokens(data.view(np.int32), offsets // 4)
        fold_weights.append(
            fit_token_weights(
                tokens,
                fold_examples["label"].to_numpy(),
                fold_examples["kind"].to_numpy(),
            )
        )
    return fold_weights


def _fit_trees(examples: pa.Table) -> BoostedTrees:
    if not len(examples):
        raise ValueError("there are no labelled pages to learn from")
    features = flatten(examples["features"].combine_chunks())[0].view(np.float16)
    return fit_boosted_trees(
        features.reshape(len(examples), -1).T, examples["label"].to_numpy()
    )
