import math
import zlib
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from sitetally.llm import language_model, queries
from sitetally.llm.corpus import held_out, read_table, get_tokenizer_path
from sitetally.llm.language_model import PieceModel, score_documents
from sitetally.llm.lattice import Lattice
from sitetally.runtime import materialize
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, rows_of, sample_folder

MODEL = PieceModel.of(
    {b"a": 3, b"b": 2, b"ab": 4, b"aba": 1, b"bb": 2, b" ": 5, b" s": 1, b"xx": 1}
)
WEIGHTS = dict(zip(MODEL.pieces, MODEL.probabilities))
BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def segmentations(word):
    if not word:
        return [[]]
    prefixes = (
        word[:size] for size in range(1, len(word) + 1) if word[:size] in WEIGHTS
    )
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :])
    ]


def forward_sums(word, weights):
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = [
            start for start in range(max(0, end - 3), end) if word[start:end] in weights
        ]
        log_probs = [
            forward[start] + math.log(weights[word[start:end]]) for start in starts
        ]
        forward.append(np.logaddexp.reduce(log_probs))
    return forward


@cache
def log10_marginal(word):
    return forward_sums(word, WEIGHTS)[-1] / math.log(10)


def reference_expected_counts(word_counts, weights):
    """Compute expected piece counts by running the forward-backward algorithm on each word."""
    piece_counts = Counter()
    reversed_weights = {piece[::-1]: weight for piece, weight in weights.items()}
    for word, count in word_counts.items():
        forward = forward_sums(word, weights)
        backward = forward_sums(word[::-1], reversed_weights)[::-1]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - 3), end):
                if weight := weights.get(word[start:end]):
                    context_weight = math.exp(
                        forward[start] + backward[end] - forward[-1]
                    )
                    piece_counts[word[start:end]] += count * weight * context_weight
    return np.array([piece_counts[piece] for piece in MODEL.pieces])


def reference_base_scores(rows):
    tokenized = [
        (
            n,
            n is None or zlib.crc32(str(n).encode()) % 10 == 0,
            [*split_words(text), None],
        )
        for n, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    total = counts.total()
    for n, held_out, tokens in tokenized:
        probs = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield n, held_out, len(tokens), n_known, total, sum(map(math.log10, probs))


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=9).map(str.encode), min_size=1, max_size=6))
def test_lattice_marginalizes_over_all_segmentations(words):
    lattice = Lattice(MODEL.pieces, np.log(MODEL.probabilities[:-1]))
    marginals, piece_counts = [], Counter()
    for count, word in enumerate(words, 1):
        paths = [
            (path, math.prod(map(WEIGHTS.get, path))) for path in segmentations(word)
        ]
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            for piece in path:
                piece_counts[piece] += count * weight / marginals[-1]
    assert lattice.log_marginals(pa.array(words)) == pytest.approx(np.log(marginals))
    actual = lattice.expected_uses(pa.array(words), np.arange(1, len(words) + 1))
    assert actual == pytest.approx([piece_counts[piece] for piece in MODEL.pieces])


def test_long_word_marginals_match_unchunked_forward_pass():
    rng = Random(0)
    lattice = Lattice(MODEL.pieces, np.log(MODEL.probabilities[:-1]))
    words = [
        "".join(rng.choices("aabbx日", k=size)).encode()
        for size in (30_000, 0, 1, 5000, 0)
    ]
    actual = lattice.log_marginals(pa.array(words)) / math.log(10)
    assert actual == pytest.approx(list(map(log10_marginal, words)), rel=1e-10)


def test_long_word_expected_counts_match_unchunked_forward_backward():
    rng = Random(0)
    lattice = Lattice(MODEL.pieces, np.log(MODEL.probabilities[:-1]))
    # A piece can span any two adjacent bytes, so this word has no safe split point.
    long_word = "".join(rng.choices(["ab", "abb"], k=8500)).encode()
    counts = {long_word: 3, long_word[:4097]: 1, b"aba": 2}
    actual = lattice.expected_uses(
        pa.array(list(counts)), np.array(list(counts.values()))
    )
    assert len(long_word) > 20_000 and actual == pytest.approx(
        reference_expected_counts(counts, WEIGHTS), rel=1e-8
    )


def test_trained_scores_match_reference_expectation_maximization(spark):
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices("aAbbs x", k=rng.randrange(40)))) for n in range(60)
    ]
    rows.append((61, "ab" * 2500))
    words_by_doc = {
        n: [f" {word}".encode() for word in split_words(text)] for n, text in rows
    }
    train_docs = [words for n, words in words_by_doc.items() if n % 3]
    probs = MODEL.probabilities
    word_counts = Counter(word for words in train_docs for word in words)
    for _ in range(2):
        piece_counts = np.append(
            reference_expected_counts(word_counts, dict(zip(MODEL.pieces, probs))),
            len(train_docs),
        )
        probs = (piece_counts + 1000 * MODEL.probabilities) / (
            piece_counts.sum() + 1000
        )
    weights = dict(zip(MODEL.pieces, probs))
    eos_log_prob = math.log(probs[-1])
    expected = [
        (
            n,
            (eos_log_prob + sum(forward_sums(word, weights)[-1] for word in words))
            / math.log(10),
        )
        for n, words in words_by_doc.items()
    ]
    result = score_documents(make_documents(spark, rows), MODEL, col("doc_id") % 3 == 0)
    assert_same_rows(rows_of(result, "doc_id", "score"), expected)


@pytest.mark.parametrize("common_words", [0, 4, 1000])
def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(
    spark, common_words
):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    result = score_documents(
        docs, MODEL, held_out(10), steps=0, common_words=common_words
    )
    eos_log10_prob = math.log10(MODEL.probabilities[-1])
    scores = (
        eos_log10_prob
        + sum(log10_marginal(f" {word}".encode()) for word in split_words(text))
        for _, text in edge_case_rows()
    )
    expected = [
        (*base, score)
        for base, score in zip(reference_base_scores(edge_case_rows()), scores)
    ]
    assert_same_rows(rows_of(result, *BASE_COLUMNS, "score"), expected)


def test_frequent_long_word_is_not_shuffled(spark, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    rows = [(n, f"{'ab' * 40} {'a' * (20 + n)} {'AB' * 40}") for n in range(30)]
    result = score_documents(
        make_documents(spark, rows), MODEL, held_out(10), steps=0, common_words=1
    )
    assert_same_rows(rows_of(result, *BASE_COLUMNS), reference_base_scores(rows))
    join_keys = [key for (key,) in materialized[-1].select(explode("rare")).collect()]
    assert (
        len(join_keys) == len(set(join_keys)) == 30 and max(map(len, join_keys)) == 33
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert (
        score_documents(make_documents(spark, []), MODEL, held_out(10)).collect() == []
    )
    (row,) = score_documents(
        make_documents(spark, [(1, "ab")]), MODEL, lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        2,
        0,
        0,
        0.0,
    )
    assert row.score == pytest.approx(
        log10_marginal(b" ab") + math.log10(MODEL.probabilities[-1])
    )


def test_training_improves_held_out_likelihood(spark):
    folder = sample_folder("sf0.001")
    trained = queries.document_likelihoods(spark, folder)
    assert_same_rows(
        rows_of(trained, *BASE_COLUMNS),
        reference_base_scores(read_sample_rows("documents", "doc_id", "text")),
    )
    model = PieceModel.read(get_tokenizer_path(queries.PIECE_VOCABULARY))
    assert model.probabilities.sum() == pytest.approx(1)
    untrained = score_documents(
        read_table(spark, folder, "documents"), model, held_out(10), steps=0
    )
    after, before = (
        df.where("held_out").agg(F.sum("score")).first()[0]
        for df in (trained, untrained)
    )
    assert 0.8 * before < after < 0
