from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as budget
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sitetally.llm import threshold_join
from sitetally.llm.hard_negatives import (
    MiningConfig,
    TilingConfig,
    mine_hard_negatives,
    quantize,
)
from sitetally.llm.threshold_join import (
    SCORE_LIMIT,
    PrefixIndex,
    BandedVectors,
    top_k_per_window,
)
from tests.llm.support import (
    get_executed_plan,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import rows_of, settings

SCHEMA = "vec_id long, label int, vector array<long>"


def reference_hard_negatives(
    rows: list[tuple], anchor_step: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    triples = []
    for anchor, anchor_label, anchor_vector in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor_vector, vector)), n, label)
            for n, label, vector in rows
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        positives = [
            (s, n) for s, n, label in scored if label == anchor_label and n != anchor
        ]
        for positive_score, positive in positives[: mining.positives]:
            negatives = [
                (s, n)
                for s, n, label in scored
                if label != anchor_label
                and mining.least_percent * positive_score
                <= 100 * s
                <= 100 * positive_score
            ]
            for rank, (negative_score, negative) in enumerate(
                negatives[: mining.negatives], 1
            ):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, negative_score)
                )
    return sorted(triples)


def run_mining(spark, rows, anchor_step: int = 10, *configs):
    vectors = with_conflicting_columns(make_partitioned_df(spark, rows, SCHEMA))
    return mine_hard_negatives(vectors, col("vec_id") % anchor_step == 0, *configs)


def test_score_window_is_inclusive_and_ties_break_by_smallest_id(spark):
    candidates = [(2, 101), (3, 100), (5, 80), (4, 80), (6, 79)]
    rows = [(0, 1, [1]), (1, 1, [100]), *((n, 2, [x]) for n, x in candidates)]
    triples = run_mining(spark, rows)
    assert rows_of(triples) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 4, 100, 80),
        (0, 1, 3, 5, 100, 80),
    ]
    assert [dtype for _, dtype in triples.dtypes] == [
        "bigint",
        "bigint",
        "int",
        *["bigint"] * 3,
    ]


@pytest.mark.parametrize(
    "mining, tiling",
    [
        (MiningConfig(), TilingConfig()),
        (MiningConfig(3, 7, 55), TilingConfig(200, band_width=1)),
    ],
)
def test_skewed_labels_and_vectors_match_brute_force(spark, mining, tiling):
    rng = Random(0)
    vectors = [[rng.randint(-9, 9) for _ in range(12)] for _ in range(400)]
    vectors += [vectors[0]] * 200
    rng.shuffle(vectors)
    rows = [
        (n - 50, rng.choice([0, 0, 1, n // 3]), vector)
        for n, vector in enumerate(vectors)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        triples = run_mining(spark, rows, 10, mining, tiling)
        assert rows_of(triples) == reference_hard_negatives(rows, 10, mining) != []
    assert "Broadcast" not in get_executed_plan(
        triples
    ) and "Cartesian" not in get_executed_plan(triples)


def test_ignores_invalid_rows_and_deduplicates_ids(spark):
    large = (1 << 30) + 1
    valid_rows = [
        (0, 1, [2, 1]),
        (1, 1, [5]),
        (2, 1, [-3, 0]),
        (3, 1, []),
        (4, 2, [4, 1, 7]),
        (5, 2, [0, 0]),
        (6, 2, [-3, 0]),
        (10, 3, [large, 1]),
        (11, 3, [large, 2]),
        (12, 4, [large, 1]),
        (13, 4, [large, 3]),
        (20, 9, [1, 1]),
        (30, 1, []),
    ]
    ignored_rows = [
        valid_rows[4],
        (1, 2, [4, 2]),
        (None, 2, [5]),
        (7, None, [5]),
        (8, 2, None),
        (9, 2, [5, None]),
        (14, 2, [5, 0, 1 << 40]),
        (15, 2, [5, 0, large, large]),
    ]
    expected = reference_hard_negatives(valid_rows, 10)
    assert (10, 11, 1, 12, large**2 + 2, large**2 + 1) in expected
    assert rows_of(run_mining(spark, valid_rows + ignored_rows)) == expected


def test_vectors_are_not_padded_to_outlier_length(spark):
    rng = Random(1)
    lengths = [rng.choice([0, 1, 3, 4, 9, 12]) for _ in range(30_000)]
    # Padding every row to this length would take 48 GB.
    lengths[1] = lengths[2] = 200_000
    lengths[0] = 300
    rows = [
        (n, n % 2, [rng.randint(-9, 9) for _ in range(k)])
        for n, k in enumerate(lengths)
    ]
    expected = reference_hard_negatives(rows, 2500)
    assert rows_of(run_mining(spark, rows, 2500)) == expected and len(expected) > 200


def test_empty_input_or_no_anchors_returns_no_triples(spark):
    assert (
        run_mining(spark, []).collect()
        == run_mining(spark, [(1, 1, [1]), (2, 1, [1])]).collect()
        == []
    )


def test_quantize_floors_components_and_maps_non_finite_to_null(spark):
    values = [0.5, -0.001, 0.999, float("nan"), float("-inf"), None, 3e38]
    df = make_partitioned_df(spark, [(values,), (None,)], "embedding array<float>")
    quantized = [128, -1, 255, None, None, None, (1 << 63) - 1]
    assert rows_of(df, quantize("embedding")) == [(None,), (quantized,)]


def test_high_threshold_shrinks_prefix_index_and_prunes_most_pairs():
    matrix = (
        np.random.default_rng(0).normal(0, 100, (500, 32)) * 0.9 ** np.arange(32)
    ).astype(int)
    vectors = BandedVectors(matrix, band_width=1)
    row_ids = np.arange(len(matrix))
    scores = matrix @ matrix.T
    min_scores = np.full(len(matrix), np.quantile(scores, 0.99))
    index = PrefixIndex(vectors, row_ids, min_scores, vectors)
    assert sum(len(posting_ids) for posting_ids, _ in index.postings) < matrix.size / 3

    pairs = set(
        zip(
            *index.candidates(
                slice(0, None), min_scores, np.full(len(matrix), SCORE_LIMIT)
            )
        )
    )
    assert (
        pairs >= set(zip(*np.nonzero(scores >= min_scores)))
        and len(pairs) < scores.size / 10
    )


@budget(max_examples=150, deadline=None)
@given(
    st.integers(0, 1 << 32), st.sampled_from([1, 4, 300, 1 << 28]), st.integers(1, 9)
)
def test_top_k_per_window_matches_full_scan(seed, max_abs, band_width):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-max_abs, max_abs + 1, (70, 13)) * (
        rng.random((70, 13)) < rng.random()
    )
    scores = matrix[:8] @ matrix.T
    bounds = np.sort(
        np.take_along_axis(scores, rng.integers(70, size=(8, 4)), axis=1), axis=1
    )
    low = np.column_stack([bounds[:, :2], np.full(8, -SCORE_LIMIT), np.ones(8, int)])
    high = np.column_stack([bounds[:, 2:], np.full(8, SCORE_LIMIT), np.zeros(8, int)])
    expected = []
    for window, (min_score, max_score) in enumerate(zip(low.flat, high.flat)):
        query_scores = enumerate(scores[window // 4])
        matches = sorted(
            (-s, row)
            for row, s in query_scores
            if min_score <= s <= max_score and row % 5
        )
        expected += [
            (window, row, -negated_score) for negated_score, row in matches[:3]
        ]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(threshold_join, "SLAB_CELLS", 150)
        join_sides = BandedVectors(matrix[:8], band_width), BandedVectors(
            matrix, band_width
        )
        actual = top_k_per_window(*join_sides, low, high, 3, lambda _, row: row % 5 > 0)
    assert list(zip(*actual)) == expected
