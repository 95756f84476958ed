from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sitetally.llm import queries
from sitetally.llm.components import connected_components
from sitetally.llm.minhash import MinHash
from sitetally.llm.near_dedup import TileSizes, near_duplicates
from sitetally.llm.prefix_filter import build_prefix_buckets
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, rows_of, sample_folder


def shingles(text, size):
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(edges):
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, shingle_size, threshold_pct):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    component_ids = reference_connected_components(
        (n, m)
        for (n, a), (m, b) in combinations(shingle_sets, 2)
        if a
        and None not in (n, m)
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    )
    return sort_rows(
        (n, len(shingle_set), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingle_set in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_words(rng, 1)[0]
    return words


def test_connected_components_handles_long_chain_star_and_edge_cases(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (800, 801),
        (801, 800),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (5000, 5000), (None, 1)], "a long, b long"
    )
    expected = [
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    ]
    assert rows_of(connected_components(edges_df)) == sort_rows(expected)


def test_signatures_estimate_similarity_without_bias():
    rng = Random(0)
    minhash = MinHash(shingle_words=1)
    errors = []
    for _ in range(200):
        words = random_words(rng, 100)
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])])
        )
        errors.append(np.equal(*minhash.signatures(shingle_sets)).mean() - 0.8)
    assert abs(np.mean(errors)) < 0.01
    assert np.std(errors) < 1.2 * (0.8 * 0.2 / minhash.hashes) ** 0.5


@pytest.mark.parametrize(
    ("minhash", "sizes"),
    [
        (MinHash(3, 85), TileSizes(block_documents=4, chunk_documents=6)),
        (MinHash(), TileSizes()),
    ],
)
def test_borderline_clusters_and_edge_cases_match_brute_force(spark, minhash, sizes):
    rng = Random(2)
    base = random_words(rng, 200)
    edit_chain = [random_words(rng, 200)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(2, 6)))
    texts = [
        apply_random_edits(rng, base, rng.randint(2, 7)) for _ in range(150)
    ] + edit_chain
    texts += [base[:150] + random_words(rng, 30) for _ in range(30)] + [
        edit_chain[9]
    ] * 30
    doc_ids = rng.sample(range(100, 1000), len(texts))
    rows = [
        *zip(doc_ids, map(" ".join, texts)),
        *edge_case_rows(),
        (None, "a"),
        (50, "A"),
        (51, " "),
    ]
    result = near_duplicates(
        with_conflicting_columns(make_documents(spark, rows)), minhash, sizes
    )
    assert rows_of(result) == reference_near_dedup(
        rows, minhash.shingle_words, minhash.percent
    )


def make_templated_texts(rng, suffix_lengths):
    template = random_words(Random(0), 170)
    return [
        " ".join(template + random_words(rng, length, 10**9))
        for length in suffix_lengths
    ]


def test_prefix_filter_prunes_templated_pages_below_threshold(spark):
    rng = Random(3)
    texts = make_templated_texts(rng, [rng.randint(16, 40) for _ in range(3000)])
    docs = make_documents(spark, enumerate([*texts, f"{texts[7]} more"]))
    members = build_prefix_buckets(
        docs.withColumn("component", docs.doc_id), MinHash(3, 85)
    )
    assert rows_of(members, "doc_id") == [(7,), (3000,)]


def test_prefix_filter_candidates_include_all_cross_component_matches(spark):
    rng = Random(4)
    rows = [
        (n, " ".join(random_words(rng, rng.randint(1, 14), 12))) for n in range(300)
    ]
    docs = make_documents(spark, rows)
    buckets = defaultdict(list)
    members = build_prefix_buckets(
        docs.withColumn("component", docs.doc_id % 7), MinHash(1, 75)
    )
    for member in members.orderBy("doc_id").collect():
        buckets[member.bucket].append(member)
    candidates = {
        (a.doc_id, b.doc_id)
        for bucket_members in buckets.values()
        for a, b in combinations(bucket_members, 2)
        if a.size <= b.largest
        and b.size <= a.largest
        and not 0 != a.previous == b.previous
    }
    pairs = combinations([(doc_id, shingles(text, 1)) for doc_id, text in rows], 2)
    matches = {
        (n, m)
        for (n, a), (m, b) in pairs
        if (n - m) % 7 and 4 * len(a & b) >= 3 * len(a | b)
    }
    assert (
        len(matches) > 300 and matches <= candidates and len(candidates) < 300 * 299 / 8
    )


def test_templated_pages_with_few_duplicates_match_brute_force(
    spark, without_broadcasts
):
    rng = Random(5)
    texts = make_templated_texts(
        rng, [4, 12, *(rng.randint(16, 40) for _ in range(250))]
    )
    texts += [
        " ".join(apply_random_edits(rng, text.split(), 3)) for text in texts[::9]
    ] + [texts[20]] * 120
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    result = near_duplicates(
        make_documents(spark, rows), MinHash(3, 85), TileSizes(4, 1 << 18, 16)
    )
    assert rows_of(result) == reference_near_dedup(rows, 3, 85)


def test_similarity_threshold_is_inclusive(spark):
    a, b = (random_words(Random(seed), 102) for seed in (1, 2))
    rows = list(enumerate(map(" ".join, [a, a[:87], b, b[:86]])))
    result = near_duplicates(make_documents(spark, rows), MinHash(3, 85))
    assert rows_of(result, "n_shingles", "component_id") == [
        (84, 3),
        (85, 0),
        (100, 0),
        (100, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = reference_near_dedup(
        read_sample_rows("documents", "doc_id", "text"), 3, 85
    )
    assert (
        rows_of(queries.near_duplicate_groups(spark, sample_folder("sf0.001")))
        == expected
    )
