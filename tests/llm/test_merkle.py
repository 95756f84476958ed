from collections import Counter
from random import Random

from pyspark.sql.functions import col, lit

from sitetally.llm.bitmap_rank import with_row_numbers, with_ranks
from sitetally.llm.merkle import (
    Manifest,
    compute_root_from_proof,
    proof_digest,
    write_manifest,
)
from sitetally.runtime import materialize
from tests.llm import plain_merkle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, settings

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# The last two values would sort in the opposite order in UTF-16.
SOURCES = [None, "", "+", "B", "a", "\uffff", "🙂"]


def make_rows_by_source(*sizes: int) -> list[tuple]:
    sources = [source for source, size in zip(SOURCES, sizes) for _ in range(size)]
    ids = Random(0).sample(range(-300, 40_000), len(sources))
    return [
        (doc_id, source, "en", 5, f"text {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


def assert_matches_reference(manifest: Manifest, rows: list[tuple]) -> None:
    expected = [
        (
            row[0],
            leaf,
            subroot,
            root,
            root,
            plain_merkle.digest(*map("".join, proof)),
            proof,
        )
        for row, leaf, subroot, root, proof in plain_merkle.proofs(
            rows, manifest.head.arity
        )
    ]
    derived_columns = compute_root_from_proof(col("leaf"), col("proof")), proof_digest(
        col("proof")
    )
    actual = rows_of(
        manifest.proofs(),
        "doc_id",
        "leaf",
        "subroot",
        "root",
        *derived_columns,
        "proof",
    )
    assert actual == sort_rows(expected)


def test_tree_matches_reference_at_arity_boundaries(spark, tmp_path):
    rows = make_rows_by_source(17, 1, 2, 16, 257, 256, 33)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        manifest = write_manifest(
            make_partitioned_df(spark, rows, SCHEMA), str(tmp_path)
        )
        assert_matches_reference(Manifest.read(spark, str(tmp_path)), rows)
    assert "SinglePartition" not in get_executed_plan(manifest.proofs())


def test_many_sources_produce_multiple_source_levels(spark, tmp_path):
    rows = [(n, f"host {n % 28}", None, None, None) for n in range(40)]
    manifest = write_manifest(
        make_partitioned_df(spark, rows, SCHEMA), str(tmp_path), arity=3
    )
    assert manifest.head.source_levels == 4
    assert_matches_reference(manifest, rows)


def test_one_leaf_per_row_with_nulls_duplicates_and_conflicting_columns(
    spark, tmp_path
):
    rows = [
        (n, SOURCES[n % 3], None, len(text or ""), text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[4],
        (3, None, "de", -1, "other"),
        (200, None, "", 0, "-"),
        *[(None,) * 5] * 2,
    ]
    docs = with_conflicting_columns(make_partitioned_df(spark, rows, SCHEMA))
    manifest = write_manifest(docs, str(tmp_path), carry=["a.b", "digest", "leaf"])
    assert_matches_reference(manifest, rows)
    assert rows_of(manifest.proofs().select("`a.b`", "digest").distinct()) == [
        ("a.b", "digest")
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, tmp_path):
    rows = make_rows_by_source(1)
    single = write_manifest(make_partitioned_df(spark, rows, SCHEMA), f"{tmp_path}/one")
    assert rows_of(single.proofs(), "root", "proof") == [
        (plain_merkle.hash_leaf(rows[0]), [])
    ]
    empty = write_manifest(make_partitioned_df(spark, [], SCHEMA), f"{tmp_path}/none")
    assert empty.head.root is None and empty.proofs().collect() == []


def test_differences_reports_altered_removed_and_added_rows(spark, tmp_path):
    rows = [(n, "a", "en", 1, "x") for n in range(5)]
    manifest = write_manifest(make_partitioned_df(spark, rows, SCHEMA), str(tmp_path))
    updated_rows = [
        rows[0],
        (1, "a", "en", 1, "X"),
        rows[3],
        rows[3],
        rows[4],
        (9, "a", "en", 1, "x"),
    ]
    changes = rows_of(
        manifest.differences(make_partitioned_df(spark, updated_rows, SCHEMA))
    )
    assert changes == [(1, "altered"), (2, "removed"), (3, "added"), (9, "added")]


def test_ranks_full_int64_range_without_range_partitioning(spark):
    rng, int64_bound = Random(1), 1 << 63
    ids = {
        -int64_bound,
        int64_bound - 1,
        *range(-130, 130),
        *(rng.randrange(-int64_bound, int64_bound) for _ in range(300)),
    }
    rows = [(rng.choice("aab"), doc_id) for doc_id in sorted(ids)]
    group_sizes = Counter(group for group, _ in rows)
    next_rank = Counter()
    expected = []
    for group, doc_id in rows:
        expected.append((group, doc_id, next_rank[group], group_sizes[group]))
        next_rank[group] += 1
    ranked = with_ranks(
        materialize(make_partitioned_df(spark, rows, "g string, id long")),
        "g",
        "id",
        "id",
    )
    assert rows_of(ranked) == sorted(expected)
    assert "rangepartitioning" not in get_executed_plan(
        ranked
    ) and "Window" not in get_executed_plan(ranked)


def test_tied_rows_get_consecutive_row_numbers_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = with_row_numbers(
            spark.range(400).select(lit("same").alias("key")), ["key"]
        )
    assert (
        rows_of(result, "number") == [(n,) for n in range(400)]
        and len(result.inputFiles()) > 4
    )
