from collections import Counter

import pytest

from sitetally.llm import queries, sharding
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, sample_folder


def reference_shard_assignments(rows, max_bytes, bucket=1):
    """Map each hash address to its shard by recursively splitting oversized buckets."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({address for address, _ in rows}) == 1
    ):
        return {address: bucket for address, _ in rows}
    assignments = {}
    for child_bucket in (2 * bucket, 2 * bucket + 1):
        child_rows = [row for row in rows if bin(row[0]).startswith(bin(child_bucket))]
        assignments |= reference_shard_assignments(child_rows, max_bytes, child_bucket)
    return assignments


@pytest.mark.parametrize("limit", [400, 10**9])
def test_splits_only_oversized_buckets_with_skewed_ids(spark, limit):
    rows = [(n if n % 3 else 7, f"{n:0{n % 40}}") for n in range(600)]
    docs = make_documents(spark, rows)
    directory = sharding.build_directory(docs, limit)
    assigned = directory.assign(docs)
    actual = assigned.select(
        sharding.hash_address(), sharding.text_bytes(), "shard"
    ).collect()
    expected = reference_shard_assignments([row[:2] for row in actual], limit)
    assert len(actual) == len(rows) and all(
        expected[address] == shard for address, _, shard in actual
    )

    shard_sizes = Counter()
    for _, size, shard in actual:
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) <= limit
    assert rows_of(directory.shards(), "shard", "shard_bytes") == sort_rows(
        shard_sizes.items()
    )
    assert "Python" not in get_executed_plan(assigned)


def test_write_preserves_edge_case_rows_and_flags_unsplittable_shards(spark, tmp_path):
    docs = with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(), *[(50, "again")] * 30])
    )
    written = sharding.write_shards(
        docs.withColumn("shard", docs.text), str(tmp_path), 100
    )
    assert rows_of(written.drop("shard")) == rows_of(docs)
    oversized = sharding.list_shards(spark, str(tmp_path)).where("oversized")
    assert rows_of(oversized, "shard_rows", "shard_bytes") == [
        (1, 3000),
        (1, 340_000),
        (30, 150),
    ]
    matches = sharding.find_document(spark, str(tmp_path), 3)
    assert rows_of(matches, "text") == [("a",), ("another text",)]


def test_shard_assignments_match_reference_without_broadcast(spark, without_broadcasts):
    docs = make_documents(spark, [(n if n % 3 else 7, f"{n:030}") for n in range(300)])
    assigned = sharding.build_directory(docs, 400).assign(docs)
    actual = assigned.select(
        sharding.hash_address(), sharding.text_bytes(), "shard"
    ).collect()
    expected = reference_shard_assignments([row[:2] for row in actual], 400)
    assert len(actual) == 300 and all(
        expected[address] == shard for address, _, shard in actual
    )
    assert "Broadcast" not in get_executed_plan(assigned)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(make_documents(spark, []), str(tmp_path)).collect() == []
    )
    assert sharding.list_shards(spark, str(tmp_path)).collect() == []


def test_query_reads_back_all_documents(spark):
    result = queries.document_shards(spark, sample_folder("sf0.001"))
    expected = (
        (doc_id, len(text.encode()))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    )
    assert rows_of(result, "doc_id", "n_bytes") == sort_rows(expected)
