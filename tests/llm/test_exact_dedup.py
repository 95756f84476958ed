from collections import Counter, defaultdict

from pyspark.sql.functions import length, spark_partition_id

from sitetally.llm import exact_dedup, queries, queries_sql
from sitetally.llm.corpus import filter_documents
from sitetally.llm.exact_dedup import exact_duplicates
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    ascii_lower,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, sample_folder

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    ranked = (
        sorted(ids, key=lambda n: (n is None, -(n or 0))) for ids in groups.values()
    )
    return sort_rows(
        (n, ids[0], len(ids), rank == 0) for ids in ranked for rank, n in enumerate(ids)
    )


def test_query_matches_sql(spark):
    folder = sample_folder("sf0.01")
    result = queries.exact_duplicate_groups(spark, folder)
    assert_matches_sql(result, folder, queries_sql.EXACT_DUPLICATE_GROUPS)


def test_edge_case_rows_match_reference(spark):
    rows = [
        *edge_case_rows(),
        (20, "É"),
        (21, "é"),
        (None, "A"),
        (None, "no id either"),
    ]
    result = exact_duplicates(with_conflicting_columns(make_documents(spark, rows)))
    assert rows_of(result, *RESULT_COLUMNS) == reference_exact_dedup(rows)


def test_handles_hash_collisions_and_merges_hot_key_across_salts(spark):
    rows = [(n, "Hot" if n % 3 else f"t{n % 50:02}") for n in range(900)]
    result = exact_duplicates(make_documents(spark, rows, 7), salts=2, digest=length)
    assert rows_of(result, *RESULT_COLUMNS) == reference_exact_dedup(rows)


def test_salting_spreads_hot_key_when_broadcast_is_disabled(spark, monkeypatch):
    session = spark.newSession()
    partition_counts = []
    original_contest = exact_dedup._contest
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def contest_spy(*args):
        df = original_contest(*args)
        collected = df.select(
            spark_partition_id().alias("task"), "content", "wins"
        ).collect()
        partition_counts.append(
            Counter(row.task for row in collected if row.content == b"hot")
        )
        return df

    monkeypatch.setattr(exact_dedup, "_contest", contest_spy)
    rows = [
        (n, "Hot" if n % 3 else f"t{n % 500}") for n in range(900)
    ] + edge_case_rows()
    result = exact_duplicates(
        make_documents(session, rows, 24), salts=12, broadcast_rows=0
    )
    assert rows_of(result, *RESULT_COLUMNS) == reference_exact_dedup(rows)
    salted_counts, final_counts = partition_counts
    assert salted_counts.total() == 24 and max(salted_counts.values()) <= 12
    assert final_counts.total() == 12


def test_filter_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b")])
    )
    deduplicated = filter_documents(docs, exact_duplicates)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(rows_of(deduplicated, "doc_id", "text")) == {
        (2, "A"): 1,
        (None, "b"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents(spark, [])).collect() == []
