"""Tests that task count scales with the hit log while task size stays bounded."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from sitetally import Tables
from sitetally.drilldown import traffic
from sitetally.operators.sessions import slot_fragments
from sitetally.sources.schemas import schema_of
from sitetally.sources.task_sizes import (
    INITIAL_PARTITIONS_SETTING,
    SHUFFLE_FIRST_SETTING,
    PARTITION_SIZE_SETTINGS,
    TASK_BYTES_SETTING,
)
from sitetally.stores.hits import load_hits
from tests.support import brand, make_df, hit, rows_of, sample_folder
from tests.test_scale import replicate_rows, get_executed_plan


def make_spark_session(spark, task_bytes: str):
    """Create a Spark session that uses one shuffle partition unless task sizing overrides it."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(TASK_BYTES_SETTING, task_bytes)
    return session


def test_preserves_settings_that_produce_smaller_tasks(spark):
    session = make_spark_session(spark, "16k")
    session.conf.set(PARTITION_SIZE_SETTINGS[0], "8KB")
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    assert Tables(session, sample_folder("sf0.001")).hits.columns
    assert [session.conf.get(key) for key in PARTITION_SIZE_SETTINGS] == [
        "8KB",
        "16384",
    ]
    assert session.conf.get(INITIAL_PARTITIONS_SETTING, None) is None


@pytest.mark.parametrize(
    "job",
    [
        traffic.period_hits,
        traffic.partner_sessions,
        traffic.tagged_referral_sessions,
        traffic.paid_media_sessions,
        traffic.deep_counted_sessions,
        traffic.overview_sessions,
        traffic.deep_sessions,
    ],
)
def test_shuffle_partitions_scale_with_input_without_changing_results(spark, job):
    data_dir = sample_folder("sf0.001")
    tuned_df, baseline_df = (
        job(make_spark_session(spark, task_bytes), data_dir)
        for task_bytes in ("32k", "0")
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(tuned_df)
    )
    assert partition_counts and min(map(int, partition_counts)) > 4
    assert rows_of(tuned_df) == rows_of(baseline_df)


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Write the same synthetic hits, each duplicated, in single- and multi-row-group layouts."""
    base_hits = [
        *(
            hit(1, f"10-05 10:{minute}", "/?eng=3", medium="referral")
            for minute in (10, 20, 40)
        ),
        hit(1, "10-05 12:00", medium="display"),
        hit(2, "10-05 10:00", None),
        hit(2, "10-05 10:01", "/staff"),
        hit(None, "10-05 10:00"),
    ]
    hits = replicate_rows(make_df(spark, "hits", base_hits * 2), 500).withColumns(
        {
            "hit_id": xxhash64("hit_id", "copy"),
            "visitor_id": col("visitor_id") + 2 * col("copy"),
        }
    )
    logs_dir = tmp_path_factory.mktemp("logs")
    for layout, max_records in (("one", 0), ("many", 500)):
        writer = (
            hits.drop("copy").coalesce(1).write.option("maxRecordsPerFile", max_records)
        )
        writer.parquet(f"{logs_dir}/{layout}/hits.parquet")
    return logs_dir


def run_job(session, job, data_dir):
    brands = make_df(session, "brands", [brand(exclude_path="/staff")])
    return job(session, Tables(session, str(data_dir), brands=brands))


def sorts_or_hashes_in_scan_stage(df) -> bool:
    """Return whether a sort or aggregation runs in the same stage as a Parquet scan."""

    def search_plan(node, buffers_rows: bool) -> bool:
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan parquet"):
            return buffers_rows
        buffers_rows = "Exchange" not in name and (
            buffers_rows or "Sort" in name or "Aggregate" in name
        )
        return any(
            search_plan(children.apply(i), buffers_rows) for i in range(children.size())
        )

    return search_plan(df._jdf.queryExecution().executedPlan().executedPlan(), False)


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (traffic.period_hits, 3_500),
        (traffic.hits_per_day, 1),
        (traffic.tagged_referral_sessions, 500),
        (traffic.paid_media_sessions, 500),
        (traffic.deep_counted_sessions, 500),
        (traffic.overview_sessions, 1_000),
        (traffic.deep_sessions, 1_000),
    ],
)
def test_large_row_group_is_shuffled_before_sort_or_aggregation(
    spark, logs, job, count
):
    tuned_df, baseline_df = (
        run_job(make_spark_session(spark, size), job, logs / "one")
        for size in ("16k", "0")
    )
    assert sorts_or_hashes_in_scan_stage(
        baseline_df
    ) and not sorts_or_hashes_in_scan_stage(tuned_df)
    rows = rows_of(tuned_df)
    assert len(rows) == count and rows == rows_of(baseline_df)


def test_small_row_groups_are_still_reduced_before_the_shuffle(spark, logs):
    session = make_spark_session(spark, "16k")
    assert sorts_or_hashes_in_scan_stage(
        run_job(session, traffic.period_hits, logs / "many")
    )
    assert int(session.conf.get(INITIAL_PARTITIONS_SETTING)) > 1


@pytest.mark.parametrize(("choice", "log"), [("false", "one"), ("true", "many")])
def test_respects_explicit_shuffle_first_setting(spark, logs, choice, log):
    session = make_spark_session(spark, "16k")
    session.conf.set(SHUFFLE_FIRST_SETTING, choice)
    assert sorts_or_hashes_in_scan_stage(
        run_job(session, traffic.period_hits, logs / log)
    ) == (choice == "false")


@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_view_is_split_across_tasks_when_index_is_not_broadcast(spark, logs, threshold):
    """Spark has no size statistics for a DataFrame created from a Python list."""
    session = make_spark_session(spark, "16k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    brands = session.createDataFrame(
        [brand(exclude_path="/staff")], schema_of("brands")
    )
    actual_df = traffic.paid_media_sessions(
        session, Tables(session, str(logs / "many"), brands=brands)
    )
    rows_per_partition = rows_of(
        actual_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(rows_per_partition) < (250,)
    expected_df = run_job(
        make_spark_session(spark, "0"), traffic.paid_media_sessions, logs / "many"
    )
    assert rows_of(actual_df) == rows_of(
        expected_df
    ) and "lane" not in get_executed_plan(expected_df)


def test_hits_dataframe_gets_same_task_sizing_as_folder_input(spark, logs):
    folder_session = make_spark_session(spark, "16k")
    session = make_spark_session(spark, "16k")
    expected_df = run_job(folder_session, traffic.deep_counted_sessions, logs / "many")
    views = session.createDataFrame([(1,)], "view_id long")
    hits = session.read.parquet(f"{logs}/many/hits.parquet").join(views, "view_id")
    brands = make_df(session, "brands", [brand(exclude_path="/staff")])
    actual_df = traffic.deep_counted_sessions(
        session, Tables(session, hits=hits, brands=brands)
    )
    for key in (*PARTITION_SIZE_SETTINGS, INITIAL_PARTITIONS_SETTING):
        assert session.conf.get(key) == folder_session.conf.get(key)
    rows = rows_of(actual_df)
    assert len(rows) == 500 and rows == rows_of(expected_df)


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_shuffle_partitions_scale_with_input_without_aqe_coalescing(
    spark, logs, switch
):
    session = make_spark_session(spark, "16k")
    session.conf.set(f"spark.sql.adaptive.{switch}", "false")
    actual_df = run_job(session, traffic.deep_sessions, logs / "many")
    rows_per_partition = rows_of(
        actual_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(rows_per_partition) < (250,)
    expected_df = run_job(
        make_spark_session(spark, "0"), traffic.deep_sessions, logs / "many"
    )
    assert rows_of(actual_df) == rows_of(expected_df)


def test_large_row_group_of_distinct_hits_is_shuffled_first(spark, logs, tmp_path):
    path = f"{tmp_path}/distinct"
    session = make_spark_session(spark, "16k")
    spark.read.parquet(f"{logs}/one/hits.parquet").distinct().coalesce(1).write.parquet(
        path
    )
    tables = Tables(
        session, brands=make_df(session, "brands", [brand(exclude_path="/staff")])
    )
    tables = tables.with_distinct_hits(session.read.parquet(path))
    actual_df = traffic.overview_sessions(session, tables)
    assert not sorts_or_hashes_in_scan_stage(actual_df)
    expected_df = run_job(
        make_spark_session(spark, "0"), traffic.overview_sessions, logs / "one"
    )
    rows = rows_of(actual_df)
    assert len(rows) == 1_000 and rows == rows_of(expected_df)


def test_shuffle_first_splits_skewed_partition_of_distinct_hits(spark):
    session = make_spark_session(spark, "16k")
    session.conf.set(SHUFFLE_FIRST_SETTING, "true")
    session.conf.set(PARTITION_SIZE_SETTINGS[1], "16k")
    skewed_df = replicate_rows(
        make_df(session, "hits", [hit(1, "10-05 10:00")]), 20_000
    ).repartition(8)
    slots = slot_fragments(
        skewed_df.withColumn("hit_id", xxhash64("copy")), distinct=True
    )
    assert [slot.hit_count for slot in slots.collect()] == [20_000]
    assert "skewed" in get_executed_plan(slots)
