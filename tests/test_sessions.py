from functools import partial

import pytest
from pyspark.sql.functions import col, struct, when

from sitetally.operators.measures import aggregate_measures
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sequences import sequence_hits, with_latest
from sitetally.operators.sessions import build_sessions, session_slots
from sitetally.operators.terms_sql import sessions
from sitetally.periods import Period
from sitetally.plans.engagement import kpi_funnel, sessionize_hits
from sitetally.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    brand,
    make_df,
    goal,
    hit,
    rows_of,
    settings,
    make_tables,
)

SMALL_TASK_SETTINGS = {
    "spark.sql.shuffle.partitions": "50",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

TWO_VISITOR_HITS = [
    hit(1, "01-10 10:00", "/"),
    hit(1, "01-10 10:10", "/a"),
    hit(1, "01-10 10:40", "/b"),
    goal(1, "01-10 10:41"),
    hit(1, "01-10 11:12", "/"),
    hit(2, "01-10 23:50", "/hcp/x"),
    hit(2, "01-10 23:55", "/a"),
    hit(2, "01-11 00:05", "/a"),
]


@pytest.mark.parametrize(
    "exclude_path, wanted",
    [
        (None, (4, 2, 2, 2, 7, 2760, 1, 2, 1, 900)),
        ("/HCP/", (3, 2, 1, 2, 5, 2460, 1, 1, 1, 1200)),
    ],
)
def test_measures_match_hand_calculated_values(spark, exclude_path, wanted):
    tables = make_tables(
        spark, hits=TWO_VISITOR_HITS * 2, brands=[brand(exclude_path=exclude_path)]
    )
    measure_names = [
        "sessions",
        "uvs",
        "new_users",
        "bounces",
        "pageviews",
        "session_duration",
        "kpi",
        "pv2",
        "pv3",
        "avg_session_durations",
    ]
    assert rows_of(aggregate_measures(counted_sessions(tables), [], measure_names)) == [
        wanted
    ]


def test_session_tags_come_from_first_hit_even_if_null(spark):
    hits = [
        hit(1, "10-05 10:00", "/landing", hit_id=9, medium="cpc"),
        goal(1, "10-05 10:00", 16, hit_id=3, path="/not-a-landing"),
        goal(1, "10-05 10:20", 4),
        hit(1, "10-05 10:21", goal_no=7),
    ]
    result = build_sessions(make_df(spark, "hits", hits))
    assert rows_of(result, "medium", "landing_page", "goals") == [
        ("(not set)", "/landing", [4, 16])
    ]


def test_new_user_flag_uses_history_before_period(spark):
    hits = [
        hit(1, "09-30 23:59"),
        hit(1, "10-01 00:00"),
        hit(2, "10-01 23:59:59.999999"),
    ]
    one_day = Period.of("2017-10-1", "2017-10-1")
    result = counted_sessions(make_tables(spark, hits=hits), period=one_day)
    assert rows_of(result, "visitor_id", "is_new") == [(1, False), (2, True)]


@pytest.mark.parametrize("timeout_s", [0, 19, 299, 86400])
def test_sessions_match_reference_sql_for_any_timeout(spark, awkward_folder, timeout_s):
    columns = ["view_id", "visitor_id", "session_seq", "start_ts", "hit_count"]
    result = build_sessions(Tables(spark, awkward_folder).hits, (), timeout_s).select(
        columns
    )
    sql = f"WITH {sessions(timeout_s=timeout_s)} SELECT {', '.join(columns)} FROM sessions"
    assert_matches_sql(result, awkward_folder, sql)


def test_time_on_page_spans_slots_without_pageviews(spark):
    hits = [hit(1, "10-05 10:00"), goal(1, "10-05 10:25"), hit(1, "10-05 10:50")]
    result = sessionize_hits(spark, make_tables(spark, hits=hits))
    assert rows_of(result, "hit_seq", "page_s") == [(1, 3000), (2, None), (3, None)]


def test_splitting_skewed_slots_preserves_results(spark, awkward_folder):
    hits = Tables(spark, awkward_folder).hits
    run_sequencing = partial(sequence_hits, hits.distinct(), session_slots(hits))
    with settings(spark, SMALL_TASK_SETTINGS):
        split_result = run_sequencing(crowded_slot=1)
    assert rows_of(split_result) == rows_of(run_sequencing(), *split_result.columns)


def test_latest_marker_is_forward_filled_across_range_partitions(spark):
    hits = [hit(1, f"10-05 10:{i // 3:02}", hit_id=i) for i in range(90)]
    marker = when(col("hit_id").isin(5, 62), struct("ts", "hit_id"))
    with settings(spark, SMALL_TASK_SETTINGS):
        result = with_latest(
            make_df(spark, "hits", hits).withColumn("mark", marker), "mark", "latest"
        )
    latest_ids = [
        latest_id for _, latest_id in rows_of(result, "hit_id", "latest.hit_id")
    ]
    assert latest_ids == [None] * 3 + [5] * 57 + [62] * 30


def test_funnel_steps_must_come_in_order(spark):
    hits = [
        hit(1, "10-05 10:00", "/signup"),
        hit(1, "10-05 10:01", "/offer"),
        goal(1, "10-05 10:02"),
        hit(1, "10-05 10:20", "/Signup/"),
        goal(1, "10-05 10:31"),
        hit(2, "10-05 10:00", "/signup"),
        hit(2, "10-05 10:01", "/offer"),
        goal(2, "10-05 10:02"),
    ]
    result = kpi_funnel(spark, make_tables(spark, hits=hits))
    assert rows_of(result) == [("site 1", "(not set)", 2, 2, 1, 1, 1800.0)]
