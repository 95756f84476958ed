"""Tests for streaming jobs across restarts, failures and batch boundary edge cases."""

import json
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import month, to_date

from sitetally.cli import main
from sitetally.plans.bundle import read_bundles
from sitetally.runtime import LOCAL_SESSION_MERGE_SETTING
from sitetally.sources.folders import Folder
from sitetally.sources.tables import Tables
from sitetally.streaming import jobs, results_sql, signals
from sitetally.streaming.signals import PaidMediaGoals, UnknownMediumAlerts
from sitetally.streaming.upkeep import AdDelivery, DailyOverview, HitIngestion
from sitetally.streaming.windows import ActiveVisitors, CatalogPageviews, LiveSessions
from tests.awkward import write_tables
from tests.small_world import SMALL_DATASET, day
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    goal,
    hit,
    rows_of,
    make_tables,
)

SQL_BY_JOB = {
    HitIngestion: results_sql.STREAM_LOAD_HITS,
    DailyOverview: results_sql.STREAM_DAILY_OVERVIEW,
    AdDelivery: results_sql.STREAM_AD_DELIVERY,
    LiveSessions: results_sql.STREAM_SESSIONS,
    CatalogPageviews: results_sql.STREAM_CATALOG_PAGEVIEWS,
    ActiveVisitors: results_sql.STREAM_ACTIVE_VISITORS,
    UnknownMediumAlerts: results_sql.STREAM_UNKNOWN_MEDIUM_ALERTS,
    PaidMediaGoals: results_sql.STREAM_PAID_MEDIA_GOALS,
}

# Computed by hand from SMALL_DATASET: (filter condition, columns, expected rows).
EXPECTED_BY_JOB = {
    HitIngestion: ("true", "status", [("ok",)] * 18),
    DailyOverview: (
        "brand = 'site 1'",
        "session_date sessions new_users pageviews kpi",
        [
            (day("09-28"), 1, 1, 2, 0),
            (day("10-05"), 2, 1, 4, 1),
            (day("10-06"), 1, 1, 2, 0),
        ],
    ),
    AdDelivery: (
        "true",
        "line_count ad_impressions",
        [(1, 10), (1, 30), (1, 50), (1, 200)],
    ),
    LiveSessions: ("true", "hit_count", [(1,), *[(2,)] * 6, (5,)]),
    CatalogPageviews: (
        "true",
        "title pageviews",
        [("Home", 1)] * 5 + [("Offer", 1)] * 3,
    ),
    ActiveVisitors: (
        "hit_count > 2",
        "window_start active_visitors hit_count",
        [(at(f"10-05 {start}"), 1, 5) for start in ("09:40", "09:50", "10:00")],
    ),
    UnknownMediumAlerts: (
        "true",
        "medium alerted_at first_received_ts",
        [("video referral", at("12-01 10:00"), at("09-28 10:00"))],
    ),
    PaidMediaGoals: (
        "true",
        "brand touch_ts campaign",
        [("site 2", at("10-05 15:00"), "Launch")],
    ),
}


def make_job(job_type, tables, base_dir):
    return job_type(tables, str(base_dir / f"inbox-{job_type.name}"), str(base_dir))


def deliver(job, rows) -> None:
    if isinstance(rows, list):
        rows = make_df(job.spark, job.input_table, rows)
    rows.write.parquet(job.inbox, mode="append")
    job.catch_up()


def test_failure_after_any_write_causes_no_data_loss_or_duplicates(
    spark, awkward_folder, tmp_path, monkeypatch
):
    """Send two overlapping batches to each job and inject a failure after every table write."""
    publish_text = Folder.publish_text
    failed_writes = set()

    def publish_and_fail(folder, name, text):
        publish_text(folder, name, text)
        if not name.endswith(".json"):
            return
        # Delivery logs are rewritten on every retry, but a given batch keeps the same partitions.
        is_log = folder.path.split("/")[-2] in ("session_hits", "ad_line_versions")
        write_key = (
            folder.path,
            len(json.loads(text)["partitions"]) if is_log else name,
        )
        if write_key not in failed_writes:
            failed_writes.add(write_key)
            raise OSError("made-up failure")

    def restart_until_done(job) -> None:
        for _ in range(10):
            try:
                return job.catch_up()
            except StreamingQueryException as error:
                assert "made-up failure" in str(error)
        raise AssertionError(f"{type(job).__name__} makes no progress")

    def check_recovery(job_type) -> None:
        tables = Tables(spark, awkward_folder)
        job = make_job(job_type, tables, tmp_path)
        input_df = getattr(tables, job.input_table)
        arrival_date = to_date(job.arrival)
        for batch_filter in (
            arrival_date <= "2017-10-02",
            arrival_date >= "2017-10-02",
        ):
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                deliver(job, input_df.where(batch_filter))
            restart_until_done(job)
        assert_matches_sql(job.result(), awkward_folder, SQL_BY_JOB[job_type])

    monkeypatch.setattr(Folder, "publish_text", publish_and_fail)
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(check_recovery, SQL_BY_JOB))


def test_hit_three_days_late_merges_sessions_despite_clock_skew(spark, tmp_path):
    job = make_job(LiveSessions, make_tables(spark), tmp_path)
    future_dated_hit = hit(2, "12-24 10:00", received="10-08 10:25")
    deliver(job, [hit(1, "10-05 09:55"), hit(1, "10-05 10:55"), future_dated_hit])
    assert job.table.read().count() == 0 and job.result().count() == 3

    deliver(job, [hit(1, "10-05 10:25", received="10-08 10:25"), hit(3, "10-09 12:00")])
    assert rows_of(job.table.read(), "visitor_id", "hit_count") == [(1, 3)]
    assert rows_of(job.result(), "visitor_id", "hit_count") == [(1, 3), (2, 1), (3, 1)]


def test_goal_is_attributed_immediately_and_updated_by_late_touch(spark, tmp_path):
    job = make_job(PaidMediaGoals, make_tables(spark), tmp_path)
    deliver(job, [hit(1, "10-01 10:00", medium="cpm"), goal(1, "10-08 10:00")])
    assert rows_of(job.result(), "touch_ts") == [(at("10-01 10:00"),)]
    deliver(job, [hit(1, "10-07 10:00", medium="Video", received="10-09 10:00")])
    assert rows_of(job.result(), "touch_ts") == [(at("10-07 10:00"),)]


def test_ad_totals_are_independent_of_load_order(spark, awkward_folder, tmp_path):
    tables = Tables(spark, awkward_folder)
    job = make_job(AdDelivery, tables, tmp_path)
    for months in ([11], [9, 12], [10, 11]):
        deliver(job, tables.ad_stats.where(month("loaded_at").isin(months)))
    assert_matches_sql(job.result(), awkward_folder, results_sql.STREAM_AD_DELIVERY)


def test_loads_and_streams_share_output_dir_and_survive_checkpoint_reset(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir.mkdir()
    write_tables(data_dir, SMALL_DATASET)
    path_args = ["--data", str(data_dir), "--out", str(output_dir)]

    def load_table(table: str) -> None:
        main(["load", table, "--batch", "0", *path_args])

    def check_stream(job_type) -> None:
        job = make_job(job_type, Tables(spark, str(data_dir)), output_dir)
        df = getattr(job.tables, job.input_table)
        is_early = to_date(job.arrival) <= "2017-10-06"
        deliver(job, df.where(is_early))
        shutil.rmtree(f"{job.folder}/checkpoint")
        deliver(job, df.where(~is_early))
        condition, columns, expected = EXPECTED_BY_JOB[job_type]
        assert (
            rows_of(job.result().where(condition), *columns.split()) == expected
        ), job.name

    with ThreadPoolExecutor(max_workers=5) as pool:
        list(
            pool.map(
                load_table, ["hits", "sessions", "visitors", "ad-lines", "placements"]
            )
        )
        list(pool.map(check_stream, EXPECTED_BY_JOB))

    date_args = ["--start", "2017-12-1", "--end", "2017-12-31"]
    main(
        [
            "report",
            "overview",
            "--hit-store",
            str(output_dir / "live-hits"),
            *date_args,
            *path_args,
        ]
    )
    assert rows_of(read_bundles(spark, str(output_dir)), "brand", "pageviews") == [
        ("site 2", 2)
    ]


def test_sessions_are_merged_before_the_shuffle_in_any_spark_session(spark, tmp_path):
    untuned_spark = spark.newSession()
    untuned_spark.conf.set(LOCAL_SESSION_MERGE_SETTING, "false")
    job = make_job(LiveSessions, make_tables(untuned_spark), tmp_path)
    make_df(untuned_spark, "hits", [hit(1, "10-05 10:00")]).write.parquet(job.inbox)
    query = job.start()
    query.awaitTermination()
    assert query._jsq.explainInternal(False).count("MergingSessions") == 2


def test_attribution_only_processes_visitors_with_a_goal(spark, tmp_path, monkeypatch):
    seen_visitors = set()
    with_latest = signals.with_latest

    def with_latest_spy(events, *args):
        seen_visitors.update(rows_of(events, "visitor_id"))
        return with_latest(events, *args)

    monkeypatch.setattr(signals, "with_latest", with_latest_spy)
    job = make_job(PaidMediaGoals, make_tables(spark), tmp_path)
    touches = [hit(visitor, "10-01 10:00", medium="cpm") for visitor in (1, 2)]
    deliver(job, [*touches, goal(1, "10-02 10:00")])
    assert seen_visitors == {(1,)} and rows_of(job.result(), "visitor_id") == [(1,)]


def test_larger_log_is_replayed_in_more_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "DELIVERY_ROWS", 4)
    job = make_job(HitIngestion, make_tables(spark), tmp_path)
    batches = []
    monkeypatch.setattr(
        job, "store", lambda rows, _: batches.append(rows_of(rows, "visitor_id"))
    )
    hits_df = make_df(
        spark, "hits", [hit(n, f"10-05 10:{n:02}") for n in reversed(range(16))]
    )
    jobs.deliver_to_inbox(hits_df, [job], deliveries=2)
    batch_bounds = [(0, 3), (3, 7), (7, 11), (11, 16)]
    assert batches == [[(n,) for n in range(*bounds)] for bounds in batch_bounds]


def test_sessions_deduplicate_hits_without_a_state_row_per_hit(spark, tmp_path):
    job = make_job(LiveSessions, make_tables(spark), tmp_path)
    hits = [
        *(hit(1, f"10-05 10:0{minute}") for minute in range(5)),
        goal(1, "10-05 10:05"),
    ]
    make_df(spark, "hits", hits * 2).write.parquet(job.inbox)
    query = job.start()
    query.awaitTermination()
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1

    # Duplicates arrive while the session is open, and again after it has closed.
    for _ in range(2):
        deliver(job, [*hits[2:], hit(2, "10-20 10:00")])
        assert rows_of(job.table.read(), "hit_count", "page_depth", "goals") == [
            (6, 5, "16")
        ]
