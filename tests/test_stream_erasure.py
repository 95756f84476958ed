"""Tests for visitor erasure from streaming job tables and for stream behavior after a restart."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from sitetally.cli import main
from sitetally.stores.erased_visitors import NUM_SALT_BUCKETS, ErasedVisitors
from sitetally.stores.erasure import VISITOR_LEVEL_JOBS, VisitorLevelStores
from sitetally.streaming.signals import PaidMediaGoals
from sitetally.streaming.upkeep import HitIngestion
from sitetally.streaming.windows import LiveSessions
from tests.small_world import day
from tests.support import at, make_df, goal, hit, rows_of, settings, make_tables
from tests.test_stores import list_data_files, visitors_on_disk
from tests.test_streaming import deliver, make_job


def deliver_to_all(jobs, hits: list[dict]) -> None:
    with ThreadPoolExecutor(len(jobs)) as pool:
        list(pool.map(deliver, jobs, [hits] * len(jobs)))


def test_streaming_tables_exclude_erased_visitors_after_restart(
    spark, tmp_path, capsys
):
    out, tables = tmp_path / "out", make_tables(spark)
    jobs = [
        job_cls(tables, str(tmp_path / job_cls.name), str(out))
        for job_cls in VISITOR_LEVEL_JOBS
    ]
    ingestion, sessions, goals, overview, active = jobs

    def make_pre_erasure_hits(visitor: int) -> list[dict]:
        """Build a closed session with a matched goal, a quarantined hit, and a pending goal."""
        return [
            hit(visitor, "09-20 10:00", medium="cpm"),
            goal(visitor, "09-20 10:01"),
            hit(visitor, "09-20 11:00", view_id=9),
            goal(visitor, "10-05 10:00"),
        ]

    def make_post_erasure_hits(visitor: int) -> list[dict]:
        late_touch = hit(visitor, "10-05 09:50", medium="video", received="10-06 10:00")
        return [late_touch, hit(visitor, "10-20 10:00")]

    deliver_to_all(
        jobs,
        [
            *make_pre_erasure_hits(1),
            *make_pre_erasure_hits(2),
            hit(None, "10-05 10:00"),
        ],
    )
    (tmp_path / "ids.txt").write_text("1\n3\n")
    erase_args = [
        "erase",
        f"--visitors={tmp_path}/ids.txt",
        f"--data={tmp_path}",
        f"--out={out}",
    ]
    main(erase_args)
    reported_dirs = capsys.readouterr().out.split()
    files_before = list_data_files(out)
    main(erase_args)
    assert (
        capsys.readouterr().out.split() == reported_dirs
        and list_data_files(out) == files_before
    )
    deliver_to_all(
        jobs,
        [
            *make_post_erasure_hits(1),
            *make_post_erasure_hits(2),
            *make_post_erasure_hits(3),
        ],
    )

    retained_dirs = {path.parent for path in list_data_files(out)} - set(
        map(Path, reported_dirs)
    )
    assert set().union(*map(visitors_on_disk, retained_dirs)) == {None, 2}
    assert rows_of(ingestion.result(), "visitor_id") == [(None,), *[(2,)] * 6]
    assert rows_of(sessions.result(), "visitor_id", "hit_count") == [
        (2, 1),
        (2, 1),
        (2, 2),
        (2, 2),
    ]
    assert rows_of(goals.result(), "touch_ts") == [
        (at("09-20 10:00"),),
        (at("10-05 09:50"),),
    ]
    expected_daily_uvs = [(day(text), 1) for text in ("09-20", "10-05", "10-20")]
    assert rows_of(overview.result(), "session_date", "uvs") == expected_daily_uvs
    assert set(
        rows_of(active.result().where("window_start > '2017-10-19'"), "hit_count")
    ) == {(1,)}
    state_dirs = VisitorLevelStores(spark, str(out)).state_folders()
    assert state_dirs == [
        f"{job.folder}/checkpoint/state" for job in (sessions, active)
    ]


def test_erasing_latest_finalized_day_preserves_earlier_sessions(spark, tmp_path):
    job = make_job(LiveSessions, make_tables(spark), tmp_path)
    deliver(job, [hit(2, "10-01 10:00"), hit(1, "10-03 10:00"), hit(3, "10-09 10:00")])
    assert VisitorLevelStores(spark, str(tmp_path), [job]).erase([1]) == []
    assert visitors_on_disk(Path(job.folder)) == {2, 3}
    assert rows_of(job.result(), "visitor_id") == [(2,), (3,)]


def test_batch_that_failed_before_erasure_completes_on_restart(
    spark, tmp_path, monkeypatch
):
    job = make_job(PaidMediaGoals, make_tables(spark), tmp_path)
    touches = [hit(visitor, "10-01 10:00", medium="cpm") for visitor in (1, 2)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.matches, "upsert", None)
        deliver(job, [*touches, goal(1, "10-02 10:00"), goal(2, "10-02 10:00")])
    VisitorLevelStores(spark, str(tmp_path), [job]).erase([1])
    job.catch_up()
    assert rows_of(job.result(), "visitor_id") == [(2,)]
    assert visitors_on_disk(Path(job.folder)) == {2}


def test_running_stream_fails_instead_of_ingesting_erased_visitors(spark, tmp_path):
    job = make_job(HitIngestion, make_tables(spark), tmp_path)
    Path(job.inbox).mkdir()
    query = job.start("100 milliseconds")
    VisitorLevelStores(spark, str(tmp_path)).erase([1])
    hits = make_df(spark, "hits", [hit(1, "10-05 10:00"), hit(2, "10-05 10:00")])
    hits.write.parquet(job.inbox, mode="append")
    with pytest.raises(StreamingQueryException, match="start it again"):
        query.awaitTermination(60)
    job.catch_up()
    assert rows_of(job.result(), "visitor_id") == [(2,)]


def test_hot_visitor_key_is_salted_when_erasure_list_is_too_large_to_broadcast(
    spark, tmp_path
):
    erased = ErasedVisitors(spark, str(tmp_path))
    erased.add(spark.range(5).toDF("visitor_id"))
    hits = make_df(
        spark, "hits", [hit(visitor, "10-05 10:00") for visitor in [1, 9, None] * 200]
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        filtered_hits = erased.leave_out_of_stream(hits, most=4)
        visitor_partitions = rows_of(
            filtered_hits.selectExpr("visitor_id", "spark_partition_id()")
        )
    assert [visitor for visitor, _ in visitor_partitions] == [None] * 200 + [9] * 200
    assert len(set(visitor_partitions)) > NUM_SALT_BUCKETS / 2
