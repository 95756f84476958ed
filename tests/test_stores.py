"""Tests for stored tables with replayed, out-of-order and interrupted batches."""

import os
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sitetally.operators.segments import brand_hits
from sitetally.operators.sessions import build_sessions
from sitetally.periods import Period
from sitetally.plans.reports import run_report
from sitetally.plans.reports_sql import REPORT_PARTNER_A
from sitetally.sources.folders import Folder
from sitetally.sources.stored_table import StoredTable, SummaryTable
from sitetally.sources.tables import Tables
from sitetally.stores.ad_lines import AdLineStore
from sitetally.stores.erasure import VisitorLevelStores
from sitetally.stores.feed_history import FeedHistory
from sitetally.stores.hits import HitStore
from sitetally.stores.placements import PlacementStore
from sitetally.stores.sessions import SessionStore
from sitetally.stores.visitors import VisitorStore, visitor_table_upsert
from tests.support import (
    assert_matches_sql,
    at,
    brand,
    make_df,
    hit,
    rows_of,
    make_tables,
)


def list_data_files(folder) -> set:
    return set(folder.rglob("*.parquet"))


def visitors_on_disk(folder) -> set:
    """Return visitor IDs from all data files, current or stale, excluding the erasure list."""
    files = (
        path for path in list_data_files(folder) if "erased_visitors" not in path.parts
    )
    tables = (pq.ParquetFile(path).read().to_pydict() for path in files)
    return {visitor for table in tables for visitor in table.get("visitor_id", [])}


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, str(tmp_path), col("id") % 2)
    table.append(spark.range(2).withColumn("version", lit(1)), "a/1")
    update = spark.range(1, 4, 2).withColumn("version", lit(2))

    def fail_publish(*_):
        raise OSError("lost before the manifest was written")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", fail_publish)
        table.upsert(update, "b", ["id"])
    assert rows_of(table.read()) == [(0, 1), (1, 1)]

    table.upsert(update, "b", ["id"])
    table.append(update, "b")
    assert rows_of(table.read()) == [(0, 1), (1, 2), (3, 2)]
    assert table.version() == 2 and table.has("a/1") and table.changed_by("b") == ["1"]
    unused = table.unused_folders()
    assert unused and not any(
        folder in path for folder in unused for path in table.read().inputFiles()
    )


def test_hit_store_deduplicates_and_filters_by_view_and_date(spark, tmp_path):
    brands = make_df(spark, "brands", [brand(1), brand(2)])
    initial_hits = [
        hit(1, "10-05 10:00"),
        hit(None, "10-05 10:00"),
        hit(1, "10-05 10:00", view_id=9),
    ]
    later_hits = [hit(1, "10-06 10:00"), hit(1, "10-06 10:00", view_id=2)]
    store = HitStore(spark, str(tmp_path))
    store.load(make_df(spark, "hits", initial_hits * 2), brands, "first")
    store.load(make_df(spark, "hits", initial_hits + later_hits), brands, "overlapping")

    statuses = [status for (status,) in rows_of(store.everything(), "status")]
    assert statuses == ["no_visitor", "ok", "ok", "ok", "unknown_view"]
    filtered_hits = store.read([1], Period.of("2017-10-06", "2017-10-09"))
    assert rows_of(filtered_hits) == rows_of(make_df(spark, "hits", later_hits[:1]))
    assert all("2017-10-06" in path for path in filtered_hits.inputFiles())


def test_late_hits_merge_and_renumber_sessions(spark, tmp_path):
    initial_hits = [
        hit(1, "10-05 10:00", medium="email"),
        hit(1, "10-05 10:50", medium="cpc"),
        hit(1, "10-07 10:00", medium="social"),
        hit(2, "10-07 10:00", medium="video"),
    ]
    gap_hit = hit(1, "10-05 10:25")
    earlier_hit = hit(2, "10-01 10:00", medium="direct")
    for name, hits in [
        ("1", initial_hits),
        ("2", [gap_hit]),
        ("2", [gap_hit]),
        ("3", [*initial_hits, earlier_hit]),
    ]:
        SessionStore(spark, str(tmp_path)).apply(make_df(spark, "hits", hits), name)

    stored = SessionStore(spark, str(tmp_path)).read()
    assert rows_of(
        stored, "visitor_id", "session_seq", "medium", "hit_count", "changed_in"
    ) == [
        (1, 1, "email", 3, 2),
        (1, 2, "social", 1, 2),
        (2, 1, "direct", 1, 3),
        (2, 2, "video", 1, 3),
    ]


@pytest.mark.parametrize("table", ["session_hits", "sessions"])
def test_failed_batch_can_be_retried_under_another_name(
    spark, tmp_path, monkeypatch, table
):
    publish_text = Folder.publish_text

    def publish_and_fail(folder, name, text):
        publish_text(folder, name, text)
        if folder.path.endswith(f"/{table}/_manifests"):
            raise OSError("made-up failure")

    hits = [hit(1, "10-05 10:00"), hit(1, "10-05 10:01")]
    store = SessionStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish_text", publish_and_fail)
        store.apply(make_df(spark, "hits", hits[:1]), "first try")
    store.apply(make_df(spark, "hits", hits), "second try")
    assert rows_of(store.read(), "hit_count") == [(2,)]


def test_rerun_processes_only_months_with_new_hits(spark, tmp_path):
    hits = [hit(1, "10-05 10:00"), hit(1, "11-05 10:00"), hit(1, "11-06 10:00")]
    visitor_table_upsert(spark, make_tables(spark, hits=hits[:2]), str(tmp_path))
    stored = visitor_table_upsert(spark, make_tables(spark, hits=hits), str(tmp_path))
    assert rows_of(stored, "hit_count") == [(3,)]
    assert VisitorStore(spark, str(tmp_path)).table.version() == 3


def test_reports_run_on_stored_sessions_without_raw_hits(
    spark, tmp_path, awkward_folder
):
    tables = Tables(spark, awkward_folder)
    store = SessionStore(spark, str(tmp_path))
    store.apply(brand_hits(tables.hits, tables.brands), "history")
    lookups = Tables(spark, brands=tables.brands, indications=tables.indications)
    report = run_report(lookups.with_sessions(store.read()), "partner_a")
    assert_matches_sql(report, awkward_folder, REPORT_PARTNER_A)


def test_late_arriving_earlier_hit_updates_visitor_first_touch(spark, tmp_path):
    initial_hit = hit(1, "10-05 10:00", medium="email")
    late_hit = hit(1, "10-01 10:00", received="11-02 10:00")
    store = VisitorStore(spark, str(tmp_path))
    for name, hits in [
        ("1", [initial_hit]),
        ("2", [late_hit, late_hit]),
        ("again", [initial_hit, late_hit]),
    ]:
        store.apply(make_df(spark, "hits", hits), name)
    assert rows_of(
        store.read(), "first_ts", "first_medium", "hit_count", "first_batch"
    ) == [(at("10-01 10:00"), "(not set)", 2, "201710")]


def test_older_ad_line_does_not_overwrite_newer_version(spark, tmp_path):
    line = {"stat_id": 1, "view_id": 1, "stat_date": date(2017, 10, 1)}
    old = {**line, "ad_clicks": 5, "loaded_at": datetime(2017, 10, 2)}
    new = {**line, "ad_clicks": None, "loaded_at": datetime(2017, 10, 9)}
    store = AdLineStore(spark, str(tmp_path))
    for name, lines in [("new", [new]), ("old", [old]), ("again", [old, new])]:
        store.apply(make_df(spark, "ad_stats", lines), name)
    assert rows_of(store.read(), "ad_clicks", "versions") == [(None, 2)]


def test_stale_or_duplicate_export_does_not_change_placement_name(spark, tmp_path):
    store = PlacementStore(spark, str(tmp_path))
    store.seed(
        make_df(spark, "placements", [{"placement_id": "1", "placement": "seeded"}])
    )
    for batch, day, name in [("a", 9, "newest"), ("b", 2, "older"), ("c", 9, "newest")]:
        export = {
            "file_name": f"{name}.csv",
            "exported_at": datetime(2017, 10, day),
            "file_text": "\n" * 9 + f"Placement ID,Placement\n1,{name}",
        }
        store.apply(make_df(spark, "placement_exports", [export]), batch)
    (row,) = rows_of(store.read())
    assert row == ("1", "newest", "seeded", "newest.csv", at("10-09"), "updated")


def test_reloading_month_with_no_remaining_traffic_removes_it_from_feed_history(
    spark, tmp_path
):
    hits = [
        hit(1, "10-31 10:00"),
        hit(1, "10-31 10:01", "/hcp/", received="11-03 10:00"),
        hit(2, "11-05 10:00"),
    ]
    tables = make_tables(spark, hits=hits, brands=[brand(exclude_path="/hcp/")])
    history = FeedHistory(spark, str(tmp_path))
    history.load(tables, "201710", received_before="2017-11-01")
    history.load(tables, "201711")
    history.load(tables, "201711")
    assert history.read().count() == 2
    history.load(tables, "201710")
    assert rows_of(history.read(), "media_date", "visits") == [(date(2017, 11, 1), 1)]


def test_upsert_does_not_list_full_manifest_history(spark, tmp_path, monkeypatch):
    StoredTable(spark, str(tmp_path), lit(0)).append(spark.range(1), "first")
    manifest = next((tmp_path / "_manifests").glob("*.json"))
    for version in range(2, 1441):
        manifest.with_name(f"{version:010d}.json").write_text(manifest.read_text())
    list_names, listed = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed.extend(list_names(folder)) or list_names(folder),
    )

    table = StoredTable(spark, str(tmp_path), lit(0))
    table.upsert(spark.range(2), "next", ["id"])
    assert table.version() == 1441 and table.has("first") and len(listed) < 20


def test_deltas_are_compacted_only_when_level_is_full(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SummaryTable, "fan_in", 2)
    summary = SummaryTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id"))
    )
    levels = []
    for batch_id in range(1, 6):
        summary.add(spark.range(batch_id, batch_id + 1), str(batch_id))
        levels.append("".join(summary.table.partitions()))
    assert levels == ["0", "1", "01", "2", "02"] and rows_of(summary.read()) == [(15,)]


def test_daily_batch_does_not_read_or_rewrite_older_files(spark, tmp_path):
    history = [hit(1, "10-01 10:00"), hit(1, "10-02 10:00"), hit(2, "10-03 10:00")]
    sessions = SessionStore(spark, str(tmp_path))
    visitors = VisitorStore(spark, str(tmp_path))
    for store in (sessions, visitors):
        store.apply(make_df(spark, "hits", history), "history")
    backups = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path)
        if "last_" not in str(path)
    }
    # Deliberately corrupt the older files so that any attempt to read them fails.
    for path in backups:
        path.write_bytes(b"not parquet")

    # The new visitor's late-arriving hit must not trigger reads of other visitors' date partitions.
    daily_hits = [hit(1, "10-09 10:00"), hit(3, "09-20 10:00", received="10-09 10:00")]
    for store in (sessions, visitors):
        store.apply(make_df(spark, "hits", daily_hits), "today")

    for path, content in backups.items():
        path.write_bytes(content)
    assert sessions.table.unused_folders() == visitors.table.unused_folders() == []
    assert rows_of(visitors.read(), "visitor_id", "hit_count") == [
        (1, 3),
        (2, 1),
        (3, 1),
    ]
    session_keys = rows_of(sessions.read(), "visitor_id", "session_seq")
    assert session_keys == [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)]


def test_sessions_merged_out_of_order_match_full_load(spark, tmp_path):
    rng = Random(0)
    hours = rng.choices(
        [f"10-0{day} {hour}" for day in "1234" for hour in (10, 11)], k=400
    )
    hits = [hit(rng.randrange(40), f"{hour}:{rng.randrange(60):02}") for hour in hours]
    store = SessionStore(spark, str(tmp_path), tags=())
    for offset in range(0, 400, 100):
        store.apply(make_df(spark, "hits", hits[offset : offset + 110]), str(offset))
    expected = build_sessions(make_df(spark, "hits", hits), ())
    assert rows_of(store.read(), *expected.columns) == rows_of(expected)


def test_visitor_store_identifies_new_users_without_historical_hits(spark, tmp_path):
    hits = [hit(1, "09-05 10:00"), hit(1, "10-05 10:00"), hit(2, "10-05 10:00")]
    store = VisitorStore(spark, str(tmp_path))
    store.apply(make_df(spark, "hits", hits), "history")
    tables = make_tables(spark, hits=hits[1:]).with_visitors(store.read())
    assert rows_of(run_report(tables, "overview"), "uvs", "new_users") == [(2, 1)]


def test_export_folder_sync_merges_by_date_and_is_idempotent(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = PlacementStore(spark, str(tmp_path / "store"))
    inbox.mkdir()

    def write_and_sync(file_name: str, day: int, name: str) -> int:
        (inbox / file_name).write_text(
            "\n" * 9 + f"Placement ID,Placement\n1,{name}\nx,bad"
        )
        os.utime(inbox / file_name, (0, day * 86_400))
        return store.sync(str(inbox))

    assert [
        write_and_sync("a.csv", 9, "newest"),
        write_and_sync("b.csv", 2, "older"),
    ] == [1, 1]
    assert rows_of(store.read(), "placement", "exported_at") == [
        ("newest", datetime(1970, 1, 10))
    ]
    assert [
        write_and_sync("b.csv", 20, "replaced"),
        write_and_sync("_c.csv", 30, "hidden"),
    ] == [1, 1]
    files_before = list_data_files(tmp_path)
    assert store.sync(str(inbox)) == 0 and list_data_files(tmp_path) == files_before
    assert rows_of(store.read(), "placement", "file_name") == [("replaced", "b.csv")]
    assert rows_of(store.rejected.read()) == [("_c.csv", "unreadable file name")]
    quarantined_lines = rows_of(store.quarantine.read(), "file_name", "line_no")
    assert quarantined_lines == [("a.csv", 12), ("b.csv", 12)]


def test_erased_visitors_are_purged_from_all_files_and_not_reingested(spark, tmp_path):
    brands = make_df(spark, "brands", [brand()])
    stores = VisitorLevelStores(spark, str(tmp_path))
    initial_hits = [
        hit(visitor, "10-05 10:00", view_id=view)
        for visitor in (1, 2, 4)
        for view in (1, 9)
    ]
    stores.load(
        make_df(spark, "hits", [*initial_hits, hit(None, "10-05 10:00")]),
        brands,
        "first",
    )
    assert stores.erase([1, 3]) == []
    files_before = list_data_files(tmp_path)
    assert stores.erase([1, 3]) == [] and list_data_files(tmp_path) == files_before

    later_hits = [hit(visitor, "10-06 10:00") for visitor in (1, 2, 3)]
    stores.load(make_df(spark, "hits", initial_hits + later_hits), brands, "later")
    assert visitors_on_disk(tmp_path) == {None, 2, 4}
    assert rows_of(stores.totals().where("store = 'sessions'"), "row_count") == [
        (2,),
        (3,),
    ]

    # A separate run deletes only files it wrote and returns the folders that still need deleting.
    files_before = list_data_files(tmp_path)
    stale_dirs = VisitorLevelStores(spark, str(tmp_path)).erase([4])
    assert list_data_files(tmp_path) > files_before
    retained_dirs = {
        path.parent
        for path in list_data_files(tmp_path)
        if str(path.parent) not in stale_dirs
    }
    assert set().union(*map(visitors_on_disk, retained_dirs)) == {None, 2}
