"""Tests for diffing and rolling back runs, using a bundle rerun with changes to two brands."""

import shutil
from pathlib import Path

import duckdb
import pytest

from sitetally import (
    OutputFolder,
    ReportFile,
    backfill_bundles,
    bundle_changes,
    undo_run,
)
from sitetally.plans.bundle import read_bundles, write_bundle
from sitetally.plans.revisions import RollbackConflictError
from sitetally.plans.revisions_sql import BUNDLE_CHANGES
from tests.support import assert_same_rows, brand, hit, rows_of, make_tables
from tests.test_outputs import (
    OCTOBER,
    get_file_mtimes,
    read_published_outputs,
    killed_at,
)

MEDIUM, OVERVIEW, PAGES = (
    f"{t}-20171001-20171031.csv" for t in ("Medium", "Overview", "Pages")
)
SPECIAL_CHARS_PATH = '/a,"b"\n'


def make_visit_tables(spark, *paths_per_brand: list[str]):
    """Build tables with one visitor per path, given one list of paths per brand."""
    hits = [
        hit(visitor, "10-05 10:00", path, view_id=view_id)
        for view_id, paths in enumerate(paths_per_brand, 1)
        for visitor, path in enumerate(paths)
    ]
    return make_tables(spark, hits=hits, brands=[brand(1), brand(2), brand(3)])


def read_session_counts(spark, folder: Path) -> list[int]:
    overview_df = read_bundles(spark, str(folder)).where(f"file_name = '{OVERVIEW}'")
    return [sessions for _, sessions in rows_of(overview_df, "brand", "sessions")]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("history")
    write_bundle(
        make_visit_tables(spark, ["/", SPECIAL_CHARS_PATH], ["/"], ["/"]),
        OCTOBER,
        str(root / "first"),
    )
    rerun_dir = shutil.copytree(root / "first", root / "rerun")
    write_bundle(
        make_visit_tables(spark, ["/", "/", ""], [], ["/"]), OCTOBER, str(rerun_dir)
    )
    return root


@pytest.fixture
def folder(history, tmp_path) -> Path:
    return shutil.copytree(history / "rerun", tmp_path / "outputs")


@pytest.fixture
def rerun(spark, folder) -> str:
    return OutputFolder(spark, str(folder)).latest_run()


def test_bundle_changes_lists_only_added_removed_and_altered_rows(
    spark, history, folder
):
    changes_df = bundle_changes(spark, str(folder))
    pages_df = changes_df.where(f"file_name = '{PAGES}'")
    assert rows_of(
        pages_df, "brand", "page", "change", "pageviews_change", "kpi_change"
    ) == [
        ("site 1", "", "added", 1, None),
        ("site 1", "/", "altered", 1, None),
        ("site 1", SPECIAL_CHARS_PATH, "removed", -1, None),
        ("site 2", "/", "removed", -1, None),
    ]
    connection = duckdb.connect()
    for name, path in {"old_bundle": history / "first", "new_bundle": folder}.items():
        connection.register(name, read_bundles(spark, str(path)).toArrow())
    assert_same_rows(changes_df.collect(), connection.sql(BUNDLE_CHANGES).fetchall())


@pytest.mark.parametrize("step", [0, 5])
def test_retry_completes_interrupted_rollback(spark, history, folder, rerun, step):
    with killed_at(step, ["move"]) as failed_calls:
        undo_run(spark, str(folder), rerun)
    assert failed_calls and read_session_counts(spark, folder) == (
        [2, 1, 1] if step else [3, 1]
    )
    assert undo_run(spark, str(folder), rerun) == (
        [] if step else [MEDIUM, OVERVIEW, PAGES]
    )
    assert read_published_outputs(folder) == read_published_outputs(history / "first")


def test_rollback_of_selected_brands_is_reversible(spark, history, folder, rerun):
    before = get_file_mtimes(folder)
    assert (
        undo_run(spark, str(folder), rerun, []) == []
        and get_file_mtimes(folder) == before
    )
    undo_run(spark, str(folder), rerun, ["site 2"])
    assert read_session_counts(spark, folder) == [3, 1, 1]
    undo_run(spark, str(folder), OutputFolder(spark, str(folder)).latest_run())
    assert read_published_outputs(folder) == read_published_outputs(history / "rerun")


def test_rollback_never_reverts_later_runs(spark, folder, rerun):
    updated_tables = make_visit_tables(spark, [], ["/"] * 4, ["/"] * 5)
    ReportFile("overview", OCTOBER).write(
        updated_tables, str(folder), ["site 2", "site 3"]
    )
    before = get_file_mtimes(folder)
    with pytest.raises(RollbackConflictError, match="site 2"):
        undo_run(spark, str(folder), rerun)
    assert get_file_mtimes(folder) == before
    undo_run(spark, str(folder), rerun, ["site 1", "site 3"])
    assert read_session_counts(spark, folder) == [2, 4, 5]


def test_backfill_rewrites_outputs_after_initial_run_is_rolled_back(
    spark, history, tmp_path
):
    folder = str(shutil.copytree(history / "first", tmp_path / "outputs"))
    undo_run(spark, folder, OutputFolder(spark, folder).latest_run())
    assert read_bundles(spark, folder).isEmpty()
    assert backfill_bundles(make_visit_tables(spark, ["/"]), folder) == [
        MEDIUM,
        OVERVIEW,
        PAGES,
    ]


def test_rollback_raises_for_unknown_run_or_deleted_version(spark, folder, rerun):
    with pytest.raises(FileNotFoundError, match="no output of the run"):
        undo_run(spark, str(folder), "no such run")
    shutil.rmtree(folder / "_replaced" / rerun / "old" / PAGES)
    with pytest.raises(FileNotFoundError, match="is not kept"):
        undo_run(spark, str(folder), rerun)
