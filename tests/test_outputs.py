"""Tests for CSV output consistency across reruns and simulated crashes at every commit step."""

import shutil
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, coalesce, inline, lit, raise_error, struct

from sitetally import (
    OutputFolder,
    Period,
    ReportFile,
    backfill_bundles,
    write_bundle,
    write_feed,
)
from sitetally.plans.bundle import read_bundles
from sitetally.sources.folders import Folder
from sitetally.sources.outputs import (
    FINISHED_MARKER,
    ConcurrentRunError,
    CorruptOutputError,
)
from tests.small_world import SMALL_DATASET
from tests.support import brand, hit, rows_of, make_tables
from tests.test_reports import read_csv_rows

OCTOBER = Period.month("201710")
BRANDS = [brand(1), brand(2)]


class SimulatedCrash(BaseException):
    """Simulated process termination that, unlike a regular exception, bypasses cleanup."""


@contextmanager
def killed_at(step: int, methods=("move", "publish_text")):
    """Simulate a crash after ``step`` successful calls to the given ``Folder`` methods.

    Yields a list of the failed calls' arguments, which stays empty if no crash occurs.
    """
    call_counter, failed_calls = count(), []

    def inject_crash(method):
        def wrapper(*args):
            if next(call_counter) >= step:
                failed_calls.append(args)
                raise SimulatedCrash
            return method(*args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        for name in methods:
            patch.setattr(Folder, name, inject_crash(getattr(Folder, name)))
        yield failed_calls


def read_output_rows(output: Path) -> list[tuple]:
    directories = [output, *output.glob("name=*")]
    return sorted(
        tuple(row.values()) for path in directories for row in read_csv_rows(path)
    )


def current(spark, folder: Path) -> dict[str, list]:
    """Return the rows of each committed output, as resolved by ``OutputFolder``."""
    committed = OutputFolder(spark, str(folder)).finished()
    return {
        name: read_output_rows(Path(output.path)) for name, output in committed.items()
    }


def read_published_outputs(folder: Path) -> dict[str, list]:
    """Read each output directly from the folder, as an external consumer would."""
    return {output.name: read_output_rows(output) for output in folder.glob("[!_]*")}


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def assert_recovers_at_every_step(spark, base_dir: Path, run, methods=("move",)) -> int:
    """Crash ``run`` at each step on a copy of ``base_dir`` and assert that a retry recovers.

    Returns the number of steps.
    """
    run(str(clean_dir := shutil.copytree(base_dir, base_dir.with_name("clean"))))
    before = read_published_outputs(base_dir)
    after = read_published_outputs(clean_dir)
    assert before != after
    for step in count():
        folder = shutil.copytree(base_dir, base_dir.with_name(f"step-{step}"))
        with killed_at(step, methods) as failed_calls:
            run(str(folder))
        if not failed_calls:
            return step
        assert current(spark, folder) in (before, after)
        assert any(
            read_published_outputs(folder).items() <= state.items()
            for state in (before, after)
        )
        run(str(folder))
        assert read_published_outputs(folder) == current(spark, folder) == after


def make_visit_tables(spark, *visitors_per_brand: int, days=("10-05",)):
    hits = [
        hit(visitor, f"{day} 10:00", view_id=view_id)
        for day in days
        for view_id, visitor_count in enumerate(visitors_per_brand, 1)
        for visitor in range(visitor_count)
    ]
    return make_tables(spark, hits=hits, brands=BRANDS)


def replace(spark, folder, outputs: dict[str, dict[str, int]], only=None) -> None:
    with OutputFolder(spark, str(folder)).replacing(outputs) as txn:
        for name, values in outputs.items():
            pairs = (struct(lit(label), lit(value)) for label, value in values.items())
            df = spark.range(1).select(inline(array(*pairs))).toDF("brand", "figure")
            txn.write(name, df, {}, only)


def test_outputs_commit_atomically_despite_crash_at_any_step(spark, tmp_path):
    def run(folder: str) -> None:
        replace(
            spark,
            folder,
            {"a": {"x": 10}, "b": {"x": 30}, "new": {"x": 50}},
            only=["x"],
        )

    replace(spark, tmp_path / "stored", {"a": {"x": 1, "y": 2}, "b": {"y": 4}})
    steps = assert_recovers_at_every_step(
        spark, tmp_path / "stored", run, ("move", "publish_text")
    )
    assert steps == 12
    assert read_published_outputs(tmp_path / "clean") == {
        "a": [("x", "10"), ("y", "2")],
        "b": [("x", "30"), ("y", "4")],
        "new": [("x", "50")],
    }
    committed = OutputFolder(spark, str(tmp_path / "step-6")).finished()
    assert [output.has_all_brands for output in committed.values()] == [
        True,
        True,
        False,
    ]


def test_next_run_completes_interrupted_recovery(spark, tmp_path):
    replace(spark, tmp_path, {"a": {"x": 1, "y": 1, "z": 1}})
    with killed_at(1, ["move"]):
        replace(spark, tmp_path, {"a": {"x": 2}}, only=["x"])
    with killed_at(1, ["move"]):
        replace(spark, tmp_path, {"a": {"z": 9}}, only=["z"])
    assert (
        read_published_outputs(tmp_path) == {}
        and ("x", "2") in current(spark, tmp_path)["a"]
    )
    replace(spark, tmp_path, {"a": {"y": 3}}, only=["y"])
    assert read_published_outputs(tmp_path) == {
        "a": [("x", "2"), ("y", "3"), ("z", "1")]
    }


def test_failed_task_leaves_output_folder_unchanged(spark, tmp_path):
    replace(spark, tmp_path, {"a": {"x": 1}})
    outputs = OutputFolder(spark, str(tmp_path))
    before = get_file_mtimes(tmp_path)
    failing_df = spark.range(9).select(
        raise_error("made-up failure").cast("string").alias("brand")
    )
    with pytest.raises(PySparkException, match="made-up"), outputs.replacing(
        ["a"]
    ) as txn:
        txn.write("a", failing_df, {})
    assert get_file_mtimes(tmp_path) == before and outputs.unused_folders() == []


def test_replaced_outputs_and_orphaned_staging_dirs_are_retained_and_listed(
    spark, tmp_path
):
    replace(spark, tmp_path, {"a": {"x": 1}})
    with killed_at(0):
        replace(spark, tmp_path, {"a": {"x": 2}})
    replace(spark, tmp_path, {"a": {"x": 3}})
    orphaned, replaced = map(Path, OutputFolder(spark, str(tmp_path)).unused_folders())
    assert read_output_rows(replaced / "old/a") == [("x", "1")] and not list(
        orphaned.rglob(FINISHED_MARKER)
    )


def test_conflicting_concurrent_write_is_rejected(spark, tmp_path):
    replace(spark, tmp_path, {"a": {"x": 1, "y": 1}})
    df = spark.range(1).select(lit("x").alias("brand"), lit(2).alias("figure"))
    outputs = OutputFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentRunError), outputs.replacing(["a"]) as txn:
        txn.write("a", df, {}, ["x"])
        replace(spark, tmp_path, {"a": {"y": 2}}, only=["y"])
    assert read_published_outputs(tmp_path) == {"a": [("x", "1"), ("y", "2")]}


@pytest.mark.parametrize("lost", ["part-*", FINISHED_MARKER])
def test_partial_overwrite_rejects_output_with_missing_file(spark, tmp_path, lost):
    replace(spark, tmp_path, {"a": {"x": 1, "y": 1}})
    next(tmp_path.glob(f"a/{lost}")).unlink()
    with pytest.raises(CorruptOutputError):
        replace(spark, tmp_path, {"a": {"x": 2}}, only=["x"])
    replace(spark, tmp_path, {"a": {"x": 1, "y": 1}})
    assert read_published_outputs(tmp_path) == {"a": [("x", "1"), ("y", "1")]}


def test_unmanaged_files_and_folders_are_never_replaced(spark, tmp_path):
    (tmp_path / "b").mkdir()
    for name, path in {"a": tmp_path / "a", "b": tmp_path / "b/budget.csv"}.items():
        path.write_text("keep me")
        with pytest.raises(FileExistsError, match="not an earlier output"):
            replace(spark, tmp_path, {name: {"x": 1}})
        assert path.read_text() == "keep me"


def test_rerun_with_brand_or_medium_filter_preserves_other_rows(spark, tmp_path):
    folder = str(tmp_path)
    report = ReportFile("ad_placements", OCTOBER)
    ad_stats = SMALL_DATASET["ad_stats"]
    initial_df = report.write(
        make_tables(spark, ad_stats=ad_stats, brands=BRANDS), folder
    )
    assert rows_of(initial_df) == [
        ("site 1", "News", 2, 80),
        ("site 2", "(not set)", 1, 10),
    ]

    updated_stats = [{**row, "site_placement": ' a,"b"\n'} for row in ad_stats]
    tables = make_tables(spark, ad_stats=updated_stats, brands=BRANDS)
    expected = [("site 1", ' a,"b"\n', 2, 80), ("site 2", "(not set)", 1, 10)]
    assert rows_of(report.write(tables, folder, ["site 1"])) == expected

    before = get_file_mtimes(tmp_path)
    for labels in (["site 1"], [], ["no such site"]):
        assert rows_of(report.write(tables, folder, labels)) == expected
    assert get_file_mtimes(tmp_path) == before

    social_report = ReportFile("ad_placements", OCTOBER, ["social"])
    assert (
        rows_of(social_report.write(tables, folder, [])) == []
        and get_file_mtimes(tmp_path) == before
    )
    assert rows_of(social_report.write(tables, folder)) == [
        ("site 1", ' a,"b"\n', 2, 50)
    ]
    assert get_file_mtimes(tmp_path).items() > before.items()


def test_report_options_produce_unique_path_safe_names():
    filters = [
        (),
        ["social"],
        ["a", "b"],
        ["a b"],
        ["a_b"],
        ["a|b"],
        ["../*"],
        ["x" * 300],
    ]
    names = [ReportFile("partner_a", OCTOBER, mediums).name for mediums in filters]
    names += [
        ReportFile("partner_a", OCTOBER, (), flag, not flag).name
        for flag in (True, False)
    ]
    assert names[:2] == [
        f"PartnerA-20171001-20171031{suffix}.csv" for suffix in ("", "-medium-social")
    ]
    assert len(set(names)) == len(names) and max(map(len, names)) < 100
    assert not any(char in name for name in names for char in "/*| ")
    assert ReportFile("partner_a", OCTOBER, ["b", "a", "a"]).name == names[2]


def test_multi_month_restatement_is_atomic(spark, tmp_path):
    days = ("09-05", "10-05")
    backfill_bundles(
        make_visit_tables(spark, 1, 1, days=days), str(tmp_path / "stored")
    )
    restated_tables = make_visit_tables(spark, 2, 3, days=days)

    def read_brand_counts(folder: Path) -> list[tuple]:
        bundles_df = read_bundles(spark, str(folder))
        return rows_of(bundles_df.select("brand", coalesce("sessions", "pageviews")))

    old, new = ([("site 1", value)] * 6 + [("site 2", 1)] * 6 for value in (1, 2))
    # A backfill with no brand filter has nothing to write but still completes a pending commit.
    for step, expected, labels in [
        (0, old, ["site 1"]),
        (6, new, ["site 1"]),
        (2, new, None),
    ]:
        folder = shutil.copytree(tmp_path / "stored", tmp_path / f"step-{step}")
        with killed_at(step, ["move"]) as failed_calls:
            backfill_bundles(restated_tables, str(folder), brands=["site 1"])
        assert failed_calls and read_brand_counts(folder) == expected
        backfill_bundles(restated_tables, str(folder), brands=labels)
        assert read_brand_counts(folder) == new and read_published_outputs(
            folder
        ) == current(spark, folder)


@pytest.mark.parametrize("write, steps", [(write_bundle, 8), (write_feed, 4)])
def test_single_brand_retry_matches_clean_run_after_any_crash(
    spark, tmp_path, write, steps
):
    write(make_visit_tables(spark, 1, 1), OCTOBER, str(tmp_path / "stored"))
    updated_tables = make_visit_tables(spark, 2, 3)

    def run(folder: str) -> None:
        write(updated_tables, OCTOBER, folder, ["site 1"])

    assert assert_recovers_at_every_step(spark, tmp_path / "stored", run) == steps
    for name, rows in read_published_outputs(tmp_path / "stored").items():
        other_rows = [row for row in rows if {"site 2", "Brand 2"} & set(row)]
        assert other_rows and set(other_rows) < set(
            read_published_outputs(tmp_path / "clean")[name]
        )
