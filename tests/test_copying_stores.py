"""Test stored outputs on a file system with non-atomic (copy-then-delete) folder renames."""

import shutil
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from sitetally import OutputFolder
from sitetally.sources.folders import Folder
from tests.test_outputs import SimulatedCrash, read_published_outputs

SCHEMA = StructType().add("brand", "string").add("figure", "integer")
STORED_ROWS = [("x", 1), ("y", 2), ("z}", 3)]
ROWS_AFTER_RERUN = [("x", 10), *STORED_ROWS[1:]]

# (copied, deleted) slices of a folder's files, sorted by name, when its rename is interrupted.
PARTIAL_RENAME_CASES = {
    "first copied": (slice(1), slice(0)),
    "last moved": (slice(-2, None), slice(-1, None)),
    "last not deleted": (slice(None), slice(-1)),
}


@contextmanager
def torn_at(step: int, tear: str):
    """Allow ``step`` renames to complete, then simulate a crash partway through the next one.

    Yields a list that records the source path of the interrupted rename, if any.
    """
    call_counter = count()
    interrupted = []
    original_move = Folder.move

    def failing_move(parent: Folder, name: str, target: Folder) -> None:
        if next(call_counter) < step:
            return original_move(parent, name, target)
        source, (copied, deleted) = Path(parent.path, name), PARTIAL_RENAME_CASES[tear]
        files = sorted(path for path in source.rglob("[!.]*") if path.is_file())
        for file in files[copied]:
            destination = Path(target.path, name, file.relative_to(source))
            destination.parent.mkdir(parents=True, exist_ok=True)
            shutil.copy(file, destination)
        for file in files[deleted]:
            file.unlink()
        interrupted.append(source)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(Folder, "move", failing_move)
        yield interrupted


def write(spark, folder: Path, rows: list[tuple], only=None) -> None:
    """Write the same rows to an unpartitioned output and an output partitioned by brand."""
    structs = (struct(lit(brand), lit(value)) for brand, value in rows)
    df = spark.range(1).select(inline(array(*structs))).toDF(*SCHEMA.names)
    with OutputFolder(spark, str(folder)).replacing(["flat", "split"]) as staging:
        staging.write("flat", df, {}, only)
        staging.write("split", df, {}, only, split=True)


def read_visible_rows(spark, folder: Path) -> list[tuple]:
    outputs = OutputFolder(spark, str(folder))
    flat_rows, split_rows = (
        outputs.read(name, SCHEMA, {}).collect() for name in outputs.finished()
    )
    assert sorted(flat_rows, key=str) == sorted(split_rows, key=str)
    return sorted(map(tuple, flat_rows), key=str)


def assert_recovers(spark, folder: Path) -> None:
    """Assert that recovery succeeds even after a retention job deletes all unused folders."""
    outputs = OutputFolder(spark, str(folder))
    for unused_dir in outputs.unused_folders():
        shutil.rmtree(unused_dir)
    outputs.recover(["flat"])
    expected_rows = [(brand, str(value)) for brand, value in ROWS_AFTER_RERUN]
    assert read_published_outputs(folder) == {
        "flat": expected_rows,
        "split": expected_rows,
    }
    assert all(
        output.is_intact and output.has_all_brands
        for output in outputs.finished().values()
    )
    assert not list(folder.glob("_committed/*")) and not list(folder.glob("_drafts/*"))
    (backup_dir,) = folder.glob("_replaced/*/old")
    assert read_published_outputs(backup_dir)["split"] == [
        (brand, str(value)) for brand, value in STORED_ROWS
    ]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> Path:
    write(spark, folder := tmp_path_factory.mktemp("stored"), STORED_ROWS)
    return folder


@pytest.mark.parametrize("tear", PARTIAL_RENAME_CASES)
def test_outputs_stay_complete_and_recover_after_any_partial_rename(
    spark, stored, tmp_path, tear
):
    for step in count():
        folder = shutil.copytree(stored, tmp_path / f"step-{step}")
        with torn_at(step, tear) as interrupted:
            write(spark, folder, ROWS_AFTER_RERUN[:1], only=["x"])
        if not interrupted:
            break
        assert read_visible_rows(spark, folder) == (
            ROWS_AFTER_RERUN if step else STORED_ROWS
        )
        assert_recovers(spark, folder)
    assert step == 6


@pytest.mark.parametrize("first_step", [0, 2, 4, 5])
def test_interrupted_recovery_can_be_retried(spark, stored, tmp_path, first_step):
    crashed_dir = shutil.copytree(stored, tmp_path / "stopped")
    with torn_at(first_step, "last moved"):
        write(spark, crashed_dir, ROWS_AFTER_RERUN[:1], only=["x"])
    for step in count():
        folder = shutil.copytree(crashed_dir, tmp_path / f"step-{step}")
        with torn_at(step, "last not deleted") as interrupted:
            OutputFolder(spark, str(folder)).recover(["split"])
        if not interrupted:
            break
        assert_recovers(spark, folder)
    assert step > 1 and read_visible_rows(spark, folder) == ROWS_AFTER_RERUN


def test_run_for_another_brand_preserves_interrupted_commit(spark, stored, tmp_path):
    folder = shutil.copytree(stored, tmp_path / "stopped")
    with torn_at(0, "last moved"):
        write(spark, folder, ROWS_AFTER_RERUN[:1], only=["x"])
    write(spark, folder, [("y", 20)], only=["y"])
    assert read_visible_rows(spark, folder) == [("x", 10), ("y", 20), ("z}", 3)]


def test_partial_overwrite_preserves_null_brand_rows(spark, tmp_path):
    write(spark, tmp_path, [("x", 1), (None, 2)])
    write(spark, tmp_path, [("x", 10)], only=["x"])
    assert read_visible_rows(spark, tmp_path) == [("x", 10), (None, 2)]
