"""A folder of named CSV outputs, any number of which can be replaced in one atomic commit.

::

    <name>/            a current output, with a _FINISHED marker
    _drafts/<run>/     outputs that a run is still staging, invisible to readers
    _committed/<run>/  a run's complete outputs, waiting to be published
    _replaced/<run>/   the previous versions that the run replaced

A run commits with one rename, from ``_drafts`` to ``_committed``. Until then all old outputs are
untouched. After the commit the new outputs are current, even before they reach their final paths.
If the run fails while publishing them, the next run for any of those names finishes publishing
first. All old outputs are archived before the first new one is published, so the two versions are
never mixed. Data from earlier runs is never deleted.

An object store renames a folder by copying and deleting its files, so an interruption can leave
each file in the source, the target or both. The next run recovers that move too. Meanwhile
``OutputFolder`` still reads complete outputs: it ignores a partially committed run, and reads a
partially moved output from both locations. External readers can rely on ``<name>/`` being complete
only where renames are atomic, as on HDFS and local disks.
"""

import json
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import takewhile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from sitetally.sources.csv_files import (
    CSV_PARTITION_KEY,
    read_csv,
    with_display_headers,
    write_csv,
)
from sitetally.sources.folders import Folder, ManagedFolder

# Holds JSON metadata: the output's run, schema, size in bytes and whether it is the first version.
FINISHED_MARKER = "_FINISHED"
# Marks an output written for only a subset of brands, so that a backfill does not skip it.
PARTIAL_BRANDS_MARKER = "_SOME_BRANDS"
# Marks a committed run whose old outputs are all archived, so any files at their paths are new.
CLEARED_MARKER = "_CLEARED"
# Name prefixes expected in an output: data files, partition folders, markers and checksums.
OUTPUT_PREFIXES = ("part-", f"{CSV_PARTITION_KEY}=", "_", ".part-", "._")


class ConcurrentRunError(RuntimeError):
    """Another run replaced an output that this run was partially overwriting."""


class CorruptOutputError(RuntimeError):
    """An output is incomplete or was modified after it was written, so rows may be missing."""


@dataclass(frozen=True)
class Output:
    """A finished output. ``is_intact`` is true if its files still match the recorded size."""

    path: str = field(compare=False)
    run: str | None
    layout: str | None
    has_all_brands: bool
    is_intact: bool
    # Data files that an interrupted move has not yet transferred to ``path``.
    stragglers: tuple[str, ...] = field(default=(), compare=False)

    @classmethod
    def at(cls, folder: Folder) -> Self:
        get_metadata = _read_output_metadata(folder).get
        is_intact = get_metadata("bytes") in (None, folder.size())
        has_all_brands = not folder.has(PARTIAL_BRANDS_MARKER)
        return cls(
            folder.path,
            get_metadata("run"),
            get_metadata("layout"),
            has_all_brands,
            is_intact,
        )

    @classmethod
    def between(cls, source: Folder, target: Folder) -> Self:
        """Load an output whose move from ``source`` to ``target`` was interrupted."""
        moved = target.file_sizes()
        files = source.file_sizes() | moved
        metadata = _read_output_metadata(target if FINISHED_MARKER in moved else source)
        data_files = {
            file: size
            for file, size in files.items()
            if not file.startswith(("_", "."))
        }
        is_intact = metadata["bytes"] == sum(data_files.values())
        pending = (
            f"{source.path}/{_escape_glob(file)}"
            for file in data_files
            if file not in moved
        )
        attrs = (
            metadata["run"],
            metadata["layout"],
            PARTIAL_BRANDS_MARKER not in files,
            is_intact,
        )
        return cls(target.path, *attrs, tuple(pending))

    def readable_paths(self) -> list[str]:
        if not self.is_intact:
            raise CorruptOutputError(
                f"{self.path} is not whole; write it again for all brands"
            )
        return [self.path, *self.stragglers]


@dataclass(frozen=True)
class Revision:
    """An output's versions before and after a run. ``before`` is None for a new output."""

    before: Output | None
    after: Output


class OutputFolder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._drafts, self._committed, self._replaced = (
            self._root.child(name) for name in ("_drafts", "_committed", "_replaced")
        )

    def find(self, name: str) -> Output | None:
        """Return the current version of the named output, or None if no run has finished one."""
        published = self._root.child(name)
        for run in reversed(self._installing()):
            if run.has(f"new/{name}"):
                pending = run.child(f"new/{name}")
                is_partly_moved = run.has(CLEARED_MARKER) and self._root.has(name)
                return (
                    Output.between(pending, published)
                    if is_partly_moved
                    else Output.at(pending)
                )
        return Output.at(published) if published.has(FINISHED_MARKER) else None

    def finished(self) -> dict[str, Output]:
        folders = [self._root, *(run.child("new") for run in self._installing())]
        names = sorted({name for folder in folders for name in folder.names()})
        return {name: output for name in names if (output := self.find(name))}

    def read(
        self, name: str, schema: StructType, headers: Mapping[str, str]
    ) -> DataFrame:
        """Read the named output's current version. Return an empty DataFrame if there is none."""
        output = self.find(name)
        return read_csv(
            self.spark, output.readable_paths() if output else [], schema, headers
        )

    def versions(self, name: str) -> Iterator[Output]:
        """Yield the retained versions of an output, from the current one to the oldest."""
        output = self.find(name)
        while output:
            yield output
            output = self._replaced_by(output, name)

    def latest_run(self) -> str:
        """Return the most recent run that changed any output."""
        if runs := [output.run for output in self.finished().values() if output.run]:
            return max(runs)
        raise FileNotFoundError(f"no run has finished an output in {self._root.path}")

    def revisions(self, run: str) -> dict[str, Revision]:
        """Return the outputs a run changed. All versions since before that run must be retained."""
        revisions = {}
        for name in self.finished():
            for after in takewhile(
                lambda version: (version.run or "") >= run, self.versions(name)
            ):
                before = self._replaced_by(after, name)
                if not before and not _read_output_metadata(
                    Folder(self.spark, after.path)
                ).get("is_first"):
                    raise FileNotFoundError(
                        f"the {name} that {after.run} replaced is not kept"
                    )
                if after.run == run:
                    revisions[name] = Revision(before, after)
        if not revisions:
            raise FileNotFoundError(f"{self._root.path} has no output of the run {run}")
        return revisions

    def unused_folders(self) -> list[str]:
        """List replaced outputs and abandoned drafts for a retention job to remove between runs."""
        return [
            f"{parent.path}/{run}"
            for parent in (self._drafts, self._replaced)
            for run in parent.names()
            if not self._committed.has(run)
        ]

    def recover(self, names: Iterable[str]) -> None:
        """Finish publishing runs that were interrupted after committing any of these outputs."""
        names = set(names)
        for run in self._committed.names():
            if names.isdisjoint(self._outputs_of(run)):
                continue
            if self._drafts.has(run):
                self._move(self._drafts, run, self._committed)
            if not self._replaced.has(run):
                self._install(self._committed.child(run))
            self._move(self._committed, run, self._replaced)

    @contextmanager
    def replacing(self, names: Collection[str]) -> Iterator["Draft"]:
        """Yield a draft whose writes atomically replace these outputs if the block succeeds."""
        self.recover(names)
        current = {name: self._in_the_way(name) for name in names}
        run = ManagedFolder(
            self.spark, self._drafts.path, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        )
        draft = Draft(run, current)
        try:
            yield draft
            if stale := [
                name
                for name in draft.carried
                if self._in_the_way(name) != current[name]
            ]:
                raise ConcurrentRunError(
                    f"{stale[0]} changed during this run; run it again"
                )
        except Exception:
            run.discard()
            raise
        if run.child("new").names():
            run.move_into(self._committed)
            self._install(run)
        if run.has("old"):
            run.move_into(self._replaced)
        else:
            run.discard()

    def _replaced_by(self, output: Output, name: str) -> Output | None:
        previous = self._replaced.child(f"{output.run}/old/{name}")
        return Output.at(previous) if previous.has(FINISHED_MARKER) else None

    def _installing(self) -> list[Folder]:
        """List the fully committed runs whose outputs may not be published yet, oldest first."""
        return [
            self._committed.child(run)
            for run in self._committed.names()
            if not self._drafts.has(run) and not self._replaced.has(run)
        ]

    def _outputs_of(self, run: str) -> set[str]:
        return {
            name
            for parent in (self._drafts, self._committed, self._replaced)
            for subfolder in ("new", "old")
            for name in parent.child(f"{run}/{subfolder}").names()
        }

    def _install(self, run: Folder) -> None:
        staged = run.child("new")
        if not run.has(CLEARED_MARKER):
            for name in filter(self._root.has, staged.names()):
                self._move(self._root, name, run.child("old"))
            run.publish_text(CLEARED_MARKER, "")
        for name in staged.names():
            self._move(staged, name, self._root)

    def _move(self, parent: Folder, name: str, target: Folder) -> None:
        """Move a subfolder or resume its move, archiving source files that were already copied."""
        if target.has(name):
            source = parent.child(name)
            destination = target.child(name)
            for file in sorted(
                source.file_sizes().keys() - destination.file_sizes().keys()
            ):
                source.move(file, destination)
            target = self._replaced.child(f"copies-{uuid4().hex}")
        parent.move(name, target)

    def _in_the_way(self, name: str) -> Output | None:
        """Return the output that a write would replace, treating an unfinished one as corrupt."""
        folder = self._root.child(name)
        entries = folder.names()
        if unexpected := [
            entry for entry in entries if not entry.startswith(OUTPUT_PREFIXES)
        ]:
            raise FileExistsError(
                f"{folder.path} is not an earlier output: it holds {unexpected[0]}"
            )
        unfinished = Output(
            folder.path, None, None, has_all_brands=False, is_intact=False
        )
        return self.find(name) or (unfinished if entries else None)


class Draft:
    """The staged outputs of one run. Threads may write different outputs concurrently."""

    def __init__(
        self, run: ManagedFolder, current: Mapping[str, Output | None]
    ) -> None:
        self.spark = run.spark
        self._run = run
        self.current = current
        # Partially overwritten outputs, in which other brands' rows must be preserved.
        self.carried: list[str] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str],
        only: Collection[str] | None = None,
        key: str = "brand",
        split: bool = False,
        lacks_brands: bool = False,
    ) -> None:
        """Stage an output's next version, partitioned by ``key`` if ``split`` is set.

        ``only`` limits the overwrite to the given ``key`` values and preserves all other existing
        rows; an empty collection is a no-op. A version identical to the current one is discarded.
        ``lacks_brands`` marks the output for backfill, regardless of which rows were preserved.
        """
        current = self.current[name]
        read = partial(read_csv, df.sparkSession, schema=df.schema, headers=headers)
        if only is not None:
            if not only:
                return
            self.carried.append(name)
            if current:
                is_replaced = col(key).isin(list(only)).eqNullSafe(True)
                df = read(current.readable_paths()).where(~is_replaced).unionByName(df)
        target = self._run.child(f"new/{name}")
        write_csv(df, target.path, headers, key if split else None)

        layout = with_display_headers(df, headers).schema.simpleString()
        covers_all = only is None or bool(current and current.has_all_brands)
        has_all_brands = covers_all and not lacks_brands
        same_metadata = current and (current.layout, current.has_all_brands) == (
            layout,
            has_all_brands,
        )
        if (
            same_metadata
            and current.is_intact
            and _have_same_rows(read(target.path), read(current.path))
        ):
            return self._run.remove(f"new/{name}")
        if not has_all_brands:
            target.publish_text(PARTIAL_BRANDS_MARKER, "")
        metadata = {"run": self._run.name, "layout": layout, "bytes": target.size()}
        target.publish_text(
            FINISHED_MARKER, json.dumps({**metadata, "is_first": current is None})
        )


def _read_output_metadata(folder: Folder) -> dict:
    return json.loads(folder.read_text(FINISHED_MARKER) or "{}")


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[{}\[\]*?\\]", r"\\\g<0>", path)


def _have_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    row = struct("*").alias("row")
    signed_df = left_df.select(row, lit(1).alias("copies")).union(
        right_df.select(row, lit(-1))
    )
    return (
        signed_df.groupBy("row")
        .agg(F.sum("copies").alias("excess"))
        .where("excess <> 0")
        .isEmpty()
    )
