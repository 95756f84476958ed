"""A partitioned Parquet table that is updated in named, idempotent batches.

A batch writes new files and then commits a small manifest that lists the live folders of each
partition. Nothing is overwritten, so a job that fails midway leaves the table unchanged, and a
batch whose name is already committed is skipped. Only one writer at a time is supported.

Manifests are looked up directly by version, so earlier ones are never listed. Each records all live
folders, so its size grows with the number of partitions and the number of appends to each.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from itertools import count, takewhile
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, lag, lit
from pyspark.sql.types import StructType

from sitetally.operators.joins import BROADCAST_ROWS
from sitetally.periods import Period
from sitetally.sources.folders import Folder, ManagedFolder

PARTITION_KEY = "part"


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the table after one batch: its schema and each partition's folders."""

    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    batch: str | None = None

    def folders(self, partitions: Iterable[str] | None = None) -> set[str]:
        selected = self.partitions if partitions is None else partitions
        return {folder for key in selected for folder in self.partitions.get(key, [])}


def generate_batch_name() -> str:
    """Generate a unique batch name, so the batch is not skipped as already committed."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


class StoredTable:
    """A table at ``path``, where ``partition_expr`` maps each row to a non-null date or key.

    Rows are shuffled to avoid small files unless ``shuffle`` is off. ``cluster_by`` also sorts each
    partition across its files, which benefits frequently read tables; computing the range
    boundaries takes an extra pass over the rows written. With ``distinct``, each write is
    deduplicated, which needs no additional shuffle for a clustered table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column,
        *,
        shuffle: bool = True,
        cluster_by: Iterable[str] = (),
        distinct: bool = False,
    ) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self._manifests = self._root.child("_manifests")
        self._partition = partition_expr
        self._shuffle = shuffle
        self._cluster_by = list(cluster_by)
        self._distinct = distinct
        self._version = 0
        self._own_writes: dict[str, ManagedFolder] = {}

    def version(self) -> int:
        """Return the number of committed batches, by galloping search from the cached version."""
        step = 1
        while step:
            if self._manifests.has(_manifest_name(self._version + step)):
                self._version, step = self._version + step, 2 * step
            else:
                step //= 2
        return self._version

    def last_batch(self) -> str | None:
        return self._manifest().batch

    def has(self, batch: str) -> bool:
        return self._version_of(batch) is not None

    def partitions(self) -> dict[str, int]:
        """Map each partition to the number of writes that make up its current data."""
        return {
            key: len(folders)
            for key, folders in sorted(self._manifest().partitions.items())
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot. If ``partitions`` is given, only their files are listed."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.folders(partitions))

    def read_days(self, period: Period | None) -> DataFrame:
        """Read the date partitions within ``period``, or the whole table if it is None."""
        if period is None:
            return self.read()
        days = self.partitions()
        return self.read(
            day for day in days if str(period.start) <= day <= str(period.end)
        )

    def changed_by(self, batch: str) -> list[str]:
        """List the partitions that a committed batch wrote or dropped."""
        return _changed_keys(*self._around(batch))

    def changed_since(self, batch: str | None) -> list[str]:
        """List the partitions written or dropped after a committed batch, or all if it is None."""
        before = Manifest() if batch is None else self._around(batch)[1]
        return _changed_keys(before, self._manifest())

    def written_by(self, batch: str) -> DataFrame:
        before, after = self._around(batch)
        return self._scan(after, after.folders() - before.folders())

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced partitions and failed batches, for a retention job."""
        data_dir = self._root.child("data")
        all_folders = {
            f"data/{write_id}/{part}"
            for write_id in data_dir.names()
            for part in _list_partition_folders(data_dir.child(write_id))
        }
        unused = all_folders - self._manifest().folders()
        return [f"{self._root.path}/{name}" for name in sorted(unused)]

    def remove_own_unused(self) -> None:
        """Remove only the ``unused_folders`` that this instance wrote."""
        for path in self.unused_folders():
            write_id, part = path.split("/")[-2:]
            if write_id in self._own_writes:
                self._own_writes[write_id].remove(part)

    def append(self, df: DataFrame, batch: str) -> None:
        self.replace(df, batch, partitions=())

    def replace(self, df: DataFrame, batch: str, partitions: Iterable[str]) -> None:
        """Atomically drop the given partitions and append ``df``."""
        if not self.has(batch):
            self._publish(batch, self._write(df), dropped=partitions)

    def merge(
        self,
        df: DataFrame,
        batch: str,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Add ``df``, rewriting each overlapping partition as ``combine(existing, new)``."""
        if self.has(batch):
            return
        existing, new = self._manifest(), self._write(df)
        overlap = existing.partitions.keys() & new.partitions.keys()
        if overlap:
            dfs = (
                self._scan(manifest, manifest.folders(overlap))
                for manifest in (existing, new)
            )
            merged = self._write(combine(*dfs).select(df.columns))
            added_partitions = {
                key: new.partitions[key] for key in new.partitions.keys() - overlap
            }
            new = Manifest(new.schema, {**added_partitions, **merged.partitions})
        self._publish(batch, new, dropped=overlap)

    def upsert(self, df: DataFrame, batch: str, keys: list[str]) -> None:
        """Upsert ``df`` on ``keys``. Rows are matched only within the partitions being written."""
        self.merge(
            df,
            batch,
            lambda old, new: old.join(new, keys, "left_anti").unionByName(new),
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df``, rewriting only the affected partitions.

        If ``keys_df`` is small enough to broadcast, the remaining rows keep their existing
        distribution and are not shuffled.
        """
        if not self.version():
            return
        if can_broadcast := keys_df.count() <= BROADCAST_ROWS:
            keys_df = broadcast(keys_df)
        matched_df = self.read().join(keys_df, keys_df.columns, "left_semi")
        partitions = [
            str(key)
            for (key,) in matched_df.select(self._partition).distinct().collect()
        ]
        if partitions:
            df = self.read(partitions)
            remaining_df = df.join(keys_df, keys_df.columns, "left_anti").select(
                df.columns
            )
            self._publish(
                generate_batch_name(),
                self._write(remaining_df, placed=can_broadcast),
                dropped=partitions,
            )

    def _write(self, df: DataFrame, placed: bool = False) -> Manifest:
        target = ManagedFolder(self.spark, f"{self._root.path}/data")
        self._own_writes[target.name] = target
        self._arranged(df, placed).write.parquet(
            target.path, mode="append", partitionBy=PARTITION_KEY, compression="zstd"
        )
        prefix = f"data/{target.name}"
        partitions = {
            part.partition("=")[2]: [f"{prefix}/{part}"]
            for part in _list_partition_folders(target)
        }
        return Manifest(df.schema.jsonValue(), partitions)

    def _arranged(self, df: DataFrame, placed: bool) -> DataFrame:
        """Apply the table's partitioning, clustering and deduplication before a write.

        ``placed`` skips the shuffle for rows that come straight from this table's own files.
        """
        df = df.withColumn(PARTITION_KEY, self._partition)
        sort_columns = [PARTITION_KEY, *self._cluster_by]
        if placed:
            return df.sortWithinPartitions(*sort_columns)
        if self._shuffle and self._cluster_by:
            df = df.repartitionByRange(*sort_columns)
            df = _deduplicate_sorted(df, sort_columns) if self._distinct else df
            return df.sortWithinPartitions(*sort_columns)
        df = df.distinct() if self._distinct else df
        return df.hint("rebalance", PARTITION_KEY) if self._shuffle else df

    def _publish(self, batch: str, staged: Manifest, dropped: Iterable[str]) -> None:
        partitions = dict(self._manifest().partitions)
        for key in dropped:
            partitions.pop(key, None)
        for key, folders in staged.partitions.items():
            partitions[key] = partitions.get(key, []) + folders
        # A claim maps a batch to a version. It is valid only once that manifest names the batch.
        version = self.version() + 1
        claims = self._claims(batch)
        if not claims.has(str(version)):
            claims.publish_text(str(version), "")
        manifest_json = json.dumps(asdict(Manifest(staged.schema, partitions, batch)))
        self._manifests.publish_text(_manifest_name(version), manifest_json)

    def _claims(self, batch: str) -> Folder:
        return self._root.child(f"_batches/name={quote(batch, safe='')}")

    def _version_of(self, batch: str) -> int | None:
        claimed = [int(name) for name in self._claims(batch).names() if name.isdigit()]
        committed = (version for version in claimed if version <= self.version())
        return next((v for v in committed if self._manifest(v).batch == batch), None)

    def _manifest(self, version: int | None = None) -> Manifest:
        version = self.version() if version is None else version
        if not version:
            return Manifest()
        return Manifest(
            **json.loads(self._manifests.read_text(_manifest_name(version)))
        )

    def _around(self, batch: str) -> tuple[Manifest, Manifest]:
        if (version := self._version_of(batch)) is None:
            raise KeyError(
                f"no batch called {batch} has been stored in {self._root.path}"
            )
        return self._manifest(version - 1), self._manifest(version)

    def _scan(self, manifest: Manifest, folders: set[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no batch has been stored in {self._root.path}")
        schema = StructType.fromJson(manifest.schema)
        paths = [f"{self._root.path}/{folder}" for folder in sorted(folders)]
        return self.spark.read.schema(schema).parquet(*paths)


class SummaryTable:
    """An aggregate table that stores each batch as a delta and merges the deltas on read.

    ``combine`` must aggregate by key and be order-independent. When a level reaches ``fan_in``
    deltas, they are compacted into one delta at the next level, so each row is rewritten only a
    logarithmic number of times.
    """

    fan_in = 8

    def __init__(
        self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = StoredTable(spark, path, col("level"), shuffle=False)
        self._combine = combine

    def add(self, df: DataFrame, batch: str) -> None:
        sizes = self.table.partitions()
        full_levels = list(
            takewhile(lambda n: sizes.get(n, 0) + 1 >= self.fan_in, map(str, count()))
        )
        if full_levels:
            df = df.unionByName(self.table.read(full_levels).drop("level"))
        self.table.replace(
            self._combine(df).withColumn("level", lit(len(full_levels))),
            batch,
            full_levels,
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the aggregated rows, filtered to those matching ``keys_df`` if given."""
        deltas_df = self.table.read().drop("level")
        return self._combine(
            deltas_df
            if keys_df is None
            else deltas_df.join(keys_df, keys_df.columns, "semi")
        )


def _deduplicate_sorted(df: DataFrame, sort_columns: list[str]) -> DataFrame:
    """Deduplicate rows partitioned by ``sort_columns``, reusing the sort that the write needs."""
    other_columns = [name for name in df.columns if name not in sort_columns]
    window = Window.partitionBy(*sort_columns, *other_columns).orderBy(lit(0))
    is_duplicate = lag(PARTITION_KEY).over(window).isNotNull()
    return (
        df.withColumn("_is_copy", is_duplicate).where(~col("_is_copy")).drop("_is_copy")
    )


def _changed_keys(before: Manifest, after: Manifest) -> list[str]:
    old, new = before.partitions, after.partitions
    return [key for key in {**old, **new} if old.get(key) != new.get(key)]


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _list_partition_folders(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{PARTITION_KEY}=")]
