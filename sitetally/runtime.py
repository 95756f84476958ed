"""Spark session setup and shared storage for intermediate results."""

import re
import tempfile
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sitetally.sources.folders import TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_SESSION_MERGE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

# These settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Mitigate data skew where Spark supports it.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    LOCAL_SESSION_MERGE_SETTING: "true",
    # Build plans faster, and cache a whole micro-batch's generated code for reuse by the next.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # List a few months of daily partitions without launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.ui.enabled": "false",
}

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("intermediates")


def build_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("sitetally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sitetally-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that lasts until the application ends.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics. It is read back with ``spark``, by default the session of ``rows``.
    """
    return _store(rows, spark or rows.sparkSession, _scope.get([]))[0]


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the latest ``keep`` checkpoints.

    Retained checkpoints belong to the cleanup scope in which the checkpointer was created.
    """

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._scope = _scope.get([])
        self._folders: deque[TemporaryFolder] = deque()

    def step(self, rows: DataFrame) -> DataFrame:
        checkpoint_df, folder = _store(rows, rows.sparkSession, self._scope)
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().release()
        return checkpoint_df


def _store(
    rows: DataFrame, spark: SparkSession, scope: list[TemporaryFolder]
) -> tuple[DataFrame, TemporaryFolder]:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    scope.append(folder)
    path = folder.child("rows").path
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path), folder


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """Delete the block's materialized data on exit. Can also decorate jobs that write output."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.release()


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently, so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
