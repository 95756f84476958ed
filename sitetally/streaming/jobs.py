"""Base classes and helpers for streaming jobs: lifecycle, event time and log replay."""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    make_dt_interval,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sitetally.functions.times import to_instant, floor_to_seconds
from sitetally.runtime import (
    materialize,
    new_shared_path,
    releasing_intermediates,
    run_concurrently,
)
from sitetally.sources.folders import Folder, ManagedFolder, TemporaryFolder
from sitetally.sources.schemas import SCHEMAS
from sitetally.sources.stored_table import StoredTable
from sitetally.sources.tables import Source, Tables
from sitetally.stores.erased_visitors import ErasedVisitors

# Jobs with bounded state drop hits that arrive more than this many hours after their event time.
MAX_DELAY_HOURS = 72

# Spark holds a whole micro-batch in state, so a larger log is replayed in more deliveries.
DELIVERY_ROWS = 12_000_000


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``inbox`` to ``<folder>/live-<name>``.

    Writes are idempotent: each micro-batch is identified by its checkpoint id and batch id, and
    tables skip batches they have already committed. A job can therefore stop or fail at any point
    and be restarted, even from a new checkpoint, without losing or duplicating data.

    Hits from visitors on the folder's erasure list are filtered out on read.
    """

    name: str
    input_table = "hits"
    arrival = "received_ts"
    output_mode = "append"

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.inbox = inbox
        self.folder = f"{folder}/live-{self.name}"
        self.checkpoint = Folder(self.spark, f"{self.folder}/checkpoint")
        self.erased = ErasedVisitors(self.spark, folder)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: str) -> None:
        """Update the tables with one micro-batch of ``transform``'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        """Delete the rows of each ``visitor_id`` and return the tables that hold visitor data."""
        return []

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow``."""
        stream = self.spark.readStream.schema(SCHEMAS[self.input_table]).parquet(
            self.inbox
        )
        erasure_version = None
        if self.input_table == "hits":
            erasure_version = self.erased.version()
            stream = self.erased.leave_out_of_stream(stream)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
            .foreachBatch(partial(self._on_batch, erasure_version))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        self.start().awaitTermination()

    def _on_batch(
        self, erasure_version: int | None, batch_df: DataFrame, batch_id: int
    ) -> None:
        if erasure_version not in (None, self.erased.version()):
            raise RuntimeError(
                "visitors were erased while this stream ran; start it again"
            )
        checkpoint = json.loads(self.checkpoint.read_text("metadata"))
        with releasing_intermediates():
            self.store(batch_df, f"{checkpoint['id']}-{batch_id}")


class WindowedJob(StreamJob):
    """Job with Spark-managed state. Output is upserted by ``keys`` into a date-partitioned table."""

    output_mode = "update"
    keys: tuple[str, ...]
    time_column: str

    @cached_property
    def table(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/output", to_date(self.time_column)
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        # Spark commits its state only if the batch is computed, so materialize it even if it was
        # already written just before a failure. This also moves it out of the stream's own Spark
        # session, where adaptive query execution is disabled.
        self.store_computed(materialize(batch_df, self.spark), batch)

    def store_computed(self, batch_df: DataFrame, batch: str) -> None:
        self.table.upsert(batch_df, batch, list(self.keys))

    def result(self) -> DataFrame:
        return self.table.read()


def timely(hits: DataFrame) -> DataFrame:
    deadline = col("ts") + make_dt_interval(hours=lit(MAX_DELAY_HOURS))
    return hits.where(col("received_ts") <= deadline)


def with_event_time(hits: DataFrame, step_s: int = 1) -> DataFrame:
    """Add a watermarked ``event_time`` column, which is ``ts`` floored to ``step_s``.

    A single hit from a clock that runs fast would advance a plain watermark and cause on-time hits
    to be dropped. To prevent this, a second, empty branch is watermarked on arrival time, and
    Spark uses the minimum of the two. Apply filters and joins first so both branches share them.
    """

    def with_watermark(column: str) -> DataFrame:
        timestamped = hits.withColumn("event_time", to_instant(col(column), step_s))
        return timestamped.withWatermark(
            "event_time", f"{MAX_DELAY_HOURS} hours {step_s} seconds"
        )

    arrival_branch = with_watermark("received_ts").where(col("event_time").isNull())
    return with_watermark("ts").unionByName(arrival_branch)


def deliver_to_inbox(
    log: DataFrame, jobs: Sequence[StreamJob], deliveries: int
) -> None:
    """Replay a stored log into the jobs' shared inbox in arrival order.

    The log is split into deliveries of roughly equal size, and their number is increased if that
    size would exceed ``DELIVERY_ROWS``. All deliveries are staged in a single pass. The jobs are
    restarted from their checkpoints for each delivery, as they would be by a scheduler.
    """
    spark = log.sparkSession
    arrival = floor_to_seconds(col(jobs[0].arrival))
    log = log.where(arrival >= 0)
    deliveries = max(deliveries, ceil(log.count() / DELIVERY_ROWS))
    quantiles = [i / deliveries for i in range(deliveries)]
    rel_error = min(0.01, 0.1 / deliveries)
    cutoffs = set(
        log.select(arrival.alias("arrival")).approxQuantile(
            "arrival", quantiles, rel_error
        )[1:]
    )
    cutoffs_reached = array_compact(
        array(*(when(arrival >= cutoff, True) for cutoff in cutoffs))
    )
    # The file source ignores folders whose names start with an underscore.
    inbox = Folder(spark, jobs[0].inbox)
    staging = ManagedFolder(spark, jobs[0].inbox, "_waiting")
    try:
        numbered = log.withColumn("delivery", size(cutoffs_reached))
        numbered.write.parquet(staging.path, mode="append", partitionBy="delivery")
        for index in range(len(cutoffs) + 1):
            if staging.has(partition := f"delivery={index}"):
                staging.child(partition).hand_over(inbox, f"{index}-")
            else:
                log.limit(0).write.parquet(inbox.path, mode="append")
            run_concurrently(spark, *(job.catch_up for job in jobs))
    finally:
        staging.discard()


def replay(
    job_type: type[StreamJob], spark: SparkSession, source: Source, deliveries: int = 3
) -> DataFrame:
    """Run a job over a stored log, as a backfill or test run, and return its result."""
    tables = Tables.of(spark, source)
    folder = new_shared_path(spark, "stream")
    inbox = TemporaryFolder(spark, folder)
    job = job_type(tables, inbox.path, folder)
    deliver_to_inbox(getattr(tables, job.input_table), [job], deliveries)
    inbox.release()
    return job.result()
