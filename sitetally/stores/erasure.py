"""Erase visitors, such as bots or users who request deletion, from every visitor-level store."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from sitetally.operators.segments import filter_by_period
from sitetally.operators.sessions import is_goal
from sitetally.periods import ALL_TIME
from sitetally.plans.quality import robot_visitors
from sitetally.runtime import new_shared_path, run_concurrently
from sitetally.sources.folders import TemporaryFolder
from sitetally.sources.tables import Source, Tables
from sitetally.stores.deliveries import split_by_arrival
from sitetally.stores.erased_visitors import ErasedVisitors
from sitetally.stores.hits import HitStore
from sitetally.stores.sessions import SessionStore
from sitetally.stores.visitors import VisitorStore
from sitetally.streaming.jobs import StreamJob, deliver_to_inbox
from sitetally.streaming.signals import PaidMediaGoals
from sitetally.streaming.upkeep import DailyOverview, HitIngestion
from sitetally.streaming.windows import ActiveVisitors, LiveSessions

# Streaming jobs that retain visitor ids, in their tables or in Spark's state store.
VISITOR_LEVEL_JOBS = (
    HitIngestion,
    LiveSessions,
    PaidMediaGoals,
    DailyOverview,
    ActiveVisitors,
)


class VisitorLevelStores:
    """All tables in a folder at visitor grain or finer. Any of them may be unused.

    These are the hit, quarantine, session and visitor tables, and the live tables of streaming
    jobs. Pass the streaming ``jobs`` used in this run so that their stale files can be removed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, jobs: Iterable[StreamJob] = ()
    ) -> None:
        self.spark = spark
        self.hits = HitStore(spark, folder)
        self.sessions = SessionStore(spark, folder)
        self.visitors = VisitorStore(spark, folder)
        default_jobs = (
            cls(Tables(spark), inbox="", folder=folder) for cls in VISITOR_LEVEL_JOBS
        )
        self._jobs = {job.name: job for job in (*default_jobs, *jobs)}.values()
        self._erased = ErasedVisitors(spark, folder)

    def load(self, hits: DataFrame, brands: DataFrame, batch_name: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.hits.load(hits, brands, batch_name),
            lambda: self.sessions.apply(hits, batch_name),
            lambda: self.visitors.apply(hits, batch_name),
        )

    def erase(self, visitors: DataFrame | Iterable[int]) -> list[str]:
        """Delete these visitors' rows in all views, and exclude them from future loads and streams.

        Stop the streams first. The suppression list is saved and then applied in full, so rerunning
        this completes a failed erasure.

        Older versions of the rows are removed from disk if this instance wrote them. Files from
        earlier runs are never removed: their folders are returned, and the erasure is complete only
        once the caller has deleted them.
        """
        if not isinstance(visitors, DataFrame):
            visitors = self.spark.createDataFrame(
                [(id_,) for id_ in visitors], "visitor_id long"
            )
        self._erased.add(visitors)
        ids = self._erased.read()
        stores = self.hits, self.sessions, self.visitors, *self._jobs
        results = run_concurrently(
            self.spark, *(partial(store.erase, ids) for store in stores)
        )
        stale_folders = []
        for table in (table for store_tables in results for table in store_tables):
            table.remove_own_unused()
            stale_folders += table.unused_folders()
        return stale_folders

    def state_folders(self) -> list[str]:
        """Return the streaming state folders, which hold the last few days of hits.

        State cannot be edited, but it expires and never leaks erased visitors into visitor tables.
        """
        return [
            f"{job.checkpoint.path}/state"
            for job in self._jobs
            if job.checkpoint.has("state")
        ]

    def totals(self) -> DataFrame:
        """Return ``store_totals`` for the batch-loaded tables."""
        return store_totals(
            {
                "hits": self.hits.table.read(),
                "quarantine": self.hits.quarantine.read(),
                "sessions": self.sessions.read(),
                "visitors": self.visitors.read(),
            }
        )


def store_totals(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, visitors and hits per store and view. ``hit_count`` defaults to 1 if absent."""
    labelled_dfs = (
        df.select(
            lit(name).alias("store"),
            "view_id",
            "visitor_id",
            "hit_count" if "hit_count" in df.columns else lit(1).alias("hit_count"),
        )
        for name, df in stores.items()
    )
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("store", "view_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("visitor_id").alias("visitors"),
            F.sum("hit_count").alias("hit_count"),
        )
    )


def visitor_erasure(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    erased_on: str = "2017-11-16",
) -> DataFrame:
    """Load the log up to ``erased_on``, erase all bots, load the rest, and return store totals."""
    tables = Tables.of(spark, source)
    stores = VisitorLevelStores(spark, folder or new_shared_path(spark, "stores"))
    periods = ALL_TIME.split([erased_on])
    (first_batch, before), (second_batch, after) = split_by_arrival(
        tables.hits, "received_ts", periods
    )
    stores.load(before, tables.brands, first_batch)
    stores.erase(robot_visitors(spark, tables))
    stores.load(after, tables.brands, second_batch)
    return stores.totals()


def stream_visitor_erasure(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    erased_on: str = "2017-11-16",
    opt_out_goal: int = 7,
) -> DataFrame:
    """Stream up to ``erased_on``, erase all who ever opt out, resume, and return store totals."""
    tables, folder = Tables.of(spark, source), folder or new_shared_path(
        spark, "stream"
    )
    inbox = TemporaryFolder(spark, folder)
    job_classes = HitIngestion, LiveSessions, PaidMediaGoals
    ingestion, sessions, goals = jobs = [
        cls(tables, inbox.path, folder) for cls in job_classes
    ]
    periods = ALL_TIME.split([erased_on])
    before, after = (
        filter_by_period(tables.hits, period, "received_ts") for period in periods
    )
    deliver_to_inbox(before, jobs, deliveries=2)
    opted_out = tables.hits.where(is_goal() & (col("goal_no") == opt_out_goal))
    VisitorLevelStores(spark, folder, jobs).erase(opted_out)
    deliver_to_inbox(after, jobs, deliveries=1)
    inbox.release()
    return store_totals(
        {
            "hits": ingestion.hits.table.read(),
            "quarantine": ingestion.hits.quarantine.read(),
            "sessions": sessions.result(),
            "goals": goals.result().join(tables.brands, "brand"),
        }
    )
