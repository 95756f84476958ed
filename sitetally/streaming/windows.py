"""Event-time window jobs with watermark-bounded state: sessions and live counts."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    pmod,
    session_window,
    size,
    struct,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from sitetally.functions.figures import totals
from sitetally.functions.text import clean_url
from sitetally.functions.times import from_instant
from sitetally.operators.lookups import filter_catalogued_pages, with_brand, with_title
from sitetally.operators.sessions import (
    TIMEOUT_S,
    VISITOR_KEY,
    build_sessions,
    flatten_sessions,
    goal_list,
    hit_fragments,
    is_pageview,
    merge_fragments,
)
from sitetally.runtime import LOCAL_SESSION_MERGE_SETTING
from sitetally.sources.stored_table import StoredTable
from sitetally.sources.tables import Source
from sitetally.streaming.jobs import WindowedJob, replay, timely, with_event_time


class LiveSessions(WindowedJob):
    """Writes each session once it is final, meaning no on-time hit can still change it.

    Hits from the few days that may still have open sessions are kept in a date-partitioned table.

    Duplicate hits affect only ``hit_count`` and ``page_depth``, so Spark needs no state row per
    hit. Instead, each open session holds its distinct hit ids, and ends by midnight at the latest.
    """

    name = "sessions"
    output_mode = "append"
    keys = (*VISITOR_KEY, "start_ts")
    time_column = "start_ts"
    tags = ("medium", "source", "device")

    @cached_property
    def open_days(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/open_days", to_date("ts"))

    def start(self, every: str | None = None) -> StreamingQuery:
        # Merge sessions locally first, or a bot's whole day of hits would be shuffled to one task.
        self.spark.conf.set(LOCAL_SESSION_MERGE_SETTING, "true")
        return super().start(every)

    def transform(self, stream: DataFrame) -> DataFrame:
        hits = timely(stream).where(col("visitor_id").isNotNull())
        fragments = hit_fragments(
            with_event_time(hits), self.tags, "hit_id", "event_time"
        )
        # The date is part of the key because a session window alone would extend past midnight.
        keys = [
            *VISITOR_KEY,
            to_date("start_ts").alias("day"),
            session_window("event_time", f"{TIMEOUT_S} seconds"),
        ]
        is_page = col("is_page")
        page_count = size("page_ids").cast("long")
        flagged = fragments.withColumn("is_page", col("page_depth").eqNullSafe(1))
        merged = merge_fragments(
            flagged.drop("hit_count", "page_depth"),
            keys,
            collect_set(when(is_page, col("hit_id"))).alias("page_ids"),
            collect_set(when(~is_page, col("hit_id"))).alias("other_ids"),
        ).withColumns(
            {"hit_count": page_count + size("other_ids"), "page_depth": page_count}
        )
        finalized = self._shown(flatten_sessions(merged)).select(
            struct("*").alias("session")
        )
        hit = struct(
            *VISITOR_KEY, "hit_id", "ts", "hit_type", "goal_no", "page_path", *self.tags
        )
        return finalized.unionByName(
            hits.select(hit.alias("hit")), allowMissingColumns=True
        )

    def store_computed(self, batch_df: DataFrame, batch: str) -> None:
        # Spark still emits sessions that were open in its state when their visitor was erased.
        finalized = batch_df.dropna(subset="session").select("session.*")
        super().store_computed(self.erased.leave_out(finalized), batch)
        first_open_day = self._first_open_day()
        hits = batch_df.select("hit.*").where(to_date("ts") >= first_open_day)
        closed_days = [
            day for day in self.open_days.partitions() if day < first_open_day
        ]
        self.open_days.replace(hits, batch, closed_days)

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        self.table.delete(visitors)
        self.open_days.delete(visitors)
        return [self.table, self.open_days]

    def result(self) -> DataFrame:
        """Return finalized sessions plus provisional sessions for the days that are still open."""
        first_open_day = self._first_open_day()
        open_days = {
            day for day in self.open_days.partitions() if day >= first_open_day
        }
        finalized = self.table.read(self.table.partitions().keys() - open_days)
        provisional = build_sessions(self.open_days.read(open_days), self.tags)
        return finalized.unionByName(self._shown(provisional))

    def _first_open_day(self) -> str:
        """Return the date of the latest finalized session. All earlier days are complete."""
        return max(self.table.partitions(), default=str(date.min))

    def _shown(self, sessions: DataFrame) -> DataFrame:
        return sessions.withColumn("goals", goal_list()).select(
            "view_id",
            "visitor_id",
            "start_ts",
            "end_ts",
            *self.tags,
            "landing_page",
            "hit_count",
            "page_depth",
            "goals",
        )


class CatalogPageviews(WindowedJob):
    """Hourly pageview counts for catalog pages, written immediately and updated by late hits."""

    name = "catalog-pageviews"
    keys = ("brand", "hour_start", "clean_url")
    time_column = "hour_start"

    def transform(self, stream: DataFrame) -> DataFrame:
        catalog = self.tables.page_catalog
        brands = self.tables.brands
        page_keys = ["view_id", "clean_url"]
        pageviews = (
            timely(stream)
            .where(is_pageview())
            .withColumn("clean_url", clean_url("page_path"))
        )
        hourly = (
            with_event_time(filter_catalogued_pages(pageviews, catalog, brands))
            .select("hit_id", "event_time", *page_keys)
            .dropDuplicates(["hit_id", "event_time"])
            .groupBy(*page_keys, F.window("event_time", "1 hour"))
            .agg(count("*").alias("pageviews"))
            .withColumn("hour_start", from_instant(col("window.start")))
        )
        enriched = with_brand(with_title(hourly, catalog, brands), brands)
        return enriched.select(*self.keys, "title", "pageviews")


class ActiveVisitors(WindowedJob):
    """Exact visitor and hit counts per view over sliding windows, updated as late hits arrive."""

    name = "active-visitors"
    keys = ("view_id", "window_start")
    time_column = "window_start"
    length_s = 1800
    slide_s = 600
    # Number of salt buckets that spread a visitor's hits in one slide across tasks for deduplication.
    lanes = 64

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_hits = timely(stream).where(col("visitor_id").isNotNull())
        hits = with_event_time(valid_hits, self.slide_s)
        window = F.window(
            "event_time", f"{self.length_s} seconds", f"{self.slide_s} seconds"
        )
        distinct_hits = (
            hits.select("hit_id", "view_id", "event_time")
            .dropDuplicates()
            .select("view_id", window, lit(1).alias("hit_count"))
        )
        salt = pmod(xxhash64("hit_id"), lit(self.lanes)).alias("lane")
        distinct_visitors = (
            hits.select(*VISITOR_KEY, "event_time", salt)
            .dropDuplicates()
            .select(*VISITOR_KEY, window)
            .dropDuplicates()
            .select("view_id", "window", lit(1).alias("active_visitors"))
        )
        return (
            distinct_hits.unionByName(distinct_visitors, allowMissingColumns=True)
            .groupBy("view_id", "window")
            .agg(*totals("active_visitors", "hit_count"))
            .withColumn("window_start", from_instant(col("window.start")))
            .select(*self.keys, "active_visitors", "hit_count")
        )


def stream_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``LiveSessions``."""
    return replay(LiveSessions, spark, source)


def stream_catalog_pageviews(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``CatalogPageviews``."""
    return replay(CatalogPageviews, spark, source)


def stream_active_visitors(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``ActiveVisitors``."""
    return replay(ActiveVisitors, spark, source)
