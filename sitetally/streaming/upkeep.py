"""Streaming jobs that keep their state in stored tables, so they accept arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from sitetally.functions.figures import totals
from sitetally.operators.ad_lines import DELIVERY
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import OVERVIEW_MEASURES, aggregate_measures
from sitetally.operators.segments import brand_hits, counted_sessions
from sitetally.sources.stored_table import StoredTable
from sitetally.sources.tables import Source, Tables
from sitetally.stores.ad_lines import AdLineStore
from sitetally.stores.hits import HitStore
from sitetally.stores.sessions import SessionStore
from sitetally.streaming.jobs import StreamJob, replay


class HitIngestion(StreamJob):
    """Writes each hit exactly once to the hit table or the quarantine table."""

    name = "hits"

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        super().__init__(tables, inbox, folder)
        self.hits = HitStore(self.spark, self.folder)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.hits.load(batch_df, self.tables.brands, batch)

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        return self.hits.erase(visitors)

    def result(self) -> DataFrame:
        output_cols = (
            "hit_id",
            "view_id",
            "visitor_id",
            "ts",
            "received_ts",
            "hit_date",
            "status",
        )
        return self.hits.everything().select(*output_cols)


class DailyOverview(StreamJob):
    """Merges hits into stored sessions and recomputes the overview for the days that changed.

    This includes days affected by an erasure, so the next batch corrects their metrics.
    """

    name = "daily-overview"

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        super().__init__(tables, inbox, folder)
        self.sessions = SessionStore(self.spark, self.folder, tags=())
        self.overview = StoredTable(
            self.spark, f"{self.folder}/overview", col("session_date")
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.sessions.apply(brand_hits(batch_df, self.tables.brands), batch)
        changed_days = self.sessions.table.changed_since(self.overview.last_batch())
        sessions = counted_sessions(
            self.tables.with_sessions(self.sessions.table.read(changed_days))
        )
        metrics = aggregate_measures(
            sessions, ["view_id", "session_date"], OVERVIEW_MEASURES
        )
        self.overview.replace(
            with_brand(metrics, self.tables.brands), batch, changed_days
        )

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        return self.sessions.erase(visitors)

    def result(self) -> DataFrame:
        return self.overview.read()


class AdDelivery(StreamJob):
    """Upserts ad lines and recomputes the totals for the days that changed."""

    name = "ad-delivery"
    input_table = "ad_stats"
    arrival = "loaded_at"

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        super().__init__(tables, inbox, folder)
        self.lines = AdLineStore(self.spark, self.folder)
        self.daily = StoredTable(self.spark, f"{self.folder}/totals", col("stat_date"))

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.lines.apply(batch_df, batch)
        changed_days = self.lines.table.changed_by(batch)
        metrics = (
            self.lines.table.read(changed_days)
            .groupBy("view_id", "stat_date")
            .agg(count("*").alias("line_count"), *totals(*DELIVERY))
        )
        self.daily.replace(with_brand(metrics, self.tables.brands), batch, changed_days)

    def result(self) -> DataFrame:
        return self.daily.read()


def stream_load_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``HitIngestion``."""
    return replay(HitIngestion, spark, source)


def stream_daily_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``DailyOverview``."""
    return replay(DailyOverview, spark, source)


def stream_ad_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the ad server's loads through ``AdDelivery``."""
    return replay(AdDelivery, spark, source)
