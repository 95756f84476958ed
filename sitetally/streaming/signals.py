"""Streaming jobs that detect individual events: unknown medium alerts and paid media conversions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    row_number,
    struct,
    to_date,
    trunc,
    when,
)

from sitetally.functions.text import matches_any_ignoring_case, coalesce_not_set
from sitetally.operators.joins import join_summary
from sitetally.operators.lookups import filter_indexed_views, with_brand
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.operators.segments import PAID_MEDIA, brand_hits
from sitetally.operators.sequences import with_latest
from sitetally.operators.sessions import VISITOR_KEY, is_pageview
from sitetally.periods import Period, parse_date
from sitetally.runtime import materialize
from sitetally.sources.stored_table import StoredTable, SummaryTable
from sitetally.sources.tables import Source, Tables
from sitetally.streaming.jobs import StreamJob, replay, timely


class UnknownMediumAlerts(StreamJob):
    """Emits one alert per brand and unknown medium, on its third pageview.

    State is limited to each pair's first three pageviews, which each task selects before the shuffle.
    """

    name = "medium-alerts"
    threshold = 3

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        super().__init__(tables, inbox, folder)
        self.earliest = SummaryTable(
            self.spark, f"{self.folder}/earliest", self._first_few
        )
        month = trunc("alerted_at", "month")
        self.alerts = StoredTable(self.spark, f"{self.folder}/alerts", month)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        pageviews = batch_df.where(is_pageview() & col("medium").isNotNull())
        unknown_medium_hits = (
            relabel(
                filter_indexed_views(pageviews, self.tables.brands),
                MediumRuleSet.of(self.tables),
            )
            .where(~col("allowed"))
            .select("view_id", "medium", "hit_id", "received_ts", "source")
        )
        new_hits = materialize(self._first_few(unknown_medium_hits), self.spark)
        self.earliest.add(new_hits, batch)
        threshold_hits = (
            self.earliest.read(new_hits.select("view_id", "medium"))
            .withColumn(
                "first_received_ts", F.min("received_ts").over(_arrival_order_window())
            )
            .where(col("place") == self.threshold)
            .withColumnRenamed("received_ts", "alerted_at")
        )
        alerts = with_brand(threshold_hits.drop("place"), self.tables.brands)
        if self.alerts.version():
            alerts = alerts.join(self.alerts.read(), ["brand", "medium"], "left_anti")
        self.alerts.append(alerts, batch)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _first_few(self, hits: DataFrame) -> DataFrame:
        return (
            hits.drop("place")
            .distinct()
            .withColumn("place", row_number().over(_arrival_order_window()))
            .where(col("place") <= self.threshold)
        )


def _arrival_order_window() -> WindowSpec:
    return Window.partitionBy("view_id", "medium").orderBy("received_ts", "hit_id")


class PaidMediaGoals(StreamJob):
    """Attributes each KPI goal to the visitor's last display or video pageview in the prior 7 days.

    A stream-stream join would pair each of a bot's goals with each of its touches. Instead, goals
    and touches are stored in a date-partitioned table, and the visitors in each batch are rematched
    with an as-of join. Matches are written immediately and updated if a more recent touch arrives.
    """

    name = "paid-media-goals"
    lookback = timedelta(days=7)

    def __init__(self, tables: Tables, inbox: str, folder: str) -> None:
        super().__init__(tables, inbox, folder)
        self.events = StoredTable(self.spark, f"{self.folder}/events", to_date("ts"))
        self.matches = StoredTable(
            self.spark, f"{self.folder}/matches", to_date("goal_ts")
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_touch = is_pageview() & matches_any_ignoring_case("medium", PAID_MEDIA)
        touch = struct("ts", "hit_id", coalesce_not_set("campaign").alias("campaign"))
        return (
            brand_hits(timely(stream), self.tables.brands)
            .where(is_touch | col("reached_kpi"))
            .select(
                *VISITOR_KEY,
                "hit_id",
                "ts",
                "reached_kpi",
                when(is_touch, touch).alias("touch"),
            )
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self.events.append(batch_df, batch)
        # If an erasure ran before a batch is retried, the first attempt's files may be gone.
        is_latest = self.events.last_batch() == batch
        new_events = (
            self.events.written_by(batch)
            if is_latest
            else materialize(batch_df, self.spark)
        )
        changed_days = [parse_date(day) for day in self.events.changed_by(batch)]
        goal_filter = col("reached_kpi")
        events = new_events
        if changed_days:
            scan_period = Period(
                min(changed_days) - self.lookback, max(changed_days) + self.lookback
            )
            events = self.events.read_days(scan_period)
            goal_filter &= to_date("ts") >= min(changed_days)
            # Visitors without a goal cannot match, so filter out their touches before the sort.
            converted = events.where(goal_filter).select(*VISITOR_KEY).distinct()
            visitors = converted.join(
                new_events.select(*VISITOR_KEY).distinct(),
                list(VISITOR_KEY),
                "left_semi",
            )
            events = join_summary(events, visitors, VISITOR_KEY, "left_semi")
        lookback_start = col("ts") - make_dt_interval(lit(self.lookback.days))
        matches = (
            with_latest(events.distinct(), "touch", "credited")
            .where(goal_filter & (col("credited.ts") >= lookback_start))
            .join(self.tables.brands, "view_id")
            .select(
                col("hit_id").alias("goal_hit_id"),
                "brand",
                "visitor_id",
                col("ts").alias("goal_ts"),
                col("credited.hit_id").alias("touch_hit_id"),
                col("credited.ts").alias("touch_ts"),
                "credited.campaign",
            )
        )
        self.matches.upsert(matches, batch, ["goal_hit_id"])

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        self.events.delete(visitors)
        self.matches.delete(visitors)
        return [self.events, self.matches]

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_unknown_medium_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``UnknownMediumAlerts``."""
    return replay(UnknownMediumAlerts, spark, source)


def stream_paid_media_goals(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the log through ``PaidMediaGoals``."""
    return replay(PaidMediaGoals, spark, source)
