"""The validated hit table and its quarantine."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, when

from sitetally.functions.figures import total, totals
from sitetally.operators.calendars import get_date_range
from sitetally.operators.sessions import is_pageview
from sitetally.periods import Period
from sitetally.runtime import new_shared_path, releasing_intermediates
from sitetally.sources.schemas import validate_schema, schema_of
from sitetally.sources.stored_table import StoredTable, generate_batch_name
from sitetally.sources.tables import Source, Tables
from sitetally.stores.deliveries import unseen
from sitetally.stores.erased_visitors import ErasedVisitors

STATUS_OK = "ok"


def with_status(hits: DataFrame, brands: DataFrame) -> DataFrame:
    """Add ``hit_date`` and a ``status`` that is either ``ok`` or the reason the hit is invalid."""
    status = (
        when(col("visitor_id").isNull(), "no_visitor")
        .when(col("brand").isNull(), "unknown_view")
        .otherwise(STATUS_OK)
    )
    return hits.join(brands.select("view_id", "brand"), "view_id", "left").select(
        *schema_of("hits").names,
        to_date("ts").alias("hit_date"),
        status.alias("status"),
    )


class HitStore:
    """Store deduplicated hits, partitioned by date.

    Hits are clustered by visitor, so reports can pre-aggregate them into slots before shuffling.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        day = col("hit_date")
        sort_keys = ["view_id", "visitor_id", "ts", "hit_id"]
        self.table = StoredTable(
            spark, f"{folder}/hits", day, cluster_by=sort_keys, distinct=True
        )
        self.quarantine = StoredTable(spark, f"{folder}/quarantine", day, distinct=True)
        self._erased = ErasedVisitors(spark, folder)

    @releasing_intermediates()
    def load(self, hits: DataFrame, brands: DataFrame, batch_name: str) -> None:
        """Append new hits, skipping those already stored by this or any other batch."""
        validate_schema("hits", hits.schema)
        if self.quarantine.has(batch_name):
            return
        hits = self._erased.leave_out(hits)
        if self.table.version():
            date_range = get_date_range(hits.select(to_date("ts").alias("day")), "day")
            hits = unseen(hits, self.everything(date_range), "hit_id", "received_ts")
        hits_with_status = with_status(hits, brands)
        is_valid = col("status") == STATUS_OK
        self.table.append(hits_with_status.where(is_valid), batch_name)
        self.quarantine.append(hits_with_status.where(~is_valid), batch_name)

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        """Delete the hits of each ``visitor_id``, and return the affected tables."""
        self.table.delete(visitors)
        self.quarantine.delete(visitors)
        return [self.table, self.quarantine]

    def read(
        self, view_ids: Iterable[int] | None = None, period: Period | None = None
    ) -> DataFrame:
        """Return valid hits with the raw log's schema, so that any job can run on them."""
        hits = self.table.read_days(period).select(schema_of("hits").names)
        return (
            hits
            if view_ids is None
            else hits.where(col("view_id").isin(list(view_ids)))
        )

    def everything(self, period: Period | None = None) -> DataFrame:
        """Return both valid and quarantined hits, each with its ``status``."""
        hits = self.table.read_days(period)
        if not self.quarantine.version():
            return hits
        return hits.unionByName(self.quarantine.read_days(period))

    def load_summary(
        self, hits: DataFrame, brands: DataFrame, batch_name: str
    ) -> DataFrame:
        """Reconcile a completed batch's input and output row counts by view, date and status."""
        keys = ["view_id", "hit_date", "status"]
        incomplete = (is_pageview() & col("page_path").isNull()) | (
            (col("hit_type") == "goal") & col("goal_no").isNull()
        )
        input_df = with_status(hits, brands).select(*keys, lit(1).alias("offered"))
        return (
            self.table.written_by(batch_name)
            .unionByName(self.quarantine.written_by(batch_name))
            .select(
                *keys,
                lit(1).alias("hit_count"),
                incomplete.cast("int").alias("incomplete"),
            )
            .unionByName(input_df, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(
                *totals("hit_count"),
                (total("offered") - total("hit_count")).alias("repeats"),
                *totals("incomplete"),
            )
        )


def load_hits(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Load the raw log into a ``HitStore`` and return the load summary. A rerun adds no rows."""
    tables = Tables.of(spark, source)
    store = HitStore(spark, folder or new_shared_path(spark, "hits"))
    hits = tables.checked("hits")
    batch_name = generate_batch_name()
    store.load(hits, tables.brands, batch_name)
    return store.load_summary(hits, tables.brands, batch_name)
