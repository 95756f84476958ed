"""First-seen and last-seen times per visitor, to identify new users without scanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from sitetally.functions.text import coalesce_not_set
from sitetally.functions.times import month_key
from sitetally.operators.sessions import VISITOR_KEY
from sitetally.runtime import new_shared_path, releasing_intermediates
from sitetally.sources.stored_table import StoredTable, SummaryTable
from sitetally.sources.tables import Source, Tables
from sitetally.stores.deliveries import DeliveryLog, split_by_arrival
from sitetally.stores.erased_visitors import ErasedVisitors

FIRST_TOUCH_TAGS = {
    "first_medium": "medium",
    "first_source": "source",
    "first_campaign": "campaign",
}


class VisitorStore:
    """Visitor table with one row per view and visitor. The result is independent of batch order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._visitors = SummaryTable(spark, f"{folder}/visitors", _combine)
        self.table = self._visitors.table
        self._log = DeliveryLog(
            self.table, f"{folder}/visitor_hits", "hit_id", "received_ts"
        )
        self._erased = ErasedVisitors(spark, folder)

    @releasing_intermediates()
    def apply(self, hits: DataFrame, batch: str) -> None:
        if not self.table.has(batch):
            valid_hits = self._erased.leave_out(
                hits.where(col("visitor_id").isNotNull())
            )
            self._merge(self._log.admit(valid_hits), batch)

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        """Delete the rows of each ``visitor_id`` and return the affected tables."""
        self._log.withdraw()
        self.table.delete(visitors)
        return [self.table]

    def read(self) -> DataFrame:
        return self._visitors.read().select(
            "view_id",
            "visitor_id",
            "first_ts",
            "last_ts",
            *FIRST_TOUCH_TAGS,
            "hit_count",
            month_key("first_received_ts").alias("first_batch"),
        )

    def _merge(self, hits: DataFrame, batch: str) -> None:
        """Merge a batch. Duplicate hits affect only ``hit_count``, so they are subtracted from it."""
        visitor_rows = hits.select(
            *VISITOR_KEY,
            col("ts").alias("first_ts"),
            col("hit_id").alias("first_hit_id"),
            *(
                coalesce_not_set(tag).alias(name)
                for name, tag in FIRST_TOUCH_TAGS.items()
            ),
            col("received_ts").alias("first_received_ts"),
            col("ts").alias("last_ts"),
            lit(1).alias("hit_count"),
        )
        corrections = (
            hits.groupBy("hit_id", *VISITOR_KEY)
            .agg((1 - count("*")).alias("hit_count"))
            .where(col("hit_count") < 0)
            .drop("hit_id")
        )
        self._visitors.add(
            visitor_rows.unionByName(corrections, allowMissingColumns=True), batch
        )


def _combine(visitors: DataFrame) -> DataFrame:
    """Aggregate by view and visitor. Rows with a negative ``hit_count`` only adjust the count."""
    first_touch = when(
        col("hit_count") > 0, struct("first_ts", "first_hit_id", *FIRST_TOUCH_TAGS)
    )
    return (
        visitors.groupBy(*VISITOR_KEY)
        .agg(
            F.min(first_touch).alias("first"),
            F.max("last_ts").alias("last_ts"),
            F.sum("hit_count").alias("hit_count"),
            F.min("first_received_ts").alias("first_received_ts"),
        )
        .select(*VISITOR_KEY, "first.*", "last_ts", "hit_count", "first_received_ts")
    )


def visitor_table_upsert(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Merge the log into a ``VisitorStore`` in batches by arrival month and return the table."""
    store = VisitorStore(spark, folder or new_shared_path(spark, "visitors"))
    for batch, batch_df in split_by_arrival(
        Tables.of(spark, source).hits, "received_ts"
    ):
        store.apply(batch_df, batch)
    return store.read()
