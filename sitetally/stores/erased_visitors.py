"""The suppression list of erased visitors, whose hits a folder's stores must not reingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence

from sitetally.operators.joins import BROADCAST_ROWS
from sitetally.sources.stored_table import SummaryTable, generate_batch_name

# Salt buckets per visitor in the streaming join, used when the list is too large to broadcast.
NUM_SALT_BUCKETS = 16


class ErasedVisitors:
    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ids = SummaryTable(
            spark, f"{folder}/erased_visitors", lambda ids: ids.distinct()
        )

    def add(self, visitors: DataFrame) -> None:
        new_ids = self.leave_out(visitors.select("visitor_id").dropna())
        if not (self.version() and new_ids.isEmpty()):
            self._ids.add(new_ids, generate_batch_name())

    def version(self) -> int:
        """Return the list's version, which increases as visitors are added; 0 means no list."""
        return self._ids.table.version()

    def read(self) -> DataFrame:
        return self._ids.table.read().select("visitor_id")

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Filter out rows of erased visitors. Rows with a null ``visitor_id`` are kept."""
        if not self.version():
            return df
        return df.join(self.read(), "visitor_id", "left_anti").select(df.columns)

    def leave_out_of_stream(
        self, hits: DataFrame, most: int = BROADCAST_ROWS
    ) -> DataFrame:
        """Like ``leave_out``, for streaming hits, where Spark cannot handle visitor skew itself."""
        if not self.version():
            return hits
        ids = self.read()
        if ids.count() <= most:
            return hits.join(broadcast(ids), "visitor_id", "left_anti").select(
                hits.columns
            )
        salted_hits = hits.withColumn(
            "lane", pmod(F.hash("hit_id"), lit(NUM_SALT_BUCKETS))
        )
        salted_ids = ids.withColumn(
            "lane", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted_hits.join(salted_ids, ["visitor_id", "lane"], "left_anti").select(
            hits.columns
        )
