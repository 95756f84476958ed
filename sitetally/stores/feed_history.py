"""The history of monthly website feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sitetally.functions.times import timestamp_ntz_lit
from sitetally.periods import Period, parse_date
from sitetally.plans.feed import build_feed
from sitetally.runtime import new_shared_path, releasing_intermediates
from sitetally.sources.stored_table import StoredTable, generate_batch_name
from sitetally.sources.tables import Source, Tables

# Load two months as of each month's end, then backfill the first with its late-arriving hits.
DEFAULT_LOADS = (("201710", "2017-11-01"), ("201711", "2017-12-01"), ("201710", None))


class FeedHistory:
    """Feed rows partitioned by ``media_date``, the first day of their month."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, f"{folder}/feed_history", col("media_date"))

    @releasing_intermediates()
    def load(
        self, tables: Tables, month_of_year: str, received_before: str | None = None
    ) -> None:
        """Overwrite a month's partition with its rebuilt feed, even if the feed is empty."""
        period = Period.month(month_of_year)
        if received_before is not None:
            before_cutoff = col("received_ts") < timestamp_ntz_lit(
                parse_date(received_before)
            )
            tables = tables.replacing(hits=tables.hits.where(before_cutoff))
        self.table.replace(
            build_feed(tables, period), generate_batch_name(), [str(period.start)]
        )

    def read(self, period: Period | None = None) -> DataFrame:
        return self.table.read_days(period)


def feed_history_refresh(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    loads: Sequence[tuple[str, str | None]] = DEFAULT_LOADS,
) -> DataFrame:
    """Run ``loads``, each a month and an optional arrival cutoff date, and return the history."""
    history = FeedHistory(spark, folder or new_shared_path(spark, "feed-history"))
    for month, received_before in loads:
        history.load(Tables.of(spark, source), month, received_before)
    return history.read()
