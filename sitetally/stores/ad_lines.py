"""Store the latest version of each ad server delivery line."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from sitetally.operators.ad_lines import LINE_COLUMNS, latest_version
from sitetally.runtime import materialize, new_shared_path, releasing_intermediates
from sitetally.sources.stored_table import StoredTable
from sitetally.sources.tables import Source, Tables
from sitetally.stores.deliveries import DeliveryLog, split_by_arrival

NUM_ID_RANGES = 32


class AdLineStore:
    """Store one row per line, with its ``versions`` count. Batches may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        day = col("stat_date")
        self.table = StoredTable(
            spark, f"{folder}/ad_lines", day, cluster_by=["stat_id"]
        )
        self._log = DeliveryLog(
            self.table, f"{folder}/ad_line_versions", "stat_id", "loaded_at"
        )

    @releasing_intermediates()
    def apply(self, ad_stats: DataFrame, batch_name: str) -> None:
        if not self.table.has(batch_name):
            self._merge(self._log.admit(ad_stats), batch_name)

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, ad_stats: DataFrame, batch_name: str) -> None:
        """Upsert lines, rewriting only partitions with a corrected line, whose date may change."""
        lines = _get_latest_lines(ad_stats.distinct().withColumn("versions", lit(1)))
        affected_days = []
        if self.table.version():
            lines = materialize(lines)
            matched = (
                self.read()
                .where(_build_id_range_filter(lines))
                .join(lines, "stat_id", "left_semi")
            )
            affected_days = [
                str(day) for (day,) in matched.select("stat_date").distinct().collect()
            ]
            lines = _get_latest_lines(self.table.read(affected_days).unionByName(lines))
        self.table.replace(lines, batch_name, affected_days)


def _build_id_range_filter(lines: DataFrame) -> Column:
    """Build a predicate of a few ranges covering all ids in ``lines``, to enable file skipping."""
    bounds = F.min("stat_id"), F.max("stat_id")
    min_id, max_id = lines.agg(*bounds).first()
    width = float(max_id - min_id) / NUM_ID_RANGES + 1 if min_id is not None else 1
    ranges = lines.groupBy(floor(col("stat_id") / width)).agg(*bounds)
    predicates = (
        col("stat_id").between(lower, upper) for _, lower, upper in ranges.collect()
    )
    return reduce(or_, predicates, lit(False))


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("stat_id")
        .agg(
            latest_version(*LINE_COLUMNS).alias("line"),
            F.sum("versions").alias("versions"),
        )
        .select(
            "stat_id",
            *(f"line.{name}" for name in (*LINE_COLUMNS, "loaded_at")),
            "versions",
        )
    )


def ad_stats_upsert(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Upsert ad server loads into an ``AdLineStore`` in monthly batches, and return the table."""
    store = AdLineStore(spark, folder or new_shared_path(spark, "ad-lines"))
    for batch_name, lines in split_by_arrival(
        Tables.of(spark, source).ad_stats, "loaded_at"
    ):
        store.apply(lines, batch_name)
    return store.read()
