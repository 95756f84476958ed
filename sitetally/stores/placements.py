"""The placement lookup table, incrementally updated from ad server exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from sitetally.functions.figures import total, totals
from sitetally.operators.extracts import get_base_extract
from sitetally.operators.lookups import placement_names
from sitetally.operators.relabelling import MediumRuleSet, relabel
from sitetally.runtime import (
    materialize,
    new_shared_path,
    releasing_intermediates,
    run_concurrently,
)
from sitetally.sources.inventory import UNREADABLE_CONTENT, list_files
from sitetally.sources.placement_exports import (
    EXPORT_KEY_COLUMNS,
    parse_exports,
    read_exports,
)
from sitetally.sources.stored_table import SummaryTable, generate_batch_name
from sitetally.sources.tables import Source, Tables

# Lineage columns and their types. On conflict, the name whose lineage sorts last is kept.
LINEAGE_COLUMNS = {
    "exported_at": "timestamp_ntz",
    "file_name": "string",
    "line_no": "long",
}


class PlacementStore:
    """Store each placement id's name from its latest export, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.names = SummaryTable(spark, f"{folder}/placements", _get_latest_placements)
        self.rejected, self.quarantine, self._merged_files = (
            SummaryTable(spark, f"{folder}/{name}", lambda df: df.distinct())
            for name in ("rejected_exports", "quarantined_export_lines", "merged_files")
        )
        self._outcomes = SummaryTable(
            spark, f"{folder}/export_outcomes", _get_latest_outcomes
        )

    def seed(self, placements: DataFrame) -> None:
        """Initialize the store from an existing lookup. Subsequent calls have no effect."""
        null_lineage = {
            name: lit(None).cast(dtype) for name, dtype in LINEAGE_COLUMNS.items()
        }
        seed_columns = {
            **null_lineage,
            "old_placement": col("placement"),
            "seeded": lit(True),
        }
        self.names.add(placement_names(placements).withColumns(seed_columns), "seed")

    @releasing_intermediates()
    def apply(self, exports: DataFrame, batch_name: str) -> None:
        """Upsert named placements from exports, and record invalid files and lines with reasons."""
        parsed = parse_exports(exports).stored()
        outcomes = parsed.outcomes.withColumn(
            "attempt", lit(self._outcomes.table.version())
        )
        updates = parsed.placements.where(col("placement").isNotNull()).select(
            "placement_id",
            *LINEAGE_COLUMNS,
            "placement",
            lit(None).cast("string").alias("old_placement"),
            lit(False).alias("seeded"),
        )
        run_concurrently(
            self.spark,
            lambda: self.names.add(updates, f"exports-{batch_name}"),
            lambda: self.rejected.add(parsed.rejected, batch_name),
            lambda: self.quarantine.add(parsed.quarantine, batch_name),
            lambda: self._outcomes.add(outcomes, batch_name),
        )

    @releasing_intermediates()
    def sync(self, folder: str) -> int:
        """Merge new or modified files from ``folder``, and return their count.

        Changes are detected by comparing the folder listing with the files already merged. Files
        are marked as merged last, so the next sync completes a failed one. Unreadable files are
        not marked, so they are retried on every sync.
        """
        files = list_files(self.spark, folder)
        if self._merged_files.table.version():
            files = files.subtract(self._merged_files.read())
        files = materialize(files.hint("rebalance"))
        if file_count := files.count():
            exports = materialize(read_exports(files, folder))
            batch_name = generate_batch_name()
            self.apply(exports, batch_name)
            readable_exports = exports.where(
                ~col("fault").eqNullSafe(UNREADABLE_CONTENT)
            )
            self._merged_files.add(readable_exports.select(files.columns), batch_name)
        return file_count

    def outcomes(self) -> DataFrame:
        """Return each export's latest outcome: good and bad line counts, or a rejection reason."""
        return self._outcomes.read().drop("attempt")

    def read(self) -> DataFrame:
        """Return each id's name, source export, seeded ``old_placement`` and upsert ``outcome``."""
        outcome = (
            when(~col("seeded"), "inserted")
            .when(col("file_name").isNull(), "kept")
            .when(col("placement") == col("old_placement"), "confirmed")
            .otherwise("updated")
        )
        output_columns = (
            "placement_id",
            "placement",
            "old_placement",
            "file_name",
            "exported_at",
        )
        return self.names.read().select(*output_columns, outcome.alias("outcome"))


def _get_latest_placements(names: DataFrame) -> DataFrame:
    return (
        names.groupBy("placement_id")
        .agg(
            F.max(struct(*LINEAGE_COLUMNS, "placement")).alias("newest"),
            F.max("old_placement").alias("old_placement"),
            bool_or("seeded").alias("seeded"),
        )
        .select("placement_id", "newest.*", "old_placement", "seeded")
    )


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    latest = F.max(struct("attempt", "good_lines", "bad_lines", "reason")).alias("last")
    return (
        outcomes.groupBy(*EXPORT_KEY_COLUMNS)
        .agg(latest)
        .select(*EXPORT_KEY_COLUMNS, "last.*")
    )


def reclassified_traffic(tables: Tables, lookup: DataFrame) -> DataFrame:
    """Count each placement's archived sessions, and those whose medium ``lookup`` changes."""
    rules = MediumRuleSet.of(tables)
    keys = ["view_id", "source", "ad_content"]
    extracts = get_base_extract(tables.traffic_extracts, tables.brands)
    baseline = relabel(
        extracts.groupBy(*keys, "medium").agg(*totals("sessions")), rules
    ).select(
        *keys,
        "sessions",
        col("medium").alias("old_medium"),
        col("raw_medium").alias("medium"),
    )
    reclassified = total("sessions", col("medium") != col("old_medium")).alias(
        "moved_sessions"
    )
    traffic = (
        relabel(baseline, replace(rules, placements=lookup))
        .groupBy(col("ad_content").alias("placement_id"))
        .agg(*totals("sessions"), reclassified)
    )
    placements = lookup.select("placement_id", "placement", "file_name", "exported_at")
    return placements.join(traffic, "placement_id", "left").fillna(0)


def placements_upsert(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Upsert the exports into the most recently loaded lookup, and return the stored result."""
    tables = Tables.of(spark, source)
    store = PlacementStore(spark, folder or new_shared_path(spark, "placements"))
    store.seed(tables.placements)
    store.apply(tables.placement_exports, generate_batch_name())
    return store.read().drop("exported_at")
