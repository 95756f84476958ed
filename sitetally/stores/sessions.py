"""Incrementally maintained session table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from sitetally.functions.figures import coalesce_zero
from sitetally.operators.sessions import (
    LONG_SLOT_S,
    SESSION_KEY,
    TAGS,
    TIMEOUT_S,
    VISITOR_KEY,
    build_sessions,
    flatten_sessions,
    goal_list,
    merge_fragments,
    assign_session_seq,
    session_fragments,
    slot_fragments,
)
from sitetally.periods import ALL_TIME, Period
from sitetally.runtime import materialize, new_shared_path, releasing_intermediates
from sitetally.sources.stored_table import (
    StoredTable,
    SummaryTable,
    generate_batch_name,
)
from sitetally.sources.tables import Source, Tables
from sitetally.stores.deliveries import DeliveryLog, split_by_arrival
from sitetally.stores.erased_visitors import ErasedVisitors

SESSION_COLUMNS = (
    "view_id",
    "visitor_id",
    "session_seq",
    "session_date",
    "start_ts",
    *TAGS,
    "landing_page",
    "hit_count",
    "page_depth",
    "duration_s",
    "page_s",
    "timed_pages",
    "goals",
)

# Stored session columns that are carried through a merge for change detection.
STORED_COLUMN_ALIASES = {
    "stored_hits": "hit_count",
    "stored_seq": "session_seq",
    "stored_in": "changed_in",
}


class SessionStore:
    """Session table partitioned by date. After each batch it matches a full rebuild from all hits.

    ``changed_in`` is the number of the last batch that inserted or updated a row. Use the same
    ``timeout_s`` and ``tags`` for the lifetime of a store.

    A summary table tracks the date and sequence number of each visitor's last session, so a batch
    reads only the partitions from a visitor's earliest new hit to their last session.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout_s: int = TIMEOUT_S,
        tags: Sequence[str] = TAGS,
    ) -> None:
        self.table = StoredTable(spark, f"{folder}/sessions", col("session_date"))
        self._log = DeliveryLog(
            self.table, f"{folder}/session_hits", "hit_id", "received_ts"
        )
        self._last_sessions = SummaryTable(
            spark, f"{folder}/last_sessions", _last_sessions
        )
        self._erased = ErasedVisitors(spark, folder)
        self._timeout_s = timeout_s
        self._tags = tags

    @releasing_intermediates()
    def apply(self, hits: DataFrame, batch: str) -> None:
        """Merge new and late hits, which can extend, combine, precede or renumber sessions."""
        if not self.table.has(batch):
            self._note_last_sessions()
            self._merge(self._log.admit(self._erased.leave_out(hits)), batch)
            self._note_last_sessions()

    def erase(self, visitors: DataFrame) -> list[StoredTable]:
        """Delete the sessions of each ``visitor_id`` and return the affected tables."""
        self._note_last_sessions()
        self._log.withdraw()
        self.table.delete(visitors)
        self._last_sessions.table.delete(visitors)
        return [self.table, self._last_sessions.table]

    def read(self, period: Period | None = None) -> DataFrame:
        return self.table.read_days(period)

    def _merge(self, hits: DataFrame, batch: str) -> None:
        if self.table.version():
            sessions = self._changed_days(hits).fillna(
                {"changed_in": self.table.version() + 1}
            )
        else:
            sessions = build_sessions(hits, self._tags, self._timeout_s)
            sessions = sessions.withColumn("changed_in", lit(1))
        # A session's date never changes, so upserting by visitor and date also removes the
        # sessions that were merged into others.
        self.table.upsert(sessions, batch, [*VISITOR_KEY, "session_date"])

    def _changed_days(self, hits: DataFrame) -> DataFrame:
        """Return all sessions of each visitor-day changed by ``hits``, without reading old hits."""
        keys = list(VISITOR_KEY)
        day = col("session_date")
        since = col("since")
        slots = slot_fragments(hits, self._tags, self._timeout_s, slot_s=LONG_SLOT_S)
        fragments = materialize(slots.drop("slot"))
        first_dates = fragments.groupBy(*keys).agg(
            to_date(F.min("start_ts")).alias("since")
        )
        first_dates = materialize(first_dates)
        last_sessions = self._last_sessions.read(first_dates.select(keys))
        known_visitors = materialize(last_sessions.join(first_dates, keys))

        date_ranges = known_visitors.where(since <= day).select(since, day).distinct()
        days = date_ranges.select(explode(sequence(since, day))).distinct().collect()
        stored = self.table.read(str(partition_date) for (partition_date,) in days)
        reopened = stored.join(known_visitors.select(*keys, since), keys).where(
            day >= since
        )
        seq_offsets = (
            known_visitors.select(*keys, "session_seq")
            .union(reopened.select(*keys, col("session_seq") - 1))
            .groupBy(*keys)
            .agg(F.min("session_seq").alias("earlier"))
        )
        stored_cols = (
            col(column).alias(name) for name, column in STORED_COLUMN_ALIASES.items()
        )
        numbered = assign_session_seq(
            fragments.unionByName(
                session_fragments(reopened, *stored_cols), allowMissingColumns=True
            ),
            self._timeout_s,
        )
        merged = merge_fragments(
            numbered,
            SESSION_KEY,
            *(F.max(name).alias(name) for name in STORED_COLUMN_ALIASES),
        )
        # Any new hit increases the count, so the same count and sequence number mean no change.
        same_hit_count = col("hit_count") == col("stored_hits")
        is_unchanged = same_hit_count & (col("session_seq") == col("stored_seq"))
        day_changed = bool_or(col("changed_in").isNull()).over(
            Window.partitionBy(*keys, day)
        )
        return (
            flatten_sessions(merged)
            .join(seq_offsets, keys, "left")
            .withColumn("session_seq", col("session_seq") + coalesce_zero("earlier"))
            .withColumn("changed_in", when(is_unchanged, col("stored_in")))
            .withColumn("day_changed", day_changed)
            .where("day_changed")
            .select(stored.columns)
        )

    def _note_last_sessions(self) -> None:
        """Update the last-session summary from the table's latest batch, if not already applied."""
        batch = self.table.last_batch()
        version = self.table.version()
        if version and not self._last_sessions.table.has(batch):
            written = self.table.written_by(batch).repartition(*VISITOR_KEY)
            by_day = written.groupBy(*VISITOR_KEY, "session_date")
            latest = by_day.agg(
                *(F.max(name).alias(name) for name in ("changed_in", "session_seq"))
            )
            self._last_sessions.add(latest.where(col("changed_in") == version), batch)


def _last_sessions(days: DataFrame) -> DataFrame:
    latest = F.max(struct("session_date", "changed_in", "session_seq")).alias("latest")
    return days.groupBy(*VISITOR_KEY).agg(latest).select(*VISITOR_KEY, "latest.*")


def session_table(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    timeout_s: int = TIMEOUT_S,
) -> DataFrame:
    """Sessionize the raw log, store the sessions and return the stored table."""
    store = SessionStore(spark, folder or new_shared_path(spark, "sessions"), timeout_s)
    store.apply(Tables.of(spark, source).hits, generate_batch_name())
    return store.read().withColumn("goals", goal_list()).select(*SESSION_COLUMNS)


def session_table_refresh(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    cutoffs: Sequence[str] = ("2017-11-01", "2017-11-16"),
) -> DataFrame:
    """Merge the log in batches split by arrival date and return the stored table."""
    hits = Tables.of(spark, source).hits
    store = SessionStore(spark, folder or new_shared_path(spark, "sessions"))
    for batch, batch_df in split_by_arrival(
        hits, "received_ts", ALL_TIME.split(cutoffs)
    ):
        store.apply(batch_df, batch)
    return (
        store.read()
        .withColumn("goals", goal_list())
        .select(*SESSION_COLUMNS, "changed_in")
    )
