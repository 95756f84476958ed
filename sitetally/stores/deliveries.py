"""Deduplicate incoming rows against earlier batches."""

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from sitetally.functions.times import floor_to_seconds
from sitetally.operators.joins import join_summary
from sitetally.operators.segments import filter_by_period
from sitetally.periods import ALL_TIME, Period
from sitetally.runtime import materialize
from sitetally.sources.stored_table import StoredTable, generate_batch_name


def unseen(
    df: DataFrame, existing_df: DataFrame, key: str, arrival_col: str
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``existing_df`` on ``key`` and ``arrival_col``.

    A duplicate has the same arrival time as its original, so only the batch's arrival time range is
    scanned. When batches arrive in order, file statistics prune all of ``existing_df``.
    """
    bounds = df.agg(
        F.min(arrival_col).cast("string"), F.max(arrival_col).cast("string")
    ).first()
    start, end = (lit(bound).cast("timestamp_ntz") for bound in bounds)
    candidates = existing_df.where(col(arrival_col).between(start, end)).select(
        key, arrival_col
    )
    if candidates.isEmpty():
        return df
    new_df = join_summary(df, candidates.distinct(), [key, arrival_col], "left_anti")
    return materialize(new_df.select(df.columns))


class DeliveryLog:
    """Track the ids of rows merged into an aggregated ``table`` that does not retain them.

    Ids are logged under the table's current version before its next batch is written, and take
    effect only once that batch commits. The log and the table therefore stay consistent after any
    failure, whichever batch arrives next. Partition names also encode the arrival time range, so
    in-order batches read no earlier ids.

    Whenever ``fan_in`` partitions reach the same compaction level, they are compacted into one. The
    partition count and write amplification thus grow logarithmically with the number of batches.
    """

    fan_in = 8

    def __init__(
        self, table: StoredTable, path: str, key: str, arrival_col: str
    ) -> None:
        self._ids = StoredTable(table.spark, path, col("filed_as"), shuffle=False)
        self._table = table
        self._key, self._arrival = key, arrival_col

    def admit(self, df: DataFrame) -> DataFrame:
        """Log and return the new rows. The table's next batch must merge exactly these rows."""
        self._fold()
        seconds = floor_to_seconds(col(self._arrival))
        start, end = (
            bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
        )
        ranges = {name: _parse_partition_range(name) for name in self._confirmed()}
        if overlapping := [
            name for name, (lo, hi) in ranges.items() if lo <= end and start <= hi
        ]:
            df = unseen(df, self._ids.read(overlapping), self._key, self._arrival)
        partition_col = lit(f"{self._table.version()}_{start}_{end}").alias("filed_as")
        ids = df.select(self._key, self._arrival, partition_col)
        self._ids.replace(ids, generate_batch_name(), self._unconfirmed())
        return df

    def withdraw(self) -> None:
        """Roll back the ids of a failed batch. Must be called before any other table change."""
        if uncommitted := self._unconfirmed():
            self._ids.replace(self._ids.read([]), generate_batch_name(), uncommitted)

    def _fold(self) -> None:
        """Compact partitions, named ``<version>_<start>_<end>`` plus one ``_f`` per compaction."""
        for level in count():
            partitions = [
                name for name in self._confirmed() if name.count("_") == level + 2
            ]
            if len(partitions) < self.fan_in:
                return
            starts, ends = zip(*map(_parse_partition_range, partitions))
            name = f"{partitions[0].split('_')[0]}_{min(starts)}_{max(ends)}" + "_f" * (
                level + 1
            )
            compacted = self._ids.read(partitions).withColumn("filed_as", lit(name))
            self._ids.replace(compacted, generate_batch_name(), partitions)

    def _confirmed(self) -> list[str]:
        return sorted(self._ids.partitions().keys() - self._unconfirmed())

    def _unconfirmed(self) -> list[str]:
        prefix = f"{self._table.version()}_"
        return [key for key in self._ids.partitions() if key.startswith(prefix)]


def _parse_partition_range(partition: str) -> list[int]:
    return [int(bound) for bound in partition.split("_")[1:3]]


def split_by_arrival(
    df: DataFrame, arrival_col: str, periods: Iterable[Period] | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Split a log into named batches by arrival period, defaulting to calendar months.

    Batch names include the row count, so a rerun skips completed periods but reprocesses any that
    have since gained rows.
    """
    daily_counts = dict(df.groupBy(to_date(arrival_col)).count().collect())
    if periods is None:
        periods = sorted({Period.month(f"{day:%Y%m}") for day in daily_counts}) or [
            ALL_TIME
        ]
    for period in periods:
        row_count = sum(
            n for day, n in daily_counts.items() if period.start <= day <= period.end
        )
        yield period.label(f"{row_count}-rows"), filter_by_period(
            df, period, arrival_col
        )
