"""Join helpers for skewed keys.

A side is broadcast only after a size check: by Spark, against
``spark.sql.autoBroadcastJoinThreshold``, or by ``broadcast_if_small``. Otherwise Spark shuffles and
splits the skewed partitions.

Spark estimates a join's size as the product of its inputs, so a lookup that is itself a join looks
too large to broadcast. Either ``materialize`` it or join the large table to one lookup at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)

from sitetally.sources.task_sizes import can_broadcast, get_shuffle_partitions

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, most: int | None = None) -> DataFrame:
    """Add a broadcast hint if the row count does not exceed ``most`` (default ``BROADCAST_ROWS``).

    Intended for materialized tables with a few fixed-width columns. The extra count is worthwhile
    when it avoids shuffling large text columns on the other side.
    """
    most = BROADCAST_ROWS if most is None else most
    return broadcast(df) if df.count() <= most else df


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``summary`` aggregated by those keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, and a side just
    grouped by the join keys is not shuffled again. Rebalancing that smaller side adds the shuffle.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_columns: Sequence[Column | str]
) -> DataFrame:
    """Join ``df`` to a ``lookup`` on a low-cardinality, possibly skewed key.

    Unless the lookup is broadcast, Spark sends each key to one task and reuses that partitioning
    for every later grouping that includes the key. To avoid this, the lookup is replicated with one
    salt value per shuffle partition, and each row is salted with a hash of ``salt_columns``.
    """
    if can_broadcast(lookup):
        return df.join(lookup, key)
    num_buckets = lit(get_shuffle_partitions(df)).cast("long")
    replicated_lookup = lookup.withColumn(
        "lane", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_df = df.withColumn("lane", pmod(xxhash64(*salt_columns), num_buckets))
    return salted_df.join(replicated_lookup, [key, "lane"]).drop("lane")


def with_share(df: DataFrame, group_keys: Sequence[str], metric: str) -> DataFrame:
    """Add each row's ``share`` of its group's total, or null if the total is 0.

    Uses a join because a window would send each group to a single task. This reads ``df`` twice, so
    materialize it first if it is expensive to compute.
    """
    group_totals = df.groupBy(*group_keys).agg(F.sum(metric).alias("group_total"))
    share = try_divide(metric, "group_total").alias("share")
    return join_summary(df, group_totals, group_keys).select(*df.columns, share)
