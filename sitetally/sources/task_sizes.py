"""Keep the data volume per task constant as the hit log grows.

Spark sizes tasks by compressed bytes, and a hit takes about ten times its Parquet size in a sort or
a hash table. Spark also coalesces but never splits the partitions of an aggregation or a window, so
with a fixed partition count each one grows with the log. Finally, no setting splits a Parquet row
group, so hits in large row groups must be shuffled before they are sorted or hashed.
"""

import re
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

TASK_BYTES_SETTING = "spark.sitetally.taskBytes"
DEFAULT_TASK_BYTES = "32m"
SHUFFLE_FIRST_SETTING = "spark.sitetally.shuffleFirst"
PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
SCAN_RELATION_TYPES = ("LogicalRelation", "DataSourceV2Relation", "HiveTableRelation")

# Approximate ratio of a full row's shuffle size to its Parquet size.
SHUFFLE_EXPANSION_FACTOR = 4
# Higher partition counts need a driver sized for them, so users must configure those explicitly.
MAX_PARTITIONS = 20_000
# Slightly below a hit's typical Parquet size, so that normal splits are not flagged as oversized.
BYTES_PER_HIT = 20


def tune_task_sizes(scan: DataFrame) -> DataFrame:
    """Tune the Spark session's partition settings for the input size of ``scan``, and return it.

    Plans are evaluated lazily, so the settings persist for the session. Settings that already give
    smaller tasks are preserved, and nothing changes if the scan fits in one task.
    """
    conf = scan.sparkSession.conf
    task_bytes, scan_bytes = _get_task_and_scan_bytes(scan)
    if not 0 < task_bytes < scan_bytes:
        return scan
    for key in PARTITION_SIZE_SETTINGS:
        if _parse_byte_size(conf.get(key)) > task_bytes:
            conf.set(key, task_bytes)
    num_partitions = min(
        ceil(SHUFFLE_EXPANSION_FACTOR * scan_bytes / task_bytes), MAX_PARTITIONS
    )
    if num_partitions > get_shuffle_partitions(scan):
        conf.set(_partitions_setting(scan), num_partitions)
    return scan


def enable_shuffle_for_large_splits(scan: DataFrame) -> None:
    """Enable shuffle-first mode if any input split of ``scan`` has too many hits for one task.

    Counting the hits runs a Spark job that reads only the file footers. An existing setting,
    whether true or false, is preserved.
    """
    conf = scan.sparkSession.conf
    task_bytes, scan_bytes = _get_task_and_scan_bytes(scan)
    if (
        not 0 < task_bytes < scan_bytes
        or conf.get(SHUFFLE_FIRST_SETTING, None) is not None
    ):
        return
    split_counts = scan.groupBy(spark_partition_id()).count()
    if not split_counts.where(col("count") > task_bytes // BYTES_PER_HIT).isEmpty():
        conf.set(SHUFFLE_FIRST_SETTING, "true")


def repartition_for_dedup(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by all columns for deduplication, if shuffle-first mode is enabled.

    Spark runs partial aggregation in the scan task, which then holds its whole split in memory.
    Shuffling first avoids this for oversized splits. The partition count is explicit, since AQE
    would otherwise coalesce narrow rows back into millions per task.
    """
    if not _is_shuffle_first_enabled(df):
        return df
    return df.repartition(get_shuffle_partitions(df), *df.columns)


def repartition_for_aggregation(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_for_dedup``, for aggregating by ``keys``. AQE can split skewed keys."""
    return df.hint("rebalance", *keys) if _is_shuffle_first_enabled(df) else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions for ``df`` before AQE coalescing."""
    conf = df.sparkSession.conf
    return int(
        conf.get(_partitions_setting(df), None) or conf.get(SHUFFLE_PARTITIONS_SETTING)
    )


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether the plan's size estimate for ``lookup`` is within the broadcast threshold."""
    threshold = lookup.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    estimated_bytes = _estimate_plan_bytes(lookup._jdf.queryExecution().optimizedPlan())
    return "-" not in threshold and estimated_bytes <= _parse_byte_size(threshold)


def _is_shuffle_first_enabled(df: DataFrame) -> bool:
    return df.sparkSession.conf.get(SHUFFLE_FIRST_SETTING, "false").lower() == "true"


def _partitions_setting(df: DataFrame) -> str:
    """Return the partition count's config key. The initial count only applies if AQE coalesces."""
    coalesces = all(
        df.sparkSession.conf.get(key).lower() == "true" for key in AQE_COALESCE_SETTINGS
    )
    return INITIAL_PARTITIONS_SETTING if coalesces else SHUFFLE_PARTITIONS_SETTING


def _get_task_and_scan_bytes(scan: DataFrame) -> tuple[int, int]:
    """Return the target bytes per task and the total size of the files that ``scan`` reads.

    Spark's estimate for the whole plan is unsuitable: it multiplies the sizes of a join's inputs,
    and assumes that a source of unknown size is huge.
    """
    conf = scan.sparkSession.conf
    leaves = scan._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    sizes = [
        _estimate_plan_bytes(node)
        for node in nodes
        if node.nodeName() in SCAN_RELATION_TYPES
    ]
    default_size = _parse_byte_size(conf.get("spark.sql.defaultSizeInBytes"))
    task_bytes = _parse_byte_size(conf.get(TASK_BYTES_SETTING, DEFAULT_TASK_BYTES))
    return task_bytes, sum(size for size in sizes if size != default_size)


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as ``64MB``, into bytes."""
    if not (match := re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower())):
        raise ValueError(f"{size} is not a number of bytes")
    return int(match[1]) * 1024 ** ["", *"kmgtp"].index(match[2])
