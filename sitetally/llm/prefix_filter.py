"""Exact prefix filtering to find documents that can still match (Xiao et al., 2008).

Shingles are globally ordered by ascending frequency. If the first shingle two sets share starts a
suffix of length ``k`` in either set, their overlap is at most ``k``. Matching sets must therefore
share a shingle within a short *prefix* of each. Pages with a common template but too much unique
text have no template shingles in their prefixes, so they are never compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sitetally.llm.buffers import lengths_to_offsets, to_list_array
from sitetally.llm.minhash import MinHash
from sitetally.llm.tasks import MIB, map_texts
from sitetally.runtime import materialize

SET_COLUMNS = ["doc_id", "set_id", "component", "size"]
MAX_HOT_SHINGLES = 1 << 16


def build_prefix_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Bucket ``docs`` so that every matching pair from different components shares a bucket.

    Each row has ``doc_id``, ``component``, set ``size``, the ``largest`` set size it can match if
    this is the pair's first shared bucket, and the set's ``previous`` bucket (0 if none).
    """
    prefixes = materialize(
        _select_prefix_shingles(_explode_shingles(docs, minhash), minhash.percent)
    )
    size_bounds = F.min("size").alias("least_size"), F.max("largest").alias("most_size")
    size_limits = (
        prefixes.groupBy("shingle", "count")
        .agg(*size_bounds, _has_multiple_components())
        .where("mixed")
    )
    size_ok = (col("least_size") <= col("largest")) & (col("size") <= col("most_size"))
    candidates = materialize(
        _join_by_shingle(prefixes.drop("count"), size_limits).where(size_ok)
    )

    # Near duplicates share many rare shingles, so keep only the first bucket per distinct member set.
    member_hashes = (
        bit_xor(xxhash64(lit(n), *SET_COLUMNS)).alias(f"members_{n}") for n in range(2)
    )
    buckets = (
        candidates.groupBy("count", "shingle")
        .agg(*member_hashes, _has_multiple_components())
        .where("mixed")
        .groupBy("members_0", "members_1")
        .agg(F.min(struct("count", "shingle")).alias("first"))
        .select("first.*")
    )
    frequency_window = Window.partitionBy("doc_id", "set_id").orderBy(
        "count", "shingle"
    )
    return _join_by_shingle(candidates.drop("count"), buckets).select(
        col("shingle").alias("bucket"),
        "doc_id",
        "component",
        "size",
        "largest",
        lag("shingle", default=0).over(frequency_window).alias("previous"),
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("mixed")


def _join_by_shingle(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Join a summary with a ``count`` per shingle, avoiding skew from template shingles.

    Hot keys, with over ``1 / MAX_HOT_SHINGLES`` of the total count, are broadcast. There can be at
    most ``MAX_HOT_SHINGLES`` of them.
    """
    summary = materialize(summary)
    is_hot = col("count") * MAX_HOT_SHINGLES > (
        summary.agg(F.sum("count")).first()[0] or 0
    )
    hot_shingles = broadcast(summary.where(is_hot))
    cold_joined = df.join(hot_shingles, "shingle", "left_anti").join(
        summary.where(~is_hot), "shingle"
    )
    return df.join(hot_shingles, "shingle").union(cold_joined)


def _explode_shingles(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``shingle`` of each set. An id with multiple texts has multiple sets."""

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        sets = minhash.shingle_sets(batch)
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )
        ]

    texts = docs.withColumn("set_id", xxhash64("text"))
    shingle_sets = map_texts(
        texts, "text", shingle_batch, "shingles array<long>", SET_COLUMNS[:-1], MIB
    )
    with_size = shingle_sets.withColumn("size", size("shingles").cast("long"))
    return with_size.select(*SET_COLUMNS, explode("shingles").alias("shingle"))


def _select_prefix_shingles(shingles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the shingles in each set's prefix that also occur in another component.

    Shingles unique to one component are ordered first: they add no edges but use up prefix slots.
    """
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("count"), _has_multiple_components()
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle"))).alias(
        "ordered"
    )
    prefix_length = col("n_shared") - expr(f"({threshold_pct} * size + 99) div 100") + 1
    # Sets of sizes a and b match if they share threshold_pct * (a + b) / (100 + threshold_pct) shingles.
    max_match_size = expr(
        f"({100 + threshold_pct}L * (n_shared - place)) div {threshold_pct} - size"
    )
    prefix = posexplode(F.slice("ordered", 1, prefix_length.cast("int"))).alias(
        "place", "entry"
    )
    return (
        _join_by_shingle(shingles, counts.where("mixed"))
        .groupBy(SET_COLUMNS)
        .agg(sorted_shingles, count("*").alias("n_shared"))
        .where(prefix_length > 0)
        .select(*SET_COLUMNS, "n_shared", prefix)
        .select(*SET_COLUMNS, "entry.*", max_match_size.alias("largest"))
    )
