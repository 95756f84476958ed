"""Exact deduplication in three stages, so that no task receives all copies of a text.

1. Each task merges identical texts within a batch.
2. The batch results are aggregated in ``salts`` groups per digest.
3. Only each salt group's representative, at most ``salts`` per text, is aggregated globally.

The digest is used only to partition and sort rows. Every stage also groups by the full content, so
a hash collision cannot merge different texts. A text with a unique digest needs no comparison, so a
first pass counts the digests, and such rows are shuffled without their content.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from sitetally.llm.buffers import (
    lengths_to_offsets,
    to_binary_array,
    flatten,
    lower_ascii,
    to_list_array,
)
from sitetally.llm.tasks import MIB, map_batches, chunk_text_batches
from sitetally.operators.joins import BROADCAST_ROWS, broadcast_if_small
from sitetally.runtime import materialize

NUM_SALTS = 256
BATCH_BYTES = 16 * MIB


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def exact_duplicates(
    docs: DataFrame,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Texts are compared after lower-casing A-Z, with null treated as empty. Each group keeps its
    largest id, with null ids ranked last. Duplicate rows are counted individually, and exactly one
    row per group is ``kept``. Results do not depend on ``salts`` or ``broadcast_rows``.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    batch_groups = map_batches(
        texts, _merge_batches, "content binary, ids array<long>"
    ).select(
        "content",
        sort_array("ids", asc=False).alias("ids"),
        digest(col("content")).alias("digest"),
        pmod(spark_partition_id(), lit(salts)).alias("salt"),
    )
    batch_groups = _clear_unique_content(batch_groups, salts, broadcast_rows)

    # Non-representative rows drop their content; they are retained only to join to the result.
    salted = _contest(
        batch_groups, ["digest", "salt", "content"], col("ids")[0], size("ids")
    ).select(
        "digest",
        "salt",
        "ids",
        "size",
        col("winner").alias("salt_winner"),
        when(col("wins"), col("content")).alias("content"),
        when(~col("wins"), xxhash64("salt", "ids")).alias("scatter"),
    )
    globally_ranked = _contest(
        salted, ["digest", "scatter", "content"], col("salt_winner"), col("size")
    )
    results = materialize(globally_ranked.drop("content"))

    salt_group = struct("digest", "salt", "salt_winner").alias("salt_group")
    is_salt_representative = col("scatter").isNull()
    groups = results.where(is_salt_representative).select(
        salt_group, col("winner").alias("keep_id"), col("size").alias("group_size")
    )
    members = results.select(
        salt_group,
        "digest",
        "ids",
        (is_salt_representative & col("wins")).alias("wins"),
    )
    return (
        members.join(groups, "salt_group")
        .select("*", posexplode("ids").alias("place", "doc_id"))
        .withColumn("kept", col("wins") & (col("place") == 0))
        .select("doc_id", "keep_id", "group_size", "kept", "digest")
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_text_batches(batches, BATCH_BYTES):
        data, offsets = flatten(batch["text"])
        encoded = to_binary_array(lower_ascii(data), offsets).dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        ids = to_list_array(
            batch["doc_id"].take(np.argsort(group_ids)),
            lengths_to_offsets(np.bincount(group_ids)),
        )
        yield pa.record_batch(
            {"content": encoded.dictionary.cast(pa.binary()), "ids": ids}
        )


def _clear_unique_content(
    batch_groups: DataFrame, lanes: int, broadcast_rows: int
) -> DataFrame:
    """Set ``content`` to null for rows whose digest occurs only once.

    The join against duplicate digests is salted with ``lane``, a hash bucket of the id. Otherwise,
    if the lookup were too large to broadcast, shuffling by digest alone would send all copies of a
    text to one task, and later stages would inherit that partitioning. Unlike ``salt``, ``lane`` is
    stable across both passes.
    """

    def hash_bucket(doc_id: Column) -> Column:
        return pmod(xxhash64(doc_id), lit(lanes))

    duplicate_digests = (
        batch_groups.select(
            "digest", explode(transform("ids", hash_bucket)).alias("lane")
        )
        .groupBy("digest")
        .agg(count("*").alias("copies"), collect_set("lane").alias("lanes"))
        .where(col("copies") > 1)
        .select("digest", "copies", explode("lanes").alias("lane"))
    )
    lookup = broadcast_if_small(materialize(duplicate_digests), broadcast_rows)
    joined = batch_groups.withColumn("lane", hash_bucket(col("ids")[0])).join(
        lookup, ["digest", "lane"], "left"
    )
    return joined.withColumn("content", when(col("copies") > 1, col("content")))


def _contest(
    rows: DataFrame, keys: list[str], entrant: Column, weight: Column
) -> DataFrame:
    """Select one representative row per group and flag it in ``wins``.

    Also add the group's maximum ``entrant`` as ``winner`` and its total ``weight`` as ``size``.
    """
    rank_window = Window.partitionBy(*keys).orderBy(entrant.desc(), "salt")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "wins": row_number().over(rank_window) == 1,
            "winner": F.max(entrant).over(group_window),
            "size": F.sum(weight).over(group_window),
        }
    )
