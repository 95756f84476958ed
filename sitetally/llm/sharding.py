"""Size-bounded sharding by extendible hashing, using only DataFrame operations.

A row's *address* is a 1 bit followed by 40 bits of its id hash and 22 bits of its text hash. A
*bucket* is an address prefix, so bucket ``b`` splits into ``2b`` and ``2b + 1``, and bucket 1 is
the root. A shard is a bucket that fits the size limit while its parent does not. As the data grows,
only overflowing shards are split and no other rows are reassigned.

The directory is paged, so that one deep bucket does not double its size. Each page is indexed by a
fixed number of address bits, and covers only the buckets that earlier pages left oversized.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sitetally.operators.joins import broadcast_if_small, join_summary
from sitetally.runtime import materialize

ID_BITS = 40
TEXT_BITS = 22
ADDRESS_BITS = ID_BITS + TEXT_BITS
PAGE_BITS = 12
SHARD_BYTES = 64 << 20
SHARD_COLUMNS = ["shard", "shard_rows", "shard_bytes"]


@dataclass(frozen=True)
class ShardDirectory:
    """``pages`` maps each prefix length in bits to a lookup table from ``entry`` to shard."""

    pages: dict[int, DataFrame]
    max_bytes: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Set the ``shard`` column on the documents that the directory was built for."""
        df = docs.select(struct("*").alias("row"), hash_address().alias("address"))
        for bits, page in self.pages.items():
            entries = broadcast_if_small(
                page.select("entry", col("shard").alias(f"at_{bits}"))
            )
            df = _with_entry(df, bits).join(entries, "entry", "left")
        shard = coalesce(*(f"at_{bits}" for bits in self.pages))
        return df.select(col("row").withField("shard", shard).alias("row")).select(
            "row.*"
        )

    def shards(self) -> DataFrame:
        """Return each non-empty shard with its hash ``prefix``, local ``depth`` and size."""
        entries = reduce(DataFrame.union, self.pages.values())
        prefix = substr(F.bin("shard"), lit(2))
        return entries.select(
            *SHARD_COLUMNS,
            prefix.alias("prefix"),
            length(prefix).alias("depth"),
            (col("shard_bytes") > self.max_bytes).alias("oversized"),
        ).distinct()


def hash_address() -> Column:
    text_hash = shiftrightunsigned(xxhash64(coalesce("text", lit(""))), 64 - TEXT_BITS)
    return shiftleft(_id_bucket(col("doc_id")), TEXT_BITS) + text_hash


def text_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def build_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 text.

    A null id is hashed like any other, and a null text counts as 0 bytes. Rows that share an id are
    split by text hash. A single address cannot be split: a text or a set of duplicate rows that
    exceeds the limit gets its own shard, marked ``oversized``.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending = materialize(
        docs.select(hash_address().alias("address"), text_bytes().alias("n_bytes"))
    )
    total_bytes = pending.agg(F.sum("n_bytes")).first()[0] or 0
    # Without skew, this is the only page, and it has fewer than eight entries per shard.
    bits = min((total_bytes // max_bytes).bit_length() + 2, ADDRESS_BITS)
    pages = {}
    while True:
        entries = materialize(
            _resolve_entries(_with_entry(pending, bits), bits, max_bytes)
        )
        pages[bits] = entries.where(col("shard").isNotNull())
        oversized = entries.where(col("shard").isNull()).select("entry")
        if oversized.isEmpty():
            return ShardDirectory(pages, max_bytes)
        pending = _with_entry(pending, bits).join(
            broadcast_if_small(oversized), "entry", "left_semi"
        )
        bits = min(bits + PAGE_BITS, ADDRESS_BITS)


def write_shards(
    docs: DataFrame, folder: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write ``documents/shard=<n>``, then ``shards``, to a new folder and read the documents back.

    All columns are written. An existing ``shard`` column is overwritten with the new shard id.
    """
    directory = build_directory(docs, max_bytes)
    assigned = directory.assign(docs)
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        f"{folder}/documents", compression="zstd"
    )
    directory.shards().write.parquet(f"{folder}/shards")
    return read_shards(docs.sparkSession, folder, assigned.schema)


def read_shards(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{folder}/documents"
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/shards")


def find_document(spark: SparkSession, folder: str, doc_id: int) -> DataFrame:
    """Look up rows by ``doc_id``, pruning shards whose prefix does not match its hash."""
    id_prefix = F.bin(_id_bucket(lit(doc_id)))
    shard_prefix = F.bin("shard")
    candidates = list_shards(spark, folder).where(
        id_prefix.startswith(shard_prefix) | shard_prefix.startswith(id_prefix)
    )
    shard_ids = [row.shard for row in candidates.collect()]
    return read_shards(spark, folder).where(
        col("shard").isin(shard_ids) & (col("doc_id") == doc_id)
    )


def _id_bucket(doc_id: Column) -> Column:
    return shiftrightunsigned(xxhash64(doc_id.cast("long")), 64 - ID_BITS) + (
        1 << ID_BITS
    )


def _with_entry(df: DataFrame, bits: int) -> DataFrame:
    return df.withColumn("entry", shiftright("address", ADDRESS_BITS - bits))


def _resolve_entries(df: DataFrame, bits: int, max_bytes: int) -> DataFrame:
    """Map each entry to its shallowest enclosing bucket that needs no split, or null if none."""
    entries = df.groupBy("entry").agg(
        count("*").alias("n_rows"),
        F.sum("n_bytes").alias("n_bytes"),
        F.min("address").alias("low"),
        F.max("address").alias("high"),
    )
    ancestors = array(*(shiftright("entry", levels) for levels in range(bits + 1)))
    entry_buckets = materialize(entries).withColumn("shard", explode(ancestors))
    candidate_shards = (
        entry_buckets.groupBy("shard")
        .agg(
            F.sum("n_rows").alias("shard_rows"),
            F.sum("n_bytes").alias("shard_bytes"),
            (F.min("low") == F.max("high")).alias("indivisible"),
        )
        .where((col("shard_bytes") <= max_bytes) | col("indivisible"))
    )
    return (
        join_summary(entry_buckets, candidate_shards, ["shard"], "left")
        .withColumn("shard", when(col("shard_rows").isNotNull(), col("shard")))
        .groupBy("entry")
        .agg(*(min_by(name, "shard").alias(name) for name in SHARD_COLUMNS))
    )
