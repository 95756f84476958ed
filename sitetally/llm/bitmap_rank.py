"""Rank rows by id within each group, using bitmap popcounts instead of a sort.

A group's ids are stored as a sparse bitmap that keeps only non-zero 64-bit *words*. Each task sets
the bits for its own rows, and the partial bitmaps are merged with bitwise OR. A rank directory
indexes the words: each *page* holds the popcounts of up to 256 words or child pages. An id's rank
is the directory's prefix count for its word, plus the number of lower bits set in that word.

Words and pages have a fixed size, so skewed groups are distributed as evenly as any other.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    transform,
    when,
)

from sitetally.operators.joins import join_summary
from sitetally.runtime import materialize

WORD_BITS = 6
PAGE_BITS = 8
# monotonically_increasing_id puts the row index in this many low bits and the partition id above.
ROW_BITS = 33


def with_ranks(df: DataFrame, group: str, key: str, tiebreak: str) -> DataFrame:
    """Add each row's zero-based ``rank`` by the integer ``key``, and the ``size`` of its ``group``.

    ``df`` is scanned several times, and ``group`` must not be null. Null keys rank first. A bitmap
    cannot distinguish duplicate keys, so rows in a word that contains duplicates fall back to a
    sort by ``key`` and ``tiebreak``.
    """
    word = shiftright(key, WORD_BITS)
    min_word, max_word = (
        bound or 0 for bound in df.agg(F.min(word), F.max(word)).first()
    )
    indexed = df.withColumn("word", coalesce(word - min_word + 1, lit(0)))
    bits = coalesce(bit_or(_shift_left(1, key)), lit(0))
    bitmaps = materialize(
        indexed.groupBy(group, "word").agg(
            bits.alias("bits"), (count("*") - bit_count(bits)).alias("surplus")
        )
    )
    n_levels = -(-(max_word - min_word + 1).bit_length() // PAGE_BITS)
    joined = indexed.join(
        _build_rank_directory(bitmaps, group, n_levels), [group, "word"]
    )

    def add_rank(subset: DataFrame, rank_in_word: Column) -> DataFrame:
        return subset.select(
            *df.columns, (col("before") + rank_in_word).alias("rank"), "size"
        )

    lower_bits = col("bits").bitwiseAND(bitwise_not(_shift_left(-1, key)))
    bitmap_ranked = add_rank(joined.where(col("surplus") == 0), bit_count(lower_bits))
    if bitmaps.where(col("surplus") > 0).isEmpty():
        return bitmap_ranked
    tied = with_row_numbers(joined.where(col("surplus") > 0), [group, key, tiebreak])
    word_starts = tied.groupBy(group, "word").agg(F.min("number").alias("start"))
    rank_in_word = col("number") - col("start")
    return bitmap_ranked.union(
        add_rank(join_summary(tied, word_starts, [group, "word"]), rank_in_word)
    )


def with_row_numbers(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based row ``number`` using a distributed sort. Ties may span partitions."""
    with_ids = materialize(df.withColumn("number", monotonically_increasing_id()))
    sorted_df = with_ids.repartitionByRange(*order_by, "number").sortWithinPartitions(
        *order_by
    )
    numbered = materialize(
        sorted_df.withColumn("number", monotonically_increasing_id())
    )
    partition_id = shiftright("number", ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return numbered.withColumn("number", offset + col("number") % (1 << ROW_BITS))


def _shift_left(mask: int, key: str) -> Column:
    shift = pmod(key, lit(1 << WORD_BITS)).cast("int")
    return call_function("shiftleft", lit(mask).cast("long"), shift)


def _build_rank_directory(bitmaps: DataFrame, group: str, n_levels: int) -> DataFrame:
    """Return each word with its group's ``size`` and count of preceding rows (``before``)."""
    words = bitmaps.withColumn("ones", bit_count("bits") + col("surplus"))
    directory = None
    for level in reversed(range(n_levels)):
        entry_id = shiftright("word", level * PAGE_BITS).alias("word")
        entries = (
            words.groupBy(group, entry_id).agg(F.sum("ones").alias("ones"))
            if level
            else words
        )
        pages = entries.groupBy(group, shiftright("word", PAGE_BITS).alias("page")).agg(
            collect_list(struct(entries.drop(group).columns)).alias("entries"),
            F.sum("ones").alias("size"),
        )
        if directory is None:
            pages = pages.withColumn("before", lit(0).cast("long"))
        else:
            parents = directory.select(
                group, col("word").alias("page"), "before", "size"
            )
            pages = pages.drop("size").join(parents, [group, "page"])
        directory = pages.select(
            group, "size", inline(transform("entries", _with_prefix_count))
        )
    return directory


def _with_prefix_count(entry: Column) -> Column:
    def add_if_preceding(acc: Column, other: Column) -> Column:
        return when(other["word"] < entry["word"], acc + other["ones"]).otherwise(acc)

    return entry.withField(
        "before", aggregate("entries", col("before"), add_if_preceding)
    )
