"""Hit-level columns that depend on event order.

Hits are only sorted within a *chunk* (the ``piece`` column): a visitor's time slot, or a range of
it if the slot is skewed. Cross-chunk values (preceding hit counts, the next page) are computed from
per-chunk aggregates and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sitetally.functions.figures import coalesce_zero
from sitetally.functions.text import coalesce_not_set
from sitetally.functions.times import seconds_between
from sitetally.operators.joins import join_summary
from sitetally.operators.sessions import (
    SESSION_KEY,
    SLOT_KEY,
    TIMEOUT_S,
    VISITOR_KEY,
    is_pageview,
    time_slot,
)
from sitetally.runtime import materialize

# Slots with more hits than this are treated as skewed and split across tasks.
SLOT_SKEW_THRESHOLD = 500_000
CHUNK_KEY = (*SLOT_KEY, "piece")


def sequence_hits(
    hits: DataFrame,
    slots: DataFrame,
    timeout_s: int = TIMEOUT_S,
    crowded_slot: int = SLOT_SKEW_THRESHOLD,
) -> DataFrame:
    """Assign deduplicated ``hits`` to the sessions in ``slots``, dropping hits of other sessions.

    Adds ``session_seq`` and ``hit_seq``. Pageviews also get ``page_seq``, ``page_s`` (seconds to
    the next pageview) and, if ``hits`` has ``page_path``, ``next_page_path``. Only ``hit_seq``
    requires non-pageview hits in the input.
    """
    page_cols = [name for name in ("ts", "hit_id", "page_path") if name in hits.columns]
    hits = hits.withColumn("slot", time_slot(timeout_s))
    hits, chunk_stats = _split_skewed_slots(hits, slots, page_cols, crowded_slot)

    session_window = Window.partitionBy(*SESSION_KEY)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_window = session_window.orderBy("slot", "piece").rowsBetween(
        *preceding_frame
    )
    following_window = session_window.orderBy(desc("slot"), desc("piece")).rowsBetween(
        *preceding_frame
    )
    chunk_context = chunk_stats.select(
        *CHUNK_KEY,
        "session_seq",
        coalesce_zero(F.sum("hit_count").over(preceding_window)).alias("hits_before"),
        coalesce_zero(F.sum("page_depth").over(preceding_window)).alias("pages_before"),
        F.min("first_page").over(following_window).alias("later_page"),
    )

    chunk_window = Window.partitionBy(*CHUNK_KEY).orderBy("ts", "hit_id")
    page_window = Window.partitionBy(*CHUNK_KEY, "hit_type").orderBy("ts", "hit_id")
    next_page = coalesce(lead(struct(*page_cols)).over(page_window), "later_page")
    sequenced_hits = hits.join(chunk_context, list(CHUNK_KEY)).select(
        *hits.columns,
        "session_seq",
        (col("hits_before") + row_number().over(chunk_window)).alias("hit_seq"),
        when(is_pageview(), col("pages_before") + row_number().over(page_window)).alias(
            "page_seq"
        ),
        when(is_pageview(), next_page).alias("next_page"),
    )
    if "page_path" in page_cols:
        next_path = when(
            col("next_page").isNotNull(), coalesce_not_set("next_page.page_path")
        )
        sequenced_hits = sequenced_hits.withColumn("next_page_path", next_path)
    time_on_page = seconds_between(col("ts"), col("next_page.ts"))
    return sequenced_hits.withColumn("page_s", time_on_page).drop(
        "slot", "piece", "next_page"
    )


def match_funnel_steps(
    hits: DataFrame, slots: DataFrame, steps: Sequence[Column]
) -> DataFrame:
    """Match each session against the ordered funnel ``steps``, which are predicates on hits.

    Step 1 is the first matching hit, and each later step is the first match after the previous
    step. Returns one row per session that reaches step 1, with ``step1_ts``, ``step2_ts``, ...
    Each step is a ``min`` aggregate, so sessions are never sorted and duplicates have no effect.
    """
    step_matches = array(*(coalesce(step, lit(False)) for step in steps))
    candidates = materialize(
        hits.select(
            *VISITOR_KEY,
            time_slot(),
            struct("ts", "hit_id").alias("at"),
            step_matches.alias("fits"),
        )
        .where(array_contains("fits", True))
        .join(slots.select(*SLOT_KEY, "session_seq"), list(SLOT_KEY))
    )
    step_cols = [f"step{number}" for number in range(1, len(steps) + 1)]
    progress = (
        candidates.where(col("fits")[0])
        .groupBy(*SESSION_KEY)
        .agg(F.min("at").alias("step1"))
    )
    for index in range(1, len(steps)):
        is_next_step = col("fits")[index] & (col("at") > col(step_cols[index - 1]))
        progress = (
            join_summary(candidates, progress, SESSION_KEY)
            .groupBy(*SESSION_KEY, *step_cols[:index])
            .agg(F.min(when(is_next_step, col("at"))).alias(step_cols[index]))
        )
    return progress.select(
        *SESSION_KEY, *(col(f"{name}.ts").alias(f"{name}_ts") for name in step_cols)
    )


def with_latest(hits: DataFrame, mark: str, name: str) -> DataFrame:
    """Add the visitor's latest ``mark`` as of each hit: an as-of join within deduplicated ``hits``.

    ``mark`` names a struct column whose first field is the hit's ``ts``; it is null on hits with no
    value. When timestamps tie, hits with a non-null ``mark`` sort first.
    """
    sort_cols = ("ts", col(mark).isNull(), "hit_id")
    hits = _range_partition(hits, *VISITOR_KEY, *sort_cols)
    range_key = [*VISITOR_KEY, "piece"]
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("piece")
    prior_latest = F.max(mark).over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_context = (
        hits.groupBy(*range_key)
        .agg(F.max(mark).alias(mark))
        .select(*range_key, prior_latest.alias(name))
    )
    chunk_latest = F.max(mark).over(Window.partitionBy(*range_key).orderBy(*sort_cols))
    return (
        hits.join(chunk_context, range_key)
        .withColumn(name, coalesce(chunk_latest, name))
        .drop("piece")
    )


def _split_skewed_slots(
    hits: DataFrame, slots: DataFrame, page_cols: Sequence[str], crowded_slot: int
) -> tuple[DataFrame, DataFrame]:
    """Return the hits with a chunk ID in ``piece``, and each chunk's counts and first pageview."""
    first_page = when(
        col("page_depth") > 0, struct(*(f"first_page.{name}" for name in page_cols))
    )
    count_cols = ("hit_count", "page_depth")
    slots = materialize(
        slots.select(*SESSION_KEY, "slot", *count_cols, first_page.alias("first_page"))
    )
    hits, slots = (df.withColumn("piece", lit(0)) for df in (hits, slots))
    is_skewed = col("hit_count") > crowded_slot
    skewed_slots = slots.where(is_skewed).select(*SLOT_KEY, "session_seq")
    skewed_hits = _range_partition(
        hits.join(skewed_slots, list(SLOT_KEY)), *SLOT_KEY, "ts", "hit_id"
    )
    chunk_stats = skewed_hits.groupBy(*CHUNK_KEY, "session_seq").agg(
        count("*").alias("hit_count"),
        count_if(is_pageview()).alias("page_depth"),
        F.min(when(is_pageview(), struct(*page_cols))).alias("first_page"),
    )
    return (
        hits.join(skewed_slots, list(SLOT_KEY), "left_anti").unionByName(
            skewed_hits.drop("session_seq")
        ),
        slots.where(~is_skewed).unionByName(chunk_stats),
    )


def _range_partition(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition ``df`` evenly by ``sort_cols`` and add the partition ID as ``piece``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same ones.
    """
    return materialize(
        df.repartitionByRange(*sort_cols).withColumn("piece", spark_partition_id())
    )
