"""Cluster and correct spellings that are connected by single-edit typos."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
)

from sitetally.operators.graphs import (
    EDGES_PER_SALT_BUCKET,
    NODE_KEY,
    compute_shortest_paths,
)
from sitetally.operators.joins import join_summary
from sitetally.runtime import IterationCheckpointer, materialize


def cluster_spellings(
    spellings: DataFrame, min_length: int, edges_per_bucket: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Add a ``group_id`` to rows that are unique by ``view_id`` and ``spelling``.

    Two spellings of at least ``min_length`` characters share an edge if they differ by one
    insertion, deletion or substitution. Each group is a connected component of that graph.
    """
    nodes = materialize(spellings.withColumn("node", monotonically_increasing_id()))
    directed_edges = _build_edges(nodes.where(length("spelling") >= min_length))
    both_directions = array(
        struct("src", "dst"), struct(col("dst").alias("src"), col("src").alias("dst"))
    )
    edges = materialize(
        directed_edges.select(
            "view_id", inline(both_directions), lit(0).alias("weight")
        )
    )
    # With zero-weight edges, each node converges to the smallest node ID in its component.
    components = compute_shortest_paths(
        nodes.withColumn("seed", col("node")), edges, edges_per_bucket
    )
    clustered = nodes.join(components.hint("merge"), NODE_KEY)
    return clustered.select(*spellings.columns, col("value").alias("group_id"))


def find_spelling_corrections(
    spellings: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Return the ``corrected`` form of each distinct ``spelling``, given its frequency in ``uses``.

    A spelling not in ``known_spellings`` maps to the most frequent spelling within one deletion,
    insertion or transposition, and corrections are resolved transitively. Substitutions are
    excluded because many short words differ by only one character.
    """
    spelling = col("spelling")
    position = col("at")
    prefix = left(spelling, position - 1)
    suffix = substr(spelling, position + 2)
    char, next_char = (
        substr(spelling, start, lit(1)) for start in (position, position + 1)
    )
    variants = array(
        concat(prefix, next_char, suffix), concat(prefix, next_char, char, suffix)
    )
    ranked = materialize(
        spellings.select(spelling, struct("uses", spelling).alias("rank"))
    )
    candidates = (
        ranked.withColumn("at", explode(sequence(lit(1), length(spelling))))
        .select(explode(variants).alias("spelling"), col("rank").alias("other"))
        .join(ranked, "spelling")
        .groupBy(least("rank", "other")["spelling"].alias("spelling"))
        .agg(F.max(greatest("rank", "other"))["spelling"].alias("corrected"))
        .where(spelling != col("corrected"))
    )
    checkpointer = IterationCheckpointer()
    corrections = checkpointer.step(
        candidates.join(known_spellings.toDF("spelling"), "spelling", "left_anti")
    )
    while not corrections.join(
        corrections.toDF("corrected", "further"), "corrected"
    ).isEmpty():
        chained = corrections.join(
            corrections.toDF("corrected", "further"), "corrected", "left"
        )
        next_correction = coalesce("further", "corrected").alias("corrected")
        corrections = checkpointer.step(chained.select(spelling, next_correction))
    resolved = ranked.join(corrections, "spelling", "left")
    return resolved.select(spelling, coalesce("corrected", spelling).alias("corrected"))


def _build_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect each component, without pairwise comparison of spellings.

    Each spelling is exploded into one variant per position, with that character deleted. A variant
    can match another spelling (a deletion) or other variants at the same position (substitutions).
    Spellings that share such a variant are all connected, so an edge to one representative suffices.
    """
    spelling = col("spelling")
    position = col("position")
    deletion_variant = concat(
        left(spelling, position - 1), substr(spelling, position + 1)
    )
    variants = spellings.withColumn(
        "position", explode(sequence(lit(1), length(spelling)))
    ).select("view_id", position, _digest(deletion_variant), col("node").alias("src"))
    originals = spellings.select("view_id", _digest(spelling), col("node").alias("dst"))
    variant_key = ["view_id", "position", "digest"]
    representatives = variants.groupBy(*variant_key).agg(F.min("src").alias("dst"))
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast these rows.
    variants = variants.hint("merge")
    substitutions = join_summary(variants, representatives, variant_key).where(
        col("src") != col("dst")
    )
    return variants.join(originals, ["view_id", "digest"]).unionByName(substitutions)


def _digest(text: Column) -> Column:
    """Hash ``text`` to a fixed-size join key, so a long string is not shuffled once per character."""
    return unhex(sha2(text, 256)).alias("digest")
