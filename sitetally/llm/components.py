"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Edges always point from a ``node`` to a smaller ``parent``. Each step needs only the minimum parent
per node, which is aggregated map-side, so no adjacency list is ever collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from sitetally.operators.joins import join_summary
from sitetally.runtime import IterationCheckpointer


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the minimum id in its ``component``.

    The minimum node itself is omitted. Nulls, self-loops and duplicate edges are ignored.
    """
    src, dst = (col(name) for name in pairs.columns)
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    checkpointer = IterationCheckpointer(keep=2)
    edges = checkpointer.step(pairs.where(src != dst).select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.step(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_summary(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = join_summary(edges, _get_min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.where((col("side") == 0) & (col("edges") > 1)).isEmpty()
