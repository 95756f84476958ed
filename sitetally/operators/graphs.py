"""Fixed-point algorithms on per-view graphs: random-walk scores, distances, connected components.

All views are solved together, using the same joins and aggregations at any scale. In each
superstep (*hop*), only nodes whose value has changed send messages along their edges, and messages
are combined before the shuffle. An *iteration* runs several hops in one query plan, which
partitions the edges once; only its result is checkpointed, and the previous checkpoint is removed.
Every join has a strategy hint, since Spark would otherwise broadcast a medium-sized graph and
collect it on the driver at each hop.

``nodes`` has ``view_id``, ``node`` and ``seed``; ``edges`` has ``view_id``, ``src``, ``dst`` and
``weight``. The result has each node's ``value``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sitetally.runtime import IterationCheckpointer, materialize

NODE_KEY = ["view_id", "node"]
TOLERANCE = 1e-10
# Salt a hub's outgoing edges into buckets of about this size, each joined by its own task.
EDGES_PER_SALT_BUCKET = 1_000_000
SUM_HOPS = 8
COST_HOPS = 3


def solve_weighted_sums(
    nodes: DataFrame, edges: DataFrame, edges_per_bucket: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Solve ``value = seed + sum(weight * value of src)`` for positive seeds.

    Each node's outgoing weights must sum to less than 1 to guarantee convergence.
    """
    nodes, edges = _index_graph(nodes, edges, edges_per_bucket)
    value = col("value")
    residual = col("unsent")
    is_self_loop = col("weight").isNull()
    is_active = residual > TOLERANCE * value
    state = nodes.select(
        "id", "lanes", col("seed").alias("value"), col("seed").alias("unsent")
    )
    checkpointer = IterationCheckpointer()
    while not state.where(is_active).isEmpty():
        for _ in range(SUM_HOPS):
            message = residual * col("weight")
            state = _propagate_messages(
                state,
                edges,
                is_active,
                value=F.sum(when(is_self_loop, value).otherwise(message)),
                unsent=F.sum(
                    when(~is_self_loop, message)
                    .when(~is_active, residual)
                    .otherwise(0.0)
                ),
            )
        state = checkpointer.step(state)
    return nodes.join(state.hint("merge"), "id").select(*NODE_KEY, "value")


def compute_shortest_paths(
    nodes: DataFrame, edges: DataFrame, edges_per_bucket: int = EDGES_PER_SALT_BUCKET
) -> DataFrame:
    """Solve ``value = min(seed, weight + value of src)``; a null seed or value is unreachable.

    Uses pointer jumping: each node also has a shortcut from an ancestor, whose length doubles each
    iteration, so a long chain converges in a logarithmic number of iterations.
    """
    nodes, edges = _index_graph(nodes, edges, edges_per_bucket)
    value = col("value")
    is_self_loop = col("weight").isNull()
    current_cost = when(is_self_loop, value)
    candidate_cost = current_cost.otherwise(value + col("weight"))
    has_changed = ~value.eqNullSafe(col("sent"))
    state = nodes.select(
        "id", "lanes", col("seed").alias("value"), lit(None).alias("sent")
    )
    shortcuts = (
        edges.where(~is_self_loop)
        .groupBy(col("dst").alias("id"))
        .agg(F.min("src").alias("start"), min_by("weight", "src").alias("cost"))
    )
    state_checkpointer = IterationCheckpointer()
    shortcut_checkpointer = IterationCheckpointer()
    while True:
        for _ in range(COST_HOPS):
            state = _propagate_messages(
                state,
                edges,
                has_changed,
                value=F.min(candidate_cost),
                sent=F.min(current_cost),
            )
        state = state_checkpointer.step(state)
        if state.where(has_changed).isEmpty():
            return nodes.join(state.hint("merge"), "id").select(*NODE_KEY, "value")
        shortcuts = shortcut_checkpointer.step(_double_shortcuts(shortcuts))
        start_values = state.select("id", "value").toDF("start", "start_value").dropna()
        min_cost = least(value, col("start_value") + col("cost"))
        candidates = shortcuts.join(start_values.hint("merge"), "start")
        state = state.join(candidates.hint("merge"), "id", "left").withColumn(
            "value", min_cost
        )


def _index_graph(
    nodes: DataFrame, edges: DataFrame, edges_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each node an ``id`` and a salt bucket count (``lanes``), and map edges to those ids.

    Each node also gets a null-weight self-loop that carries its state forward. Edges have a salt
    column (``lane``) only if the graph has a hub; without one, a hop needs a single shuffle.
    """
    num_buckets = ceil(count("*") / edges_per_bucket).alias("lanes")
    bucket_counts = edges.groupBy("view_id", col("src").alias("node")).agg(num_buckets)
    nodes = materialize(
        nodes.select(*NODE_KEY, col("seed").cast("double"))
        .join(bucket_counts.hint("merge"), NODE_KEY, "left")
        .fillna({"lanes": 1})
        .withColumn("id", monotonically_increasing_id())
    )
    sources = nodes.select("view_id", col("node").alias("src"), "id", "lanes")
    targets = nodes.select(
        "view_id", col("node").alias("dst"), col("id").alias("target")
    )
    indexed_edges = (
        edges.join(sources.hint("merge"), ["view_id", "src"])
        .join(targets.hint("merge"), ["view_id", "dst"])
        .select("id", pmod(xxhash64("target"), "lanes"), "target", "weight")
    )
    self_loops = nodes.select("id", lit(0), "id", lit(None).cast("double"))
    edges = indexed_edges.union(self_loops).toDF("src", "lane", "dst", "weight")
    has_hubs = not nodes.where(col("lanes") > 1).isEmpty()
    return nodes, materialize(edges if has_hubs else edges.drop("lane"))


def _propagate_messages(
    state: DataFrame, edges: DataFrame, is_active: Column, **aggregations: Column
) -> DataFrame:
    join_keys = [name for name in ("src", "lane") if name in edges.columns]
    if "lane" in join_keys:
        max_salt = when(is_active, col("lanes") - 1).otherwise(0)
        state = state.withColumn("lane", explode(sequence(lit(0), max_salt)))
    return (
        state.withColumnRenamed("id", "src")
        .join(edges.hint("merge"), join_keys)
        .where(is_active | col("weight").isNull())
        .groupBy(col("dst").alias("id"))
        .agg(
            F.max(when(col("weight").isNull(), col("lanes"))).alias("lanes"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    predecessors = shortcuts.toDF("start", "earlier_start", "earlier_cost")
    cost = col("cost") + col("earlier_cost")
    doubled = shortcuts.join(predecessors.hint("merge"), "start").select(
        "id", "earlier_start", cost
    )
    return doubled.toDF(*shortcuts.columns)
