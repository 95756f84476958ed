"""Near-duplicate detection with MinHash LSH, verified on signatures and confirmed on shingle sets.

Documents that share an LSH band are *candidates*. Candidate pairs are never materialized. They are
compared in *tiles* of bounded size, and each tile emits only a spanning forest of its edges.

1. Deduplicate documents with identical shingle sets.
2. Partition candidates into *blocks*, keyed by the minimum id they share a band with. Each block is
   compared with itself and with its neighbours in a binary tree. This takes linear time and
   connects nearly all of even a very large cluster of near duplicates.
3. Resolve buckets that still span multiple components exactly. Prefix filtering regroups their
   members by rarest shingles, separating those that cannot match, such as pages sharing a template.
   The remaining pairs are verified on their signatures. Only documents that pass are shuffled again
   with their text, once per block in which they have a potential match. Unlinked documents get
   separate blocks for this step, so a few of them add little cost to a large cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from sitetally.llm.buffers import flatten
from sitetally.llm.components import connected_components
from sitetally.llm.minhash import MinHash
from sitetally.llm.prefix_filter import build_prefix_buckets
from sitetally.llm.tasks import MIB, map_groups, map_texts
from sitetally.operators.joins import broadcast_if_small, join_summary
from sitetally.runtime import materialize

SKETCH_COLUMNS = ["n_shingles", "signature"]
# If this many documents go to another block, send their whole block: other tiles would add the rest.
LARGE_BUCKET_THRESHOLD = 8
# Number of salt values used to spread documents with the same shingle set across tasks.
NUM_SALTS = 256


@dataclass(frozen=True)
class TileSizes:
    """Target sizes for blocks and bucket chunks. These do not affect the result."""

    block_documents: int = 256
    block_shingles: int = 1 << 18
    chunk_documents: int = 512


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), sizes: TileSizes = TileSizes()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace and only A-Z is lowercased. ``component_id`` is the minimum
    id in the connected component, and that document is ``kept``. Null text and text without words
    match nothing. Rows that share an id form one node and all get its result. A row with a null id
    matches nothing, has a null component and is kept.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    nodes = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    deduped = materialize(
        nodes.groupBy("digest", *SKETCH_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
    )

    collisions = materialize(_find_bucket_collisions(deduped, minhash))
    candidates = _build_candidates(collisions, deduped, texts, sizes)
    initial_components = connected_components(
        _confirm_links(_build_tree_tiles(candidates), minhash)
    )

    labelled = materialize(
        _regroup_candidates(_with_component(candidates, initial_components), sizes)
    )
    unresolved = broadcast_if_small(
        materialize(_find_mixed_bucket_docs(collisions, labelled))
    )
    members = materialize(
        build_prefix_buckets(candidates.join(unresolved, "doc_id"), minhash)
    )
    tile_assignments = _verify_candidates(
        _build_mixed_tiles(members, labelled, sizes), labelled, minhash
    )
    remaining_edges = _confirm_links(
        candidates.join(tile_assignments, "doc_id"), minhash
    )
    components = connected_components(
        _link_identical_sets(nodes).union(initial_components).union(remaining_edges)
    )
    return _with_component(sketches, components).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        col("doc_id").eqNullSafe(col("component")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[list]:
        shingle_sets = minhash.shingle_sets(batch)
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            [signature.tobytes() for signature in minhash.signatures(shingle_sets)],
        ]

    output_schema = "n_shingles long, digest binary, signature binary"
    return map_texts(texts, "text", sketch_batch, output_schema, ["doc_id"], MIB)


def _link_identical_sets(nodes: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to their minimum id, ``first``, via a salted join."""
    salted = nodes.select(
        "doc_id", "digest", pmod(F.hash("doc_id"), lit(NUM_SALTS)).alias("lane")
    )
    id_bounds = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    duplicates = (
        salted.groupBy("digest")
        .agg(*id_bounds, collect_set("lane").alias("lanes"))
        .where(col("first") < col("last"))
        .select("digest", "first", explode("lanes").alias("lane"))
    )
    return salted.join(materialize(duplicates), ["digest", "lane"]).select(
        "doc_id", "first"
    )


def _find_bucket_collisions(deduped: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each multi-document LSH ``bucket``, with its minimum id as ``hub``."""
    band_width = minhash.band_hashes
    buckets = [
        xxhash64(lit(band), substring("signature", band * band_width + 1, band_width))
        for band in range(minhash.bands)
    ]
    members = deduped.select("doc_id", explode(array(*buckets)).alias("bucket"))
    id_bounds = F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    shared_buckets = (
        members.groupBy("bucket")
        .agg(*id_bounds)
        .where(col("hub") < col("last"))
        .drop("last")
    )
    return join_summary(members, shared_buckets, ["bucket"])


def _build_candidates(
    collisions: DataFrame, deduped: DataFrame, texts: DataFrame, sizes: TileSizes
) -> DataFrame:
    """Return each candidate's sketch, text and block key (``anchor``, ``part``)."""
    anchors = collisions.groupBy("doc_id").agg(F.min("hub").alias("anchor"))
    candidates = materialize(anchors.join(deduped.drop("digest"), "doc_id"))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    return materialize(
        _with_partition(candidates, ["anchor"], sizes).join(
            candidate_texts.distinct(), "doc_id"
        )
    )


def _regroup_candidates(candidates: DataFrame, sizes: TileSizes) -> DataFrame:
    """Assign each candidate a ``block``, separating each anchor's linked and unlinked documents."""
    flagged = candidates.withColumn("linked", col("component") != col("doc_id"))
    partitioned = _with_partition(flagged, ["anchor", "linked"], sizes)
    block = xxhash64("anchor", "linked", "part").alias("block")
    return partitioned.select("doc_id", "component", block, *SKETCH_COLUMNS)


def _with_partition(
    df: DataFrame, group_cols: list[str], sizes: TileSizes
) -> DataFrame:
    block_fraction = greatest(
        col("n_shingles") / sizes.block_shingles, lit(1 / sizes.block_documents)
    )
    part_counts = df.groupBy(*group_cols).agg(
        ceil(F.sum(block_fraction)).alias("parts")
    )
    return (
        join_summary(df, part_counts, group_cols)
        .withColumn("part", _hash_partition(col("parts")))
        .drop("parts")
    )


def _hash_partition(num_partitions: Column) -> Column:
    """Partition by ranges of the id hash, so a chunk of a large bucket overlaps only a few blocks."""
    return shiftright(shiftrightunsigned(xxhash64("doc_id"), 32) * num_partitions, 32)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _build_tree_tiles(candidates: DataFrame) -> DataFrame:
    part_and_parent = array_distinct(array("part", shiftright("part", 1)))
    exploded = candidates.withColumn("part", explode(part_and_parent))
    return exploded.withColumns(
        {"tile": xxhash64("anchor", "part"), "component": col("doc_id")}
    )


def _find_mixed_bucket_docs(collisions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return documents that share an LSH bucket with a document from another ``component``."""
    members = collisions.join(labelled.select("doc_id", "component"), "doc_id")
    is_mixed = (F.min("component") < F.max("component")).alias("mixed")
    mixed_buckets = members.groupBy("bucket").agg(is_mixed).where("mixed")
    return (
        join_summary(members, mixed_buckets, ["bucket"])
        .select("doc_id", "component")
        .distinct()
    )


def _build_mixed_tiles(
    members: DataFrame, labelled: DataFrame, sizes: TileSizes
) -> DataFrame:
    """Build tiles covering every pair of bucket members that could be a missing edge.

    The *major* members need no comparison with each other. They are the bucket's largest component
    or, if more numerous, its ``loose`` members, which can match only smaller sets. Major and minor
    (all other) members are chunked separately. A tile is two chunks, at least one of them minor.
    Pairs within a minor chunk are compared in just one of its tiles, flagged as ``home``.
    """
    is_loose = col("largest") < col("size")
    n_major = greatest(F.max("count"), F.sum("loose"))
    largest_component = max_by("component", struct("count", "component"))
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(count("*").alias("count"), count_if(is_loose).alias("loose"))
        .groupBy("bucket")
        .agg(
            when(F.max("count") == n_major, largest_component).alias("leader"),
            ceil(n_major / sizes.chunk_documents).alias("major"),
            ceil((F.sum("count") - n_major) / sizes.chunk_documents).alias("minor"),
        )
        .where(col("minor") > 0)
    )
    is_major = coalesce(col("component") == col("leader"), is_loose)
    major, minor = col("major"), col("minor")
    partner_chunks = sequence(
        lit(0), when(is_major, minor).otherwise(minor + major) - 1
    )
    return (
        join_summary(members, mixed_buckets, ["bucket"])
        .withColumn(
            "chunk",
            when(is_major, minor + _hash_partition(major)).otherwise(
                _hash_partition(minor)
            ),
        )
        .withColumn("partner", explode(partner_chunks))
        .where(col("partner") != col("chunk"))
        .withColumn("tile", xxhash64("bucket", *_canonical_pair("chunk", "partner")))
        .withColumn("home", col("partner") == minor)
        .select("doc_id", "tile", "chunk", "home", "size", "largest", "previous")
        .join(labelled, "doc_id")
    )


def _canonical_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return least(left_col, right_col), greatest(left_col, right_col)


def _signature_matrix(tile: pa.RecordBatch) -> np.ndarray:
    return flatten(tile["signature"])[0].reshape(len(tile), -1)


def _candidate_pair_mask(tile: pa.RecordBatch, minhash: MinHash) -> np.ndarray:
    """Return a boolean matrix of pairs that may match and are not yet in the same component."""
    component = tile["component"].to_numpy()
    plausible = minhash.plausible(
        _signature_matrix(tile), tile["n_shingles"].to_numpy()
    )
    return plausible & (component[:, None] != component)


def _prefix_filter_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs that may first collide here and have enough shingles left to match."""
    chunk = tile["chunk"].to_numpy()
    previous = tile["previous"].to_numpy()
    size_ok = tile["size"].to_numpy() <= tile["largest"].to_numpy()[:, None]
    already_compared = (previous[:, None] == previous) & (previous != 0)
    return (
        size_ok
        & size_ok.T
        & ~already_compared
        & ((chunk[:, None] != chunk) | tile["home"].to_numpy(False))
    )


def _verify_candidates(
    tiles: DataFrame, labelled: DataFrame, minhash: MinHash
) -> DataFrame:
    """Assign each document a ``tile`` pairing its block with each block that may hold a match."""

    def find_target_blocks(tile: pa.RecordBatch) -> np.ndarray:
        pair_mask = _prefix_filter_mask(tile)
        if not pair_mask.any():
            return np.zeros((0, 3), np.int64)
        rows, matches = np.nonzero(pair_mask & _candidate_pair_mask(tile, minhash))
        blocks, block_index = np.unique(tile["block"].to_numpy(), return_inverse=True)
        target_mask = np.zeros((len(tile), len(blocks)), bool)
        target_mask[rows, block_index[matches]] = True
        rows, targets = np.nonzero(target_mask)
        block_pairs = block_index[rows] * len(blocks) + targets
        send_whole_block = (
            np.bincount(block_pairs)[block_pairs] >= LARGE_BUCKET_THRESHOLD
        )
        source_ids = np.where(
            send_whole_block, blocks[block_index[rows]], tile["doc_id"].to_numpy()[rows]
        )
        return np.unique(
            np.column_stack([send_whole_block, source_ids, blocks[targets]]), axis=0
        )

    routes = map_groups(
        tiles, "tile", find_target_blocks, ["whole", "visitor", "other"]
    ).distinct()
    join_keys = posexplode(array("doc_id", "block")).alias("whole", "visitor")
    tile = xxhash64(*_canonical_pair("block", "other")).alias("tile")
    routed = labelled.select("*", join_keys).join(routes, ["whole", "visitor"])
    return routed.select("doc_id", "component", tile).distinct()


def _confirm_links(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare full shingle sets in each tile and return spanning edges between components."""

    def build_spanning_forest(tile: pa.RecordBatch) -> np.ndarray:
        candidate_rows = np.flatnonzero(_candidate_pair_mask(tile, minhash).any(axis=1))
        if not len(candidate_rows):
            return np.zeros((0, 2), np.int64)
        component = tile["component"].to_numpy()[candidate_rows]
        roots = _find_component_roots(
            minhash.linked(minhash.shingle_sets(tile["text"].take(candidate_rows)))
        )
        return np.column_stack([component, component[roots]])[
            component != component[roots]
        ]

    members = tiles.select("tile", "component", *SKETCH_COLUMNS, "text")
    return map_groups(members, "tile", build_spanning_forest, ["component", "root"])


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum index in each row's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
