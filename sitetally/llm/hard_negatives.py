"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Mining runs two exact searches. The first finds each anchor's positives among rows with the same
label. Each positive then defines a score range (a *window*), and the second search finds the top
negatives in each window across all rows.

Each search is partitioned into *tiles*, which pair a block of anchors with a chunk of candidates.
Both are bounded in size, so large labels cause no skew and nothing is broadcast. Each tile runs
threshold joins and returns its local top k per window, which Spark reduces to the global top k.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from sitetally.functions.figures import total
from sitetally.llm.buffers import flatten_list_array
from sitetally.llm.threshold_join import SCORE_LIMIT, BandedVectors, top_k_per_window
from sitetally.runtime import materialize

QUANTIZATION_SCALE = 256
ANCHORS_PER_INDEX = 256
MATCHES_SCHEMA = (
    "anchor_id long, partner_id long, partner_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class MiningConfig:
    """Number of positives per anchor and negatives per positive.

    A negative must not outscore its positive, since such a row is likely mislabelled. It must also
    reach ``least_percent`` of the positive's score, since easier negatives add little training signal.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.least_percent <= 100
        ):
            raise ValueError("counts must be positive, and least_percent from 0 to 100")


@dataclass(frozen=True)
class TilingConfig:
    """Target number of vector components on each side of a tile, and dimensions per posting list.

    These settings do not affect results. Wider bands prune more coarsely but suit dense vectors better.
    """

    components: int = 1 << 22
    band_width: int = 8


def quantize(embedding: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each component ``x`` to the integer ``floor(scale * x)``; non-finite values become null."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(embedding, quantize_component)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Mine triplets from rows with a ``vec_id``, an integer ``label`` and an integer ``vector``.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores are exact inner products with the anchor,
    ranked in descending order with ties broken by the smaller id. Anchors without positives and
    positives without negatives produce no rows.

    A row is dropped if its id, label, vector or any component is null, or if its squared norm
    reaches ``SCORE_LIMIT``, beyond which scores could overflow. Vectors may differ in length:
    shorter ones are treated as zero-padded. Rows are deduplicated by id, keeping the smallest
    (label, vector) pair. Other columns are used only by ``is_anchor``, where null counts as false.
    """
    candidates = materialize(_get_valid_vectors(vectors, is_anchor))
    anchors = materialize(candidates.where("is_anchor"))

    full_range = _score_range(col("vec_id"), lit(-SCORE_LIMIT), lit(SCORE_LIMIT))
    unbounded_anchors = anchors.withColumn("windows", array(full_range))
    positives = _search_top_k(
        unbounded_anchors, candidates, mining.positives, tiling, same_label=True
    )

    min_score = ceil(
        col("score").cast("decimal(20, 0)") * mining.least_percent / 100
    ).cast("long")
    windows = (
        positives.where(min_score <= col("score"))
        .groupBy("anchor_id")
        .agg(
            collect_list(_score_range(col("vec_id"), min_score, col("score"))).alias(
                "windows"
            )
        )
    )
    bounded_anchors = materialize(
        anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    )
    return _search_top_k(
        bounded_anchors, candidates, mining.negatives, tiling, same_label=False
    ).select(
        "anchor_id",
        col("partner_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        col("partner_score").alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _get_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"),
        col("label").cast("long"),
        col("vector").try_cast("array<int>"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        typed_vectors.dropna(subset=["vec_id", "label"])
        .where(squared_norm < SCORE_LIMIT)
        .groupBy("vec_id")
        .agg(F.min(struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )


def _score_range(partner_id: Column, low: Column, high: Column) -> Column:
    return struct(partner_id.alias("partner_id"), low.alias("low"), high.alias("high"))


def _search_top_k(
    anchors: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TilingConfig,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` same-label or different-label candidates per window, excluding self-matches."""

    def search_tile(block: pa.Table, chunk: pa.Table) -> pa.Table:
        return _search_tile(block, chunk, k, tiling.band_width, same_label)

    group_cols = ["label"] if same_label else []
    blocks, chunks = _assign_tiles(anchors, candidates, group_cols, tiling.components)
    tile_cols = [*group_cols, "block", "chunk"]
    matches = (
        blocks.groupBy(tile_cols)
        .cogroup(chunks.groupBy(tile_cols))
        .applyInArrow(search_tile, MATCHES_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_id", "partner_id").orderBy(
        desc("score"), "vec_id"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _assign_tiles(
    anchors: DataFrame,
    candidates: DataFrame,
    group_cols: list[str],
    target_components: int,
) -> tuple[DataFrame, DataFrame]:
    """Hash both sides into buckets and replicate them to cover every bucket pair within ``group_cols``.

    Candidates are split into extra chunks if cores would otherwise be idle.
    """
    n_components = total(size("vector") + 1)
    (total_components,) = candidates.agg(n_components).first()
    chunk_size = min(
        target_components,
        total_components // candidates.sparkSession.sparkContext.defaultParallelism + 1,
    )
    last_block = anchors.groupBy(group_cols).agg(
        floor(n_components / target_components).alias("last_block")
    )
    if group_cols:
        last_chunk = candidates.groupBy(group_cols).agg(
            floor(n_components / chunk_size).alias("last_chunk")
        )
        grid = materialize(last_block.join(last_chunk, group_cols))
        anchors = anchors.join(grid, group_cols)
        candidates = candidates.join(grid, group_cols)
    else:
        last_indices = {
            "last_block": last_block.first()[0],
            "last_chunk": total_components // chunk_size,
        }
        grid = {name: lit(index) for name, index in last_indices.items()}
        anchors = anchors.withColumns(grid)
        candidates = candidates.withColumns(grid)

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = pmod(xxhash64("vec_id"), col(f"last_{bucket_col}") + 1).alias(
            bucket_col
        )
        replicas = explode(sequence(lit(0).cast("long"), f"last_{replica_col}")).alias(
            replica_col
        )
        return df.select("*", bucket, replicas).drop(
            "last_block", "last_chunk", "is_anchor"
        )

    return bucket_and_replicate(anchors, "block", "chunk"), bucket_and_replicate(
        candidates, "chunk", "block"
    )


def _search_tile(
    block: pa.Table, chunk: pa.Table, k: int, band_width: int, same_label: bool
) -> pa.Table:
    matches = [np.zeros((5, 0), np.int64)]
    for anchors, candidates in product(
        _group_by_length(block), _group_by_length(chunk.sort_by("vec_id"))
    ):
        stacked = _stack_shared_dimensions(anchors, candidates)
        candidate_vectors = BandedVectors(stacked[len(anchors) :], band_width)
        for start in range(0, len(anchors), ANCHORS_PER_INDEX):
            anchor_batch = anchors.slice(start, ANCHORS_PER_INDEX)
            queries = BandedVectors(
                stacked[start : start + len(anchor_batch)], band_width
            )
            matches.append(
                _find_matches(
                    anchor_batch, queries, candidates, candidate_vectors, k, same_label
                )
            )
    column_names = [field.split()[0] for field in MATCHES_SCHEMA.split(", ")]
    return pa.table(list(np.hstack(matches)), names=column_names)


def _group_by_length(table: pa.Table) -> list[pa.Table]:
    """Bucket rows by vector length so that padding at most doubles any vector's size."""
    _, exponents = np.frexp(pc.list_value_length(table["vector"]).to_numpy())
    return [table.filter(exponents == exponent) for exponent in np.unique(exponents)]


def _stack_shared_dimensions(*tables: pa.Table) -> np.ndarray:
    """Stack the tables' vectors vertically, dropping dimensions that are absent from an entire table.

    Dimensions are sorted by descending total magnitude, so tails have small norms and more can be pruned.
    """
    matrices = [_to_padded_matrix(table["vector"].combine_chunks()) for table in tables]
    width = min(matrix.shape[1] for matrix in matrices)
    stacked = np.vstack([matrix[:, :width] for matrix in matrices])
    return stacked.take(np.argsort(-np.abs(stacked).sum(axis=0), kind="stable"), axis=1)


def _find_matches(
    block: pa.Table,
    queries: BandedVectors,
    chunk: pa.Table,
    candidates: BandedVectors,
    k: int,
    same_label: bool,
) -> np.ndarray:
    """Return the ``MATCHES_SCHEMA`` columns for a batch of anchors and a chunk of candidates."""
    anchor_ids = block["vec_id"].to_numpy()
    candidate_ids = chunk["vec_id"].to_numpy()
    anchor_labels = block["label"].to_numpy()
    candidate_labels = chunk["label"].to_numpy()

    def is_valid_pair(query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        label_mask = (
            anchor_labels[query_idx] == candidate_labels[row_idx]
        ) == same_label
        return label_mask & (anchor_ids[query_idx] != candidate_ids[row_idx])

    windows = block["windows"].combine_chunks()
    partner_ids = _to_padded_matrix(windows, "partner_id")
    high = _to_padded_matrix(windows, "high")
    # Anchors with fewer windows are padded with empty ranges (low=1, high=0).
    low = _to_padded_matrix(windows, "low", filler=1)
    flat_idx, row_idx, scores = top_k_per_window(
        queries, candidates, low, high, k, is_valid_pair
    )
    anchor_idx = flat_idx // low.shape[1]
    return np.array(
        [
            anchor_ids[anchor_idx],
            partner_ids.flat[flat_idx],
            high.flat[flat_idx],
            candidate_ids[row_idx],
            scores,
        ]
    )


def _to_padded_matrix(
    lists: pa.ListArray, field: str | None = None, filler: int = 0
) -> np.ndarray:
    """Build a padded matrix with one row per list of integers, or of structs with an integer ``field``."""
    values, offsets = flatten_list_array(lists)
    lengths = np.diff(offsets)[:, None]
    has_value = np.arange(lengths.max(initial=1)) < lengths
    matrix = np.full(has_value.shape, filler, np.int64)
    matrix[has_value] = (values.field(field) if field else values).to_numpy()
    return matrix
