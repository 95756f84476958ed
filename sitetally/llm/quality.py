"""Compression-based text quality classifier.

One zstandard dictionary is trained per class (good and bad). Each text is compressed with both, in
small chunks, because in a single long frame the text's own history would soon outweigh either
dictionary. Logistic regression maps the normalised difference in compressed size to a probability.
The worse of the two compression ratios is a second feature: highly repetitive text compresses well
without a dictionary, so its size difference is close to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from sitetally.llm.sampling import bounded_sample
from sitetally.llm.tasks import MIB, WorkerSingleton, map_texts
from sitetally.runtime import materialize, releasing_intermediates

THRESHOLD = 0.3
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 16 * MIB
DICTIONARY_BYTES = 64 << 10
MIN_DICTIONARY_BYTES = 512
CHUNK_BYTES = 1024
TRAINING_CHUNK_BYTES = 256
# Minimum training input for zstandard. A class with less text is repeated to reach this size.
MIN_TRAINING_BYTES = 4096
EMPTY_FRAME_BYTES = 9
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
L2_PENALTY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The (good, bad) dictionaries and logistic weights (intercept, size difference, log ratio)."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, float, float]

    def score(self, docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return one row per input row, with ``score``, the probability that its text is good.

        Text that is null, empty or only ASCII whitespace carries no signal and scores 0.
        Rows are scored independently, so null and duplicate ids pass through.
        """
        compressors = WorkerSingleton(
            docs.sparkSession, _build_compressors, self.dictionaries
        )
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            contents = texts.to_pylist()
            scores = _sigmoid(_compute_features(compressors.get(), contents) @ weights)
            return [scores * [bool(content.strip()) for content in contents]]

        return map_texts(docs, "text", score_batch, "score double", carry)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving all columns unchanged."""
        wrapped = docs.select(
            struct("*").withField("text", lit("")).alias("row"), "text"
        )
        good = self.score(wrapped, ("row", "text")).where(col("score") >= threshold)
        return good.withColumn("row", col("row").withField("text", col("text"))).select(
            "row.*"
        )


@releasing_intermediates()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityModel:
    """Fit on at most ``sample_rows`` untruncated labelled texts, up to ``sample_bytes`` in total.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values, nulls and
    labels with no matching document are ignored. If either class has no examples, every non-blank
    text scores the smoothed fraction of good examples, which is 0.5 for an empty sample.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    text = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    labelled = materialize(
        docs.select("doc_id", text).join(broadcast(sampled_labels), "doc_id")
    )
    sample = bounded_sample(labelled.drop("doc_id"), "text", sample_rows, sample_bytes)
    examples = (
        sample.withColumn("lot", xxhash64("text", "quality")).toArrow().sort_by("lot")
    )
    texts = examples["text"].to_numpy()
    is_good = examples["quality"].to_numpy() == 1
    if is_good.all() or not is_good.any():
        return QualityModel(
            (b"", b""), (np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)), 0.0, 0.0)
        )

    # Compute features out of fold, because a dictionary overfits the texts it was trained on.
    features = np.empty((len(texts), 3))
    for fold in range(CALIBRATION_FOLDS):
        in_fold = np.arange(len(texts)) % CALIBRATION_FOLDS == fold
        fold_dictionaries = _train_dictionaries(texts[~in_fold], is_good[~in_fold])
        features[in_fold] = _compute_features(
            _build_compressors(fold_dictionaries), texts[in_fold]
        )
    return QualityModel(
        _train_dictionaries(texts, is_good),
        tuple(_calibrate(features, is_good).tolist()),
    )


def _split_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    count = max(1, -(-len(text) // chunk_bytes))
    return [
        text[a:b] for a, b in pairwise(len(text) * n // count for n in range(count + 1))
    ]


def _train_dictionaries(texts: np.ndarray, is_good: np.ndarray) -> tuple[bytes, bytes]:
    """Train one dictionary per class, with equal size and settings to avoid majority-class bias.

    Lines are deduplicated, and lines found in both classes are dropped. Otherwise boilerplate that
    ends up in only one dictionary would dominate the score of every short text that contains it.
    """
    class_lines = [
        dict.fromkeys(b"\n".join(subset).splitlines())
        for subset in (texts[is_good], texts[~is_good])
    ]
    shared = class_lines[0].keys() & class_lines[1].keys()
    corpora = [
        b"\n".join(line for line in lines if line not in shared) + b"\n"
        for lines in class_lines
    ]
    size = min(DICTIONARY_BYTES, max(MIN_DICTIONARY_BYTES, min(map(len, corpora)) // 2))

    def train(text: bytes) -> bytes:
        chunks = _split_chunks(
            text * -(-MIN_TRAINING_BYTES // len(text)), TRAINING_CHUNK_BYTES
        )
        trained = zstandard.train_dictionary(
            size, chunks, k=64, d=6, split_point=1.0, level=COMPRESSION_LEVEL
        )
        return trained.as_bytes().ljust(size, b"\0")

    return train(corpora[0]), train(corpora[1])


def _build_compressors(dictionaries: Sequence[bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]


def _compute_features(
    compressors: list[zstandard.ZstdCompressor], texts: Sequence[bytes]
) -> np.ndarray:
    """Return one row per text: intercept (1), normalised size difference, log compression ratio."""
    sizes = np.empty((len(texts), 3))
    for row, text in zip(sizes, texts):
        chunks = _split_chunks(text, CHUNK_BYTES)
        row[:2] = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        row[2] = len(text) + EMPTY_FRAME_BYTES
    good_size, bad_size, raw_size = sizes.T
    difference = (bad_size - good_size) / (bad_size + good_size)
    ratio = np.maximum(good_size, bad_size) / raw_size
    return np.column_stack([np.ones(len(texts)), difference, np.log(ratio)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with backtracking line search."""
    penalty = L2_PENALTY * np.maximum(features.var(axis=0), 1e-3)

    def loss(weights: np.ndarray) -> float:
        margins = np.where(is_good, 1, -1) * (features @ weights)
        return np.logaddexp(0, -margins).sum() + penalty @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.diag(penalty)
        step = np.linalg.solve(
            hessian, features.T @ (probs - is_good) + penalty * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-6:
            return weights
