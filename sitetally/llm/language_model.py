"""Score documents by their probability under a unigram model of subword pieces.

A text is a sequence of ASCII-lowercased, space-prefixed words followed by an end-of-sequence (EOS)
token. The model samples pieces independently until EOS, and a text's probability is the sum over
all its segmentations. Pieces never cross word boundaries, so the sum factorizes over words and the
lattice is evaluated only once per distinct word in the corpus.

The pieces and their initial weights come from an existing vocabulary. ``adapt`` re-estimates the
weights from the training documents and leaves the pieces unchanged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)
from sentencepiece import SentencePieceProcessor

from sitetally.llm.buffers import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    split_words,
)
from sitetally.llm.lattice import Lattice
from sitetally.llm.tasks import (
    MIB,
    WorkerSingleton,
    map_batches,
    map_texts,
    chunk_text_batches,
)
from sitetally.runtime import materialize

SMOOTHING = 0.1
ADAPTATION_STEPS = 2
# The initial weights act as a prior equivalent to this many observed pieces.
PRIOR_PIECE_COUNT = 1000
PRIOR_EOS_PROBABILITY = 1e-3
# At most this many words are broadcast. All others are joined.
MAX_BROADCAST_WORDS = 1 << 18
# Longer words are keyed by their SHA-256 digest, space-prefixed to avoid colliding with a real word.
KEY_BYTES = 32
COUNT_BATCH_BYTES = 8 * MIB
LATTICE_BATCH_BYTES = 256 << 10
METRIC_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """Unigram subword model. ``probabilities`` has one entry per piece, followed by one for EOS."""

    pieces: list[bytes]
    probabilities: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Self:
        """Build a model by normalising ``weights``, adding missing single bytes at the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        all_weights = {bytes([value]): min_weight for value in range(256)} | weights
        probs = np.array(list(all_weights.values())) / sum(all_weights.values())
        return cls(
            list(all_weights),
            np.append(probs * (1 - PRIOR_EOS_PROBABILITY), PRIOR_EOS_PROBABILITY),
        )

    @classmethod
    def read(cls, path: str) -> Self:
        """Load the pieces of a SentencePiece model, weighted by their scores.

        A unigram model's scores are log probabilities. A BPE model's are negated ranks, which
        are converted to weights using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log(np.argsort(np.argsort(-scores, kind="stable")) + 1)
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, np.exp(scores))))

    def lattice(self, df: DataFrame) -> WorkerSingleton[Lattice]:
        return WorkerSingleton(
            df.sparkSession, Lattice, self.pieces, np.log(self.probabilities[:-1])
        )

    def adapt(self, vocabulary: DataFrame, n_texts: int, steps: int) -> Self:
        """Run ``steps`` of expectation-maximisation, weighting each ``word`` by its ``trained`` count."""
        model = self
        for _ in range(steps):
            counts = np.append(model._expected_uses(vocabulary), n_texts)
            counts += PRIOR_PIECE_COUNT * self.probabilities
            model = type(self)(self.pieces, counts / counts.sum())
        return model

    def _expected_uses(self, vocabulary: DataFrame) -> np.ndarray:
        lattice = self.lattice(vocabulary)
        n_pieces = len(self.pieces)

        def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(n_pieces)
            for words in chunk_text_batches(batches, LATTICE_BATCH_BYTES):
                counts += lattice.get().expected_uses(
                    words["spelt"], words["trained"].to_numpy()
                )
            piece_ids = np.flatnonzero(counts)
            yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})

        train_words = vocabulary.where(col("trained") > 0).select(
            "trained", _space_prefixed_word()
        )
        partial_counts = train_words.mapInArrow(count_pieces, "piece long, uses double")
        totals = (
            partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros(n_pieces)
        counts[totals["piece"].to_numpy()] = totals["uses"].to_numpy()
        return counts


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    steps: int = ADAPTATION_STEPS,
    common_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, and return these columns for each input row:

    - ``doc_id`` and ``held_out``, where a null ``held_out`` counts as true.
    - ``score``: the log10 probability of the text. With ``steps=0`` the model is used as given.
    - ``base_score``: the baseline log10 probability under a smoothed word-level unigram model.
    - ``n_tokens``: the number of words plus EOS; ``n_known``: how many of those occur in training;
      ``train_tokens``: the total number of training tokens.

    A null or empty text is scored as EOS alone. Duplicate rows are each counted and returned, and
    null ids pass through. Without training documents, the model's initial weights apply.
    """
    texts = docs.select(
        "doc_id", coalesce(held_out, lit(True)).alias("held_out"), "text"
    )
    vocabulary = materialize(_count_words(texts))
    n_texts = texts.where(~col("held_out")).count()
    n_words, n_types = vocabulary.agg(
        F.sum("trained"), count_if(col("trained") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_texts
    smoothed_total = train_tokens + SMOOTHING * (n_types + (n_texts > 0) + 1)

    model = model.adapt(vocabulary, n_texts, steps)
    word_metrics = materialize(_score_words(vocabulary, model, smoothed_total))
    eos_metrics = {
        "n_known": int(n_texts > 0),
        "base_score": math.log10((n_texts + SMOOTHING) / smoothed_total),
        "score": math.log10(model.probabilities[-1]),
    }
    return _sum_word_metrics(texts, word_metrics, common_words).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + eos_metrics["n_known"]).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        *(
            (col(name) + eos_metrics[name]).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _space_prefixed_word() -> Column:
    return concat(lit(b" "), "word").alias("spelt")


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each ``word`` in all texts (``seen``) and in training texts (``trained``)."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches, COUNT_BATCH_BYTES):
            words = split_words(batch["text"])
            encoded = words.values.dictionary_encode()
            codes = encoded.indices.to_numpy()
            n_distinct = len(encoded.dictionary)
            is_training = ~np.repeat(
                batch["held_out"].to_numpy(False), np.diff(words.bounds)
            )
            yield pa.record_batch(
                {
                    "word": encoded.dictionary.cast(pa.binary()),
                    "seen": np.bincount(codes, minlength=n_distinct),
                    "trained": np.bincount(codes[is_training], minlength=n_distinct),
                }
            )

    binary_texts = texts.select("held_out", col("text").cast("binary"))
    counts = map_batches(
        binary_texts, count_per_batch, "word binary, seen long, trained long"
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _score_words(
    vocabulary: DataFrame, model: PieceModel, smoothed_total: float
) -> DataFrame:
    lattice = model.lattice(vocabulary)
    baseline = vocabulary.select(
        "word",
        "seen",
        (col("trained") > 0).cast("double").alias("n_known"),
        log10((col("trained") + SMOOTHING) / smoothed_total).alias("base_score"),
    )

    def score_batch(words: pa.Array) -> list[np.ndarray]:
        return [lattice.get().log_marginals(words) / math.log(10)]

    prefixed_words = baseline.select("*", _space_prefixed_word())
    return map_texts(
        prefixed_words,
        "spelt",
        score_batch,
        "score double",
        baseline.columns,
        LATTICE_BATCH_BYTES,
    )


def _sum_word_metrics(
    texts: DataFrame, words: DataFrame, common_words: int
) -> DataFrame:
    """Sum the word-level metrics for each text.

    The most frequent words, regardless of length, use a broadcast lookup to avoid shuffling hot keys.
    The remaining words are joined, which gives the same sums.
    """
    digest = concat(lit(b" "), unhex(sha2("word", 256)))
    join_key = when(length("word") > KEY_BYTES, digest).otherwise(col("word"))
    words = words.withColumn("word", join_key)
    frequent_words = (
        words.where(col("seen") > _find_frequency_cutoff(words, common_words))
        .drop("seen")
        .toArrow()
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_common_metrics(batch: pa.Array) -> list:
        batch_words = split_words(batch)
        lookup = broadcast_lookup.value
        keys = _keys(batch_words.values.cast(pa.binary()))
        lookup_idx = pc.index_in(keys, lookup["word"]).fill_null(-1).to_numpy()
        row_idx, is_rare = offsets_to_row_indices(batch_words.bounds), lookup_idx < 0
        n_rare = np.bincount(row_idx[is_rare], minlength=len(batch))
        row_idx, lookup_idx = row_idx[~is_rare], lookup_idx[~is_rare]
        sums = (
            np.bincount(row_idx, lookup[name].to_numpy()[lookup_idx], len(batch))
            for name in METRIC_COLUMNS
        )
        return [
            np.diff(batch_words.bounds),
            *sums,
            to_list_array(keys.filter(is_rare), lengths_to_offsets(n_rare)),
        ]

    metric_fields = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
    schema = f"n_words long, {metric_fields}, rare array<binary>"
    partial_sums = map_texts(
        texts,
        "text",
        sum_common_metrics,
        schema,
        ["doc_id", "held_out"],
        COUNT_BATCH_BYTES,
    )
    # Document ids may repeat, so add a surrogate key and materialize to keep it stable.
    partial_sums = materialize(
        partial_sums.withColumn("row", monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", explode("rare").alias("word"))
        .join(words.drop("seen"), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in METRIC_COLUMNS))
    )
    return partial_sums.join(rare_sums, "row", "left").withColumns(
        {
            name: col(name) + coalesce(f"rare_{name}", lit(0.0))
            for name in METRIC_COLUMNS
        }
    )


def _keys(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.binary_length(words), KEY_BYTES)
    digests = [
        b" " + sha256(word).digest() for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def _find_frequency_cutoff(words: DataFrame, most: int) -> int:
    """Return the lowest frequency that no more than ``most`` words exceed.

    N tokens have fewer than sqrt(2N) distinct frequencies, and only the highest are collected.
    """
    histogram = (
        words.groupBy("seen").count().orderBy(desc("seen")).limit(most + 1).toArrow()
    )
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > most
    return int(histogram["seen"].to_numpy()[exceeds_limit].max(initial=0))
