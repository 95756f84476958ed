"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the corpus's ``labels`` and ``benchmark`` tables. Stages filter by row rather
than by id, so null and duplicate ids are safe. All but the last stage preserve the input columns,
regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from sitetally.llm import bpe
from sitetally.llm.corpus import (
    held_out,
    filter_documents,
    read_table,
    get_tokenizer_path,
)
from sitetally.llm.decontamination import decontaminate
from sitetally.llm.exact_dedup import exact_duplicates
from sitetally.llm.near_dedup import near_duplicates
from sitetally.llm.quality import fit_quality_model
from sitetally.llm.queries import BYTE_RANKS, QUALITY_FOLDS
from sitetally.runtime import IterationCheckpointer, releasing_intermediates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier.

    Null, empty and blank texts are always dropped. If there are no labels, all other documents are
    kept. Duplicate rows get the same prediction.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out(QUALITY_FOLDS))
    return fit_quality_model(docs, labels).keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null text is treated as empty, and null ids have the lowest priority. Distinct texts that share
    an id are all kept.
    """
    return filter_documents(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster.

    Texts are clustered on five-word shingles with a similarity threshold of 0.8. Texts without
    words never match and are all kept. Null ids have the lowest priority, and sharing an id does
    not make rows duplicates.
    """
    return filter_documents(docs, near_duplicates, nulls_last=True)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    Null and empty texts pass through unchanged, and duplicate rows are handled identically.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed token ``ids`` and flag whether it round-trips.

    Null or empty text produces no tokens. ``doc_id`` is the only input column retained.
    """
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS))
    digest = sha2(coalesce("text", lit("")), 256).alias("text_sha256")
    texts = docs.select("doc_id", digest, "text")
    encoded = bpe.encode(texts, ranks, ["doc_id", "text_sha256"], decode_again=True)
    round_trip = sha2("decoded", 256) == col("text_sha256")
    return encoded.withColumn("round_trip", round_trip).drop("decoded")


STAGES = [
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with releasing_intermediates():
            docs = checkpointer.step(stage(spark, docs, sf_dir))
    return docs
