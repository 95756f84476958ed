"""Queries that run each operator on a full table in a corpus folder and return auditable output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lower, sha2, size

from sitetally.llm import bpe
from sitetally.llm.corpus import held_out, read_table, get_tokenizer_path
from sitetally.llm.decontamination import compute_benchmark_overlap
from sitetally.llm.exact_dedup import exact_duplicates
from sitetally.llm.extraction import extract_main_text, fit_extractor
from sitetally.llm.language_model import PieceModel, score_documents
from sitetally.llm.licenses import scan_licenses
from sitetally.llm.minhash import MinHash
from sitetally.llm.near_dedup import near_duplicates
from sitetally.llm.quality import THRESHOLD, fit_quality_model
from sitetally.llm.quality_rules import apply_quality_rules
from sitetally.llm.sharding import list_shards, text_bytes, write_shards
from sitetally.llm.token_files import read_token_files, write_token_files
from sitetally.operators.joins import broadcast_if_small
from sitetally.runtime import new_shared_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 2
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10


def token_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    output_path = new_shared_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, output_path, get_tokenizer_path(BYTE_TOKENIZER), END_ID)
    stream = read_token_files(spark, output_path)
    return stream.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences that apply to each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability, with 10% of documents held out of training."""
    docs = read_table(spark, folder, "documents")
    model = PieceModel.read(get_tokenizer_path(PIECE_VOCABULARY))
    return score_documents(docs, model, held_out(LANGUAGE_MODEL_FOLDS))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates using three-word shingles and a similarity threshold of 0.85."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, MinHash(shingle_words=3, percent=85))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write shards, read them back, and return each document's shard assignment."""
    output_path = new_shared_path(spark, "shards")
    written = write_shards(read_table(spark, folder, "documents"), output_path)
    shards = broadcast_if_small(list_shards(spark, output_path))
    assignments = written.select("doc_id", text_bytes().alias("n_bytes"), "shard").join(
        shards, "shard"
    )
    return assignments.select("doc_id", "n_bytes", *shards.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, with the labels of 20% of documents held out of training."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    model = fit_quality_model(docs, labels.where(~held_out(QUALITY_FOLDS)))
    return model.score(docs).select(
        "doc_id",
        held_out(QUALITY_FOLDS).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS))
    return bpe.encode(
        read_table(spark, folder, "documents"), ranks, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, fit_extractor(pages))
    return texts.withColumn("n_chars", length("text").cast("long"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted quality rules."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
        array_join("objections", ",").alias("objections"),
    )
