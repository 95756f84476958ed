"""Store a corpus as a single Huffman-coded stream of token ids, ordered by ``doc_id``.

A token folder has three tables. Parquet is only a container format, used so that Spark's output
committer guards against lost executors on any file system.

- ``code``: each id's corpus-wide count and the length of its canonical code.
- ``frames``: whole documents, about a million ids per frame. Each frame stores its encoded ``bits``
  and the bit offset of every block of ``block_tokens`` ids, so blocks can be decoded independently.
- ``parts``: the stream offset at which each range partition starts. It is written last, so its
  presence marks the folder as complete.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from sitetally.llm.buffers import (
    lengths_to_offsets,
    to_binary_array,
    flatten,
    to_list_array,
    iter_row_slices,
    flatten_list_array,
)
from sitetally.llm.huffman import HuffmanCode, compute_code_lengths
from sitetally.llm.lexicon import Lexicon, is_word_boundary
from sitetally.llm.tasks import (
    CHUNK_BYTES,
    WorkerSingleton,
    map_batches,
    map_texts,
    chunk_text_batches,
)
from sitetally.operators.joins import broadcast_if_small
from sitetally.runtime import materialize, releasing_intermediates

CODEBOOK_SCHEMA = "token_id long, count long, bits long"
FRAMES_SCHEMA = (
    "part int, offset long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_tokens array<long>, "
    "block_tokens int, checkpoints array<long>, bits binary"
)
PARTS_SCHEMA = "part int, part_start long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
MAX_BITS = 20
BLOCK_TOKENS = 512
FRAME_TOKENS = 1 << 20
# Keep row groups small: readers load many rows at once, and a frame is over a megabyte.
ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
LINE_WORDS = 64
CALL_BYTES = 128 << 10


@releasing_intermediates()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = MAX_BITS,
    block_tokens: int = BLOCK_TOKENS,
    frame_tokens: int = FRAME_TOKENS,
) -> None:
    """Tokenize each document, append ``end_id``, and write the stream to a new ``folder``.

    Null or empty text yields only ``end_id``, and special-token literals are encoded as plain text.
    Null ``doc_id`` rows sort first. Rows with a duplicate id are all written, ordered by their tokens.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
    id_dtype = np.min_scalar_type(vocab_size - 1)
    tokenized_df = materialize(_tokenize(docs, definition, end_id, id_dtype))

    counts = _count_ids(tokenized_df, vocab_size, id_dtype)
    code_lengths = compute_code_lengths(counts, max_bits)
    codebook = pa.table(
        {"token_id": np.arange(vocab_size), "count": counts, "bits": code_lengths}
    )
    spark.createDataFrame(codebook, CODEBOOK_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/code"
    )

    # Partitioning on a token prefix too lets a heavily skewed doc_id span several partitions.
    partitioned_df = tokenized_df.repartitionByRange("doc_id", substring("ids", 1, 64))
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "ids")
    frames_df = _pack_frames(
        sorted_df, code_lengths, id_dtype, block_tokens, frame_tokens
    )
    frames_df.write.options(**ROW_GROUP_OPTIONS).parquet(
        f"{folder}/frames", compression="none"
    )

    written_df = spark.read.schema(FRAMES_SCHEMA).parquet(f"{folder}/frames")
    totals = (
        written_df.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .toArrow()
        .sort_by("part")
    )
    parts = pa.table(
        {
            "part": totals["part"],
            "part_start": lengths_to_offsets(totals["n"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_id: int | None = None
) -> DataFrame:
    """Read each document's ``start`` offset, ``n_tokens`` and little-endian 32-bit ``ids``.

    If ``doc_id`` is given, only the blocks containing that document are decoded.
    """
    codebook = (
        spark.read.schema(CODEBOOK_SCHEMA)
        .parquet(f"{folder}/code")
        .toArrow()
        .sort_by("token_id")
    )
    codec = WorkerSingleton(spark, HuffmanCode, codebook["bits"].to_numpy())
    frames_df = spark.read.schema(FRAMES_SCHEMA).parquet(f"{folder}/frames")
    if doc_id is not None:
        starts_at_or_before = col("first_doc_id").isNull() | (
            col("first_doc_id") <= doc_id
        )
        frames_df = frames_df.where(
            starts_at_or_before & (col("last_doc_id") >= doc_id)
        )
    parts_df = broadcast_if_small(
        spark.read.schema(PARTS_SCHEMA).parquet(f"{folder}/parts")
    )

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in chain.from_iterable(batch.to_struct_array() for batch in batches):
            doc_ids = frame["doc_ids"].values
            indices = [
                i
                for i, value in enumerate(doc_ids.to_pylist())
                if doc_id in (None, value)
            ]
            if indices:
                yield _unpack_frame(frame, codec.get(), indices[0], indices[-1] + 1)

    return map_batches(
        frames_df.join(parts_df, "part"), decode_frames, DOCUMENTS_SCHEMA
    )


def _tokenize(
    docs: DataFrame, definition: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    config = json.loads(definition)
    required_pre_tokenizer = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if (
        config["normalizer"]
        or not required_pre_tokenizer.items() <= (config["pre_tokenizer"] or {}).items()
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "the tokenizer must be byte-level, without a normalizer or added words"
        )
    lexicon = WorkerSingleton(docs.sparkSession, _lexicon, definition)

    def encode_with_end_id(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = flatten_list_array(lexicon.get().encode(texts))
        terminated_ids = np.insert(ids.to_numpy().astype(id_dtype), offsets[1:], end_id)
        return [to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))]

    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return map_texts(texts_df, "text", encode_with_end_id, "ids binary", ["doc_id"])


def _lexicon(definition: str) -> Lexicon:
    # Each task has one core, but by default the tokenizer starts a thread per machine core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: pa.Array) -> pa.ListArray:
        """Encode words joined into lines, which halves the cost, then split the ids by byte offset."""
        data, offsets = flatten(words)
        is_line_start = ~is_word_boundary(data, offsets[:-1])
        is_line_start[::LINE_WORDS] = True
        line_offsets = offsets[np.append(is_line_start, True)]
        lines = [
            line.decode()
            for line in to_binary_array(data, line_offsets).to_numpy(False)
        ]
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(lines[chunk], add_special_tokens=False)
            for chunk in iter_row_slices(line_offsets, CALL_BYTES)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    return Lexicon(encode_words)


def _count_ids(
    tokenized_df: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    def count_partition_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in chunk_text_batches(batches, CHUNK_BYTES):
            counts += np.bincount(
                flatten(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "n": counts[seen_ids]})

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition_ids, "token_id long, n long"
    )
    totals = partial_counts_df.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _pack_frames(
    sorted_df: DataFrame,
    code_lengths: np.ndarray,
    id_dtype: np.dtype,
    block_tokens: int,
    frame_tokens: int,
) -> DataFrame:
    codec = WorkerSingleton(sorted_df.sparkSession, HuffmanCode, code_lengths)
    schema = to_arrow_schema(StructType.fromDDL(FRAMES_SCHEMA))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for documents in chunk_text_batches(batches, frame_tokens * id_dtype.itemsize):
            data, byte_offsets = flatten(documents["ids"])
            ids = data.view(id_dtype)
            doc_ids = documents["doc_id"].to_pylist()
            bits, checkpoints = codec.get().encode(ids, block_tokens)
            frame = {
                "part": TaskContext.get().partitionId(),
                "offset": token_offset,
                "n_tokens": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "doc_tokens": np.diff(byte_offsets) // id_dtype.itemsize,
                "block_tokens": block_tokens,
                "checkpoints": checkpoints,
                "bits": bits,
            }
            yield pa.RecordBatch.from_pylist([frame], schema)
            token_offset += len(ids)

    return sorted_df.mapInArrow(encode_frames, FRAMES_SCHEMA)


def _unpack_frame(
    frame: pa.StructScalar, codec: HuffmanCode, start: int, end: int
) -> pa.RecordBatch:
    """Decode the frame's documents from index ``start`` to ``end`` (exclusive)."""
    block_tokens = frame["block_tokens"].as_py()
    offsets = lengths_to_offsets(frame["doc_tokens"].values.to_numpy())[start : end + 1]
    checkpoints = frame["checkpoints"].values[
        offsets[0] // block_tokens : -(-offsets[-1] // block_tokens)
    ]
    decoded = codec.decode(frame["bits"].as_py(), checkpoints.to_numpy(), block_tokens)
    ids = np.ravel(decoded).astype("<u4", copy=False)[offsets[0] % block_tokens :]
    return pa.record_batch(
        {
            "doc_id": frame["doc_ids"].values[start:end],
            "start": frame["part_start"].as_py()
            + frame["offset"].as_py()
            + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets - offsets[0]).cast(pa.binary()),
        }
    )
