"""Shuffle-free byte-level BPE encoding and decoding from a rank file.

Each task collects the distinct words in its partition and applies the merges to them as a batch.
Token ids are packed as little-endian unsigned 32-bit integers into one binary value per document,
which ``np.frombuffer(ids, "<u4")`` reads without copying.
"""

import base64
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from sitetally.llm.buffers import (
    concatenate_lists,
    to_binary_array,
    flatten,
    to_list_array,
    flatten_list_array,
)
from sitetally.llm.lexicon import Lexicon
from sitetally.llm.merge_replay import MergeReplay
from sitetally.llm.tasks import MIB, WorkerSingleton, map_texts

# Pre-tokenization pattern published with the rank files. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
ENCODED_SCHEMA = "n_tokens long, ids binary"
DECODED_SCHEMA = "decoded binary"
# Smaller than the Lexicon default, to leave memory for the MergeReplay index.
CACHE_BYTES = 16 * MIB


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    carry: Sequence[str] = ("doc_id",),
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize documents, returning ``n_tokens`` and the packed ``ids`` for each input row.

    Null or empty text produces no tokens. Special-token strings are encoded as plain text. Rows are
    encoded independently, so null and duplicate document ids pass through. ``decode_again`` adds a
    ``decoded`` column in the same pass, which avoids a second Python worker per task.
    """
    codec = _create_worker_codec(docs, ranks)

    def encode_batch(texts: pa.Array) -> list:
        packed = codec.get().encode(texts)
        columns = [np.diff(flatten(packed)[1]) // ID_TYPE.itemsize, packed]
        return [*columns, codec.get().decode(packed)] if decode_again else columns

    schema = f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}" if decode_again else ENCODED_SCHEMA
    return map_texts(docs, "text", encode_batch, schema, carry)


def decode(
    encoded: DataFrame, ranks: Mapping[bytes, int], carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's packed ``ids`` into a binary ``decoded`` column.

    Null decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    codec = _create_worker_codec(encoded, ranks)
    return map_texts(
        encoded,
        "ids",
        lambda packed: [codec.get().decode(packed)],
        DECODED_SCHEMA,
        carry,
    )


class _Codec:
    def __init__(self, ranks: dict[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._replay = MergeReplay(ranks)
        self._split_common = regex.compile(SPLIT_PATTERN).findall
        self._split_any = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._lexicon = Lexicon(self._encode_words, CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = flatten_list_array(self._lexicon.encode(texts))
        return to_binary_array(ids.to_numpy().view(ID_TYPE), offsets)

    def decode(self, packed: pa.Array) -> pa.Array:
        ids, offsets = flatten(packed)
        data, token_offsets = flatten(self._tokens.take(ids.view(ID_TYPE)))
        return to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])

    def _split(self, word: str) -> list[str]:
        """Pre-tokenize a word. ``regex`` is faster but uses newer Unicode than tokenizer libraries.

        ``isprintable`` rejects newer letters, as Python's tables are no newer than the libraries'.
        """
        if word.lstrip().isprintable() or word.isascii():
            return self._split_common(word)
        return [pretoken for pretoken, _ in self._split_any(word)]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        splits = (
            self._split(word.decode(errors="replace")) for word in words.to_numpy(False)
        )
        pretokens, offsets = flatten_list_array(
            pa.array(splits, pa.list_(pa.large_binary()), size=len(words))
        )
        dict_array = pretokens.dictionary_encode()
        vocab_size = len(self._tokens)
        # A pre-token in the vocabulary maps directly to its id, even if the merges would differ.
        indices = (
            pc.index_in(dict_array.dictionary, self._tokens)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        needs_merge = indices < 0
        indices[needs_merge] = vocab_size + np.arange(needs_merge.sum())
        vocab_ids = to_list_array(
            np.arange(vocab_size, dtype=np.int32), np.arange(vocab_size + 1)
        )
        ids = pa.concat_arrays(
            [vocab_ids, self._replay.encode(dict_array.dictionary.filter(needs_merge))]
        )
        return concatenate_lists(
            ids.take(indices[dict_array.indices.to_numpy()]), offsets
        )


def _create_worker_codec(
    df: DataFrame, ranks: Mapping[bytes, int]
) -> WorkerSingleton[_Codec]:
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every single byte")
    return WorkerSingleton(df.sparkSession, _Codec, dict(ranks))
