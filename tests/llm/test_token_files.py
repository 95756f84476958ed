import zlib
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitetally.llm import queries
from sitetally.llm.corpus import get_tokenizer_path
from sitetally.llm.huffman import HuffmanCode, compute_code_lengths
from sitetally.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, sample_folder
from tests.support import settings as spark_settings


def reference_token_stream(rows):
    """Encode each full text and yield its doc ID, offset, token count and packed token IDs."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    encoded = [
        (
            doc_id,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
            ),
        )
        for doc_id, text in rows
    ]
    offset = 0
    for doc_id, token_ids in sort_rows(
        (doc_id, token_ids.tobytes()) for doc_id, token_ids in encoded
    ):
        yield doc_id, offset, len(token_ids) // 4, token_ids
        offset += len(token_ids) // 4


@given(st.lists(st.integers(1, 500), min_size=2, max_size=8), st.integers(3, 5))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    decodable = (
        candidate
        for candidate in candidates
        if sum(2.0**-bits for bits in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(candidate, sorted(counts, reverse=True)) for candidate in decodable
    )


def test_codes_are_canonical_and_too_many_symbols_are_rejected():
    assert HuffmanCode(np.array([3, 0, 2, 3, 1])).codes.tolist() == [
        0b110,
        0,
        0b10,
        0b111,
        0b0,
    ]
    with pytest.raises(ValueError, match="cannot have codes"):
        compute_code_lengths(np.ones(5, int), 2)


@settings(deadline=None)
@given(st.lists(st.integers(0, 29), min_size=1, max_size=200), st.integers(1, 20))
def test_blocks_decode_independently_from_checkpoints(symbols, block_size):
    counts = np.where(np.bincount(symbols, minlength=30), 2 ** np.arange(30), 0)
    code = HuffmanCode(compute_code_lengths(counts, 18))
    bits, checkpoints = code.encode(np.array(symbols), block_size)
    for block_index, checkpoint in enumerate(checkpoints):
        expected = symbols[block_index * block_size :][:block_size]
        assert (
            code.decode(bits, [checkpoint], block_size)[0, : len(expected)].tolist()
            == expected
        )


def test_edge_case_rows_round_trip_in_order_across_parts_and_frames(spark, tmp_path):
    rng = Random(0)
    alphabet = "   \n\n\t\r\x1c\x85\xa0  \u3000'sdt1.é€日🙂"
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(alphabet, k=40))) for n in range(-500, -100)
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    output_dir = str(tmp_path)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
        write_token_files(
            docs,
            output_dir,
            tokenizer_path,
            2,
            max_bits=10,
            block_tokens=16,
            frame_tokens=500,
        )
    expected = list(reference_token_stream(rows))
    assert rows_of(read_token_files(spark, output_dir)) == expected
    assert spark.read.parquet(f"{output_dir}/parts").count() > 1
    for doc_id in (3, -300, 77):
        actual = rows_of(read_token_files(spark, output_dir, doc_id))
        assert actual == [row for row in expected if row[0] == doc_id]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_symbol_streams_round_trip(spark, tmp_path, rows):
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_files(make_documents(spark, rows), str(tmp_path), tokenizer_path, 2)
    assert rows_of(read_token_files(spark, str(tmp_path))) == list(
        reference_token_stream(rows)
    )


def test_rejects_tokenizer_that_normalizes_text(spark, tmp_path):
    uncased_tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        write_token_files(
            make_documents(spark, []), str(tmp_path), uncased_tokenizer_path, 2
        )


def test_query_checksums_match_reference_tokenizer(spark):
    stream = reference_token_stream(read_sample_rows("documents", "doc_id", "text"))
    expected = [
        (doc_id, offset, size, zlib.crc32(token_ids))
        for doc_id, offset, size, token_ids in stream
    ]
    assert rows_of(queries.token_stream(spark, sample_folder("sf0.001"))) == expected
