import sys
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sitetally.llm import bpe, lexicon, queries
from sitetally.llm.corpus import get_tokenizer_path
from sitetally.llm.merge_replay import MergeReplay
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, sample_folder

BYTE_RANKS = {bytes([value]): value for value in range(256)}
SHORT_TOKENS = [
    "".join(chars).encode()
    for size in (2, 3, 4)
    for chars in product("ab", repeat=size)
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def reference_bpe_encode(word, ranks):
    parts = [bytes([value]) for value in word]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(SHORT_TOKENS), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=24).map(str.encode), max_size=12),
)
def test_merge_replay_matches_reference_for_any_rank_order(tokens, words):
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    actual = MergeReplay(ranks).encode(pa.array(words, pa.binary())).to_pylist()
    assert actual == [reference_bpe_encode(word, ranks) for word in words]


def test_lexicon_cache_eviction_preserves_token_ids():
    byte_lexicon = lexicon.Lexicon(MergeReplay(BYTE_RANKS).encode, known_bytes=60)
    for text in ("one two three two", "two  four\nfive one", "", "one two"):
        assert byte_lexicon.encode(pa.array([text])).to_pylist() == [
            list(text.encode())
        ]


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    ranks = bpe.read_ranks(get_tokenizer_path(name))
    rng = Random(0)
    alphabet = "   \n\n\t\r\x0b\x1c\x85\xa0 \u180e \u200b  \u3000'sdt1.é€Ā日🙂"
    rows = [
        (n, "".join(rng.choices(alphabet, k=40))) for n in range(100, 600)
    ] + edge_case_rows()
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    encoded_df = bpe.encode(docs_df, ranks, docs_df.columns)
    result_df = bpe.decode(encoded_df, ranks, ["doc_id", "n_tokens", "ids"])
    encode = make_reference_encoder(ranks)
    expected = [
        (doc_id, len(encode(text)) // 4, encode(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert rows_of(result_df) == sort_rows(expected)


def test_recent_unicode_letters_and_digits_split_like_tiktoken(spark, ranks):
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [char for char in alnum_chars if not char.isprintable()]
    # "'s" is one token after a letter or a digit, and two after any other character.
    rows = list(
        enumerate(f"{char}'s 1{char}1" for char in recent_chars + alnum_chars[::50])
    )
    encode = make_reference_encoder(ranks)
    result_df = bpe.encode(make_documents(spark, rows), ranks)
    mismatches = [
        doc_id
        for doc_id, ids in rows_of(result_df, "doc_id", "ids")
        if ids != encode(rows[doc_id][1])
    ]
    assert len(mismatches) == 0


def test_empty_input_returns_no_rows_and_missing_byte_ranks_raise(spark, ranks):
    assert (
        bpe.decode(bpe.encode(make_documents(spark, []), ranks), ranks).collect() == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(make_documents(spark, []), {b"a": 0})


def test_round_trip_query_matches_tiktoken_digests_without_shuffle(spark, ranks):
    encode = make_reference_encoder(ranks)
    result_df = queries.bpe_round_trip(spark, sample_folder("sf0.01"))
    assert rows_of(result_df, "doc_id", "ids_sha256", "decoded_sha256") == sort_rows(
        (doc_id, sha256(encode(text)).hexdigest(), sha256(text.encode()).hexdigest())
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    )
    assert "Exchange" not in get_executed_plan(result_df)
