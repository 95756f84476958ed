import math
import re
import tracemalloc
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sitetally.llm import decontamination, queries, queries_sql, suffix_automaton
from sitetally.llm.buffers import flatten
from sitetally.llm.decontamination import (
    DecontaminationConfig,
    compute_benchmark_overlap,
    decontaminate,
)
from sitetally.llm.suffix_automaton import SuffixAutomaton
from sitetally.runtime import materialize
from tests.llm.support import (
    assert_matches_sql,
    make_documents,
    ascii_lower,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows_of, sample_folder


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items, config):
    ngram_index = {}
    for item_id, item_text in items:
        item_words = reference_tokenize(item_text)
        width = min(
            config.match_words, math.ceil(config.item_coverage * len(item_words))
        )
        for start in range(len(item_words) - width + 1 if item_words else 0):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(tuple(item_words[start : start + width]), set()).add(
                item_key
            )
    words = reference_tokenize(text)
    matched_positions = set()
    matched_items = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if item_keys := ngram_index.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_items |= item_keys
    return (
        len(words),
        len(matched_positions),
        sorted(matched_items),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(*flatten(pa.array(items, pa.string())))
    text += "".join(items)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "CURSOR_SPACING", 3)
        _, lengths = automaton.stream(np.frombuffer(text.encode(), np.uint8))
    for end, length in enumerate(lengths, 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in item for item in items)
        ]
        assert length == max(match_lengths, default=0)


def test_automaton_build_peak_memory_is_under_100_bytes_per_token():
    tokens = np.random.default_rng(0).zipf(1.3, 20_000) % 50_000
    tracemalloc.start()
    SuffixAutomaton(tokens, np.arange(0, len(tokens) + 1, 50))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * len(tokens)


@pytest.mark.parametrize(
    "limits",
    [
        DecontaminationConfig(),
        DecontaminationConfig(match_words=5, block_bytes=300),
        DecontaminationConfig(item_coverage=0.5),
    ],
)
def test_overlap_matches_brute_force(spark, limits):
    rng = Random(1)
    items = [(n, " ".join(random_words(rng, rng.randint(3, 25), 3))) for n in range(14)]
    items += [
        (None, "SHORT words"),
        (20, None),
        (21, "?!"),
        (22, "日本語"),
        (22, "日本語"),
        (23, "a"),
    ]
    rows = [
        (100 + n, ", ".join(random_words(rng, rng.randint(0, 80), 4)))
        for n in range(80)
    ]
    rows += [
        (200 + n, f"w3 {text.upper()} {text}") for n, text in items[:14]
    ] + edge_case_rows()
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    result_df = compute_benchmark_overlap(
        docs_df, with_conflicting_columns(make_benchmark(spark, items)), limits
    )
    actual = rows_of(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == sort_rows(
        (doc_id, *reference_contamination(text, items, limits)) for doc_id, text in rows
    )


def test_drops_contaminated_documents_and_removes_matched_spans_from_others(spark):
    passage = " ".join(f"q{n}" for n in range(15))
    filler = "Ü " * 143
    rows = [
        (1, f"{filler}{passage}. {filler}"),
        (2, f"{filler}{passage} {filler[2:]}"),
        (3, None),
    ]
    rows.append((4, passage[: passage.index(" q12")]))
    docs_df = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "n_chars", lit(-1)
    )
    benchmark_df = make_benchmark(spark, [(1, passage)])
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert rows_of(clean_df, "doc_id", "text", "n_chars") == [
        (1, f"{filler}\n. {filler}", 575),
        (*rows[2], -1),
        (*rows[3], -1),
    ]
    longest_matches = rows_of(
        compute_benchmark_overlap(docs_df, benchmark_df), "doc_id", "longest_match"
    )
    assert longest_matches == [(1, 15), (2, 15), (3, 0), (4, 0)]


def test_multi_pass_matches_single_pass_without_materializing_text(
    spark, monkeypatch, without_broadcasts
):
    rng, materialized_dfs = Random(2), []
    words = random_words(rng, 4000)
    benchmark_df = make_benchmark(
        spark, [(n, " ".join(words[n**2 : n**2 + 14])) for n in range(12)]
    )
    texts = [
        " ".join(words),
        " ".join(words[50:]),
        " ".join(words[:200]),
        "clean",
        None,
    ]
    docs_df = make_documents(
        spark, [(doc_id, text) for text in texts for doc_id in (1, 1, None)]
    )
    single_pass_rows = rows_of(decontaminate(docs_df, benchmark_df))

    def materialize_spy(df):
        materialized_dfs.append(df := materialize(df))
        return df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    assert (
        rows_of(
            decontaminate(docs_df, benchmark_df, DecontaminationConfig(block_bytes=400))
        )
        == single_pass_rows
    )
    assert len(single_pass_rows) == 12 and len(materialized_dfs) == 3
    assert not any(words[-1] in str(df.collect()) for df in materialized_dfs)


def test_empty_inputs_produce_no_matches(spark):
    rows, empty_rows = [(1, "a b")], []
    assert (
        rows_of(
            decontaminate(
                make_documents(spark, rows), make_benchmark(spark, empty_rows)
            )
        )
        == rows
    )
    assert (
        rows_of(
            compute_benchmark_overlap(
                make_documents(spark, empty_rows), make_benchmark(spark, rows)
            )
        )
        == empty_rows
    )


def test_contamination_query_matches_sql(spark):
    data_dir = sample_folder("sf0.01")
    assert_matches_sql(
        queries.contamination(spark, data_dir), data_dir, queries_sql.CONTAMINATION
    )
