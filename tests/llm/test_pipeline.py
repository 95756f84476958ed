import re
from itertools import combinations, groupby

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from sitetally.llm import bpe, queries
from sitetally.llm.corpus import held_out, read_table, get_tokenizer_path
from sitetally.llm.quality import fit_quality_model
from sitetally.runtime import materialize
from tests.llm.support import (
    make_documents,
    ascii_lower,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import reference_tokenize
from tests.llm.test_near_dedup import reference_connected_components, shingles
from tests.llm.test_quality import reference_score
from tests.support import sort_rows, rows_of, sample_folder

JUNK, COPIED, COPY, ORIGINAL, NEAR_COPY, LEAK, CLEAN = range(9001, 9008)


def make_synthetic_rows():
    """Build synthetic documents from high-quality ones, reversing word order to avoid matches."""
    good_ids = {
        doc_id
        for doc_id, quality in read_sample_rows("labels", "doc_id", "quality")
        if quality
    }
    texts = {
        text
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        if doc_id in good_ids
    }
    by_length = {len(text) // 300: text for text in sorted(texts) if len(text) > 1500}
    a, b, c, d, e = (
        " ".join(text.split()[:250][::-1]) for text in list(by_length.values())[:5]
    )
    passage = max((text for (text,) in read_sample_rows("benchmark", "text")), key=len)
    return [
        (JUNK, a.replace(" ", "$$$ ")),
        (COPIED, b),
        (COPY, b),
        (ORIGINAL, c),
        (NEAR_COPY, f"{c} and the"),
        (LEAK, f"{d}\n{passage}"),
        (CLEAN, e),
    ]


def test_each_stage_drops_expected_documents_and_preserves_schema(spark):
    edge_cases = [
        (doc_id if doc_id is None else -1 - doc_id, text)
        for doc_id, text in edge_case_rows()
    ]
    rows = (
        read_sample_rows("documents", "doc_id", "text")
        + make_synthetic_rows()
        + edge_cases
    )
    docs = with_conflicting_columns(make_documents(spark, rows))
    input_dtypes = docs.dtypes
    remaining_ids = {doc_id for doc_id, _ in make_synthetic_rows()}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_folder("sf0.001")))
        dropped_by_stage.append(
            remaining_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
        remaining_ids -= dropped_by_stage[-1]
    assert dropped_by_stage == [{JUNK}, {COPIED}, {NEAR_COPY}, {LEAK}, set()]
    assert docs.where("NOT round_trip").isEmpty()


@pytest.mark.parametrize("size", [0, 40])
def test_pipeline_token_ids_round_trip(spark, tmp_path, size):
    for name in ("documents", "labels", "benchmark"):
        df = read_table(spark, sample_folder("sf0.001"), name)
        df.limit(size).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert size // 2 <= len(rows) <= size
    assert all(row.round_trip and len(row.ids) == 4 * row.n_tokens for row in rows)


LONG_TEXT = " ".join(f"w{n}" for n in range(100))
DUPLICATE_ID_ROWS = [
    (None, "same"),
    (None, "same"),
    (5, "same"),
    (1, "unique one"),
    (1, "same"),
    (2, "x a"),
    (2, "x b"),
]
DISTINCT_ROWS = [(1, "unique one"), (2, "x a"), (2, "x b")]
BLANK_ROWS = [(7, None), (8, ""), (8, ""), (9, " ")]
NEAR_DUPLICATE_ROWS = [
    (None, LONG_TEXT),
    (11, f"{LONG_TEXT} a"),
    (11, f"{LONG_TEXT} a"),
    (12, f"{LONG_TEXT} b"),
    (None, "alone"),
]
EDGE_CASE_ROWS = DUPLICATE_ID_ROWS + BLANK_ROWS + NEAR_DUPLICATE_ROWS
EXPECTED_ROWS_BY_STAGE = {
    "quality": DUPLICATE_ID_ROWS + NEAR_DUPLICATE_ROWS,
    "exact_dedup": [
        (5, "same"),
        *DISTINCT_ROWS,
        (8, ""),
        (9, " "),
        *set(NEAR_DUPLICATE_ROWS),
    ],
    "near_dedup": [
        (1, "same"),
        *DISTINCT_ROWS,
        *BLANK_ROWS,
        (11, f"{LONG_TEXT} a"),
        (None, "alone"),
    ],
    "decontamination": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_each_stage_filters_edge_cases_per_row(
    spark, tmp_path, without_broadcasts, name
):
    for table, num_rows in {"labels": 0, "benchmark": 5}.items():
        df = read_table(spark, sample_folder("sf0.001"), table).limit(num_rows)
        df.write.parquet(f"{tmp_path}/{table}.parquet")
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS)
    ).withColumnRenamed("word", "number")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result.dtypes == docs.dtypes and "Broadcast" not in get_executed_plan(result)
    assert rows_of(result, "doc_id", "text") == sort_rows(EXPECTED_ROWS_BY_STAGE[name])


def test_encodes_all_edge_case_rows_with_no_tokens_for_empty_text(spark):
    docs = with_conflicting_columns(make_documents(spark, [*BLANK_ROWS, (None, "a")]))
    encoded = corpus_pipeline.encode_tokens(spark, docs, sample_folder("sf0.001"))
    assert rows_of(encoded, "doc_id", "n_tokens") == [
        (None, 1),
        (7, 0),
        (8, 0),
        (8, 0),
        (9, 1),
    ]


def reference_decontaminate(text: str, ngrams: set[tuple]) -> str | None:
    matches = list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
    words = [match[0] for match in matches]
    contaminated = set()
    for ngram_size in set(map(len, ngrams)):
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                contaminated.update(range(start, start + ngram_size))
    for is_contaminated, (*span,) in groupby(
        reversed(range(len(words))), contaminated.__contains__
    ):
        if is_contaminated:
            text = (
                f"{text[: matches[span[-1]].start()]}\n{text[matches[span[0]].end() :]}"
            )
    return None if contaminated and 20 * len(contaminated) >= len(words) else text


def test_pipeline_token_ids_match_python_reference(spark):
    data_dir = sample_folder("sf0.01")
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.where(~held_out(queries.QUALITY_FOLDS)))
    rows = sorted(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    high_quality = [row for row in rows if reference_score(model, row[1]) >= 0.3]
    exact_deduped = {
        ascii_lower(text): (doc_id, text) for doc_id, text in high_quality
    }.values()

    pairs = combinations(
        [(doc_id, shingles(text, 5)) for doc_id, text in exact_deduped], 2
    )
    edges = (
        (n, m) for (n, a), (m, b) in pairs if 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    component_ids = reference_connected_components(edges)
    near_deduped = [
        (doc_id, text)
        for doc_id, text in exact_deduped
        if component_ids.get(doc_id, doc_id) == doc_id
    ]

    benchmark_words = [
        reference_tokenize(text)
        for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    ngrams = {
        tuple(words[i : i + 13])
        for words in benchmark_words
        for i in range(max(len(words) - 12, 1))
    }
    decontaminated = [
        (doc_id, cleaned)
        for doc_id, text in near_deduped
        if (cleaned := reference_decontaminate(text, ngrams))
    ]
    assert (
        len(rows)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )

    ranks = bpe.read_ranks(get_tokenizer_path(queries.BYTE_RANKS))
    encoder = tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = [
        (doc_id, np.array(encoder.encode_ordinary(text), "<u4").tobytes())
        for doc_id, text in decontaminated
    ]
    assert rows_of(corpus_pipeline.run(spark, data_dir), "doc_id", "ids") == sorted(
        expected
    )
