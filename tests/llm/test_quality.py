import math

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col, concat_ws, when

from sitetally.llm import queries
from sitetally.llm.corpus import held_out, read_table
from sitetally.llm.quality import fit_quality_model
from sitetally.llm.sampling import bounded_sample
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of, sample_folder


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_held_out_documents_are_ranked_and_calibrated(spark):
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.1"))
    rows = (
        queries.quality_scores(spark, sample_folder("sf0.1"))
        .where("held_out")
        .collect()
    )
    rows = [
        (labels[row.doc_id], row.score, row.predicted)
        for row in rows
        if row.doc_id in labels
    ]
    y_true, y_score, y_pred = np.array(rows).T
    assert (y_score[y_true == 1][:, None] > y_score[y_true == 0]).mean() > 0.98
    assert y_pred[y_true == 1].mean() > 0.99 and y_pred[y_true == 0].mean() < 0.15
    assert abs(y_score.mean() - y_true.mean()) < 0.02


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    data_dir = sample_folder("sf0.001")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(held_out(5), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, data_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        rows_of(queries.quality_scores(spark, path))
        for path in (data_dir, str(tmp_path))
    )
    assert before == after


def test_dictionaries_exclude_boilerplate_shared_by_both_classes(spark):
    data_dir = sample_folder("sf0.001")
    labels = read_table(spark, data_dir, "labels")
    boilerplate = (
        "A made-up notice, which every bad text and only a few good ones end with."
    )
    has_boilerplate = (col("quality") == 0) | (col("doc_id") % 10 == 0)
    text = concat_ws("\n", "text", when(has_boilerplate, boilerplate))
    docs = (
        read_table(spark, data_dir, "documents")
        .join(labels, "doc_id")
        .withColumn("text", text)
    )
    assert not any(
        b"made-up" in dictionary
        for dictionary in fit_quality_model(docs, labels).dictionaries
    )


def reference_score(model, text: str | None) -> float:
    if not (data := (text or "").encode()).strip():
        return 0.0
    num_chunks = math.ceil(len(data) / 1024)
    chunks = [
        data[len(data) * i // num_chunks : len(data) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]

    def compressed_size(dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            3, zstd_dict, write_content_size=False, write_dict_id=False
        )
        frames = [compressor.compress(chunk) for chunk in chunks]
        decompressor = zstandard.ZstdDecompressor(zstd_dict)
        assert (
            b"".join(decompressor.decompress(frame, 1024) for frame in frames) == data
        )
        return sum(map(len, frames))

    good_size, bad_size = map(compressed_size, model.dictionaries)
    intercept, difference_weight, ratio_weight = model.weights
    difference = (bad_size - good_size) / (bad_size + good_size)
    log_ratio = math.log(max(good_size, bad_size) / (len(data) + 9))
    return 1 / (
        1
        + math.exp(
            -intercept - difference_weight * difference - ratio_weight * log_ratio
        )
    )


def test_scores_match_full_text_compression_reference(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    labels = read_table(spark, sample_folder("sf0.001"), "labels")
    model = fit_quality_model(make_documents(spark, rows), labels)
    expected = [
        (doc_id, reference_score(model, text))
        for doc_id, text in rows + edge_case_rows()
    ]
    assert_same_rows(
        model.score(make_documents(spark, rows + edge_case_rows())).collect(), expected
    )


@pytest.mark.parametrize("bad_bytes", [0, 5, 700, 3999, 4200])
def test_imbalanced_classes_get_equal_size_dictionaries(spark, bad_bytes):
    labels = [row for row in read_sample_rows("labels", "doc_id", "quality") if row[1]]
    spam_text = " ".join(f"BUY{n}$$$" for n in range(999))[:bad_bytes]
    docs = make_documents(
        spark, [*read_sample_rows("documents", "doc_id", "text"), (-1, spam_text)]
    )
    good_dict, bad_dict = fit_quality_model(
        docs, make_labels(spark, [*labels, (-1, 0)])
    ).dictionaries
    assert len(good_dict) == len(bad_dict)
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in (good_dict, bad_dict)
    )


def test_fits_and_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows()))
    labels = [
        *((n, n % 2) for n in range(12)),
        (4, 1),
        (4, 1),
        (None, 1),
        (5, None),
        (6, 7),
    ]
    model = fit_quality_model(docs, make_labels(spark, labels))
    scores = rows_of(model.score(docs))
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[blank_id] for blank_id in range(3)] == [0, 0, 0]
    filtered = model.keep_good(docs, threshold=0)
    assert filtered.dtypes == docs.dtypes and rows_of(filtered) == rows_of(docs)
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "share"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, share):
    docs = make_documents(spark, [(1, "one"), (2, "two"), (3, None)])
    scores = fit_quality_model(docs, make_labels(spark, labels)).score(docs)
    assert_same_rows(scores.collect(), [(1, share), (2, share), (3, 0.0)])


def test_bounded_sample_returns_whole_rows_within_row_and_byte_limits(spark):
    docs = make_documents(
        spark, [(n % 50, "x" * 10) for n in range(500)] + [(99, "y" * 500)]
    )
    assert bounded_sample(docs, "text", 7, 10_000).count() == 7
    assert rows_of(bounded_sample(docs, "text", 100, 35), "text") == [("x" * 10,)] * 3
