"""Helpers for reading corpus tables, selecting the holdout fold and filtering documents."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    lit,
    struct,
    to_json,
    xxhash64,
)

from sitetally.llm.bitmap_rank import with_row_numbers
from sitetally.operators.joins import broadcast_if_small
from sitetally.runtime import materialize


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(n_folds: int) -> Column:
    """Check whether a row is in the holdout fold. Rows with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def filter_documents(
    docs: DataFrame,
    filter_fn: Callable[[DataFrame], DataFrame],
    nulls_last: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` that ``filter_fn`` marks as ``kept``, with all their columns.

    Each row needs its own decision, so if any ids are null or duplicated, ``filter_fn`` receives
    row numbers as surrogate keys. These follow id order, with nulls first unless ``nulls_last``.
    The anti join uses only the dropped ids, so documents with unique ids are not shuffled as long
    as the dropped set is small enough to broadcast.
    """
    keyed = docs.select(struct("*").alias("row"), col("doc_id").alias("number"))
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_ids < n_rows:
        sort_keys = {
            "is_last": col("number").isNull() == nulls_last,
            "doc_id": col("number"),
            "lot": xxhash64(to_json("row")),
        }
        keyed = with_row_numbers(keyed.withColumns(sort_keys), list(sort_keys))
    decisions = filter_fn(keyed.select(col("number").alias("doc_id"), "row.text"))
    dropped_ids = materialize(
        decisions.where(~col("kept")).select(col("doc_id").alias("number"))
    )
    return keyed.join(broadcast_if_small(dropped_ids), "number", "left_anti").select(
        "row.*"
    )
