"""Small test corpora and shared helpers. All text generated here is synthetic."""

import re
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "Same Words Twice",
    "same words twice",
    "It's  spaced   oddly ,\n\n\nwe'll see  \n",
    "Ünïcödé ẞ İ 日本語 🙂  wide  \u3000 spaces \x85 \x1c\x00 end",
    "<|endoftext|> ▁ is plain text",
    "x" * 3000,
    "many short words " * 20_000,
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row score ids digest content kept component tile signature address entry n_bytes spans"
    " word held_out quality lot c0 n_tokens n_words tree place leaf rank group windows a.b"
).split()


def make_partitioned_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str, num_partitions: int = 3
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return make_partitioned_df(spark, rows, "doc_id long, text string", num_partitions)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (3, "another text"),
        (None, "no id at all"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def random_words(rng: Random, count: int, vocab_size: int = 100_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
