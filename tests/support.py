"""Helpers for building small test inputs and comparing results. All rows are synthetic."""

import math
import os
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import count

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sitetally.sources.schemas import SCHEMAS, schema_of
from sitetally.sources.tables import Tables

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

_ids = count(1)


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def at(text: str) -> datetime:
    """Parse a string such as ``10-05 09:30`` as a timestamp in 2017."""
    return datetime.fromisoformat(f"2017-{text}")


def hit(visitor_id: int | None, ts: str, path: str | None = "/", **fields) -> dict:
    """Build a pageview hit in view 1 with no ingestion delay, unless overridden by ``fields``."""
    received_ts = fields.pop("received", ts)
    return {
        "hit_id": next(_ids),
        "view_id": 1,
        "visitor_id": visitor_id,
        "ts": at(ts),
        "received_ts": at(received_ts),
        "hit_type": "pageview",
        "page_path": path,
        **fields,
    }


def goal(visitor_id: int, ts: str, goal_no: int | None = 16, **fields) -> dict:
    return hit(visitor_id, ts, hit_type="goal", goal_no=goal_no, **fields)


def brand(view_id: int = 1, **fields) -> dict:
    return {
        "view_id": view_id,
        "brand": f"site {view_id}",
        "brand_name": f"Brand {view_id}",
        "kpi_goal": 16,
        "use_indication": False,
        "add_referrals": False,
        **fields,
    }


def extract(
    medium: str | None, sessions: int, users: int | None = None, **fields
) -> dict:
    return {
        "row_id": next(_ids),
        "view_id": 1,
        "year_month": "201701",
        "min_depth": 0,
        "device": "desktop",
        "source": "a",
        "medium": medium,
        "sessions": sessions,
        "users": users,
        **fields,
    }


def arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema_of(table)))


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), schema_of(table))


def make_tables(spark: SparkSession, **rows: Iterable[dict]) -> Tables:
    """Build tables from ``rows``. Omitted tables are empty, except for one default brand."""
    rows.setdefault("brands", [brand()])
    return Tables(
        spark, **{name: make_df(spark, name, rows.get(name, [])) for name in SCHEMAS}
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> list:
        key_parts = [
            (isinstance(value, float), value is not None, value) for value in row
        ]
        return sorted(key_parts, key=lambda part: part[0])

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], rel_tol=1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            (
                math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB and return the result schema, using Spark type names, and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        spark_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert (
        result.dtypes == expected_dtypes
    ), f"found {result.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(result.collect(), expected_rows)
