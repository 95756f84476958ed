"""CSV reading and writing with lossless round trips.

Null is written as an empty field and an empty string as ``""``. Quotes are doubled per RFC 4180 for
spreadsheet compatibility. Leading and trailing spaces, backslashes and line breaks are preserved.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from sitetally.sources.folders import Folder

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_PARTITION_KEY = "name"


def with_display_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename the columns that have a display name."""
    return df.toDF(*(headers.get(name, name) for name in df.columns))


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str],
    partition_col: str | None = None,
) -> None:
    """Write a new folder of CSV files with display headers.

    If ``partition_col`` is given, the output is partitioned by that column into ``name=<value>``
    subfolders, whose files still contain every column.
    """
    if entries := Folder(df.sparkSession, path).names():
        raise FileExistsError(f"{path} is in use: it holds {entries[0]}")
    keys = [CSV_PARTITION_KEY] if partition_col else []
    (
        with_display_headers(
            df.withColumns({key: col(partition_col) for key in keys}), headers
        )
        .hint("rebalance", *keys)
        .write.options(**CSV_OPTIONS)
        .partitionBy(keys)
        .csv(path, mode="append")
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads "" as null by default. A nullValue sentinel that matches no field prevents this.
    return spark.read.options(**CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    headers: Mapping[str, str],
) -> DataFrame:
    """Read ``write_csv`` output with ``schema``, failing on mismatched headers."""
    display_fields = [
        StructField(headers.get(field.name, field.name), field.dataType)
        for field in schema
    ]
    return (
        csv_reader(spark)
        .schema(StructType(display_fields))
        .csv(paths, recursiveFileLookup=True, enforceSchema=False, mode="FAILFAST")
        .toDF(*schema.names)
    )
