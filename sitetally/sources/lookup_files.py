"""Load the manually maintained CSV lookups: brand index, campaign lookup and page catalog."""

import csv
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    lower,
    raise_error,
    substring_index,
)

from sitetally.runtime import materialize
from sitetally.sources.csv_files import csv_reader
from sitetally.sources.schemas import SchemaError

# Map each output column to its position or header name in the source file.
BRAND_INDEX_COLUMNS = {"brand": 0, "view_id": 1, "brand_name": 2}
INDICATION_COLUMNS = {"campaign": "Campaign Name", "indication": "Indication"}
CATALOG_COLUMNS = {"clean_url": "Clean URLs", "title": "Title"}

# Default view settings, as SQL expressions.
DEFAULT_SETTINGS = {
    "kpi_goal": "16",
    "use_indication": "false",
    "exclude_path": "string(null)",
    "add_referrals": "false",
}

_log = logging.getLogger(__name__)


def read_brand_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the first three columns as label, view id and display name, ignoring header names."""
    index_df = _read_columns(spark, path, BRAND_INDEX_COLUMNS)
    return index_df.withColumn("view_id", col("view_id").cast("long"))


def brand_index_from_maps(
    spark: SparkSession,
    view_ids: Mapping[str, int | str] | DataFrame,
    brand_names: Mapping[str, str] | DataFrame,
) -> DataFrame:
    """Build the brand index from label-to-id and label-to-name maps (dicts or two-column tables).

    Every label in ``brand_names`` must have a view id; otherwise evaluating the result fails.
    """

    def to_dataframe(mapping: Mapping | DataFrame, value_column: str) -> DataFrame:
        if not isinstance(mapping, DataFrame):
            rows = [(label, str(value)) for label, value in mapping.items()]
            mapping = spark.createDataFrame(rows, "label string, value string")
        return mapping.toDF("brand", value_column)

    missing_id_error = raise_error(concat(lit("no view id for "), "brand"))
    return (
        to_dataframe(brand_names, "brand_name")
        .join(to_dataframe(view_ids, "view_id"), "brand", "left")
        .withColumn("view_id", coalesce(col("view_id").cast("long"), missing_id_error))
        .select(*BRAND_INDEX_COLUMNS)
    )


def with_default_settings(index_df: DataFrame) -> DataFrame:
    """Build a ``brands`` table by adding the default settings to every view in a brand index."""
    return index_df.withColumns(
        {name: expr(value) for name, value in DEFAULT_SETTINGS.items()}
    )


def with_known_settings(index_df: DataFrame, brands_df: DataFrame) -> DataFrame:
    """Build a ``brands`` table by joining existing settings on ``view_id``, regardless of label.

    The ``settings`` column is ``kept`` for views found in ``brands_df`` and ``default`` otherwise.
    """
    settings_df = brands_df.select(
        "view_id", *DEFAULT_SETTINGS, lit("kept").alias("settings")
    )
    defaults = {**DEFAULT_SETTINGS, "settings": "'default'"}
    filled_columns = {
        name: coalesce(name, expr(value)) for name, value in defaults.items()
    }
    return (
        index_df.distinct()
        .join(settings_df, "view_id", "left")
        .withColumns(filled_columns)
    )


def load_brand_index(spark: SparkSession, path: str, brands_df: DataFrame) -> DataFrame:
    """Load a brand index with existing settings, logging views that fall back to the defaults."""
    index_df = materialize(
        with_known_settings(read_brand_index(spark, path), brands_df)
    )
    for view in (
        index_df.where(col("settings") == "default").orderBy("view_id").collect()
    ):
        _log.warning(
            "view %s (%s) is new and gets the default settings",
            view.view_id,
            view.brand,
        )
    return index_df


def read_indications(spark: SparkSession, path: str) -> DataFrame:
    """Read the campaign-to-indication lookup and lowercase the campaign names."""
    lookup_df = _read_columns(spark, path, INDICATION_COLUMNS)
    return lookup_df.withColumn("campaign", lower("campaign"))


def read_page_catalog(
    spark: SparkSession, folder: str, brand_name: str | None = None
) -> DataFrame:
    """Read the ``<folder>/brand_name=<name>/`` partitions, pruned to ``brand_name`` if given."""
    brand_col = coalesce("brand_name", lit(""))
    partition_filter = None if brand_name is None else brand_col == brand_name
    catalog_df = _read_columns(
        spark, folder, CATALOG_COLUMNS, ("brand_name",), partition_filter
    )
    return catalog_df.withColumn("brand_name", brand_col)


def _read_columns(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, int | str],
    partition_keys: tuple[str, ...] = (),
    partition_filter: Column | None = None,
) -> DataFrame:
    """Read ``columns`` as strings from CSV files that may differ in column order and line ending.

    Spark would apply one file's header to all files, so they are read in groups by header.
    """
    file_path = col("_metadata.file_path")
    partition_filter = lit(True) if partition_filter is None else partition_filter
    header_groups = (
        spark.read.schema(_string_schema_ddl("value", *partition_keys))
        .text(path, wholetext=True)
        .where(partition_filter)
        .groupBy(substring_index("value", "\n", 1))
        .agg(collect_list(file_path))
        .collect()
    )
    dfs = []
    for first_line, files in header_groups:
        header = next(csv.reader([first_line.removeprefix("\N{BYTE ORDER MARK}")]))
        fields = [f"field{position}" for position in range(len(header))]
        indices = {
            name: _resolve_column_index(ref, header, files[0])
            for name, ref in columns.items()
        }
        dfs.append(
            csv_reader(spark)
            .schema(_string_schema_ddl(*fields, *partition_keys))
            .csv(path, lineSep="\r\n" if first_line.endswith("\r") else "\n")
            .where(partition_filter & file_path.isin(files))
            .select(
                *partition_keys,
                *(col(fields[i]).alias(name) for name, i in indices.items()),
            )
        )
    if not dfs:
        return spark.createDataFrame([], _string_schema_ddl(*partition_keys, *columns))
    return reduce(DataFrame.unionByName, dfs)


def _resolve_column_index(column_ref: int | str, header: list[str], path: str) -> int:
    if isinstance(column_ref, int):
        if column_ref >= len(header):
            raise SchemaError(
                f"{path} needs {column_ref + 1} columns but has only {header}"
            )
        return column_ref
    if column_ref not in header:
        raise SchemaError(
            f"{path} lacks the column {column_ref!r}; its header is {header}"
        )
    return header.index(column_ref)


def _string_schema_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)
