"""The set of input tables that jobs run on."""

from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from sitetally.sources.folders import Folder, read_parquet_columns
from sitetally.sources.schemas import SCHEMAS, SchemaError, validate_schema, schema_of
from sitetally.sources.task_sizes import (
    tune_task_sizes,
    enable_shuffle_for_large_splits,
)


class Tables:
    """Expose each input table in ``SCHEMAS`` as an attribute, such as ``tables.hits``.

    A table resolves to the DataFrame passed under its name, or else to ``<folder>/<name>.parquet``
    read with its declared schema. A file missing a declared column raises ``SchemaError`` on first
    use, since Spark would read the column as null. Only the tables that a job uses need to exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **dfs: DataFrame
    ) -> None:
        if unknown := sorted(dfs.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = dfs
        self._views: list[int] | None = None
        self._checked_files: set[str] = set()
        self.hits_are_distinct = False
        self.stored_sessions: DataFrame | None = None
        self.stored_visitors: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: "Source") -> Self:
        return source if isinstance(source, cls) else cls(spark, str(source))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no table called {name}")
        df = self._given.get(name)
        if df is None:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
            if first_use := name not in self._checked_files:
                self._check_columns(name, df)
            if name == "hits":
                df = tune_task_sizes(df)
                if first_use:
                    enable_shuffle_for_large_splits(df)
        elif name == "hits":
            df = tune_task_sizes(df)
        if self._views is None or "view_id" not in df.columns:
            return df
        view_filter = col("view_id").isin(self._views)
        if name != "ad_stats":
            return df.where(view_filter)
        # A correction can move a line to another view, so filter all its versions by the latest.
        latest = df.groupBy("stat_id").agg(
            max_by("view_id", "loaded_at").alias("view_id")
        )
        return df.join(latest.where(view_filter), "stat_id", "left_semi").select(
            df.columns
        )

    def has(self, name: str) -> bool:
        if name in self._given or self._folder is None:
            return name in self._given
        return Folder(self.spark, self._folder).has(f"{name}.parquet")

    def checked(self, name: str) -> DataFrame:
        """Return the table after validating its actual schema against the declared one."""
        override = self._given.get(name)
        raw_df = (
            self.spark.read.parquet(self._path(name)) if override is None else override
        )
        validate_schema(name, raw_df.schema)
        return getattr(self, name).select(schema_of(name).names)

    def replacing(self, **overrides: DataFrame) -> Self:
        """Return a copy with the given tables replaced. Replacing hits drops stored summaries."""
        tables = type(self)(self.spark, self._folder, **{**self._given, **overrides})
        tables._views, tables._checked_files = self._views, self._checked_files
        if "hits" not in overrides:
            tables.hits_are_distinct = self.hits_are_distinct
            tables.stored_sessions = self.stored_sessions
            tables.stored_visitors = self.stored_visitors
        return tables

    def with_distinct_hits(self, hits: DataFrame) -> Self:
        """Return a copy that uses ``HitStore`` rows, so sessionization skips deduplication."""
        enable_shuffle_for_large_splits(tune_task_sizes(hits))
        tables = self.replacing(hits=hits)
        tables.hits_are_distinct = True
        return tables

    def with_sessions(self, sessions: DataFrame) -> Self:
        """Return a copy whose jobs read ``sessions`` instead of recomputing them from the hits.

        The sessions come from a ``SessionStore`` loaded with ``brand_hits``, so they reflect each
        view's KPI goal and path exclusion as of load time.
        """
        if missing := {"excluded", "reached_kpi"} - set(sessions.columns):
            raise SchemaError(
                f"the stored sessions lack {' and '.join(sorted(missing))}"
            )
        tables = self.replacing()
        tables.stored_sessions = sessions
        return tables

    def with_visitors(self, visitors: DataFrame) -> Self:
        """Return a copy that identifies new users from ``VisitorStore`` rows, not earlier hits."""
        tables = self.replacing()
        tables.stored_visitors = visitors
        return tables

    def for_brands(self, labels: Iterable[str] | None) -> Self:
        """Return a copy filtered to the views with these brand labels; ``None`` keeps all views."""
        if labels is None:
            return self
        views = self.brands.where(col("brand").isin(list(labels))).select("view_id")
        return self.for_views(view_id for (view_id,) in views.collect())

    def for_views(self, view_ids: Iterable[int]) -> Self:
        """Return a copy that filters tables by ``view_ids``, so scans skip other views' files."""
        tables = self.replacing()
        tables._views = list(view_ids)
        return tables

    def _check_columns(self, name: str, df: DataFrame) -> None:
        """Check one file's footer, and run full validation (a Spark job) if columns are missing."""
        file_columns = read_parquet_columns(df)
        if file_columns is not None and not set(df.columns) <= file_columns:
            validate_schema(name, self.spark.read.parquet(self._path(name)).schema)
        self._checked_files.add(name)

    def _path(self, name: str) -> str:
        if self._folder is None:
            raise ValueError(
                f"the table {name} was not given, and there is no folder to read"
            )
        return f"{self._folder}/{name}.parquet"


# A job's input: a folder of Parquet tables, or a Tables instance built by the caller.
Source = str | Tables
