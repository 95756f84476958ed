"""Parse the ad server's CSV exports: a preamble, a header whose columns vary, and data lines.

A file's export time is its modification time, unless it is stored under a *timestamped name*,
``<time>@<name>`` with both parts percent-encoded. That form survives copying and supports any file
name: Spark cannot read a file whose stored name starts with ``_`` or ``.`` or contains a colon.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    url_decode,
    url_encode,
    when,
)

from sitetally.functions.text import is_digits
from sitetally.functions.times import from_instant
from sitetally.runtime import materialize
from sitetally.sources.inventory import list_files, read_texts

# Export layout: the number of lines before the header, and the two required columns.
PREAMBLE_LINES = 9
ID_HEADER = "Placement ID"
NAME_HEADER = "Placement"

# Matches one field, either quoted (inner quotes doubled) or unquoted, and its trailing comma.
# Possessive quantifiers keep long fields from overflowing the regex engine's stack.
CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'

TIMESTAMPED_NAME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d%20\d\d%3A\d\d%3A[\d.]+)@((?:[\w.-]|%[0-9A-F]{2})++)$"
)
# Columns that uniquely identify an export.
EXPORT_KEY_COLUMNS = ("file_name", "exported_at")


@dataclass(frozen=True)
class ParsedExports:
    """All files and the valid files' non-blank data lines. Invalid rows have a ``reason``."""

    files: DataFrame
    lines: DataFrame

    def stored(self) -> Self:
        """Return a copy with ``lines`` materialized, to avoid reparsing them for each result."""
        return type(self)(self.files, materialize(self.lines))

    @property
    def placements(self) -> DataFrame:
        valid_df = self.lines.where(col("reason").isNull())
        return valid_df.select(
            *EXPORT_KEY_COLUMNS, "line_no", "placement_id", "placement"
        )

    @property
    def quarantine(self) -> DataFrame:
        return self.lines.dropna(subset="reason").select(
            "file_name", "line_no", "line", "reason"
        )

    @property
    def rejected(self) -> DataFrame:
        return self.files.dropna(subset="reason").select("file_name", "reason")

    @property
    def outcomes(self) -> DataFrame:
        """One row per file, with its valid and invalid line counts and any rejection ``reason``."""
        lines_df = self.lines.select(
            *EXPORT_KEY_COLUMNS, col("reason").isNull().alias("good")
        )
        return (
            self.files.unionByName(lines_df, allowMissingColumns=True)
            .groupBy(*EXPORT_KEY_COLUMNS)
            .agg(
                count_if("good").alias("good_lines"),
                count_if(~col("good")).alias("bad_lines"),
                F.max("reason").alias("reason"),
            )
        )


def encode_timestamped_name(file_name: Column, exported_at: Column) -> Column:
    encoded = concat_ws(
        "@", url_encode(exported_at.cast("string")), url_encode(file_name)
    )
    return replace(replace(encoded, lit("+"), lit("%20")), lit("*"), lit("%2A"))


def read_exports(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the exports listed in a materialized file inventory.

    Adds the columns ``file_name``, ``exported_at``, ``file_text`` and ``fault``.
    """
    stored_name = col("stored_name")
    timestamp, name = (
        url_decode(regexp_extract(stored_name, TIMESTAMPED_NAME_PATTERN, group))
        for group in (1, 2)
    )
    timestamp = timestamp.try_cast("timestamp_ntz")
    texts_df = read_texts(files_df, folder).withColumnRenamed("text", "file_text")
    return texts_df.withColumns(
        {
            "file_name": when(timestamp.isNull(), stored_name).otherwise(name),
            "exported_at": coalesce(timestamp, from_instant(col("changed"))),
        }
    )


def parse_exports(
    files_df: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> ParsedExports:
    """Split each ``file_text`` into lines and fields. A file with a ``fault`` is rejected."""
    read_error = col("fault") if "fault" in files_df.columns else lit(None)
    files_df = (
        files_df.withColumn("lines", split("file_text", r"\r?\n"))
        .withColumn(
            "header",
            transform(_split_csv_fields(get("lines", preamble_lines)), _unquote_field),
        )
        .withColumns(
            {
                "width": size("header"),
                "id_at": array_position("header", ID_HEADER).cast("int") - 1,
                "name_at": array_position("header", NAME_HEADER).cast("int") - 1,
            }
        )
    )
    file_error = (
        when(read_error.isNotNull(), read_error)
        .when(col("header").isNull() | (col("header") == array(lit(""))), "no header")
        .when(col("id_at") < 0, f"no {ID_HEADER} column")
        .when(col("name_at") < 0, f"no {NAME_HEADER} column")
    )

    lines_df = (
        files_df.where(file_error.isNull())
        .select(
            *EXPORT_KEY_COLUMNS,
            "width",
            "id_at",
            "name_at",
            posexplode("lines").alias("at", "line"),
        )
        .where((col("at") > preamble_lines) & (trim("line") != ""))
        # File sizes are skewed, so rebalance before the expensive field splitting.
        .hint("rebalance")
        .withColumns(
            {
                "line_no": col("at").cast("long") + 1,
                "fields": _split_csv_fields(col("line")),
            }
        )
        .withColumn("placement_id", _unquote_field(get("fields", "id_at")))
    )
    line_error = (
        when(array_join("fields", ",") != col("line"), "broken quoting")
        .when(size("fields") != col("width"), "wrong number of fields")
        .when(~is_digits("placement_id"), "id is not a number")
    )
    name = nullif(_unquote_field(get("fields", "name_at")), lit(""))
    # Unpacking a struct keeps the optimizer from reparsing each line for downstream filters.
    parsed_line = struct(
        "placement_id", name.alias("placement"), line_error.alias("reason")
    )
    return ParsedExports(
        files_df.select(*EXPORT_KEY_COLUMNS, file_error.alias("reason")),
        lines_df.select(
            *EXPORT_KEY_COLUMNS, "line_no", "line", inline(array(parsed_line))
        ),
    )


def load_export_folder(spark: SparkSession, folder: str, errors_path: str) -> DataFrame:
    """Load the valid placements from a folder of exports.

    Invalid files and lines go to new ``rejected`` and ``quarantine`` tables under ``errors_path``.
    """
    exports_df = read_exports(materialize(list_files(spark, folder)), folder)
    parsed = parse_exports(materialize(exports_df)).stored()
    parsed.rejected.write.parquet(f"{errors_path}/rejected")
    parsed.quarantine.write.parquet(f"{errors_path}/quarantine")
    return parsed.placements.drop("exported_at")


def _split_csv_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
