"""List a folder's files as a DataFrame, so they can be selected with a join, not a Python list.

Spark's readers silently skip empty and hidden files, and cannot open a file with a colon in its
name. The inventory includes those files too, so every file can be accounted for.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    col,
    conv,
    getbit,
    lit,
    pmod,
    replace,
    shiftright,
    substring,
    unix_micros,
    url_decode,
    when,
)

from sitetally.sources.folders import Folder

UNREADABLE_NAME_PATTERN = r"^[_.]|:|\._COPYING_$"
UNREADABLE_CONTENT = "unreadable content"
# Matches the size of the bitmaps built by Spark's bitmap_construct_agg.
BITMAP_BITS = 1 << 15


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's entries by ``stored_name``, without opening any file.

    Size (``n_bytes``) and modification time (``changed``) are set only for files with content.
    Subfolders are listed like empty files.
    """
    entries_df = (
        Folder(spark, folder).entries().withColumnRenamed("name", "stored_name")
    )
    binary_df = spark.read.format("binaryFile").load(folder)
    metadata_df = binary_df.select(
        *_file_metadata_columns(), col("_metadata.file_size").alias("n_bytes")
    )
    return entries_df.join(metadata_df, "stored_name", "left")


def read_texts(files_df: DataFrame, folder: str) -> DataFrame:
    """Add each file's ``text`` to the given inventory rows, or a ``fault`` if it is unreadable.

    Both are null for an empty file. ``files_df`` is evaluated twice, so materialize it first.
    """
    reader = files_df.sparkSession.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    texts_df = reader.text(folder, wholetext=True).select(
        *_file_metadata_columns(), "value"
    )
    has_bad_name = col("stored_name").rlike(UNREADABLE_NAME_PATTERN)
    candidates_df = texts_df.where(
        ~has_bad_name & _build_file_prefilter(files_df)
    ).drop("changed")
    read_failed = col("value").isNull() & (col("n_bytes") > 0)
    error = when(has_bad_name, "unreadable file name").when(
        read_failed, UNREADABLE_CONTENT
    )
    return files_df.join(candidates_df, "stored_name", "left").select(
        *files_df.columns, col("value").alias("text"), error.alias("fault")
    )


def _file_metadata_columns() -> tuple[Column, Column]:
    name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return name.alias("stored_name"), col("_metadata.file_modification_time").alias(
        "changed"
    )


def _build_file_prefilter(files_df: DataFrame) -> Column:
    """Build a fixed-size predicate that matches all the given files, with few false positives.

    A join cannot prune files from a scan, but a predicate on file name and modification time can.
    This one checks the files' earliest modification time and a bitmap of their name hashes.
    """
    bit = pmod(F.hash("stored_name"), lit(BITMAP_BITS))
    mtime = unix_micros("changed")
    min_mtime, bitmap = files_df.agg(F.min(mtime), bitmap_construct_agg(bit)).first()
    byte = conv(F.hex(substring(lit(bitmap), shiftright(bit, 3) + 1, 1)), 16, 10)
    return (mtime >= min_mtime) & (getbit(byte.cast("int"), bit % 8) == 1)
