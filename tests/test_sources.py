"""Tests for the file loaders. All input files, including the corrupted ones, are synthetic."""

import pytest
from pyspark.errors import PySparkException

from sitetally.sources.csv_files import read_csv, write_csv
from sitetally.sources.lookup_files import (
    brand_index_from_maps,
    read_brand_index,
    read_indications,
    read_page_catalog,
)
from sitetally.sources.placement_exports import load_export_folder
from sitetally.sources.schemas import SchemaError
from sitetally.sources.tables import Tables
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import make_df, sort_rows, rows_of


def write_files(folder, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '""',
        "\r",
        "\n",
        "\r\n",
        "\\",
        '\\"',
        "\0",
        "\ufeff",
        "null",
        "x" * 50_000,
    ]
    rows = [(first, second) for first in texts for second in texts]
    df = spark.createDataFrame(rows, "first string, second string")
    path = str(tmp_path / "out")
    headers = {"first": "First, please"}
    write_csv(df, path, headers)
    assert rows_of(read_csv(spark, path, df.schema, headers)) == sort_rows(rows)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    folder = write_files(tmp_path, {"budget.csv": "keep me"})
    for path in (folder, f"{folder}/budget.csv"):
        with pytest.raises(FileExistsError, match="budget.csv"):
            write_csv(spark.range(1), path, {})
    assert (tmp_path / "budget.csv").read_text() == "keep me"


def test_schema_validation_reports_type_mismatches_and_missing_columns(spark):
    hits = make_df(spark, "hits", [])
    invalid_hits = hits.drop("device").withColumn(
        "view_id", hits.view_id.cast("string")
    )
    with pytest.raises(
        SchemaError, match="view_id .* bigint but is string; device .* missing"
    ):
        Tables(spark, hits=invalid_hits).checked("hits")


def test_brand_index_from_file_matches_index_from_maps(spark, tmp_path):
    folder = write_files(
        tmp_path, {"index.csv": 'x,x,y,notes\r\n"US, Alpha",101, Alpha ,new\r\n'}
    )
    from_maps = brand_index_from_maps(
        spark, {"US, Alpha": "101", "unused": 5}, {"US, Alpha": " Alpha "}
    )
    from_file = read_brand_index(spark, folder)
    assert from_file.dtypes == from_maps.dtypes
    assert rows_of(from_file) == rows_of(from_maps) == [("US, Alpha", 101, " Alpha ")]


def test_brand_without_view_id_raises(spark):
    with pytest.raises(PySparkException, match="no view id for Beta"):
        brand_index_from_maps(spark, {"Alpha": 1}, {"Beta": "B"}).collect()


def test_missing_column_raises_descriptive_schema_error(spark, tmp_path):
    folder = write_files(
        tmp_path, {"campaigns.csv": "Campaign Name,Owner\nLaunch,media\n"}
    )
    with pytest.raises(
        SchemaError, match="campaigns.csv lacks the column 'Indication'"
    ):
        read_indications(spark, folder)
    with pytest.raises(SchemaError, match="needs 3 columns"):
        read_brand_index(spark, folder)


def test_page_catalog_supports_mixed_layouts_and_single_brand_reads(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "brand_name=A%2FB/sheet.csv": 'Clean URLs,Title\n/,"Home, ""sweet"""\n/a,\n/b,""\n',
            "brand_name=007/sheet.csv": "\ufeffTitle,Owner,Clean URLs\r\nÜber uns,web,/about\r\n",
        },
    )
    assert rows_of(read_page_catalog(spark, folder)) == [
        ("007", "/about", "Über uns"),
        ("A/B", "/", 'Home, "sweet"'),
        ("A/B", "/a", None),
        ("A/B", "/b", ""),
    ]
    write_files(tmp_path, {"brand_name=Broken/sheet.csv": "URL\n/\n"})
    assert rows_of(read_page_catalog(spark, folder, "007")) == [
        ("007", "/about", "Über uns")
    ]


def test_export_loader_rejects_invalid_files_and_quarantines_malformed_lines(
    spark, tmp_path
):
    preamble = "Report\n\nPlacement ID,Placement\n" + "\n" * 6
    lines = [
        "Placement,Placement ID",
        '" a,""b"" ",1',
        ",2",
        "",
        "too,many,3",
        "name,x4",
        '"open,5',
        f'"{"long," * 20_000}",6',
    ]
    inbox = write_files(
        tmp_path / "inbox",
        {
            "good 1+1%.csv": (preamble + "\n".join(lines)).replace("\n", "\r\n"),
            "nameless.csv": preamble + "Placement ID,Site\n1,x\n",
            "short.csv": "Report\n",
            "empty.csv": "",
            "2017-10-01%2006%3A00%3A00@_10%3A30.csv": preamble
            + "Placement ID,Placement\n8,x",
            **dict.fromkeys(["_b.csv", ".c.csv", "at 10:30.csv"], "unread"),
        },
    )
    placements = load_export_folder(spark, inbox, str(tmp_path / "findings"))
    assert rows_of(placements) == [
        ("_10:30.csv", 11, "8", "x"),
        ("good 1+1%.csv", 11, "1", ' a,"b" '),
        ("good 1+1%.csv", 12, "2", None),
        ("good 1+1%.csv", 17, "6", "long," * 20_000),
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "findings/rejected"))) == [
        *(
            (name, "unreadable file name")
            for name in (".c.csv", "_b.csv", "at 10:30.csv")
        ),
        ("empty.csv", "no header"),
        ("nameless.csv", "no Placement column"),
        ("short.csv", "no header"),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "findings/quarantine"))
    assert rows_of(quarantine, "line_no", "reason") == [
        (14, "wrong number of fields"),
        (15, "id is not a number"),
        (16, "broken quoting"),
    ]
