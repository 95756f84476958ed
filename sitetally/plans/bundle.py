"""Export the monthly CSV bundle (overview, medium and pages reports) for one or all periods."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, split_part, to_date
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sitetally.functions.figures import totals
from sitetally.functions.times import month_key
from sitetally.operators.extracts import EXTRACT_TAGS
from sitetally.operators.measures import OVERVIEW_MEASURES
from sitetally.operators.segments import counted_hits
from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.plans.report_files import OUTPUT_SUFFIX, output_name
from sitetally.plans.reports import (
    HEADERS,
    REPORTS,
    format_report,
    compute_report_measures,
    materialize_shared_sessions,
)
from sitetally.runtime import (
    materialize,
    new_shared_path,
    releasing_intermediates,
    run_concurrently,
)
from sitetally.sources.csv_files import read_csv
from sitetally.sources.lookup_files import load_brand_index
from sitetally.sources.outputs import Output, OutputFolder
from sitetally.sources.tables import Source, Tables

# The reports in a bundle, keyed by the title used as their file name prefix.
BUNDLE = {
    "Overview": REPORTS["overview"],
    "Medium": REPORTS["medium"],
    "Pages": REPORTS["pages"],
}


def _for_each_report(
    tables: Tables,
    period: Period,
    titles: Collection[str],
    callback: Callable[[str, DataFrame], None],
) -> None:
    """Call ``callback`` on each report concurrently, sessionizing the hit log only once."""
    sessions = materialize_shared_sessions(
        tables, period, [BUNDLE[title] for title in titles]
    )

    def process_report(title: str) -> None:
        metrics_df = compute_report_measures(tables, BUNDLE[title], period, sessions)
        callback(title, format_report(BUNDLE[title], metrics_df, tables, period))

    run_concurrently(
        tables.spark, *(partial(process_report, title) for title in titles)
    )


@releasing_intermediates()
def write_bundle(
    tables: Tables, period: Period, folder: str, brands: Iterable[str] | None = None
) -> list[str]:
    """Write the three reports for one period to ``folder`` and return their names.

    Existing reports are replaced atomically, so readers never see a mix of old and new reports.
    If ``brands`` is given, only the rows for those brand labels are replaced.
    """
    brands = None if brands is None else list(brands)
    names = {title: output_name(title, period) for title in BUNDLE}
    with OutputFolder(tables.spark, folder).replacing(names.values()) as transaction:

        def write_report(title: str, df: DataFrame) -> None:
            transaction.write(names[title], df, HEADERS, brands)

        _for_each_report(tables.for_brands(brands), period, BUNDLE, write_report)
    return list(names.values())


@releasing_intermediates()
def backfill_bundles(
    tables: Tables,
    folder: str,
    stop_after: int | None = None,
    brands: Iterable[str] | None = None,
) -> list[str]:
    """Write a bundle for every month with traffic and return the names of the outputs written.

    Each output is committed independently and skipped on later runs. Call this again to resume a
    run that failed or stopped after ``stop_after`` outputs.

    If ``brands`` is given, the rows for those brand labels are instead restated in every monthly
    output, completed or not, and all other rows are preserved. An empty ``brands`` is a no-op.
    A restatement is atomic: after a failure, either all months are updated or none are.
    """
    brands = None if brands is None else list(brands)
    if brands == []:
        return []
    tables, outputs = tables.for_brands(brands), OutputFolder(tables.spark, folder)
    hits = counted_hits(tables.hits, tables.brands)
    month_keys = (
        hits.select(to_date("ts").alias("day")).distinct().select(month_key("day"))
    )
    targets = {
        (title, Period.month(key))
        for (key,) in month_keys.collect()
        for title in BUNDLE
    }
    completed = _get_completed_months(outputs)
    outputs.recover(starmap(output_name, completed))
    if brands is None:
        targets -= {
            output for output, has_all_rows in completed.items() if has_all_rows
        }
    else:
        targets |= completed.keys()
    pending = sorted(targets)[:stop_after]
    names = list(starmap(output_name, pending))

    def commit_output(name: str, df: DataFrame) -> None:
        with outputs.replacing([name]) as transaction:
            transaction.write(name, df, HEADERS)

    if brands is None:
        _for_each_month(tables, pending, commit_output)
    else:
        with outputs.replacing(names) as transaction:
            _for_each_month(
                tables,
                pending,
                partial(transaction.write, headers=HEADERS, only=brands),
            )
    return names


def _for_each_month(
    tables: Tables,
    outputs: list[tuple[str, Period]],
    callback: Callable[[str, DataFrame], None],
) -> None:
    """Pass each output's name and rows to ``callback``. Each report runs once for all months."""
    if not outputs:
        return

    def split_by_month(title: str, df: DataFrame) -> None:
        df = materialize(df.sortWithinPartitions("month_of_year"))
        for month in (
            month for output_title, month in outputs if output_title == title
        ):
            in_month = col("month_of_year") == f"{month.start:%Y%m}"
            callback(output_name(title, month), df.where(in_month))

    titles, months = map(set, zip(*outputs))
    _for_each_report(
        tables, Period(min(months).start, max(months).end), titles, split_by_month
    )


def _get_completed_months(outputs: OutputFolder) -> dict[tuple[str, Period], bool]:
    """Map each completed monthly output's (title, month) to whether it has all its rows."""
    months = {}
    for name, output in outputs.finished().items():
        if match := re.match(rf"({'|'.join(BUNDLE)})-(\d{{6}})01-", name):
            title, month = match[1], Period.month(match[2])
            if output_name(title, month) == name:
                months[title, month] = output.has_all_brands and output.is_intact
    return months


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read all completed bundle outputs in ``folder``, adding a ``file_name`` column.

    Filtered reports are excluded because their rows would double-count traffic.
    """
    return union_outputs(spark, OutputFolder(spark, folder).finished())


def bundle_title(name: str) -> str | None:
    """Parse the report title from an output name, or return None if it is not a bundle output."""
    match = re.fullmatch(
        rf"({'|'.join(BUNDLE)})-\d{{8}}-\d{{8}}{re.escape(OUTPUT_SUFFIX)}", name
    )
    return match and match[1]


def union_outputs(spark: SparkSession, outputs: Mapping[str, Output]) -> DataFrame:
    """Union the bundle outputs in ``outputs`` using the combined schema of all three reports."""
    file_name = split_part(col("_metadata.file_path"), lit("/"), lit(-2))
    report_dfs = []
    for title, report in BUNDLE.items():
        schema = StructType(
            [
                StructField(
                    name, LongType() if name in report.measures else StringType()
                )
                for name in report.columns
            ]
        )
        names = (name for name in outputs if bundle_title(name) == title)
        paths = [path for name in names for path in outputs[name].readable_paths()]
        report_dfs.append(
            read_csv(spark, paths, schema, HEADERS).withColumn("file_name", file_name)
        )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
    dimensions = ("file_name", "brand", "month_of_year", *EXTRACT_TAGS, "indication")
    return combined.select(*dimensions, "page", "page_title", *OVERVIEW_MEASURES)


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return row count, ``total`` (sessions or pageviews) and KPI per completed output and brand."""
    return (
        read_bundles(spark, folder)
        .groupBy("file_name", "brand")
        .agg(
            count("*").alias("row_count"),
            F.sum(coalesce("sessions", "pageviews")).alias("total"),
            F.sum("kpi").alias("kpi"),
        )
    )


def bundle_from_index(
    tables: Tables, index_path: str, period: Period, folder: str
) -> DataFrame:
    """Write the bundle for the views in a CSV brand index, preserving known views' settings.

    Returns the medium report's totals by month and indication. The ``settings`` column shows where
    each brand's settings came from, making it easy to spot views that fell back to the defaults.
    """
    brand_index = load_brand_index(tables.spark, index_path, tables.brands)
    write_bundle(tables.replacing(brands=brand_index.drop("settings")), period, folder)
    return (
        read_bundles(tables.spark, folder)
        .where(col("file_name") == output_name("Medium", period))
        .join(brand_index.select("brand", "settings"), "brand")
        .fillna({"indication": "(unmatched)"})
        .groupBy("brand", "month_of_year", "indication", "settings")
        .agg(count("*").alias("row_count"), *totals("sessions", "kpi"))
    )


def monthly_bundle(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write the bundle for the default period and read it back."""
    folder = folder or new_shared_path(spark, "bundle")
    write_bundle(Tables.of(spark, source), DEFAULT_PERIOD, folder)
    return read_bundles(spark, folder)


def bundle_backfill_resume(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Stop a backfill after one output, resume it, and return control totals per output."""
    tables = Tables.of(spark, source)
    folder = folder or new_shared_path(spark, "backfill")
    backfill_bundles(tables, folder, stop_after=1)
    backfill_bundles(tables, folder)
    return control_totals(spark, folder).drop("kpi")
