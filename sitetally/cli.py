"""Command-line interface: ``python -m sitetally <command> --data <folder> --out <folder> ...``."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from sitetally.analyses import ANALYSES, get_period_params, run_analysis
from sitetally.operators.segments import brand_hits
from sitetally.periods import ALL_TIME, Period, parse_date
from sitetally.plans import bundle, custom, feed, reports, revisions
from sitetally.plans.report_files import ReportFile
from sitetally.runtime import build_spark, new_shared_path, releasing_intermediates
from sitetally.sources import lookup_files
from sitetally.sources.outputs import OutputFolder
from sitetally.sources.schemas import SCHEMAS
from sitetally.sources.tables import Tables
from sitetally.stores.ad_lines import AdLineStore
from sitetally.stores.erasure import VisitorLevelStores
from sitetally.stores.feed_history import FeedHistory
from sitetally.stores.hits import HitStore
from sitetally.stores.placements import PlacementStore
from sitetally.stores.sessions import SessionStore
from sitetally.stores.visitors import VisitorStore
from sitetally.streaming import signals, upkeep, windows

_log = logging.getLogger(__name__)

STORES = ("hits", "sessions", "visitors", "ad-lines", "placements")

STREAMS = {
    job.name: job
    for job in (
        upkeep.HitIngestion,
        upkeep.DailyOverview,
        upkeep.AdDelivery,
        windows.LiveSessions,
        windows.CatalogPageviews,
        windows.ActiveVisitors,
        signals.UnknownMediumAlerts,
        signals.PaidMediaGoals,
    )
}


def _run_report(tables: Tables, args: Namespace) -> None:
    """Write a standard report as CSV, or overwrite selected brands' rows in an existing one."""
    period = Period(args.start, args.end)
    mediums = args.medium or ()
    report = ReportFile(
        args.name, period, mediums, args.with_referrals, args.ignore_campaign_case
    )
    report.write(tables, args.out, args.brand)
    print(report.name)


def _run_bundle(tables: Tables, args: Namespace) -> None:
    """Write the overview, medium and pages reports of a period as CSV."""
    period = Period(args.start, args.end)
    print(*bundle.write_bundle(tables, period, args.out, args.brand), sep="\n")


def _run_backfill(tables: Tables, args: Namespace) -> None:
    """Backfill missing or incomplete monthly bundles, or restate selected brands in all months."""
    print(
        *bundle.backfill_bundles(tables, args.out, args.stop_after, args.brand),
        sep="\n",
    )


def _run_feed(tables: Tables, args: Namespace) -> None:
    """Write the website feed as CSV, per brand or per parent group."""
    feed.write_feed(
        tables,
        Period(args.start, args.end),
        args.out,
        args.brand,
        by_parent=args.by_parent,
        data_source_id=args.data_source_id,
    )


def _list_outputs(tables: Tables, args: Namespace) -> None:
    """List the completed CSV outputs, or the folders that no output references."""
    outputs = OutputFolder(tables.spark, args.out)
    if args.unused:
        return print(*outputs.unused_folders(), sep="\n")
    for name, output in outputs.finished().items():
        brand_coverage = "all brands" if output.has_all_brands else "some brands"
        print(
            f"{name}: {brand_coverage}, {'intact' if output.is_intact else 'altered'}"
        )
        for version in outputs.versions(name) if args.runs else ():
            print(f"  {version.run}")


def _write_changes(tables: Tables, args: Namespace) -> None:
    """Write the bundle rows that a run inserted, deleted or updated to a new Parquet table."""
    revisions.bundle_changes(tables.spark, args.out, args.run_id).write.parquet(args.to)


def _roll_back_run(tables: Tables, args: Namespace) -> None:
    """Roll back a run's bundle changes, preserving later runs' changes to other brands."""
    print(
        *revisions.undo_run(tables.spark, args.out, args.run_id, args.brand), sep="\n"
    )


def _run_custom_reports(tables: Tables, args: Namespace) -> None:
    """Run the analysts' report definitions, and list those that cannot run."""
    folder = f"{args.out}/custom_reports"
    custom.custom_reports(tables.spark, tables, folder).write.parquet(
        f"{folder}/figures"
    )


def _run_analysis(tables: Tables, args: Namespace) -> None:
    """Run an analysis, model or drill-down and write the result to a new Parquet table."""
    path = f"{args.out}/{args.name}"
    run_analysis(
        tables, args.name, args.period, args.brand, f"{path}_details"
    ).write.parquet(path)


def _load_batch(tables: Tables, args: Namespace) -> None:
    """Load the input into a stored table as a single named batch."""
    spark = tables.spark
    folder = args.out
    batch = args.batch
    match args.table:
        case "hits":
            HitStore(spark, folder).load(tables.checked("hits"), tables.brands, batch)
        case "sessions":
            hits = brand_hits(tables.checked("hits"), tables.brands)
            SessionStore(spark, folder).apply(hits, batch)
        case "visitors":
            VisitorStore(spark, folder).apply(tables.checked("hits"), batch)
        case "ad-lines":
            AdLineStore(spark, folder).apply(tables.checked("ad_stats"), batch)
        case "placements":
            store = PlacementStore(spark, folder)
            if tables.has("placements"):
                store.seed(tables.placements)
            if args.exports:
                print(f"{store.sync(args.exports)} new or changed files")
            else:
                store.apply(tables.checked("placement_exports"), batch)


def _erase_visitors(tables: Tables, args: Namespace) -> None:
    """Erase visitors from the batch and live stores in --out, and list stale folders to delete."""
    visitors = tables.spark.read.csv(args.visitors, "visitor_id long", mode="FAILFAST")
    stores = VisitorLevelStores(tables.spark, args.out)
    if stale_folders := stores.erase(visitors):
        _log.warning(
            "These folders of earlier runs may hold erased rows. Remove them to finish."
        )
        print(*stale_folders, sep="\n")
    for path in stores.state_folders():
        _log.warning(
            "Spark's state in %s has their last days' hits until it expires.", path
        )


def _update_feed_history(tables: Tables, args: Namespace) -> None:
    """Overwrite one month in the feed history table."""
    FeedHistory(tables.spark, args.out).load(tables, args.month, args.received_before)


def _run_stream(tables: Tables, args: Namespace) -> None:
    """Run a streaming job that updates a live table from Parquet files in a landing folder."""
    STREAMS[args.job](tables, args.inbox, args.out).start(args.every).awaitTermination()


def build_parser() -> ArgumentParser:
    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder with the input tables")
    io_parser.add_argument("--out", required=True, help="folder to write into")
    overrides = io_parser.add_argument_group(
        "inputs to use in place of those in --data"
    )
    overrides.add_argument(
        "--brand-index", help="CSV of label, view id and display name"
    )
    overrides.add_argument(
        "--indications", help="CSV with Campaign Name and Indication"
    )
    overrides.add_argument(
        "--page-catalog", help="folder of CSV sheets, brand_name=<name>/"
    )
    overrides.add_argument(
        "--placement-exports", help="folder of the ad server's CSV exports"
    )
    overrides.add_argument("--placement-store", help="folder kept by 'load placements'")
    overrides.add_argument(
        "--hit-store", help="folder kept by 'load hits', or a stream's live-hits"
    )
    overrides.add_argument("--session-store", help="folder kept by 'load sessions'")
    overrides.add_argument("--visitor-store", help="folder kept by 'load visitors'")

    brand_parser = ArgumentParser(add_help=False)
    brand_parser.add_argument(
        "--brand", action="append", help="a view's label; repeat for several"
    )

    scope_parser = ArgumentParser(add_help=False, parents=[brand_parser])
    scope_parser.add_argument(
        "--start", type=parse_date, required=True, help="first day, as 2017-10-1"
    )
    scope_parser.add_argument(
        "--end", type=parse_date, required=True, help="last day, included"
    )

    parser = ArgumentParser(prog="sitetally")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[io_parser, *parents]
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    subparser = add_command("report", _run_report, scope_parser)
    subparser.add_argument("name", choices=reports.REPORTS)
    subparser.add_argument(
        "--medium", action="append", help="keep only mediums with this pattern"
    )
    subparser.add_argument("--with-referrals", action="store_true")
    subparser.add_argument("--ignore-campaign-case", action="store_true")

    add_command("bundle", _run_bundle, scope_parser)
    add_command("backfill", _run_backfill, brand_parser).add_argument(
        "--stop-after", type=int, metavar="OUTPUTS"
    )

    subparser = add_command("feed", _run_feed, scope_parser)
    subparser.add_argument("--by-parent", action="store_true")
    subparser.add_argument("--data-source-id", default=feed.DATA_SOURCE_ID)

    subparser = add_command("feed-history", _update_feed_history)
    subparser.add_argument("month", help="as yyyyMM")
    subparser.add_argument(
        "--received-before", help="leave out hits that arrived from this day on"
    )

    subparser = add_command("outputs", _list_outputs)
    subparser.add_argument("--unused", action="store_true")
    subparser.add_argument(
        "--runs", action="store_true", help="list the run of each kept version"
    )

    subparser = add_command("changes", _write_changes)
    subparser.add_argument(
        "run_id", nargs="?", help="from 'outputs --runs'; by default the latest"
    )
    subparser.add_argument("--to", required=True, help="where to write the table")

    add_command("undo", _roll_back_run, brand_parser).add_argument(
        "run_id", help="from 'outputs --runs'"
    )
    add_command("custom", _run_custom_reports)

    subparser = add_command("analyse", _run_analysis, brand_parser)
    subparser.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of those below"
    )
    subparser.add_argument(
        "--period",
        action="append",
        default=[],
        nargs=2,
        type=parse_date,
        metavar=("START", "END"),
        help="give one for each period that is listed below with the analysis",
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}({', '.join(get_period_params(name))}): {analysis.__doc__.splitlines()[0]}"
        for name, analysis in ANALYSES.items()
    )

    subparser = add_command("load", _load_batch)
    subparser.add_argument("table", choices=STORES)
    subparser.add_argument(
        "--batch", required=True, help="a finished batch's name is skipped"
    )
    subparser.add_argument(
        "--exports", help="for placements: merge this folder's new CSV files"
    )

    subparser = add_command("erase", _erase_visitors)
    subparser.add_argument(
        "--visitors", required=True, help="text file with one id per line"
    )

    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument("--inbox", required=True)
    subparser.add_argument(
        "--every", help="such as '1 minute'; without it, stop once caught up"
    )
    return parser


def input_tables(spark: SparkSession, args: Namespace) -> Tables:
    tables, overrides = Tables(spark, args.data), {}
    if args.brand_index:
        empty_brands = spark.createDataFrame([], SCHEMAS["brands"])
        existing_brands = tables.brands if tables.has("brands") else empty_brands
        overrides["brands"] = lookup_files.load_brand_index(
            spark, args.brand_index, existing_brands
        )
    if args.indications:
        overrides["indications"] = lookup_files.read_indications(
            spark, args.indications
        )
    if args.page_catalog:
        overrides["page_catalog"] = lookup_files.read_page_catalog(
            spark, args.page_catalog
        )
    if args.placement_store or args.placement_exports:
        overrides["placements"] = _prepare_placement_store(spark, args).read()
    tables = tables.replacing(**overrides)
    period = Period(args.start, args.end) if "start" in args else ALL_TIME
    if args.hit_store:
        # Without a session or visitor store, earlier hits are needed to identify new visitors.
        has_history = args.session_store or args.visitor_store
        read_period = period if has_history else replace(period, start=ALL_TIME.start)
        tables = tables.with_distinct_hits(
            HitStore(spark, args.hit_store).read(period=read_period)
        )
    if args.session_store:
        tables = tables.with_sessions(
            SessionStore(spark, args.session_store).read(period)
        )
    if args.visitor_store:
        tables = tables.with_visitors(VisitorStore(spark, args.visitor_store).read())
    return tables


def _prepare_placement_store(spark: SparkSession, args: Namespace) -> PlacementStore:
    """Open the given placement store, or a temporary one for this run, and merge in any exports."""
    store = PlacementStore(
        spark, args.placement_store or new_shared_path(spark, "placements")
    )
    if args.placement_exports and store.sync(args.placement_exports):
        invalid_counts = store.rejected.read().count(), store.quarantine.read().count()
        _log.warning(
            "%d export files are rejected and %d lines quarantined", *invalid_counts
        )
    return store


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("sitetally").setLevel(logging.INFO)
    with releasing_intermediates():
        args.run(input_tables(build_spark(), args), args)
