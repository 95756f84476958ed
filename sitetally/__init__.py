"""Web-traffic reporting for many brand sites on Spark, from raw hits to reports and feeds."""

from sitetally.analyses import run_analysis
from sitetally.periods import Period
from sitetally.plans.bundle import backfill_bundles, write_bundle
from sitetally.plans.feed import build_feed, write_feed
from sitetally.plans.report_files import ReportFile
from sitetally.plans.reports import REPORTS, Report, run_report
from sitetally.plans.revisions import bundle_changes, undo_run
from sitetally.runtime import build_spark
from sitetally.sources.outputs import OutputFolder
from sitetally.sources.tables import Tables

__all__ = [
    "REPORTS",
    "OutputFolder",
    "Period",
    "Report",
    "ReportFile",
    "Tables",
    "backfill_bundles",
    "build_feed",
    "build_spark",
    "bundle_changes",
    "run_analysis",
    "run_report",
    "undo_run",
    "write_bundle",
    "write_feed",
]
