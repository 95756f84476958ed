"""Write individual reports as CSV outputs, with support for per-brand reruns."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import DataFrame

from sitetally.periods import DEFAULT_PERIOD, Period
from sitetally.plans.reports import HEADERS, run_report, get_standard_report
from sitetally.runtime import releasing_intermediates
from sitetally.sources.outputs import OutputFolder
from sitetally.sources.tables import Tables

OUTPUT_SUFFIX = ".csv"
LONGEST_FILTER_LABEL = 40


def output_name(title: str, period: Period, *variant: str) -> str:
    return "-".join([period.label(title), *variant]) + OUTPUT_SUFFIX


@dataclass(frozen=True)
class ReportFile:
    """A standard report for a period, with any options that change its rows.

    Each combination of options has its own output, so reruns never mix rows from different
    variants. ``mediums`` holds regular expressions, and a row's medium must match at least one.
    See ``run_report`` for the other options.
    """

    report: str
    period: Period = DEFAULT_PERIOD
    mediums: Sequence[str] = ()
    with_referrals: bool = False
    ignore_campaign_case: bool = False

    @property
    def name(self) -> str:
        """Such as ``AdPlacements-20171001-20171130-medium-social.csv``."""
        variant = {
            f"medium-{_filter_label(self.mediums)}": self.mediums,
            "with-referrals": self.with_referrals,
            "any-campaign-case": self.ignore_campaign_case,
        }
        title = self.report.title().replace("_", "")
        return output_name(title, self.period, *filter(variant.get, variant))

    def rows(self, tables: Tables, brands: Iterable[str] | None = None) -> DataFrame:
        segment = get_standard_report(self.report).segment
        if self.mediums:
            segment = replace(
                segment, matches={**segment.matches, "medium": tuple(self.mediums)}
            )
        return run_report(
            tables,
            self.report,
            self.period,
            brands,
            segment=segment,
            with_referrals=self.with_referrals,
            ignore_campaign_case=self.ignore_campaign_case,
        )

    @releasing_intermediates()
    def write(
        self, tables: Tables, folder: str, brands: Iterable[str] | None = None
    ) -> DataFrame:
        """Write the report, overwriting any previous output, and return it as read from storage.

        If ``brands`` is given, only those brands' rows are replaced; an empty list is a no-op.
        The write is atomic: an interrupted run leaves either the old or the new output intact.
        """
        brands = None if brands is None else list(brands)
        report_df = self.rows(tables, brands)
        outputs = OutputFolder(tables.spark, folder)
        with outputs.replacing([self.name]) as draft:
            draft.write(self.name, report_df, HEADERS, brands)
        return outputs.read(self.name, report_df.schema, HEADERS)


def _filter_label(patterns: Iterable[str]) -> str:
    """Slugify the patterns, adding a hash for uniqueness unless they are a single plain word."""
    patterns = sorted(set(patterns))
    label = "_".join(re.findall("[a-z0-9]+", " ".join(patterns).lower()))[
        :LONGEST_FILTER_LABEL
    ]
    if patterns == [label] and label.isalnum():
        return label
    return f"{label}_{sha256(repr(patterns).encode()).hexdigest()[:10]}"
