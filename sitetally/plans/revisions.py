"""Diff and roll back the changes a rerun or restatement made to the stored bundles.

Both operations use the outputs the run wrote and replaced. The hit log is not read, so previous
values are restored exactly, even if late hits have arrived or the old settings are lost.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from sitetally.operators.extracts import EXTRACT_TAGS
from sitetally.operators.measures import OVERVIEW_MEASURES
from sitetally.plans.bundle import BUNDLE, bundle_title, union_outputs
from sitetally.plans.reports import HEADERS
from sitetally.runtime import run_concurrently
from sitetally.sources.outputs import Draft, Output, OutputFolder, Revision

# Composite key of a bundle row. Dimensions that a report does not use are null.
BUNDLE_KEY_COLUMNS = (
    "file_name",
    "brand",
    "month_of_year",
    *EXTRACT_TAGS,
    "page",
    "page_title",
)


class RollbackConflictError(RuntimeError):
    """Raised when a rollback would overwrite a later run's changes to the same brand."""


def compare_bundles(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two sets of bundles, setting ``change`` to added, removed or altered.

    Each row has ``old_indication``, ``new_indication`` and a ``<measure>_change`` delta (new minus
    old) for each measure. A missing row counts as 0, so the deltas sum to the change in the total.
    Measures that are not part of the row's report are null.
    """

    def to_key_value(df: DataFrame, name: str) -> DataFrame:
        values = struct("indication", *OVERVIEW_MEASURES)
        # Wrap the join key in a struct so that nulls compare equal.
        return df.select(struct(*BUNDLE_KEY_COLUMNS).alias("row"), values.alias(name))

    def compute_delta(measure: str) -> Column:
        new_value = col("new")[measure]
        old_value = col("old")[measure]
        return coalesce(new_value - old_value, new_value, -old_value).alias(
            f"{measure}_change"
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("altered")
    )
    return (
        to_key_value(old_df, "old")
        .join(to_key_value(new_df, "new"), "row", "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select(
            "row.*",
            change_type.alias("change"),
            *(
                col(name)["indication"].alias(f"{name}_indication")
                for name in ("old", "new")
            ),
            *map(compute_delta, OVERVIEW_MEASURES),
        )
    )


def bundle_changes(
    spark: SparkSession, folder: str, run_id: str | None = None
) -> DataFrame:
    """Return the changes a run made to the bundles in ``folder``; see ``compare_bundles``.

    Defaults to the latest run. Only the outputs that the run changed are read.
    """
    outputs = OutputFolder(spark, folder)
    return _compare_revisions(
        spark, _bundle_revisions(outputs, run_id or outputs.latest_run())
    )


def undo_run(
    spark: SparkSession, folder: str, run_id: str, brands: Iterable[str] | None = None
) -> list[str]:
    """Restore the previous rows of the brands a run changed, optionally limited to ``brands``.

    Returns the names of the modified outputs, which are committed atomically like any other run.
    Other brands keep their current rows, and brands already restored are skipped, so retries are
    idempotent. If a later run made a conflicting change to one of the brands, nothing is modified.
    An output first written or completed by the run is left for the next backfill to complete again.
    """
    outputs = OutputFolder(spark, folder)
    outputs.recover(outputs.finished())
    revisions = _bundle_revisions(outputs, run_id)
    brand_filter = lit(True) if brands is None else col("brand").isin(list(brands))

    def collect_changes(
        revisions_by_name: Mapping[str, Revision],
    ) -> set[tuple[str, str]]:
        """Collect changed (output, brand) pairs, bounded by the folder and brand index sizes."""
        changes_df = _compare_revisions(spark, revisions_by_name, brand_filter)
        return set(
            map(tuple, changes_df.select("file_name", "brand").distinct().collect())
        )

    with outputs.replacing(revisions) as draft:
        pending, current = collect_changes(revisions), draft.current
        if superseded := {
            name: rev for name, rev in revisions.items() if rev.after != current[name]
        }:
            pending &= collect_changes(
                {n: Revision(rev.before, current[n]) for n, rev in superseded.items()}
            )
            later_changes = collect_changes(
                {n: Revision(rev.after, current[n]) for n, rev in superseded.items()}
            )
            if conflicts := pending & later_changes:
                name, brand = min(conflicts)
                raise RollbackConflictError(
                    f"{brand} has changed again in {name}; undo that first"
                )
        names = sorted({name for name, _ in pending})
        brand_lists = (
            [brand for file_name, brand in pending if file_name == name]
            for name in names
        )
        jobs = (
            partial(_restore_output, draft, n, revisions[n].before, b)
            for n, b in zip(names, brand_lists)
        )
        run_concurrently(spark, *jobs)
    return names


def _restore_output(
    draft: Draft, name: str, earlier: Output | None, brands: list[str]
) -> None:
    df = union_outputs(draft.spark, {name: earlier} if earlier else {})
    df = df.where(col("brand").isin(brands)).select(*BUNDLE[bundle_title(name)].columns)
    draft.write(
        name, df, HEADERS, brands, lacks_brands=not (earlier and earlier.has_all_brands)
    )


def _bundle_revisions(outputs: OutputFolder, run_id: str) -> dict[str, Revision]:
    revisions = {
        name: rev
        for name, rev in outputs.revisions(run_id).items()
        if bundle_title(name)
    }
    if not revisions:
        raise ValueError(f"the run {run_id} wrote none of the bundle's reports")
    return revisions


def _compare_revisions(
    spark: SparkSession,
    revisions: Mapping[str, Revision],
    predicate: Column | str = "true",
) -> DataFrame:
    old = {
        name: revision.before for name, revision in revisions.items() if revision.before
    }
    new = {name: revision.after for name, revision in revisions.items()}
    return compare_bundles(
        *(union_outputs(spark, outputs).where(predicate) for outputs in (old, new))
    )
