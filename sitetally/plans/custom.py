"""Reports that analysts define as rows of the ``report_definitions`` table.

Reports are data-driven: definitions are joined to the sessions of the views they cover, so all
reports share one sessionization and one aggregation, and a new report needs no new code. Only the
dates, views and tags required by at least one definition are read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    flatten,
    forall,
    lit,
    nullif,
    size,
    transform,
    when,
)

from sitetally.functions.text import contains_ignoring_case
from sitetally.functions.times import parse_date
from sitetally.operators.lookups import with_brand
from sitetally.operators.measures import (
    OVERVIEW_MEASURES,
    aggregate_measures,
    with_calendar,
)
from sitetally.operators.segments import counted_sessions
from sitetally.operators.sessions import TAGS
from sitetally.periods import Period
from sitetally.runtime import materialize, new_shared_path, run_concurrently
from sitetally.sources.tables import Source, Tables

# Maps each dimension name available to analysts to its session column.
DIMENSIONS = {
    "month": "month_of_year",
    "day": "report_date",
    **{name: name for name in (*TAGS, "landing_page")},
}


def validate_definitions(definitions: DataFrame) -> DataFrame:
    """Parse dates, replace null arrays with empty ones, and set a ``reason`` on invalid rows."""
    array_columns = ("dimensions", "metrics", "filters", "only_brands")
    normalized = definitions.withColumns(
        {
            **{name: coalesce(name, array()) for name in array_columns},
            **{name: parse_date(name) for name in ("start_date", "end_date")},
        }
    )
    checks = {
        "unknown dimension": _has_unknown("dimensions", list(DIMENSIONS)),
        "unknown metric": _has_unknown("metrics", OVERVIEW_MEASURES),
        "filter on an unknown dimension": _has_unknown(
            "filters.dimension", list(DIMENSIONS)
        ),
        "filter without a text": exists(
            "filters.match_text", lambda text: text.isNull()
        ),
        "missing or invalid start date": col("start_date").isNull(),
        "missing or invalid end date": col("end_date").isNull(),
    }
    reasons = concat_ws(
        "; ", *(when(failed, message) for message, failed in checks.items())
    )
    return normalized.withColumn("reason", nullif(reasons, lit("")))


def rejected_definitions(definitions: DataFrame) -> DataFrame:
    """Return the definitions that ``custom_reports`` rejects, with all their validation errors."""
    validated = validate_definitions(definitions)
    return validated.where(col("reason").isNotNull()).select("report_name", "reason")


def custom_reports(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Run all valid definitions, returning one row per report, brand, dimension values and metric.

    Invalid definitions are first written to a new ``rejected`` table in ``folder``.
    """
    tables = Tables.of(spark, source)
    folder = folder or new_shared_path(spark, "custom-reports")
    rejected = rejected_definitions(tables.report_definitions)
    view_definitions = _definitions_by_view(tables)
    _, definitions, sessions = run_concurrently(
        spark,
        lambda: rejected.write.parquet(f"{folder}/rejected"),
        lambda: materialize(view_definitions),
        lambda: _get_required_sessions(tables, view_definitions),
    )
    filters = col("filters")
    match_any = col("match_any") & (size(filters) > 0)
    matched_sessions = (
        sessions.join(definitions, "view_id")
        .where(col("session_date").between(col("start_date"), col("end_date")))
        .where(col("page_depth") >= coalesce("min_depth", lit(0)))
        .where(
            when(match_any, exists(filters, _matches_condition)).otherwise(
                forall(filters, _matches_condition)
            )
        )
        .withColumn("values", transform("dimensions", _dimension_value))
    )
    metrics_df = aggregate_measures(
        matched_sessions,
        ["view_id", "report_name", "metrics", "values"],
        OVERVIEW_MEASURES,
    )
    metric_map = create_map(
        *(part for name in OVERVIEW_MEASURES for part in (lit(name), name))
    )
    return (
        with_brand(metrics_df, tables.brands)
        .withColumn("metric", explode(array_distinct("metrics")))
        .select(
            "report_name",
            "brand",
            array_join("values", "|").alias("dimension_values"),
            "metric",
            metric_map[col("metric")].alias("metric_value"),
        )
    )


def _definitions_by_view(tables: Tables) -> DataFrame:
    """Return one row per valid definition and view it covers. A null scope matches all views."""
    brand_labels = array_distinct(array_compact("only_brands"))
    scopes = when(size("only_brands") > 0, brand_labels).otherwise(array(lit(None)))
    definitions = (
        validate_definitions(tables.report_definitions)
        .where(col("reason").isNull() & (col("start_date") <= col("end_date")))
        .withColumn("scope", explode(scopes))
    )
    views = tables.brands.select(
        "view_id", explode(array("brand", lit(None))).alias("label")
    )
    return definitions.join(views, col("scope").eqNullSafe(col("label")))


def _get_required_sessions(tables: Tables, definitions: DataFrame) -> DataFrame:
    fields = flatten(collect_set(concat("dimensions", "filters.dimension", "metrics")))
    start, end, view_ids, used_fields = definitions.agg(
        F.min("start_date"),
        F.max("end_date"),
        collect_set("view_id"),
        array_distinct(fields),
    ).first()
    period = Period(start, end) if view_ids else None
    tags = [tag for tag in TAGS if tag in used_fields]
    sessions = counted_sessions(tables.for_views(view_ids), tags, period)
    # Overwrite unused columns with nulls so the optimizer prunes their computation.
    unused_columns = {
        name: lit(None) for name in (*TAGS, "landing_page") if name not in used_fields
    }
    if "new_users" not in used_fields:
        unused_columns["is_new"] = lit(None)
    return with_calendar(sessions.withColumns(unused_columns))


def _has_unknown(array_column: str, allowed_values: Sequence[str]) -> Column:
    return exists(
        array_column, lambda name: name.isNull() | ~name.isin(*allowed_values)
    )


def _dimension_value(name: Column) -> Column:
    return coalesce(
        *(when(name == key, col(column)) for key, column in DIMENSIONS.items())
    )


def _matches_condition(condition: Column) -> Column:
    return contains_ignoring_case(
        _dimension_value(condition["dimension"]), condition["match_text"]
    )
