"""Declared schemas of the input tables."""

from pyspark.sql.types import StructType

SCHEMAS = {
    "hits": """
        hit_id bigint, view_id bigint, visitor_id bigint, ts timestamp_ntz,
        received_ts timestamp_ntz, hit_type string, goal_no int, medium string, source string,
        campaign string, keyword string, ad_content string, device string, page_path string,
        page_title string""",
    "traffic_extracts": """
        row_id bigint, view_id bigint, year_month string, min_depth int, device string,
        medium string, source string, campaign string, ad_content string, sessions bigint,
        users bigint, goal4_completions bigint, goal16_completions bigint""",
    "ad_stats": """
        stat_id bigint, view_id bigint, stat_date date, placement_id string,
        site_placement string, medium string, ad_clicks bigint, ad_impressions bigint,
        loaded_at timestamp_ntz""",
    "placements": "placement_id string, placement string",
    "placement_exports": "file_name string, exported_at timestamp_ntz, file_text string",
    "brands": """
        view_id bigint, brand string, brand_name string, kpi_goal int, use_indication boolean,
        exclude_path string, add_referrals boolean""",
    "indications": "campaign string, indication string",
    "page_catalog": "brand_name string, clean_url string, title string",
    "brand_links": "parent string, brand_names array<string>",
    "medium_rules": """
        priority bigint, brand_name string, rule_field string, match_kind string,
        match_text string, medium string""",
    "allowed_mediums": "medium string, brand_name string",
    "report_definitions": """
        report_name string, dimensions array<string>, metrics array<string>,
        filters array<struct<dimension: string, match_text: string>>, match_any boolean,
        min_depth int, start_date string, end_date string, only_brands array<string>""",
    "markets": """
        market_id bigint, view_id bigint, audience bigint, test_medium string, twin_id bigint""",
    "market_ad_stats": """
        stat_id bigint, market_id bigint, stat_date date, medium string, ad_impressions bigint,
        loaded_at timestamp_ntz""",
    "market_traffic": """
        row_id bigint, market_id bigint, report_date date, sessions bigint,
        goal4_completions bigint, goal16_completions bigint""",
}


class SchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a ``SchemaError`` listing any declared columns that are missing or mistyped."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in schema_of(table)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
