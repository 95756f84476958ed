"""Enrich traffic from manually maintained lookups. Duplicate lookup keys never fan out rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lower, when

from sitetally.operators.joins import join_summary

NOT_APPLICABLE = "N/A"


def with_brand(df: DataFrame, brands: DataFrame, label_col: str = "brand") -> DataFrame:
    """Replace ``view_id`` with a leading ``brand`` column, dropping views that are not indexed.

    ``label_col`` is the brand index column to use: the view's own label or its ``brand_name``.
    """
    labels = brands.select("view_id", col(label_col).alias("brand"))
    other_columns = [name for name in df.columns if name != "view_id"]
    return df.join(labels, "view_id").select("brand", *other_columns)


def filter_indexed_views(df: DataFrame, brands: DataFrame) -> DataFrame:
    return df.join(brands.select("view_id"), "view_id", "left_semi")


def campaign_indications(indications: DataFrame) -> DataFrame:
    """Return the minimum non-null ``indication`` per lower-cased campaign (``campaign_key``)."""
    return (
        indications.dropna(subset=["campaign", "indication"])
        .groupBy(lower("campaign").alias("campaign_key"))
        .agg(F.min("indication").alias("indication"))
    )


def with_indication(
    df: DataFrame, brands: DataFrame, indications: DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Add each campaign's ``indication``: null if unknown, ``N/A`` if the view does not use them.

    Lookup keys are always lower-cased; campaigns in ``df`` only if ``ignore_case`` is set.
    """
    join_key = lower("campaign") if ignore_case else col("campaign")
    flagged_df = df.join(brands.select("view_id", "use_indication"), "view_id")
    joined_df = join_summary(
        flagged_df.withColumn("campaign_key", join_key),
        campaign_indications(indications),
        ["campaign_key"],
        "left",
    )
    indication = when(col("use_indication"), col("indication")).otherwise(
        NOT_APPLICABLE
    )
    return joined_df.select(*df.columns, indication.alias("indication"))


def placement_names(placements: DataFrame) -> DataFrame:
    """Deduplicate placements by id, keeping the minimum name, or null if there is none."""
    return (
        placements.where(col("placement_id").isNotNull())
        .groupBy("placement_id")
        .agg(F.min("placement").alias("placement"))
    )


def with_placement(
    df: DataFrame, placements: DataFrame, key: str = "ad_content"
) -> DataFrame:
    """Add the ``placement`` name for the id in ``key``, comparing ids as strings."""
    names = placement_names(placements).withColumnRenamed("placement_id", key)
    return join_summary(df, names, [key], "left").select(*df.columns, "placement")


def catalog_by_view(page_catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """Return each view's catalog (``view_id``, ``clean_url``, ``title``), including duplicates."""
    views = brands.select("view_id", "brand_name")
    return page_catalog.join(views, "brand_name").select(
        "view_id", "clean_url", "title"
    )


def filter_catalogued_pages(
    df: DataFrame, page_catalog: DataFrame, brands: DataFrame
) -> DataFrame:
    """Keep rows whose ``clean_url`` is in the catalog for their view's ``brand_name``."""
    branded_df = df.join(brands.select("view_id", "brand_name"), "view_id")
    return branded_df.join(
        page_catalog, ["brand_name", "clean_url"], "left_semi"
    ).select(df.columns)


def with_title(df: DataFrame, page_catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """Add each page's minimum catalog ``title``, or null if there is none."""
    titles = (
        catalog_by_view(page_catalog, brands)
        .groupBy("view_id", "clean_url")
        .agg(F.min("title").alias("title"))
    )
    return join_summary(df, titles, ["view_id", "clean_url"], "left")


def parent_links(brand_links: DataFrame) -> DataFrame:
    """Explode each ``parent``'s brand list into one row per distinct ``brand_name``."""
    return brand_links.select(
        "parent", explode(array_distinct("brand_names")).alias("brand_name")
    )
