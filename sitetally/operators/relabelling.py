"""Relabel manually entered mediums using rules that match on medium, source and ad placement."""

from dataclasses import dataclass
from itertools import product, starmap
from operator import eq
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    explode,
    lit,
    lower,
    struct,
    when,
)

from sitetally.functions.text import coalesce_not_set
from sitetally.operators.lookups import with_placement
from sitetally.runtime import materialize
from sitetally.sources.tables import Tables

# Map each ``rule_field`` to its input column and each ``match_kind`` to its comparison operator.
MATCH_FIELDS = {"medium": "raw_medium", "source": "source", "placement": "placement"}
MATCH_OPERATORS = {"equals": eq, "contains": contains}


@dataclass(frozen=True)
class MediumRuleSet:
    """Lookup tables that determine a row's medium. Entries with no brand name apply to all brands."""

    brands: DataFrame
    placements: DataFrame
    rules: DataFrame
    allowed: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> Self:
        return cls(
            tables.brands,
            tables.placements,
            tables.medium_rules,
            tables.allowed_mediums,
        )

    def by_view(self, entries: DataFrame) -> DataFrame:
        """Expand each entry into one row per view it applies to."""
        scopes = self.brands.select(
            "view_id", explode(array("brand_name", lit(None))).alias("scope")
        )
        in_scope = col("brand_name").eqNullSafe(col("scope"))
        return entries.join(scopes, in_scope).drop("brand_name", "scope")

    def lists_by_view(self) -> DataFrame:
        """Return one row per view, with ``allowed_mediums`` and a rule array per field and kind.

        Grouping the rules up front means each input row needs only one comparison per rule.
        """
        is_case_sensitive = col("rule_field") == "placement"
        match_text = when(is_case_sensitive, col("match_text")).otherwise(
            lower("match_text")
        )
        rule = struct("priority", "medium", match_text.alias("match_text"))

        def collect_rules(field: str, kind: str) -> Column:
            condition = (col("rule_field") == field) & (col("match_kind") == kind)
            return collect_list(when(condition, rule)).alias(f"{field}_{kind}")

        allowlist = self.allowed.select(
            "brand_name", col("medium").alias("allowed_medium")
        )
        entries = self.by_view(
            self.rules.unionByName(allowlist, allowMissingColumns=True)
        )
        rules_by_view = entries.groupBy("view_id").agg(
            struct(
                *starmap(collect_rules, product(MATCH_FIELDS, MATCH_OPERATORS))
            ).alias("rules"),
            collect_set("allowed_medium").alias("allowed_mediums"),
        )
        return materialize(rules_by_view)


def relabel(df: DataFrame, rule_set: MediumRuleSet) -> DataFrame:
    """Relabel any DataFrame that has ``view_id``, ``medium``, ``source`` and ``ad_content``.

    The highest-priority matching rule sets ``medium`` and ``rule_priority``; rules do not chain.
    Also lower-cases ``source`` and adds ``raw_medium``, ``placement``, ``matched_rules`` (the
    priorities of all matching rules) and ``allowed``.
    """
    normalized_df = df.withColumns(
        {
            "raw_medium": lower(coalesce_not_set("medium")),
            "source": lower(coalesce_not_set("source")),
            "ad_content": coalesce_not_set("ad_content"),
        }
    )
    enriched_df = with_placement(normalized_df, rule_set.placements)
    top_rule = array_max("matching")
    medium = coalesce(top_rule["medium"], "raw_medium")
    return (
        enriched_df.join(rule_set.lists_by_view(), "view_id", "left")
        .withColumn(
            "matching",
            concat(*starmap(_matching_rules, product(MATCH_FIELDS, MATCH_OPERATORS))),
        )
        .withColumns(
            {
                "medium": medium,
                "rule_priority": top_rule["priority"],
                "matched_rules": col("matching.priority"),
                "allowed": coalesce(
                    array_contains("allowed_mediums", medium), lit(False)
                ),
            }
        )
        .drop("rules", "allowed_mediums", "matching")
    )


def _matching_rules(field: str, kind: str) -> Column:
    value = col(MATCH_FIELDS[field])
    match_fn = MATCH_OPERATORS[kind]
    return F.filter(
        f"rules.{field}_{kind}", lambda rule: match_fn(value, rule["match_text"])
    )
