"""Column expressions for free-text tags and URLs. Predicates return false on null input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_like,
    rtrim,
    substring_index,
    when,
)

NOT_SET = "(not set)"
HOME_PAGE = "/"


def coalesce_not_set(text: Column | str) -> Column:
    return coalesce(text, lit(NOT_SET))


def contains_ignoring_case(text: Column | str, substring: Column) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return coalesce(
        substring.isNotNull() & lower(text).contains(lower(substring)), lit(False)
    )


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether a case-sensitive regular expression matches anywhere in ``text``."""
    return coalesce(regexp_like(text, lit(pattern)), lit(False))


def matches_any_ignoring_case(text: Column | str, patterns: tuple[str, ...]) -> Column:
    if not patterns:
        return lit(False)
    return matches(lower(text), "|".join(f"(?i:{pattern})" for pattern in patterns))


def is_digits(text: Column | str) -> Column:
    """Check whether ``text`` consists only of ASCII digits. A trailing newline is rejected."""
    return matches(text, r"\A[0-9]+\z")


def clean_url(path: Column | str) -> Column:
    """Lowercase a page path and strip its query string, fragment and trailing slashes."""
    base_path = substring_index(substring_index(path, "?", 1), "#", 1)
    trimmed = rtrim(base_path, lit("/"))
    return when(trimmed == "", HOME_PAGE).otherwise(coalesce_not_set(lower(trimmed)))
