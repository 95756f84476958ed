"""Sentence-level detection of licence texts and notices, in a single pass with no shuffle.

Each sentence is normalised and mapped to the ids of the known sentence patterns it matches.
Ordered rules then rewrite a document's id sequence, such as ``<mit_grant><mit_notice>``
or ``<negation><names:GPL>``, into zero or more findings, such as ``[MIT]``.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    try_element_at,
    when,
)

from sitetally.llm.license_rules import (
    CATEGORIES,
    FAMILIES,
    FAMILY_PATTERN,
    NAME_PATTERN,
    NAMED,
    NEGATED,
    NEGATION_PATTERN,
    NOTICE_PATTERN,
    NOTICE_CORE_PATTERN,
    OR_LATER_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    VERSION_PATTERN,
    LicenseRule,
)

# Don't split on a single line break, since notices are usually wrapped, or inside "v. 2.0".
SENTENCE_END = r"(?<=[.!?])(?<!\bv\.)\s++|\n[\t\r /#*;-]*+\n"
WORD_SEPARATOR = r"(?:[^\p{L}\p{N}.]|(?<!\d)\.|\.(?!\d))++"
# Keywords that flag an unrecognised sentence for review. They don't affect the licences detected.
LICENSE_KEYWORDS = (
    "licens",
    "rights",
    "copyright",
    "permission",
    "redistribut",
    "warrant",
)

SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
SPDX_LINE = (
    rf"(?i)SPDX-License-Identifier:[ \t(]*{SPDX_ID}"
    rf"(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{SPDX_ID})*+"
)
SPDX_SYNTAX = rf"(?i)^[^:]*:|[ \t)]WITH[ \t]+{SPDX_ID}|[ \t)](?:AND|OR)(?=[ \t(])"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licences and return one row per input row, with ``doc_id`` and:

    - ``licenses``: the distinct licences found, in order of appearance. "All rights reserved" is
      reported only if it is the sole finding, since many permissive notices start with it. An
      unversioned licence is dropped if the same licence is also found with a version.
    - ``category``: the most restrictive category among them. If there are none, ``unknown`` when
      the text contains legal wording, otherwise ``none`` (including for null or empty text).
    - ``sentence_ids``: the ids of the matched sentences, in order.
    - ``n_unrecognised``: the number of unmatched sentences with a licence keyword, for review.

    Rows are processed independently, so null and duplicate ids pass through.
    """
    text = regexp_replace(coalesce("text", lit("")), SPDX_LINE, "\n\n$0\n\n")

    def with_sentence_ids(sentence: Column) -> Column:
        return sentence.withField(
            "ids", _match_known_sentences(sentence, sentence_patterns)
        )

    def needs_review(sentence: Column) -> Column:
        return (size(sentence["ids"]) == 0) & _contains_any(
            sentence["spelt"], LICENSE_KEYWORDS
        )

    sentences = transform(
        transform(split(text, SENTENCE_END), _with_normalized_text), with_sentence_ids
    )
    sentence_ids_df = docs.select("doc_id", sentences.alias("sentences")).select(
        "doc_id",
        flatten("sentences.ids").alias("sentence_ids"),
        size(F.filter("sentences", needs_review)).alias("n_unrecognised"),
    )
    findings_df = sentence_ids_df.withColumn(
        "findings", _apply_rules(col("sentence_ids"), rules)
    )
    categories = array_intersect(
        lit(list(CATEGORIES)), transform("licenses", _get_license_category)
    )
    has_legal_text = size("sentence_ids") + col("n_unrecognised") > 0
    fallback_category = when(has_legal_text, "unknown").otherwise("none")
    return findings_df.withColumn(
        "licenses", _drop_redundant_findings(col("findings"))
    ).select(
        "doc_id",
        "licenses",
        coalesce(try_element_at(categories, lit(-1)), fallback_category).alias(
            "category"
        ),
        "sentence_ids",
        "n_unrecognised",
    )


def cues_of(pattern: str) -> set[str]:
    """Return literal substrings, at least one of which occurs in every match of ``pattern``.

    For each top-level alternative, take the longest run of required letters outside any group.
    """
    pattern = re.sub(
        r"\\[pP]\{.*?\}|\\.|\[(?:\\.|[^\]])*\]|[a-z](?=[?*{])", " ", pattern
    )
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*(?:\)|$)", " ", pattern)
    return {
        max(re.findall("[a-z]+", branch), key=len, default="")
        for branch in pattern.split("|")
    }


def _contains_any(text: Column, parts: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, sorted(parts)))


def _with_normalized_text(sentence: Column) -> Column:
    """Return a struct of the raw sentence (``written``) and its normalised spelling (``spelt``)."""
    normalized = replace(lower(sentence), lit("licenc"), lit("licens"))
    normalized = regexp_replace(normalized, r"\+(?<=\d\+)", " or later")
    return struct(sentence.alias("written"), normalized.alias("spelt"))


def _match_known_sentences(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids matched in a sentence. There may be several if lines lack a full stop."""

    def get_phrase_ids(phrase: Column) -> Column:
        base_phrase = regexp_replace(phrase, f"^{NEGATION_PATTERN} ", "")
        known_id = _first_matching_name(
            base_phrase,
            {name: f"^(?:{pattern})$" for name, pattern in sentence_patterns.items()},
        )
        named_ids = transform(
            _extract_all_matches(phrase, NAME_PATTERN),
            lambda name: _tag_named_license(_to_spdx_id(name)),
        )
        ids = when(known_id.isNull(), named_ids).otherwise(array(known_id))
        negated_ids = flatten(
            transform(ids, lambda sentence_id: array(lit(NEGATED), sentence_id))
        )
        return when(base_phrase == phrase, ids).otherwise(negated_ids)

    phrase_pattern = f"(?:{NEGATION_PATTERN} )?(?:{'|'.join(sentence_patterns.values())}|{NOTICE_PATTERN})"
    raw = sentence["written"]
    normalized = sentence["spelt"]
    phrases = _extract_all_matches(
        trim(regexp_replace(normalized, WORD_SEPARATOR, " ")), phrase_pattern
    )
    spdx_tags = regexp_extract_all(
        regexp_replace(raw, SPDX_SYNTAX, " "), lit(SPDX_ID), 0
    )
    spdx_sentence_ids = transform(
        spdx_tags, lambda tag: _tag_named_license(_normalize_spdx_tag(tag))
    )
    # Prefilter to skip the regex search. It is derived from the patterns, so it can't miss a match.
    may_match = _contains_any(
        normalized,
        cues_of("|".join([*sentence_patterns.values(), NOTICE_CORE_PATTERN, "spdx"])),
    )
    return (
        when(~may_match, array())
        .when(raw.rlike(rf"\A{SPDX_LINE}\z"), spdx_sentence_ids)
        .otherwise(flatten(transform(phrases, get_phrase_ids)))
    )


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(rf"(?<!\S)(?:{pattern})(?!\S)"), 0)


def _first_matching_name(text: Column, patterns: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(text.rlike(pattern), name) for name, pattern in patterns.items())
    )


def _tag_named_license(licence: Column) -> Column:
    return concat(lit(f"{NAMED}:"), licence)


def _to_spdx_id(name: Column) -> Column:
    """Such as ``GPL-2.0-or-later`` for "gplv2 or any later"."""
    family_patterns = {
        key: rf"(?<!\S)(?:{spec.wording})"
        for key, spec in FAMILIES.items()
        if spec.wording
    }
    family = _first_matching_name(name, family_patterns)
    version = regexp_substr(
        regexp_replace(name, FAMILY_PATTERN, ""), lit(VERSION_PATTERN)
    )
    or_later_suffix = when(name.rlike(OR_LATER_PATTERN), "or-later")
    versioned_id = concat_ws(
        "-", family, regexp_replace(version, r"^\d$", "$0.0"), or_later_suffix
    )
    has_versions = family.isin(
        [key for key, spec in FAMILIES.items() if spec.versioned]
    )
    return when(has_versions, versioned_id).otherwise(family)


def _normalize_spdx_tag(tag: Column) -> Column:
    family = coalesce(_lookup_by_family(tag, FAMILIES), lit(""))
    suffix = substr(tag, length(family) + 1)
    return concat(family, replace(suffix, lit("+"), lit("-or-later")))


def _get_license_category(licence: Column) -> Column:
    categories = (family.category for family in FAMILIES.values())
    return coalesce(_lookup_by_family(licence, categories), lit("unknown"))


def _lookup_by_family(licence: Column, values: Iterable[str]) -> Column:
    """Return the value for the licence's family, or null. ``values`` is in ``FAMILIES`` order."""
    names_pattern = "|".join(sorted(FAMILIES, key=len, reverse=True))
    lookup_map = create_map(*map(lit, chain(*zip(map(str.lower, FAMILIES), values))))
    family = regexp_extract(licence, rf"(?i)^({names_pattern})(?:$|-\d|\+)", 1)
    return try_element_at(lookup_map, lower(family))


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order and return the distinct findings.

    A gap never spans an existing finding or extends into another full licence text.
    """
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    start_ids = {rule.sentences[0] for rule in rules if rule.gaps}
    for rule in rules:
        first_id, *remaining_ids = rule.sentences
        pattern = f"<{first_id}(?::([^>]*))?>"
        for sentence_id in remaining_ids:
            stop_pattern = "|".join(sorted(start_ids - {first_id} | {sentence_id}))
            pattern += (
                f"(?:<(?!(?:{stop_pattern})>)[^>]*>)*+" * rule.gaps
                + f"<{sentence_id}(?::[^>]*)?>"
            )
        sequence = regexp_replace(
            sequence, pattern, f"[{(rule.name or '').format('$1')}]"
        )
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))


def _drop_redundant_findings(findings: Column) -> Column:
    """Drop findings that are superseded by another finding."""

    def is_redundant(finding: Column) -> Column:
        has_versions = finding.isin(
            [name for name, spec in FAMILIES.items() if spec.versioned] + ["BSD"]
        )
        versioned_pattern = concat(lit("^"), finding, lit(r"-\d"))
        has_versioned_match = has_versions & exists(
            findings, lambda other: regexp_like(other, versioned_pattern)
        )
        return has_versioned_match | (
            (_get_license_category(finding) == "reserved") & (size(findings) > 1)
        )

    return F.filter(findings, lambda finding: ~is_redundant(finding))
