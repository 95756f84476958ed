"""Sentence patterns for licence texts and notices, and the rules that map them to licences.

Patterns match normalised text: lower case, "licence" spelt "license", and alphanumeric words
separated by single spaces. Dots are kept only inside numbers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "unknown",
    "reserved",
)


class LicenseFamily(NamedTuple):
    """All versions of a licence, with an optional regex that matches its name in notices."""

    category: str
    wording: str | None = None
    versioned: bool = False


_CC_ALIASES = (
    "cc by",
    "creative commons attribution",
    "creativecommons org licenses by",
)
_CC_PATTERN = f"(?:{'|'.join(_CC_ALIASES)})"
_NC = r" (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = r" (?:sa|share ?alike)"

# Licence families keyed by SPDX name. If several patterns match, the first takes precedence.
FAMILIES = {
    "AGPL": LicenseFamily("copyleft", r"affero (?:general public|gpl)|agpl", True),
    "LGPL": LicenseFamily(
        "weak-copyleft", r"(?:lesser|library) (?:general public|gpl)|lgpl", True
    ),
    "GPL": LicenseFamily("copyleft", r"general public(?= license)|gpl", True),
    "GFDL": LicenseFamily("copyleft", r"free documentation(?= license)|gfdl", True),
    "MPL": LicenseFamily("weak-copyleft", r"mozilla public|mpl", True),
    "EPL": LicenseFamily("weak-copyleft", r"eclipse public|epl", True),
    "Apache": LicenseFamily("permissive", r"apache(?: software| org licenses)?", True),
    "Artistic": LicenseFamily("weak-copyleft", r"artistic(?= license| \d)", True),
    "BSL": LicenseFamily("permissive", r"boost software", True),
    "MIT-0": LicenseFamily("permissive", r"mit (?:0|no attribution)"),
    "MIT": LicenseFamily("permissive", r"mit"),
    "ISC": LicenseFamily("permissive", r"isc"),
    "Zlib": LicenseFamily("permissive", r"zlib"),
    "BSD-4-Clause": LicenseFamily(
        "permissive", r"bsd 4 clause|(?:4 clause|original) bsd"
    ),
    "BSD-3-Clause": LicenseFamily(
        "permissive", r"bsd 3 clause|(?:3 clause|new|modified) bsd"
    ),
    "BSD-2-Clause": LicenseFamily(
        "permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"
    ),
    "BSD": LicenseFamily("permissive", r"bsd"),
    "Unlicense": LicenseFamily("public-domain", r"unlicense"),
    "CC0": LicenseFamily(
        "public-domain", r"cc0|creative ?commons (?:org publicdomain )?zero", True
    ),
    "CC-BY-NC-ND": LicenseFamily("non-commercial", _CC_PATTERN + _NC + _ND, True),
    "CC-BY-NC-SA": LicenseFamily("non-commercial", _CC_PATTERN + _NC + _SA, True),
    "CC-BY-NC": LicenseFamily("non-commercial", _CC_PATTERN + _NC, True),
    "CC-BY-ND": LicenseFamily("no-derivatives", _CC_PATTERN + _ND, True),
    "CC-BY-SA": LicenseFamily("copyleft", _CC_PATTERN + _SA, True),
    "CC-BY": LicenseFamily("permissive", _CC_PATTERN, True),
    "Public-Domain": LicenseFamily("public-domain"),
    "All-Rights-Reserved": LicenseFamily("reserved"),
}

# A licence name in a notice, with an optional version before or after it.
FAMILY_PATTERN = "|".join(
    family.wording for family in FAMILIES.values() if family.wording
)
VERSION_PATTERN = r"\d(?:\.\d)?"
OR_LATER_PATTERN = r" or (?:at your option )?(?:any )?(?:later|newer)"
NAME_PATTERN = (
    rf"(?:version {VERSION_PATTERN}(?:{OR_LATER_PATTERN})? of the (?:gnu )?)?(?:{FAMILY_PATTERN})(?: license)?"
    r"(?:(?: as published by the free software foundation(?: either)?)? ?(?:version |v ?)?"
    rf"{VERSION_PATTERN}(?:(?: of the license)?{OR_LATER_PATTERN})?)?(?!\S)"
)
_NAME_LIST_PATTERN = rf"{NAME_PATTERN}(?:(?: (?:or|and|nor|under|the|terms|of|a|gnu)){{0,7}} {NAME_PATTERN}){{0,9}}"

# Phrases that grant a licence, as opposed to merely mentioning one.
_GRANT_PATTERN = (
    r"(?:(?:re)?licensed|released|(?:re)?distributed|published|available|provided|offered|shared"
    r"|used|reused|but|rather) under|(?:modify it under|subject to) the terms"
    r"|governed by|covered by|^license"
)
_NAME_PREFIX_PATTERN = (
    r"(?: (?!(?:not|neither|than|except|unlike|instead|but)(?!\S))\S+){0,10}?"
)
# Licence markers and URLs that count as a notice on their own, e.g. in a photo credit.
_MARKER_PATTERN = "|".join(
    [
        *(rf"{alias}(?:{_NC}|{_ND}|{_SA}| \d\.\d)" for alias in _CC_ALIASES),
        r"cc0 \d|creativecommons org publicdomain|apache org licenses license",
    ]
)
NOTICE_PATTERN = rf"(?:{_GRANT_PATTERN}){_NAME_PREFIX_PATTERN} {_NAME_LIST_PATTERN}|(?={_MARKER_PATTERN}){NAME_PATTERN}|{_NAME_LIST_PATTERN} licensed"
# The required part of each of the three notice forms above, other than the licence names.
NOTICE_CORE_PATTERN = f"{_GRANT_PATTERN}|{_MARKER_PATTERN}|licensed"

# A negation applies only to the next phrase, skipping any auxiliary words. It therefore covers
# "may not be copied or distributed under", but not "if not stated otherwise, licensed under".
NEGATION_PATTERN = (
    r"(?:not(?! only)|cannot|(?:is|are|was|were|has|have|ca|wo|must|should)n t|never|no longer"
    r"|neither|nor|formerly|previously|used to"
    r"|(?:no part|none|nothing)(?: \S+){0,6}? (?:is|are|was|may|can|shall))"
    r"(?: (?:be|been|being|to|yet|ever|longer|any|made|\w+ly|(?:\w+ed ){1,4}or)){0,5}"
)

# Patterns for known sentences from public licence texts, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": r"all rights reserved",
    "as_is": r"(?:is provided|distributed on an)(?: (?!under )\S+){0,8}? as is"
    r"(?: \S+){0,8}? warrant\w+",
    "public_domain": r"(?:dedicated to|placed in|(?:work|text|file) is in|released into)"
    r" the public domain",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice(?: \S+){0,4}? shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_adverts": r"advertising materials mentioning(?: \S+){0,8}? must display the following"
    r" acknowledge?ment",
    "bsd_endorse": r"to endorse or promote products derived from this software without specific"
    r" prior written permission",
    "unlicense_grant": r"free and unencumbered software released into the public domain",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"origin of this software must not be misrepresented",
    "boost_grant": r"granted free of charge to any person or organization obtaining a copy",
    # Start markers of full licence texts: the title, or a sentence unique to that version.
    "gpl1": r"general public license version 1 february 1989",
    "gpl2": r"general public license version 2 june 1991"
    r"|this general public license applies to most of the free software foundation s software",
    "gpl3": r"general public license version 3 29 june 2007"
    r"|gnu general public license is a free copyleft license for software",
    "agpl3": r"affero general public license (?:version 3 19 november 2007|is a free copyleft)",
    "lgpl2": r"library general public license version 2 june 1991"
    r"|first released version of the library gpl",
    "lgpl21": r"lesser general public license version 2\.1 february 1999"
    r"|first released version of the lesser gpl",
    "lgpl3": r"lesser general public license (?:version 3 29 june 2007|incorporates the terms)",
    "gfdl12": r"free documentation license version 1\.2 november 2002",
    "gfdl13": r"free documentation license version 1\.3 3 november 2008",
    "mpl11": r"commercial use means distribution or otherwise making the covered code available",
    "mpl2": r"legal entity that creates contributes to the creation of or owns covered software",
    "apache2": r"apache license version 2\.0 january 2004",
    "artistic1": r"maintains some semblance of artistic control over the development",
    "cc0": r"most jurisdictions throughout the world automatically confer exclusive copyright",
    # End markers of full licence texts, with or without an appendix of sample notices.
    "end_of_terms": r"end of terms and conditions",
    "gnu_appendix_end": r"you should also get your employer if you work as a programmer",
    "lgpl3_end": r"permanent authorization for you to choose that version for the library",
    "gfdl_end": r"if your document contains nontrivial examples of program code",
    "mpl11_end": r"text of this exhibit a may differ slightly",
    "mpl2_end": r"this source code form is incompatible with secondary licenses",
}

# Special sentence ids for a negation (emitted before each id it negates) and a named licence.
NEGATED, NAMED = "negation", "names"
ANY_SENTENCE = r"\w+"


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of consecutive sentence ids to the licence ``name``.

    If ``gaps`` is set, intervening sentences are allowed and also consumed, so licences mentioned
    inside a full licence text are ignored. ``{}`` is a placeholder for the licence in a notice.
    """

    name: str | None
    sentences: tuple[str, ...]
    gaps: bool = False


def _build_full_text_rules(
    name: str, start_id: str, *end_ids: str
) -> list[LicenseRule]:
    """Build rules matching a full text up to the last of ``end_ids`` found, or a truncated text."""
    span_rules = (
        LicenseRule(name, (start_id, *end_ids[:n]), True)
        for n in range(len(end_ids), 0, -1)
    )
    return [*span_rules, LicenseRule(name, (start_id,))]


_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_GNU_ENDINGS = ("end_of_terms", "gnu_appendix_end")

# Rules consume the ids they match, so negations go first and longer sequences precede shorter ones.
RULES = (
    LicenseRule(None, (NEGATED, ANY_SENTENCE)),
    *_build_full_text_rules("Apache-2.0", "apache2", "end_of_terms"),
    *_build_full_text_rules("LGPL-3.0", "lgpl3", "lgpl3_end"),
    *_build_full_text_rules("LGPL-2.1", "lgpl21", *_GNU_ENDINGS),
    *_build_full_text_rules("LGPL-2.0", "lgpl2", *_GNU_ENDINGS),
    *_build_full_text_rules("AGPL-3.0", "agpl3", *_GNU_ENDINGS),
    *_build_full_text_rules("GPL-3.0", "gpl3", *_GNU_ENDINGS),
    *_build_full_text_rules("GPL-2.0", "gpl2", *_GNU_ENDINGS),
    *_build_full_text_rules("GPL-1.0", "gpl1", *_GNU_ENDINGS),
    *_build_full_text_rules("GFDL-1.3", "gfdl13", "gfdl_end"),
    *_build_full_text_rules("GFDL-1.2", "gfdl12", "gfdl_end"),
    *_build_full_text_rules("MPL-2.0", "mpl2", "mpl2_end"),
    *_build_full_text_rules("MPL-1.1", "mpl11", "mpl11_end"),
    *_build_full_text_rules("Artistic-1.0", "artistic1"),
    *_build_full_text_rules("CC0-1.0", "cc0"),
    LicenseRule("BSD-4-Clause", (*_BSD_CLAUSES, "bsd_adverts", "bsd_endorse")),
    LicenseRule("BSD-3-Clause", (*_BSD_CLAUSES, "bsd_endorse")),
    LicenseRule("BSD-2-Clause", _BSD_CLAUSES),
    LicenseRule("MIT", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", ("mit_grant", "as_is")),
    LicenseRule("ISC", ("isc_grant",)),
    LicenseRule("Zlib", ("zlib_grant", "zlib_origin")),
    LicenseRule("BSL-1.0", ("boost_grant",)),
    LicenseRule("Unlicense", ("unlicense_grant",)),
    LicenseRule("{}", (NAMED,)),
    LicenseRule("Public-Domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", ("rights_reserved",)),
)
