"""Pure-Python reference license scanner: match word by word, then apply rules to sentence IDs."""

import re

from sitetally.llm import license_rules as known
from sitetally.llm.licenses import SENTENCE_END, SPDX_LINE

PHRASE_PATTERNS = {
    name: re.compile(rf"({known.NEGATION_PATTERN} )?(?:{pattern})(?!\S)")
    for name, pattern in {
        **known.SENTENCE_PATTERNS,
        known.NAMED: known.NOTICE_PATTERN,
    }.items()
}


def get_license_family(license_id: str) -> str:
    matches = (
        name
        for name in known.FAMILIES
        if re.match(rf"(?i){name}($|-\d|\+)", license_id)
    )
    return max(matches, key=len, default="")


def find_named_licenses(notice: str) -> list[str]:
    licenses = []
    for name in re.findall(rf"(?<!\S){known.NAME_PATTERN}", notice):
        license_id, family = next(
            (family_name, family)
            for family_name, family in known.FAMILIES.items()
            if re.search(rf"(?<!\S)(?:{family.wording})", name)
        )
        if family.versioned and (
            version := re.search(known.VERSION_PATTERN, name.replace("cc0", ""))
        ):
            license_id += f"-{float(version[0])}" + "-or-later" * bool(
                re.search(known.OR_LATER_PATTERN, name)
            )
        licenses.append(f"names:{license_id}")
    return licenses


def parse_spdx_tags(line: str) -> list[str]:
    tokens = re.findall(r"[^\s()]+", line.partition(":")[2])
    tags = [
        tag
        for operator, tag in zip(["", *tokens[1::2]], tokens[::2])
        if operator.upper() != "WITH"
    ]
    normalized = (
        get_license_family(tag) + tag[len(get_license_family(tag)) :] for tag in tags
    )
    return [f"names:{tag.replace('+', '-or-later')}" for tag in normalized]


def get_sentence_ids(sentence: str) -> list[str]:
    if re.fullmatch(SPDX_LINE, sentence):
        return parse_spdx_tags(sentence)
    normalized = re.sub(r"(\d)\+", r"\1 or later", sentence.lower()).replace(
        "licenc", "licens"
    )
    words = " ".join(re.findall(r"(?:[^\W_]|(?<=\d)\.(?=\d))+", normalized))
    sentence_ids = []
    start = 0
    for word in re.finditer(r"\S+", words):
        for name, pattern in PHRASE_PATTERNS.items():
            if word.start() >= start and (match := pattern.match(words, word.start())):
                for sentence_id in (
                    find_named_licenses(match[0]) if name == known.NAMED else [name]
                ):
                    sentence_ids += (
                        [known.NEGATED, sentence_id] if match[1] else [sentence_id]
                    )
                start = match.end()
    return sentence_ids


def find_match_end(rule: known.LicenseRule, ids: list, start: int) -> int | None:
    """Return the rule match's exclusive end index, or None. Tuples in ``ids`` are prior matches."""
    opening_ids = {other.sentences[0] for other in known.RULES if other.gaps} - {
        rule.sentences[0]
    }
    remaining = list(rule.sentences)
    for i in range(start, len(ids)):
        if isinstance(ids[i], tuple):
            return None
        if remaining[0] in (known.ANY_SENTENCE, ids[i].partition(":")[0]):
            del remaining[0]
            if not remaining:
                return i + 1
        elif i == start or not rule.gaps or ids[i] in opening_ids:
            return None
    return None


def scan_text(text: str) -> tuple[list[str], str, list[str]]:
    """Return the detected licenses, license category and sentence IDs for a text."""
    sentences = re.split(SENTENCE_END, re.sub(SPDX_LINE, "\n\n\\g<0>\n\n", text))
    sentence_ids = [
        sentence_id
        for sentence in sentences
        for sentence_id in get_sentence_ids(sentence)
    ]
    ids = list(sentence_ids)
    for rule in known.RULES:
        for start in range(len(ids)):
            if end := find_match_end(rule, ids, start):
                ids[start:end] = [
                    ((rule.name or "").format(ids[start].partition(":")[2]),)
                ]

    detected = list(
        dict.fromkeys(
            entry[0] for entry in ids if isinstance(entry, tuple) and entry[0]
        )
    )
    unversioned = {
        re.sub(r"-[1-9].*", "", name) for name in detected if re.search(r"-[1-9]", name)
    }
    licenses = [
        name for name in detected if name not in {*unversioned, "All-Rights-Reserved"}
    ] or detected
    unknown_family = known.LicenseFamily("unknown")
    categories = [
        known.FAMILIES.get(get_license_family(name), unknown_family).category
        for name in licenses
    ]
    has_legal_terms = sentence_ids or re.search(
        "(?i)licen|rights|copyright|permission|warrant", text
    )
    fallback = "unknown" if has_legal_terms else "none"
    return (
        licenses,
        max(categories, key=known.CATEGORIES.index, default=fallback),
        sentence_ids,
    )
