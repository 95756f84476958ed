from pathlib import Path
from random import Random

import pytest

from sitetally.llm import licenses, queries
from sitetally.llm.license_rules import (
    ANY_SENTENCE,
    CATEGORIES,
    FAMILIES,
    NAMED,
    NEGATED,
    RULES,
    SENTENCE_PATTERNS,
)
from sitetally.llm.licenses import cues_of, scan_licenses
from tests.llm import plain_licenses
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    get_executed_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, sample_folder

SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")

# These notices and their copyright holders are synthetic test data.
BSD = """ * Copyright (c) 2020 Nobody
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NO_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from this
 *    software without specific prior written permission.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
GPL_HEADER = """# You can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the
# License, or (at your option) any later version."""

NOTICES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + NO_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    GPL_HEADER: (["GPL-2.0-or-later"], "copyleft"),
    "Licenced under the GNU Lesser General Public Licence v2.1": (
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "Text is available under CC BY-SA 3.0; see more.": (["CC-BY-SA-3.0"], "copyleft"),
    "Released under CC-BY 4.0. Photos licensed under CC BY-NC-ND.": (
        ["CC-BY-4.0", "CC-BY-NC-ND"],
        "non-commercial",
    ),
    "ALL RIGHTS RESERVED. All rights reserved.": (["All-Rights-Reserved"], "reserved"),
    "This work is in the public domain.": (["Public-Domain"], "public-domain"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Many people like the Apache License.": ([], "unknown"),
    "Released under MIT.": (["MIT"], "permissive"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "This project is MIT licensed.": (["MIT"], "permissive"),
    "Dual licensed under MIT or the GPLv3+.": (["MIT", "GPL-3.0-or-later"], "copyleft"),
    "Released under version 2.1 of the GNU LGPL": (["LGPL-2.1"], "weak-copyleft"),
    "Licensed under the GNU General Public License (GPL), version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Photo: Jane Doe, CC BY-NC 4.0": (["CC-BY-NC-4.0"], "non-commercial"),
    "See https://creativecommons.org/licenses/by-nc/4.0/": (
        ["CC-BY-NC-4.0"],
        "non-commercial",
    ),
    "I was put in cc by mistake. It is available under the general public's eyes.": (
        [],
        "none",
    ),
    "It is no longer available under the MIT License. All rights reserved.": (
        ["All-Rights-Reserved"],
        "reserved",
    ),
    "This isn't licensed under the MIT License.": ([], "unknown"),
    "This may not be distributed under the GPL.": ([], "unknown"),
    "No part of it may be copied, altered or shared under CC BY 4.0 or MIT.": (
        [],
        "unknown",
    ),
    "It was never dedicated to the public domain and isn’t MIT-licensed.": (
        [],
        "unknown",
    ),
    "It is not licensed under the GPL but under MIT.": (["MIT"], "permissive"),
    "Licensed under the MIT License, not the GPL.": (["MIT"], "permissive"),
    "Previously released under the GPL, it is now available under MIT.": (
        ["MIT"],
        "permissive",
    ),
    "If not stated otherwise, licensed under the MIT License.": (["MIT"], "permissive"),
    "It is available under any licence other than the GPL.": ([], "unknown"),
    "/* SPDX-License-Identifier: GPL-2.0+ */": (["GPL-2.0-or-later"], "copyleft"),
    "# SPDX-License-Identifier: MIT-0\nimport or": (["MIT-0"], "permissive"),
    "spdx-license-identifier: (gpl-2.0-only WITH Linux-syscall-note) OR (bsd-3-clause)": (
        ["GPL-2.0-only", "BSD-3-Clause"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT AND LicenseRef-Ours.": (
        ["MIT", "LicenseRef-Ours"],
        "unknown",
    ),
    "Sie kam mit dem Zug. " * 20_000
    + "Released under the MIT License.": (["MIT"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licenses(make_documents(spark, enumerate(NOTICES))).collect()
    return {row.doc_id: row for row in rows}


@pytest.mark.parametrize(("number", "wanted"), list(enumerate(NOTICES.values())))
def test_detects_licenses_and_category_in_notices(scanned, number, wanted):
    assert (scanned[number].licenses, scanned[number].category) == wanted


def test_sentences_are_listed_in_order(scanned):
    assert scanned[1].sentence_ids == [
        "copyright",
        "rights_reserved",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
        "bsd_endorse",
    ]
    assert (scanned[1].n_unrecognised, scanned[13].n_unrecognised) == (0, 1)


def test_rules_use_only_known_sentences_and_categories():
    assert all(
        set(rule.sentences) <= {*SENTENCE_PATTERNS, NEGATED, NAMED, ANY_SENTENCE}
        for rule in RULES
    )
    assert all(family.category in CATEGORIES for family in FAMILIES.values())
    names = {rule.name for rule in RULES} - {None, "{}"}
    assert all(plain_licenses.get_license_family(name) in FAMILIES for name in names)


def read_system_licenses() -> dict[str, str]:
    """Return the full license texts shipped with Debian-based systems, keyed by SPDX ID."""
    spdx_ids = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    for path in SYSTEM_LICENSE_DIR.glob("*-*"):
        spdx_ids[path.name] = path.name if "." in path.name else f"{path.name}.0"
    paths = {
        spdx_id: SYSTEM_LICENSE_DIR / filename
        for filename, spdx_id in sorted(spdx_ids.items())
    }
    return {
        spdx_id: path.read_text() for spdx_id, path in paths.items() if path.exists()
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.exists(), reason="this system has no licence texts"
)
def test_full_text_matches_only_its_own_license_even_when_concatenated(spark):
    texts = read_system_licenses()
    cases = [([name], text) for name, text in texts.items()]
    cases += [
        ([name], text.partition("How to Apply")[0]) for name, text in texts.items()
    ]
    for subset in (cases[: len(texts)], cases[len(texts) :][::-1]):
        concatenated = "\n\nReleased under MIT.\n\n".join(text for _, text in subset)
        cases.append(
            ([*subset[0][0], "MIT", *(name for (name,), _ in subset[1:])], concatenated)
        )
    result = scan_licenses(make_documents(spark, enumerate(text for _, text in cases)))
    assert rows_of(result, "doc_id", "licenses") == list(
        enumerate(names for names, _ in cases)
    )


def test_cues_include_only_required_literals():
    assert cues_of(r"(?:longest )?colou?r\w+ by|[a-z(]{3}ab|free(?: (?:x|yyyyy))") == {
        "colo",
        "ab",
        "free",
    }
    assert "" in cues_of(r"terms|(?:one|other)\d")


@pytest.mark.parametrize(
    "cues", [cues_of, lambda _: {""}], ids=["with cues", "without"]
)
def test_randomly_mixed_paragraphs_match_reference(spark, monkeypatch, cues):
    monkeypatch.setattr(licenses, "cues_of", cues)
    rng = Random(0)
    license_paragraphs = [
        text.split("\n\n") for text in read_system_licenses().values()
    ]
    notices = [text for text in NOTICES if len(text) < 1000] + [
        MIT_GRANT,
        MIT_NOTICE,
        "not",
    ]
    rows = []
    for doc_id in range(300):
        parts = [
            part for part in rng.choice([[], *license_paragraphs]) if rng.random() < 0.3
        ]
        for notice in rng.sample(notices, rng.randint(0, 4)):
            parts.insert(rng.randint(0, len(parts)), notice)
        rows.append((doc_id, rng.choice([" ", "\n", "\n\n"]).join(parts)))
    result = scan_licenses(make_documents(spark, rows))
    expected = [(doc_id, *plain_licenses.scan_text(text)) for doc_id, text in rows]
    assert rows_of(result, "doc_id", "licenses", "category", "sentence_ids") == expected


def test_edge_case_rows_and_empty_input_have_no_licenses(spark):
    result = scan_licenses(
        with_conflicting_columns(make_documents(spark, edge_case_rows()))
    ).collect()
    assert [tuple(row)[1:] for row in result] == [([], "none", [], 0)] * len(
        edge_case_rows()
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_detects_all_license_notices_without_shuffle(spark):
    phrases = {
        "GPL": "GNU General",
        "MIT": "MIT License",
        "Apache": "Apache",
        "CC": "CC BY",
    }
    phrases["All"] = "All rights reserved"
    result = queries.document_licenses(spark, sample_folder("sf0.01"))
    actual = {
        row.doc_id: {name.split("-")[0] for name in row.licenses}
        for row in result.collect()
    }
    assert any(actual.values()) and "Exchange" not in get_executed_plan(result)
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        assert actual[doc_id] == {
            name for name, phrase in phrases.items() if phrase in text
        }
