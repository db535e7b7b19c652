"""Tests for license detection. All notices and copyright holders are synthetic."""

import random
from collections import Counter

import pytest

from segmentry.bounded import create_small_df
from segmentry.llm.license_catalogue import (
    CATEGORIES,
    CLAUSE_PATTERNS,
    LICENSE_KEYWORDS,
    NAMED_LICENSES,
    RULES,
)
from segmentry.llm.licenses import scan_licenses
from tests.llm.made_up import DOCUMENT_SCHEMA, documents, prose, with_clashing_columns

MIT_PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files (the "Software"), to deal in it as follows:

"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be\nincluded in all copies of it.\n"
BSD = """/* Copyright (c) 2001 Some Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
 *
"""
NOTICE = "Copyright 2004 A. N. Other Ltd. All rights reserved.\n"
ENDORSEMENT = " * 3. No name may be used to endorse or promote products derived from this software.\n"
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "junk |\nLICENSED UNDER THE APACHE LICENCE, VERSION 2.0\nmore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Available under the LGPLv2.1.": (["LGPL-2.1"], "copyleft"),
    "Distributed under the GPL.": (["GPL"], "copyleft"),
    "This form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If not": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non-commercial"),
    "Licensed under CC BY-NC-SA": (["CC-BY-NC-SA"], "non-commercial"),
    "Published under a Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;": (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: MIT\nint x;": (["MIT"], "permissive"),
    "License: MIT": (["MIT"], "permissive"),
    "All rights reserved.\nReleased under the MIT License.\n"
    * 2: (["All-Rights-Reserved", "MIT"], "proprietary"),
    "This text is dedicated to the public domain.": (
        ["Public-Domain"],
        "public-domain",
    ),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    MIT_PERMISSION + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_PERMISSION + 'THE SOFTWARE IS PROVIDED "AS IS".': (["MIT-0"], "permissive"),
    BSD
    + ENDORSEMENT.replace("No name", "Neither Some Inc. nor A. Holder"): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    NOTICE + BSD: (["BSD-2-Clause"], "permissive"),
    NOTICE
    + "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    NOTICE
    + "// Use of this code is governed by a BSD-style\n// license.": (
        ["BSD"],
        "permissive",
    ),
    NOTICE * 2: (["All-Rights-Reserved"], "proprietary"),
    "Copyright 2004 Some Holder.": ([], "none"),
    "SPDX-License-Identifier: (MIT OR Apache-2.0)": (
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    "Licensed under either the MIT License or the GPL, version 2.": (
        ["MIT", "GPL-2.0"],
        "copyleft",
    ),
    "Released under the MIT License, unlike the editor and the GPL tools. Or the LGPL.": (
        ["MIT"],
        "permissive",
    ),
    "   Apache License\n  Version 2.0, January 2004\n\nTERMS": (
        ["Apache-2.0"],
        "permissive",
    ),
    "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": (
        ["LGPL-3.0"],
        "copyleft",
    ),
    "GNU Free Documentation License\n Version 1.3, 3 November 2008": (
        ["GFDL-1.3"],
        "copyleft",
    ),
    "Then came the Apache License, Version 2.0 (January 2004).": ([], "none"),
    MIT_NOTICE + MIT_PERMISSION: ([], "none"),
    MIT_PERMISSION + "You must pay us first. " + MIT_NOTICE: ([], "none"),
    "This is not licensed under the MIT License. It isn't released under the GPL.": (
        [],
        "none",
    ),
    "The MIT License is shorter than the Apache License, Version 2.0.": ([], "none"),
    "Students are subject to MIT rules. Not all rights are reserved for them.": (
        [],
        "none",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return dict(zip(CASES, sorted(scan_licenses(documents(spark, CASES)).collect())))


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_licenses_and_category(scanned, text):
    assert (scanned[text].licenses, scanned[text].category) == CASES[text]


def test_reports_sentences_even_when_no_rule_matches(scanned):
    assert scanned[MIT_NOTICE + MIT_PERMISSION].sentences == [
        "mit-notice",
        "mit-permission",
    ]


def test_license_catalogue_is_consistent():
    known_clauses = {*CLAUSE_PATTERNS, *(f"under-{name}" for name in NAMED_LICENSES)}
    assert {
        clause.rstrip("?") for rule in RULES for clause in rule.sentences.split()
    } == known_clauses
    assert {rule.category for rule in RULES} == set(CATEGORIES)
    assert all(
        any(keyword in pattern for keyword in LICENSE_KEYWORDS)
        for pattern in CLAUSE_PATTERNS.values()
    )


def test_handles_null_empty_duplicate_and_long_documents(spark):
    long_text = (
        prose(random.Random(1), 100) * 200
        + " " * 100_000
        + "-" * 100_000
        + "\nAll rights reserved."
    )
    rows = [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (2, "", "aa", "web"),
        (None, long_text, "aa", "web"),
    ]
    actual = scan_licenses(
        with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    ).collect()
    expected = {(1, "none", 0): 1, (2, "none", 0): 2, (None, "proprietary", 2): 1}
    assert (
        Counter(
            (row.doc_id, row.category, len(row.licenses + row.sentences))
            for row in actual
        )
        == expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()
