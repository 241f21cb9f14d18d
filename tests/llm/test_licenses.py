"""Test license detection on standard notices, their variants and incidental mentions.

All copyright holders are fictional.
"""

from __future__ import annotations

import re

from changeweir.llm import license_catalog as catalog
from changeweir.llm.licenses import LicenseScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_query_plan

BSD_2_NOTICE = """/*
 * Copyright (c) 2001 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify it under the terms
# of the GNU {}General Public License as published by the Free Software Foundation; either
# version {} of the License, or (at your option) any later version.
#
# See the GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software,
subject to the following conditions:\r\n\r
The above copyright notice and this permission notice shall be included in all copies."""

EXPECTED_LICENSES_BY_NOTICE = {
    BSD_2_NOTICE: ["BSD-2-Clause"],
    BSD_2_NOTICE + NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    NON_ENDORSEMENT_CLAUSE + BSD_2_NOTICE: ["BSD-2-Clause"],
    f"{BSD_2_NOTICE} * Some other sentence.\n{NON_ENDORSEMENT_CLAUSE}": [
        "BSD-2-Clause"
    ],
    GNU_NOTICE_TEMPLATE.format("", "3"): ["GPL-3.0"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1"],
    MIT: ["MIT"],
    "a | b |\nRELEASED UNDER THE MIT LICENCE": ["MIT"],
    "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
    "# SPDX-License-Identifier: MIT AND GPL-3.0-or-later\nMIT or not": [
        "MIT",
        "GPL-3.0",
    ],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Some-note OR ISC) and (MPL-2.0 OR Own-1) */": [
        "GPL-2.0",
        "ISC",
        "MPL-2.0",
        "Unknown",
    ],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Photo: CC-BY 4.0": ["CC-BY-4.0"],
    "Copyright 2020. All rights\nreserved.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": ["Unknown"],
    "Licensed under the Example Community Terms.": ["Unknown"],
    "We compared the MIT License with the GNU General Public License. Get a fishing license.": [],
    f"{prose('long', 100_000)} Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_identifies_licenses_by_sentence_sequence(spark):
    scanned = LicenseScanner().scan(
        with_conflicting_columns(documents(spark, list(EXPECTED_LICENSES_BY_NOTICE)))
    )
    rows = collect_by_id(scanned)
    assert [rows[n].licenses for n in range(len(EXPECTED_LICENSES_BY_NOTICE))] == list(
        EXPECTED_LICENSES_BY_NOTICE.values()
    )
    assert rows[0].sentence_ids == ["reserved", "bsd-grant", "bsd-source", "bsd-binary"]
    assert not re.search("Python|Arrow|hashpartitioning", get_query_plan(scanned))


def test_selects_first_most_restrictive_license(spark):
    text = "Under the MIT License. Parts are under GPLv2. Others under the MPL 2.0. MIT licensed."
    scanned = LicenseScanner().scan(documents(spark, [text, text, None], [1, 1, None]))
    expected_row = (1, "GPL-2.0", "copyleft", ["MIT", "GPL-2.0", "MPL-2.0"])
    assert to_multiset(scanned.drop("sentence_ids")) == to_multiset(
        [expected_row, expected_row, (None, None, None, [])]
    )
    assert LicenseScanner().scan(documents(spark, [])).collect() == []


def test_rules_reference_exactly_the_catalog_sentences_and_categories():
    sentence_names = {sentence.name for sentence in catalog.SENTENCES}
    assert {
        name.rstrip("?") for rule in catalog.RULES for name in rule.sequence.split()
    } == sentence_names
    assert {rule.category for rule in catalog.RULES} == set(catalog.CATEGORIES)
