"""Test license detection by sentence sequence matching. The notices are assembled for these tests."""

import re

from imagelens.llm import queries
from imagelens.llm.license_rules import RULES, SENTENCE_PATTERNS
from imagelens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    table,
    add_conflicting_columns,
)
from tests.support import get_query_plan, read_rows

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright\n   notice."
)
BSD_NO_ENDORSEMENT_CLAUSE = """3. Neither the name of the holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software (the "Software"),
subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""

CASES = {
    f"Copyright 2020 Nobody. All rights reserved.\n{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}\n{BSD_NO_ENDORSEMENT_CLAUSE}\n{BSD_DISCLAIMER}": [
        "BSD-3-Clause"
    ],
    f"{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}\n\n{BSD_DISCLAIMER}".replace(
        "\n", "\n * "
    ): [
        "BSD-2-Clause"
    ],
    f"{BSD_BINARY_CLAUSE}\n{BSD_SOURCE_CLAUSE}\n{BSD_GRANT}": [],
    f"{BSD_GRANT}\n{prose(0, 8)}.\n{BSD_SOURCE_CLAUSE}": [],
    MIT.replace("\n", "\r\n# "): ["MIT"],
    f"{prose(1)} |\nReleased under the MIT License.\n{prose(2)}": ["MIT"],
    "This is not released under the MIT License.": [],
    "She studied at MIT and holds a driving license.": [],
    'Licensed under the Apache License, Version 2.0 (the "License"); see the notice.': [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General\n"
    "Public License as published by the Free Software Foundation; either version 2 of the License.": [
        "GPL-2.0"
    ],
    "// SPDX-License-Identifier: LGPL-2.1-only\n// SPDX-License-Identifier: MIT": [
        "LGPL-2.1",
        "MIT",
    ],
    "AVAILABLE UNDER A CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 3.0 LICENCE!": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "This text is in the public domain.": ["Public-Domain"],
    "All rights reserved.": ["All-Rights-Reserved"],
    f"{prose(3, 200_000)}\nLicensed under CC BY 4.0.": ["CC-BY-4.0"],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def test_detects_notices_regardless_of_line_wrapping_comment_markers_and_case(spark):
    results = sorted(
        scan_licenses(
            add_conflicting_columns(make_documents_df(spark, list(CASES)))
        ).collect()
    )
    assert [row.licenses for row in results] == list(CASES.values())
    assert results[2].sentence_ids == ["bsd-binary", "bsd-source", "bsd-grant"]
    assert all(
        (row.license is None) == (row.category is None) == (not row.licenses)
        for row in results
    )


def test_selects_most_restrictive_license_even_for_null_ids_and_duplicate_rows(spark):
    dual_license_text = "Released under the MIT License. Licensed under CC BY-NC 4.0."
    rows = [
        (None, dual_license_text),
        (None, dual_license_text),
        (1, "All rights reserved. Released under the MIT License."),
    ]
    results = scan_licenses(table(spark, "documents", rows)).select(
        "doc_id", "license", "category"
    )
    assert results.collect() == [
        *[(None, "CC-BY-NC-4.0", "noncommercial")] * 2,
        (1, "MIT", "permissive"),
    ]
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sequence.split()
    } == set(SENTENCE_PATTERNS)


def test_scans_sample_without_shuffles_or_python_udfs(spark, sample_dir):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    results = queries.license_scan(spark, sample_dir)
    docs = read_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: {
            name for notice, name in license_by_notice.items() if notice in row["text"]
        }
        for row in docs
    }
    assert {row.doc_id: set(row.licenses) for row in results.collect()} == expected
    assert not re.search("Python|Arrow|Exchange", get_query_plan(results))
