"""Tests for licence detection on notices and abridged licence texts, intact and modified."""

import pytest

from tallyhouse.llm.documents import read_table
from tallyhouse.llm.licence_catalogue import Catalogue, Rule
from tallyhouse.llm.licences import scan_licences
from tallyhouse.llm.queries import licence_scan
from tests.llm.samples import (
    assert_no_python_udf_or_shuffle,
    documents,
    edge_case_rows,
    prose,
)

MIT = [
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.",
]
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software.",
    'THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES END.',
]
GPL = (
    "This program is free software; you can redistribute it and/or modify it\n# under the terms of "
    "the GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.\n#\n# This program is distributed in "
    "the hope that it will be useful, but WITHOUT ANY WARRANTY."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at\n\n"
    "    http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by law, software "
    'distributed under the License is distributed on an "AS IS" BASIS. See the License for the '
    "specific language governing permissions."
)
ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"


def block_comment(*sentences):
    return "\n * ".join(["/*", *sentences])


CASES = {
    block_comment(*MIT): (["MIT"], "permissive", False),
    block_comment(MIT[0], *MIT[2:]): (["MIT-0"], "permissive", False),
    block_comment(
        *MIT[:2], "The Software shall be used for Good, not Evil.", *MIT[2:]
    ): (
        ["JSON"],
        "restricted",
        False,
    ),
    block_comment(*MIT[:2], "Nobody may sell it.", *MIT[2:]): ([], None, True),
    block_comment(*reversed(MIT)): ([], None, True),
    block_comment("Copyright 2020 Jo. All rights reserved.", *BSD): (
        ["BSD-3-Clause"],
        "permissive",
        False,
    ),
    block_comment(*BSD[:3], BSD[4]): (["BSD-2-Clause"], "permissive", False),
    GPL: (["GPL-2.0-or-later"], "copyleft", False),
    APACHE: (["Apache-2.0"], "permissive", False),
    "It is licenced under the GNU Lesser General Public Licence, version 2.1.": (
        ["LGPL-2.1-only"],
        "weak-copyleft",
        False,
    ),
    "released under AGPLv3+": (["AGPL-3.0-or-later"], "copyleft", False),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
        False,
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["MIT", "Apache-2.0"],
        "permissive",
        False,
    ),
    "a | b |\nLicensed under CC BY-NC-SA 4.0.\nText. Released under the MIT License.": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "non-commercial",
        False,
    ),
    f"{prose(30_000, 1).replace('a ', '. ')}. All rights reserved.": (
        [ALL_RIGHTS_RESERVED],
        "proprietary",
        False,
    ),
    "This is not licensed under the MIT License.": ([], None, True),
    "They studied under a professor at MIT.": ([], None, False),
}


@pytest.fixture(scope="module")
def results(spark):
    return scan_licences(
        documents(spark, [*enumerate(CASES), *edge_case_rows()])
    ).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_identifies_licence_from_sentence_sequence(results, number):
    row = results[number]
    assert (row.licences, row.family, row.needs_review) == list(CASES.values())[number]


def test_reports_sentence_ids_for_unmatched_text(results):
    assert (
        results[3].sentence_ids
        == results[4].sentence_ids[::-1]
        == results[0].sentence_ids
    )
    assert results[0].sentence_ids[:2] == ["mit-grant", "mit-notice"]


def test_edge_case_rows_have_no_licence(results):
    expected = [(doc_id, [], None, [], False) for doc_id, _ in edge_case_rows()]
    assert list(map(tuple, results[len(CASES) :])) == expected


def test_first_matching_catalogue_rule_takes_precedence(spark):
    rules = (
        Rule("Both", "restricted", "look touch"),
        Rule("One", "permissive", "look"),
    )
    catalogue = Catalogue(
        {"look": "you may look", "touch": "you may not touch"}, rules, ("may",)
    )
    docs = documents(
        spark, [(1, "You may look. You may NOT touch!"), (2, "You may look.")]
    )
    assert [row.licences for row in scan_licences(docs, catalogue).collect()] == [
        ["Both"],
        ["One"],
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).collect() == []


def test_licence_scan_end_to_end(spark, medium_dir):
    notices = {
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
        "under the GNU General Public License, version 3": "GPL-3.0-only",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
    }
    report = licence_scan(spark, medium_dir)
    expected = {
        doc.doc_id: {
            licence for notice, licence in notices.items() if notice in doc.text
        }
        for doc in read_table(spark, medium_dir, "documents").collect()
    }
    assert {row.doc_id: set(row.licences) for row in report.collect()} == expected
    assert set().union(*expected.values()) == set(notices.values())
    assert_no_python_udf_or_shuffle(report)
