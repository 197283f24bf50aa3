"""Test sentence-based license detection. Copyright holders and dates are fictional."""

from __future__ import annotations

from fleetgauge.llm.license_rules import STANDARD_RULEBOOK, Rulebook
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.queries import license_scan
from fleetgauge.sources.dataset import Dataset
from tests.llm.support import documents, make_edge_case_rows, generate_prose
from tests.support import collect_sorted_rows

BSD = """/* Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software.
"""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
GNU = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or
# (at your option) any later version."""

NOTICES = {
    BSD: ["BSD-2-Clause"],
    BSD + ENDORSEMENT: ["BSD-3-Clause"],
    f"(c) 2001 Nobody. All Rights Reserved.\n{BSD}": [
        "All-Rights-Reserved",
        "BSD-2-Clause",
    ],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_NOTICE + MIT_GRANT: [],
    MIT_GRANT + "Something else. " * 4 + MIT_NOTICE: [],
    GNU.format("", 2): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU.format("Affero ", 3): ["AGPL-3.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under the GPLv2.": ["GPL-2.0-only"],
    "Released under the GPL.": ["GPL"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0-or-later"],
    "Name: thing\nLicense: MIT": ["MIT"],
    'LICENCED UNDER THE APACHE LICENCE, VERSION 2.0 (the "Licence");': ["Apache-2.0"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not": [
        "MPL-2.0"
    ],
    "Dual licensed under Apache-2.0 or MIT.": ["Apache-2.0", "MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Published under CC BY.": ["CC-BY"],
    "This text is in the public domain.": ["Public-Domain"],
    "This is not released under the MIT License.": [],
    "They studied at MIT and wrote about the GNU General Public License, version 3.": [],
    f"{generate_prose(60_000)}\nReleased under the MIT License. Released under the MIT License.": [
        "MIT"
    ],
}


def test_classifies_license_notices_and_ignores_mentions(spark):
    scanned_df = scan_licenses(documents(spark, list(enumerate(NOTICES))))
    assert [
        licenses
        for _, licenses in collect_sorted_rows(scanned_df, "doc_id", "licenses")
    ] == list(NOTICES.values())
    sentences_by_text = dict(
        collect_sorted_rows(scanned_df, "text", "license_sentences")
    )
    assert sentences_by_text[MIT_NOTICE + MIT_GRANT] == ["mit-notice", "mit-grant"]


def test_license_grant_applies_until_end_of_sentence(spark):
    apache = (
        "Licensed under the Apache License, Version 2.0 <LICENSE-APACHE or "
        "http://www.apache.org/licenses/LICENSE-2.0>"
    )
    notices = {
        f"{apache} or the MIT license": ["Apache-2.0", "MIT"],
        f"{apache} {'and so on ' * 5000}or the MIT license": ["Apache-2.0", "MIT"],
        f"{'released under ' * 5000}the MIT license": ["MIT"],
        f"{apache} and not released under the MIT license": ["Apache-2.0"],
        f"{apache}, not released under the GPL but offered under MIT": [
            "Apache-2.0",
            "MIT",
        ],
        f"{apache}. They studied at MIT.": ["Apache-2.0"],
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(notices))))
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == list(
        enumerate(notices.values())
    )


def test_edge_case_rows_have_no_license(spark):
    rows = make_edge_case_rows()
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "licenses", "license_sentences"
    )
    assert actual == [([], [])] * len(rows)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_earlier_rules_consume_matched_sentences(spark):
    rules = [("Both", ["use", "share"]), ("Use", ["use"])]
    rulebook = Rulebook(
        ["may"], {"use": "you may use it", "share": "you may share it"}, rules
    )
    docs_df = documents(
        spark, [(1, "You may use it. You may share it. You may use it.")]
    )
    assert scan_licenses(docs_df, rulebook).first().licenses == ["Both", "Use"]


def test_rules_reference_exactly_the_defined_sentences():
    referenced_names = {name for _, names in STANDARD_RULEBOOK.rules for name in names}
    assert referenced_names == set(STANDARD_RULEBOOK.sentences)


def test_query_detects_licenses_without_python_udfs_or_shuffles(
    spark, medium_dir, capsys
):
    scanned_df = license_scan(spark, medium_dir)
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    docs_df = Dataset(spark, medium_dir).table("documents")
    expected_ids = collect_sorted_rows(
        docs_df.filter("text RLIKE 'Licens|rights reserved'"), "doc_id"
    )
    assert (
        collect_sorted_rows(scanned_df.filter("size(licenses) > 0"), "doc_id")
        == expected_ids
        != []
    )
