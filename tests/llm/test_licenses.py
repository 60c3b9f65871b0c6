"""Tests for license detection on realistic notices. Copyright holders and surrounding text are fictional."""

from __future__ import annotations

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tillflow.llm import queries
from tillflow.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2019 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * {}2. Redistributions in binary
 *    form must reproduce the above copyright notice.
"""
ENDORSEMENT = (
    " * 3. The name of the author may not be used to endorse or promote products.\n"
)
MIT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies."""
GNU = """# This program is free software; you can redistribute it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; either version {} of the License{}."""

NOTICES = {
    BSD.format(""): ["BSD-2-Clause", "All-Rights-Reserved"],
    BSD.format("") + ENDORSEMENT: ["BSD-3-Clause", "All-Rights-Reserved"],
    BSD.format("Licensees must send a postcard. "): ["All-Rights-Reserved"],
    MIT: ["MIT"],
    "\n\n".join(MIT.split("\n\n")[::-1]): [],
    GNU.format("", 2, ", or (at your option) any later version"): ["GPL-2.0-or-later"],
    GNU.format("Lesser ", 2.1, ""): ["LGPL-2.1-only"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPLv3": ["GPL-3.0-only"],
    "Released under the GPL.": ["GPL"],
    "SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "menu | home\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0.\nmore": [
        "Apache-2.0"
    ],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "A Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License applies.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Photo: CC-BY. Code released under the MIT License. Released under the MIT License.": [
        "MIT",
        "CC-BY",
    ],
    "She studied at MIT and lost her driving licence.": [],
    "word " * 400_000 + "All rights reserved.": ["All-Rights-Reserved"],
    **dict.fromkeys(EDGE_CASE_TEXTS, []),
}


def test_detects_expected_licenses(spark):
    rows_by_text = {
        row.text: row
        for row in scan_licenses(
            create_documents_df(spark, [(None, text) for text in NOTICES])
        ).collect()
    }
    for text, licenses in NOTICES.items():
        assert (rows_by_text[text].licenses, rows_by_text[text].license) == (
            licenses,
            next(iter(licenses), None),
        ), rows_by_text[text].sentence_ids


def test_reports_unknown_legal_sentence_in_document_order(spark):
    (row,) = scan_licenses(
        create_documents_df(
            spark,
            [(1, "© 2020 Nobody. Nice day. Ask for a licence! All rights reserved.")],
        )
    ).collect()
    assert row.sentence_ids == ["Copyright", "Unknown", "AllRightsReserved"]


def test_handles_empty_input_duplicate_rows_and_conflicting_columns(spark):
    assert scan_licenses(create_documents_df(spark, [])).count() == 0
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, MIT)] * 2), ["license", "sentence_ids", "rest"]
    )
    assert [(row.license, row.rest) for row in scan_licenses(docs).collect()] == [
        ("MIT", "rest")
    ] * 2


def test_report_plan_has_no_python_udf_or_shuffle(spark, medium, capsys):
    report_df = queries.document_licenses(spark, medium)
    report_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    expected = {
        None,
        "MIT",
        "Apache-2.0",
        "GPL-3.0-only",
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    }
    assert {row.license for row in report_df.collect()} == expected
