"""Tests for licence detection across formatting and spelling variants. Copyright holders are fictitious."""

import re
import textwrap

from moodline.llm import queries
from moodline.llm.licence_texts import LICENCE_TEXTS
from moodline.llm.licences import known_licences, scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    random_text,
    sample_documents,
    table,
    with_conflicting_columns,
)
from tests.support import broadcast_limit, physical_plan, sample_data

MIT = LICENCE_TEXTS["MIT"]
BSD = LICENCE_TEXTS["BSD-3-Clause"]


def test_matching_ignores_formatting_and_spelling_but_rejects_modified_terms(spark):
    rewrapped = (
        " ".join(MIT.split())
        .replace(" copyright", "\ncopyright")
        .replace(" the ", " the\n")
    )
    assert "\ncopyright notice" in rewrapped
    commented = textwrap.indent(
        LICENCE_TEXTS["Apache-2.0"].replace("http:", "https:"), " * "
    )
    bulleted = re.sub(r"(?m)^\d\.", "*", BSD).replace(
        "COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"
    )
    cases = [
        (
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ann Example\r\n\r\n{rewrapped}",
            "MIT",
            ["MIT"],
        ),
        (
            "© Example Ltd\n"
            + MIT.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & "),
            "MIT",
            ["MIT"],
        ),
        (
            f"Copyright 1999 Example Inc. All rights reserved.\n{bulleted}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            f"/* Copyright [yyyy] [name]\n *\n{commented} */\nint main;",
            None,
            ["Apache-2.0"],
        ),
        (MIT.replace("and/or sell", "but not sell"), None, []),
        (MIT + "The Software shall be used for good.", None, []),
        (
            f"{random_text(200_000, 1)}\n# SPDX-License-Identifier: ISC\nLicenced under CC-BY 4.0",
            None,
            ["CC-BY-4.0", "ISC"],
        ),
        ("This is not released under the MIT License.", None, []),
        ("Released under a GPLv3", "GPL-3.0-only", ["GPL-3.0-only"]),
        ("Released under AGPLv3", "AGPL-3.0-only", ["AGPL-3.0-only"]),
        ("Copyright 2020 Ann Example", None, []),
        *((text, None, []) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_conflicting_columns(
        table(spark, enumerate(text for text, *_ in cases)), "digest licence doc whole"
    )
    assert sorted(scan_licences(docs_df).drop("digest").collect()) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_identifies_every_known_licence_from_its_text(spark):
    result_df = scan_licences(known_licences(spark), id_col="licence")
    assert (
        result_df.where("NOT licence <=> text_licence").isEmpty()
        and result_df.count() > 1000
    )


def test_custom_catalogue_handles_edge_cases_without_broadcast(spark):
    entries = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        (None, "other"),
        ("Blank", "..."),
        ("Null", None),
    ]
    catalogue_df = spark.createDataFrame(entries, "licence STRING, text STRING")
    docs_df = table(
        spark,
        [(1, "Do as\nyou like!"), (1, "Do as\nyou like!"), (1, "other"), (None, None)],
    )
    with broadcast_limit(spark, 0):
        result_df = scan_licences(docs_df, catalogue_df).select(
            "doc_id", "text_licence"
        )
    assert sort_rows(result_df) == [(1, "A"), (1, None), (None, None)]
    assert scan_licences(table(spark, []), catalogue_df).count() == 0
    assert (
        scan_licences(docs_df, catalogue_df.limit(0))
        .where("size(licences) = 0")
        .count()
        == 3
    )


def test_query_detects_all_sample_notices_without_python_udfs(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
        "Released under the MIT License.": "MIT",
    }
    result_df = queries.detect_document_licences(spark, sample_data("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", physical_plan(result_df))
    expected = [
        (
            doc_id,
            [
                licence
                for notice, licence in notices.items()
                if notice in text.split("\n")
            ],
        )
        for doc_id, text in sample_documents("sf0.01")
    ]
    assert sorted(result_df.select("doc_id", "licences").collect()) == sorted(expected)
    assert sum(bool(licences) for _, licences in expected) > 10
