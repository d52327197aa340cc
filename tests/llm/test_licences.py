"""The copyright holders named in these tests are fictional."""

import textwrap
from pathlib import Path

import pytest

from loadloom.llm import licence_catalogue as known
from loadloom.llm import queries
from loadloom.llm.licences import scan_licences
from loadloom.sources.tables import from_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_dicts

SYSTEM_LICENCES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def get_licence_results(spark, texts, catalogue=None):
    rows = collect_dicts(
        scan_licences(make_documents(spark, texts), catalogue), "doc_id"
    )
    return [(row["licences"], row["is_licence_text"], row["terms"]) for row in rows]


def test_matching_ignores_formatting_case_copyright_and_spelling_but_not_wording(spark):
    commented = textwrap.indent(textwrap.fill(known.MIT, 50), " * ").replace(
        "\n", "\r\n"
    )
    respelled = (
        known.MIT.replace("sublicense", "sub-\nlicence")
        .replace("HOLDERS", "Owners")
        .replace(" and ", " & ")
    )
    bulleted = f"{known.BSD_CONDITIONS}\n{known.BSD_DISCLAIMER}".replace(
        "1. ", "* "
    ).replace("2. ", "(b) ")
    texts = [
        f"The MIT Licence\n\nCopyright (c) 2019 Ann Example\n© 2020 Bo Example\n\n{known.MIT.upper()}\n",
        f"/* Copyright 2021 Example Ltd\r\n{commented} */",
        respelled.replace('"Software"', "“Software”"),
        f"Copyright <year> <owner>\nAll rights reserved.\n\n{bulleted}",
        known.MIT.replace("free of charge", "for a fee"),
    ]
    mit = (["MIT"], True, "permissive")
    assert get_licence_results(spark, texts) == [
        mit,
        mit,
        mit,
        (["BSD-2-Clause"], True, "permissive"),
        ([], False, None),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENCES.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_long_licences_match_by_digest_regardless_of_case_and_indentation(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    files |= {name: name for name in ("CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    texts = [
        textwrap.indent((SYSTEM_LICENCES / name).read_text().upper(), "// ")
        for name in files
    ]
    assert [result[:2] for result in get_licence_results(spark, texts)] == [
        ([licence], True) for licence in files.values()
    ]


def test_detects_embedded_notices_and_reports_strictest_terms(spark):
    header = textwrap.indent(known.MPL_HEADER, "# ")
    texts = [
        f"{header}\n\nimport os\n// SPDX-License-Identifier: MIT",
        f"{generate_text(30, 0)}\nLicenced under CC BY-NC 4.0\n{generate_text(30, 1)}",
        "This is not released under the MIT License.",
    ]
    assert get_licence_results(spark, texts) == [
        (["MIT", "MPL-2.0"], False, "copyleft"),
        (["CC-BY-NC-4.0"], False, "restricted"),
        ([], False, None),
    ]


def test_handles_custom_catalogue_and_edge_case_rows(spark, without_broadcasts):
    entries = [("Own", "unheard of", "Two words!"), ("Own", "permissive", "two words")]
    entries += [("Blank", None, "..."), (None, None, None)]
    schema = dict.fromkeys(("licence", "terms", "text"), "string")
    catalogue = from_records(
        spark, [dict(zip(schema, entry)) for entry in entries], schema
    )
    docs = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "a line\n" * 100_000],
        doc_id=[None, *range(len(EDGE_CASE_TEXTS))],
    )
    rows = collect_dicts(
        scan_licences(with_clashing_columns(docs.union(docs)), catalogue), "doc_id"
    )
    assert [(row["licences"], row["terms"]) for row in rows] == [
        (["Own"], "unheard of") if text == "Two  WORDS" else ([], None)
        for text in [*EDGE_CASE_TEXTS, ""]
    ]
    assert scan_licences(make_documents(spark, []), catalogue).collect() == []


def test_licence_scan_detects_notices_without_python_workers(
    spark, data_dir, without_python_workers
):
    actual = by_id(queries.licence_scan(spark, data_dir))
    for row in read_table_rows(data_dir, "documents"):
        expected = sorted(
            {
                NOTICES[line]
                for line in (row["text"] or "").split("\n")
                if line in NOTICES
            }
        )
        assert actual[row["doc_id"]]["licences"] == ",".join(expected)
