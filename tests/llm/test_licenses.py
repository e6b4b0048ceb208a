"""Tests for license detection. All copyright holders are fictional."""

import textwrap

from tablescout.llm.known_licenses import MIT, LICENSE_TEXTS, iter_license_texts
from tablescout.llm.licenses import read_licenses, scan_licenses
from tablescout.session import create_local_dataframe
from tests.llm.corpora import documents, generate_text
from tests.support import collect_sorted_rows

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def test_ignores_only_legally_insignificant_differences(spark):
    commented_mit = textwrap.indent(
        textwrap.fill(MIT.replace("sublicense", "sub-license"), 50), " * "
    )
    bulleted_bsd = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Example Ltd\r\n\r\n{MIT.upper()}": (
            ["MIT"],
            True,
        ),
        f"/*\n * © Example\n{commented_mit}\n */": (["MIT"], True),
        f"Copyright 2031 Example\nAll rights reserved.\n\n{bulleted_bsd}": (
            ["BSD-3-Clause"],
            True,
        ),
        MIT.replace("free of charge", "for a fee"): ([], False),
        f"{generate_text(30, 0)}\n\n{commented_mit}\n\n{generate_text(30, 1)}": (
            ["MIT"],
            False,
        ),
        f"{generate_text(30, 0)}\nThis program is distributed under the Apache licence v2": (
            ["Apache-2.0"],
            False,
        ),
        "# SPDX-License-Identifier: LGPL-2.1\nReleased under CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0", "LGPL-2.1"],
            False,
        ),
        f"{generate_text(30, 0)}\n© 2031 Example. All Rights Reserved": (
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        "Not licensed under the MIT License.\nLicensed under the GNU General Public License, version 1.": (
            [],
            False,
        ),
    }
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, cases)), "doc_id", "licenses", "is_license_text"
    )
    assert actual == [(n, *expected) for n, expected in enumerate(cases.values())]


def test_header_match_requires_all_paragraphs_in_sequence(spark):
    def build_source_file(*paragraphs):
        header = "\n\n".join(["Copyright (c) 2031 Example", *paragraphs])
        return textwrap.indent(header, "# ", lambda line: True) + "\n\n\n\nimport os\n"

    grant, condition, disclaimer = MIT.split("\n\n")
    lgpl_notice = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version."""
    cases = {
        build_source_file(grant, condition, "", disclaimer): ["MIT"],
        build_source_file(grant, disclaimer): [],
        build_source_file(condition, grant, disclaimer): [],
        build_source_file(
            grant, condition, "It shall not be used on Sundays.", disclaimer
        ): [],
        build_source_file(LICENSE_TEXTS["BSD-3-Clause"]): ["BSD-3-Clause"],
        build_source_file(
            LICENSE_TEXTS["BSD-3-Clause"], LICENSE_TEXTS["BSD-2-Clause"]
        ): ["BSD-2-Clause", "BSD-3-Clause"],
        build_source_file(lgpl_notice, LICENSE_TEXTS["Apache-2.0"]).replace(
            "\n", "\r\n"
        ): ["Apache-2.0", "LGPL-2.1-or-later"],
    }
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, cases)), "doc_id", "licenses", "is_license_text"
    )
    assert actual == [(n, expected, False) for n, expected in enumerate(cases.values())]


def test_reads_license_list_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(
        "Do as you like.\n\nBut do not complain.\n"
    )
    docs = documents(spark, ["Do as you like, but do not complain!", "Do as you like."])
    scanned_df = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses") == [
        (0, ["Made-Up-1.0"]),
        (1, []),
    ]


def test_known_licenses_have_unique_digests(spark):
    names, texts = zip(*iter_license_texts())
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert actual == [(n, [name]) for n, name in enumerate(names)]


def test_edge_case_rows_with_custom_license_list(spark):
    custom_licenses = [
        ("A", "Do as you like."),
        ("B", "do as YOU like"),
        ("blank", "..."),
        ("none", None),
    ]
    rows = [
        (None, "Do as you like!"),
        (1, None),
        (2, "?"),
        *[(3, f"{generate_text(200_000, 0)}\ndo as you like")] * 2,
    ]
    scanned_df = scan_licenses(
        documents(spark, rows),
        create_local_dataframe(spark, custom_licenses, "license string, text string"),
    )
    expected = [(1, []), (2, []), (3, ["A", "B"]), (3, ["A", "B"]), (None, ["A", "B"])]
    assert collect_sorted_rows(scanned_df, "doc_id", "licenses", "text_hash") == [
        (*row, "extra") for row in expected
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()
