import re

import pytest

from tallyhouse.llm import licenses, queries
from tallyhouse.llm.license_expressions import LicenseCategory, evaluate, to_postfix
from tests.llm.samples import EDGE_CASE_ROWS, delivered, documents
from tests.support import assert_same_rows, get_physical_plan

LICENSE_BY_PHRASE = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}


def brute_force_license_scan(text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    phrases = (
        (start, b" ".join(words[start : start + n]))
        for n in (2, 3)
        for start in range(len(words) - n + 1)
    )
    matches = {
        start: LICENSE_BY_PHRASE[phrase]
        for start, phrase in phrases
        if phrase in LICENSE_BY_PHRASE
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


@pytest.mark.parametrize(
    ("line", "postfix", "terms"),
    [
        ("MIT */", "mit", LicenseCategory.PERMISSIVE),
        (
            "MIT OR GPL-3.0-only AND SSPL-1.0",
            "mit gpl-3.0-only sspl-1.0 and or",
            LicenseCategory.PERMISSIVE,
        ),
        (
            "(MIT OR GPL-3.0-only) AND SSPL-1.0",
            "mit gpl-3.0-only or sspl-1.0 and",
            LicenseCategory.RESTRICTED_USE,
        ),
        (
            "0BSD and GPL-2.0+ WITH GCC-exception-3.1",
            "0bsd gpl-2.0+ gcc-exception-3.1 with and",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        (
            "GPL-2.0 WITH other-note-->",
            "gpl-2.0 other-note with",
            LicenseCategory.STRONG_COPYLEFT,
        ),
        (
            "CC-BY-NC-SA-4.0. See the file",
            "cc-by-nc-sa-4.0",
            LicenseCategory.RESTRICTED_USE,
        ),
        (
            "LicenseRef-own AND mitten",
            "licenseref-own mitten and",
            LicenseCategory.UNKNOWN,
        ),
        pytest.param(
            "(" * 5000 + "ISC" + ")" * 5000,
            "isc",
            LicenseCategory.PERMISSIVE,
            id="deep",
        ),
    ],
)
def test_parses_and_evaluates_spdx_expressions(line, postfix, terms):
    assert to_postfix(line) == postfix.split() and evaluate(postfix.split())[0] == terms


@pytest.mark.parametrize(
    "line",
    [
        "",
        "A OR",
        "AND A",
        "(A",
        "()",
        "(A OR B) WITH C",
        "A WITH (B)",
        "A WITH B WITH C",
    ],
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        to_postfix(line)


def test_license_statements_determine_category(spark):
    cases = [
        (
            "é // SPDX-License-Identifier: GPL-2.0 OR MIT\nAND BUSL-1.1",
            ["gpl-2.0", "mit"],
            "permissive",
        ),
        (
            "SPDX-License-Identifier: MIT SPDX-License-Identifier: MPL-2.0",
            ["mit", "mpl-2.0"],
            "weak_copyleft",
        ),
        ("SPDX-License-Identifier: (MIT OR", [], "unknown"),
        ("add an SPDX license identifier to each file", [], "unstated"),
        (
            "the GNU Lesser General\n * Public License version 3",
            ["gpl", "gpl-3.0", "lgpl"],
            "weak_copyleft",
        ),
        ("All rights reserved.", ["proprietary"], "proprietary"),
        ("All rights reserved. MIT License", ["mit", "proprietary"], "permissive"),
        ("submit license, MIT licenses, MIT", [], "unstated"),
        ("license", [], "unstated"),
    ]
    docs = documents(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    ).coalesce(1)
    result = licenses.scan_licenses(docs).select("doc_id", "licenses", "terms")
    assert_same_rows(result, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)])


def test_handles_empty_input(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_without_shuffle(spark, folder, tmp_path):
    rows = [
        *delivered(folder),
        *EDGE_CASE_ROWS,
        (1, "MIT_license mit\tLICENSE émit license"),
        (2, "apache license " * 3000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.license_statements(spark, str(tmp_path))
    assert_same_rows(
        result.drop("labels", "score", "terms"),
        [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows],
    )
    for row in result.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )
    assert "Exchange" not in get_physical_plan(result)
