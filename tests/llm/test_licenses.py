"""Tests for license detection and inheritance on a synthetic file tree."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise
from math import hypot, log

import pytest

from tests.rows import listed
from wayhouse.llm.license_templates import TEMPLATES
from wayhouse.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from wayhouse.session import create_report_df

FILES_SCHEMA = "doc_id bigint, path string, text string, license string"


def test_file_uses_own_license_or_inherits_from_nearest_directory(
    spark, without_broadcast
):
    header = "".join(
        f"# {line}\n"
        for line in ["All rights reserved.", *TEMPLATES["Apache-2.0"][1].splitlines()]
    )
    clauses = "".join(f"Clause {n} binds party {n + 1}.\n\n" for n in range(500))
    book = (
        "".join(f"chapter {n} on the rights of way\nand on\n" for n in range(1000))
        + "words and words\n" * 50_000
    )
    cases = [
        (
            "LICENSE",
            "Copyright (c) 2020 Ada Stone\n" + TEMPLATES["MIT"][1],
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("main.py", "print(1)", "MIT", "inherited", "LICENSE"),
        (
            "lib/COPYING",
            clauses + TEMPLATES["GPL-2.0"][1],
            "GPL-2.0",
            "license_file",
            "lib/COPYING",
        ),
        (
            "lib/LICENSE.md",
            TEMPLATES["ISC"][1],
            "ISC",
            "license_file",
            "lib/LICENSE.md",
        ),
        ("lib/a/b/deep.c", None, "GPL-2.0", "inherited", "lib/COPYING"),
        ("lib/own.py", header + "import os\n", "Apache-2.0", "header", "lib/own.py"),
        (
            "lib/tag.c",
            "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "header",
            "lib/tag.c",
        ),
        (
            "library/license.py",
            "a driving licence gives no rights at sea",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "vendor/LICENCE.txt",
            "Ask us first.",
            UNKNOWN_LICENSE,
            "license_file",
            "vendor/LICENCE.txt",
        ),
        ("vendor/x.js", "", UNKNOWN_LICENSE, "inherited", "vendor/LICENCE.txt"),
        (
            "book.txt",
            book + "Licensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "header",
            "book.txt",
        ),
        (None, "nothing", None, "none", None),
    ]
    cases_with_ids = [
        (0, *cases[0]),
        *((n, *case) for n, case in enumerate(cases)),
        (None, *cases[1]),
    ]
    licenses_df = scan_licenses(
        create_report_df(
            spark, [(*row[:3], "extra") for row in cases_with_ids], FILES_SCHEMA
        )
    )
    assert listed(licenses_df, "doc_id", "license", "origin", "stated_in") == [
        (row[0], *row[3:]) for row in cases_with_ids
    ]


def test_cosine_similarity_matches_tfidf_reference(spark):
    templates = {
        "open": "rights to copy and to share and to sell",
        "closed": "no rights to copy",
        "other": "ask first",
    }
    notices = [
        "rights to share and to sell freely",
        "no rights no rights at all",
        "copyright: ask",
    ]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            term: (1 + log(n)) * (1 + log(4 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        return sum(
            weight * compute_tfidf(right).get(term, 0)
            for term, weight in compute_tfidf(left).items()
        )

    files_df = create_report_df(
        spark,
        [(n, f"{n}.txt", text, None) for n, text in enumerate(notices)],
        FILES_SCHEMA,
    )
    templates_df = create_report_df(
        spark, list(templates.items()), "license string, text string"
    )
    for (_, name, similarity), text in zip(
        listed(scan_licenses(files_df, templates_df, 0), "doc_id", "license", "cosine"),
        notices,
    ):
        assert similarity == pytest.approx(cosine_similarity(text, templates[name]))
        assert similarity == pytest.approx(
            max(cosine_similarity(text, template) for template in templates.values())
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_report_df(spark, [], FILES_SCHEMA)).isEmpty()
