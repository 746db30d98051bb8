"""Tests cosine similarity against dense vectors, and license inheritance against hand-written cases.

All files and copyright holders are synthetic.
"""

import math
import re
import textwrap
from collections import Counter

import pytest

from feedmill.llm import licenses
from feedmill.llm.license_templates import (
    FULL_TEXTS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    NOTICE_TEXTS,
)
from feedmill.llm.licenses import UNRECOGNIZED
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import create_documents_df, generate_text

FILES_SCHEMA = "doc_id bigint, path string, text string"


def make_source_with_header(notice: str) -> str:
    comment = textwrap.fill(
        f"Copyright 2020 Voss Ltd. All rights reserved. {notice}", 70
    )
    return textwrap.indent(comment, " * ") + "\nint main() { return 0; }\n" * 30


def run_license_scan(spark, files: list[tuple]) -> list[tuple]:
    scanned_df = licenses.detect_licenses(
        create_documents_df(
            spark,
            [(doc_id, *file[:2]) for doc_id, file in enumerate(files)],
            FILES_SCHEMA,
        )
    )
    return [
        row[1:]
        for row in collect_sorted(scanned_df, "doc_id", "license", "inherited_from")
    ]


def test_cosine_similarity_matches_dense_reference(spark):
    def count_terms(text: str) -> Counter:
        words = re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(
        term for _, template in TEMPLATES for term in count_terms(template)
    )

    def compute_tfidf(text: str) -> Counter:
        idf = {
            term: 1 + math.log((1 + len(TEMPLATES)) / (1 + doc_freq[term]))
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_best_match(text: str) -> tuple:
        query_vec = compute_tfidf(text)
        template_vecs = [
            (compute_tfidf(template), name) for name, template in TEMPLATES
        ]
        similarity, name = max(
            (sum(query_vec[term] * vec[term] for term in query_vec), name)
            for vec, name in template_vecs
        )
        return name, pytest.approx(similarity)

    notices = [
        NOTICE_TEXTS["MIT"][:400],
        "Released under the MIT License, the MIT one",
        NOTICE_TEXTS["GPL-2.0"] + " or not",
    ]
    matches_df = licenses.match_templates(
        create_df(spark, list(enumerate(notices)), "notice int, text string"), TEMPLATES
    )
    assert [row[1:] for row in collect_sorted(matches_df)] == [
        find_best_match(notice) for notice in notices
    ]


def test_headers_and_notices_are_recognized_anywhere_in_text(spark):
    cases = [
        (make_source_with_header(notice), name) for name, notice in NOTICE_TEXTS.items()
    ]
    cases += [
        (f"{generate_text(200_000, 0)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            f"{generate_text(50, 1)}. Released under the MIT Licence. {generate_text(50, 2)}",
            "MIT",
        ),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("(c) Voss Ltd. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("They lost their driving license under the bridge.", None),
        ("", None),
        (None, None),
    ]
    assert run_license_scan(spark, [("file", text) for text, _ in cases]) == [
        (name, None) for _, name in cases
    ]


def test_files_inherit_from_nearest_license_file(spark):
    files = [
        ("LICENSE", NOTICE_TEXTS["MIT"], "MIT", None),
        ("a.c", "code", "MIT", "LICENSE"),
        ("lib/COPYING.txt", NOTICE_TEXTS["GPL-3.0"], "GPL-3.0", None),
        ("lib/License.md", NOTICE_TEXTS["GPL-2.0"], "GPL-2.0", None),
        ("/lib/./deep//er/b.c", None, "GPL-3.0", "lib/COPYING.txt"),
        ("lib/own.c", make_source_with_header(NOTICE_TEXTS["ISC"]), "ISC", None),
        ("library/license.py", "code", "MIT", "LICENSE"),
        ("lib/vendor/LICENSE", "Ask us first.", UNRECOGNIZED, None),
        ("lib/vendor/c.c", "code", UNRECOGNIZED, "lib/vendor/LICENSE"),
        ("", "code", "MIT", "LICENSE"),
        (None, "code", None, None),
    ]
    assert run_license_scan(spark, files) == [file[2:] for file in files]


def test_full_text_license_versions_are_detected_and_inherited(spark):
    assert {
        "Apache-2.0",
        "MPL-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "AGPL-3.0",
    } <= set(FULL_TEXTS)
    files = []
    for name, text in FULL_TEXTS.items():
        without_appendix = text.partition("END OF TERMS AND CONDITIONS")[0]
        rewrapped = textwrap.fill(
            f"Copyright 2020 Voss Ltd. All rights reserved. {text}", 100
        )
        for i, variant in enumerate([text, without_appendix, rewrapped]):
            path = f"{name}/{i}/COPYING"
            files += [
                (path, variant, name, None),
                (f"{name}/{i}/src/a.c", "code", name, path),
            ]
    assert run_license_scan(spark, files) == [file[2:] for file in files]


def test_full_texts_are_recognized_regardless_of_filename(spark):
    files = [
        ("manual.txt", f"{generate_text(300, 1)}\n{text}\n{generate_text(300, 2)}")
        for text in FULL_TEXTS.values()
    ]
    assert run_license_scan(spark, files) == [(name, None) for name in FULL_TEXTS]


def test_lgpl_takes_precedence_over_gpl_in_same_directory(spark):
    files = [
        ("COPYING", FULL_TEXTS["GPL-3.0"]),
        ("COPYING.LESSER", FULL_TEXTS["LGPL-3.0"]),
        ("a.c", "code"),
    ]
    assert run_license_scan(spark, files) == [
        ("GPL-3.0", None),
        ("LGPL-3.0", None),
        ("LGPL-3.0", "COPYING.LESSER"),
    ]


def test_preserves_duplicate_rows_and_null_keys(spark):
    files = [(None, "x/LICENSE", NOTICE_TEXTS["ISC"])] * 2 + [(1, "x/a", "")] * 2
    scanned_df = licenses.detect_licenses(
        create_documents_df(spark, files, FILES_SCHEMA)
    )
    assert (
        collect_sorted(scanned_df, "doc_id", "license")
        == [(None, "ISC")] * 2 + [(1, "ISC")] * 2
    )


def test_empty_table(spark):
    assert run_license_scan(spark, []) == []
