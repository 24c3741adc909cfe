"""Test that licence matching tolerates formatting and spelling changes but rejects modified terms."""

import hashlib
import re
import textwrap
from pathlib import Path

import pyarrow as pa
import pytest

from leafline.llm import known_licenses, queries
from leafline.llm.known_licenses import TEXTS
from leafline.llm.license_scan import COPYRIGHT_NOTICE, SPELLING_VARIANTS, scan_licenses
from tests.llm.corpus import documents, make_df, edge_case_rows, random_prose

# Debian's directory of standard licence texts, and the SPDX IDs of files whose name differs from their ID.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_NAME_TO_SPDX_ID = {
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-3": "LGPL-3.0",
}
SYSTEM_NAME_TO_SPDX_ID |= {"Artistic": "Artistic-1.0-Perl", "BSD": "BSD-3-Clause"}


def reference_digest(text: str | None) -> str:
    """Normalise the text line by line and return the SHA-256 digest of its canonical form."""
    chars = []
    for line in (text or "").lower().replace("&", "and").split("\n"):
        line = re.sub(r"^[\W_]*([0-9]{1,2}|[a-z]|[ivx]{2,4})[.)] ", "", line)
        line = re.sub(
            r"(?<=[0-9])\.0(?![0-9])", " ", re.sub(COPYRIGHT_NOTICE, "", f"{line}\n")
        )
        chars += filter(str.isalnum, line)
    joined = "".join(chars)
    canonical = (
        joined
        if joined == "allrightsreserved"
        else joined.replace("allrightsreserved", "")
    )
    for variant, standard in SPELLING_VARIANTS.items():
        canonical = canonical.replace(variant, standard)
    return hashlib.sha256(canonical.encode()).hexdigest()


def collect_license_matches(spark, texts: list[str], licenses) -> list[list[tuple]]:
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))), licenses)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.matches)) for row in rows]


def test_matching_ignores_formatting_but_rejects_modified_terms(spark):
    # The copyright holders are fictitious.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    commented = textwrap.fill(
        mit.strip(), 50, initial_indent=" * ", subsequent_indent=" * "
    )
    respelled = (
        mit.upper().replace("SUBLICENSE", "SUB-\r\nLICENCE").replace(" AND ", " & ")
    )
    bulleted = re.sub(r"\n\d\.", "\n  -", bsd).replace(
        "copyright holder", "copyright\nowner"
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2031 Nobody Example\n{mit}": [
            ("MIT", "document")
        ],
        f"/*\n * © Nobody Example\n{commented}\n */": [("MIT", "document")],
        respelled: [("MIT", "document")],
        f"Copyright 1999 Example Org\nAll rights reserved.\n{bulleted}": [
            ("BSD-3-Clause", "document")
        ],
        f"{random_prose(1)}\n{TEXTS['Apache-2.0'].replace('http:', 'https:')}\n{random_prose(2)}": [
            ("Apache-2.0", "paragraph")
        ],
        f"{random_prose(3)}\n# Licenced under the Apache Licence, version 2\nSPDX-License-Identifier: LGPL-2.1": [
            ("Apache-2.0", "line"),
            ("LGPL-2.1", "line"),
        ],
        f"Copyright (c) 2020 X. Commercial use is forbidden.{mit}": [],
        f"MIT License Copyright (c) 2020 J. Doe, Foo Inc. and others {' '.join(mit.split())}": [
            ("MIT", "document")
        ],
        "Copyright 2020 X. All rights reserved.": [
            ("LicenseRef-All-Rights-Reserved", "document")
        ],
        mit.replace("free of charge", "for a fee"): [],
        mit + "The Software shall not be used on Sundays.": [],
        f"{random_prose(4)}\nThis work is not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 20": [],
    }
    assert collect_license_matches(
        spark, list(cases), known_licenses.built_in_licenses(spark)
    ) == list(cases.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="needs the standard licence texts of a Debian system",
)
def test_full_license_texts_match_at_document_scope(spark):
    files = [
        file for file in sorted(SYSTEM_LICENSES_DIR.iterdir()) if not file.is_symlink()
    ]
    texts = [file.read_text() for file in files]
    license_ids = [SYSTEM_NAME_TO_SPDX_ID.get(file.name, file.name) for file in files]
    apache = texts[license_ids.index("Apache-2.0")]
    # The copyright holder is fictitious.
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2031 Example Org"
    ).replace("\n", "\r\n")
    actual = collect_license_matches(
        spark,
        [*texts, apache_with_holder, apache.split("APPENDIX")[0]],
        known_licenses.built_in_licenses(spark),
    )
    assert actual == [
        [(license_id, "document")]
        for license_id in (*license_ids, "Apache-2.0", "Apache-2.0")
    ]


def test_digests_match_reference(spark, sample_rows):
    rows = [
        *sample_rows,
        *enumerate(
            (f"(c) 2031 Nobody. All rights reserved.{text}" for text in TEXTS.values()),
            -99,
        ),
    ]
    result = scan_licenses(
        documents(spark, rows), known_licenses.built_in_licenses(spark).limit(0)
    )
    assert dict(result.select("doc_id", "digest").collect()) == {
        doc_id: reference_digest(text) for doc_id, text in rows
    }


def test_reads_licenses_from_directory(spark, tmp_path):
    (tmp_path / "Made-Up-1.0.txt").write_text(
        "Copyright <year> <holder>\n\nDo as you please.\nBlame nobody.\n"
    )
    licenses = known_licenses.read_licenses(spark, str(tmp_path))
    assert collect_license_matches(
        spark, ["do as you please; blame nobody"], licenses
    ) == [[("Made-Up-1.0", "document")]]


def test_edge_case_inputs(spark):
    license_rows = [
        ("B", "one"),
        ("A", "ONE!"),
        ("A", "one"),
        (None, random_prose(106)),
        ("Blank", "..."),
        ("Null", None),
    ]
    licenses = make_df(spark, license_rows, license_id=pa.string(), text=pa.string())
    actual = scan_licenses(
        documents(spark, edge_case_rows(), "digest bare license_id scope"), licenses
    ).collect()
    assert len(actual) == len(set(edge_case_rows()))
    assert [(row.doc_id, row.matches) for row in actual if row.matches] == [
        (103, [("A", "document")])
    ]
    digests = {row.doc_id: row.digest for row in actual}
    assert (digests[100], digests[103]) == (
        hashlib.sha256(b"").hexdigest(),
        hashlib.sha256(b"one").hexdigest(),
    )
    assert scan_licenses(documents(spark, []), licenses).collect() == []
    assert collect_license_matches(spark, ["one"], licenses.limit(0)) == [[]]


def test_query_detects_all_license_notices_in_sample(spark, sample_dir, sample_rows):
    notices = {
        "licensed under the apache license version 2 0": "Apache-2.0",
        "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
        "this work is licensed under the gnu general public license version 3": "GPL-3.0",
        "all rights reserved": "LicenseRef-All-Rights-Reserved",
        "released under the mit license": "MIT",
    }
    expected = {}
    for doc_id, text in sample_rows:
        lines = {
            " ".join(re.findall(r"\w+", line)) for line in text.lower().split("\n")
        }
        expected[doc_id] = ",".join(
            license_id for notice, license_id in notices.items() if notice in lines
        )
    assert (
        dict(
            queries.document_licenses(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
