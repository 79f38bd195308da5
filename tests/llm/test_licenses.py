"""Tests for license detection on held-out wording."""

import textwrap
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storepulse.llm import licenses, queries
from storepulse.llm.license_templates import FAMILIES
from tests.llm.corpora import create_documents_df, generate_text

# These license statements are synthetic test data.
HELD_OUT_EXAMPLES = {
    "You may copy this under the Apache License 2.0.": "Apache",
    "All code here is covered by the MIT licence": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this font and associated "
    "documentation files (the “Software”), to deal in the Software without restriction, including the rights": "MIT",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "MADE AVAILABLE UNDER THE GNU GENERAL PUBLIC LICENSE V2": "GPL",
    "The toolkit falls under the GNU Lesser General Public License.": "LGPL",
    "Our server uses the GNU Affero General Public License, version 3.": "AGPL",
    "Subject to the Mozilla Public License 2.0.": "MPL",
    "Photo by a reader, shared under CC BY 4.0": "CC-BY",
    "Content is offered under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Shared under a Creative Commons Attribution-NonCommercial 4.0 International License.": "CC-BY-NC",
    "Offered under CC BY-ND 4.0.": "CC-BY-ND",
    "The data is given away under CC0 1.0.": "public-domain",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnitz Community License, Version 2.0.": "unknown",
    "He lost his fishing license in a public park.": "unknown",
    "This version of the software is free of known bugs.": "unknown",
    "Seats are reserved for all who have the rights to them.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 40)
                if doc_id % 5
                else "Released under the MIT License."
            ),
        )
        for doc_id in range(200)
    ]
    return licenses.train_license_model(create_documents_df(spark, rows))


def run_license_scan(spark, model, texts):
    return (
        licenses.scan_licenses(
            create_documents_df(spark, list(enumerate(texts))), model
        )
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    "frame",
    ["{}", f"{generate_text(1, 30)} {{}} {generate_text(2, 30)}"],
    ids=["alone", "amid prose"],
)
def test_detects_license_family_in_held_out_examples(spark, model, frame):
    assert (
        dict(
            zip(
                HELD_OUT_EXAMPLES,
                (
                    row.license
                    for row in run_license_scan(
                        spark, model, map(frame.format, HELD_OUT_EXAMPLES)
                    )
                ),
            )
        )
        == HELD_OUT_EXAMPLES
    )


def test_scans_every_paragraph_of_long_document(spark, model):
    paragraphs = [
        "All rights reserved.",
        *(generate_text(n, 50) for n in range(9000)),
        "Licensed under CC BY-NC 4.0.",
    ]
    (row,) = run_license_scan(spark, model, ["\n".join(paragraphs)])
    assert row.families == ["CC-BY-NC", "proprietary"]
    assert [(finding.paragraph, finding.family) for finding in row.findings] == [
        (0, "proprietary"),
        (9001, "CC-BY-NC"),
    ]


def test_joins_wrapped_lines_within_document_boundaries():
    line = "a line that is long enough to have been wrapped"
    separator = "-" * 60
    texts = [
        f"{line}\n{line}.\r\nshort\n{line}",
        None,
        "",
        f"{line}\n\n{separator}\n{line * 3}\nend",
    ]
    assert licenses.split_paragraphs(pa.array(texts)).to_pylist() == [
        [f"{line} {line}.\r", "short", line],
        [""],
        [""],
        [f"{line} ", separator, line * 3, "end"],
    ]


@pytest.mark.parametrize(("width", "marker"), [(60, ""), (72, "# "), (100, " * ")])
def test_detects_notices_in_wrapped_comments(spark, model, width, marker):
    notices = {
        notice: name for name, family in FAMILIES.items() for notice in family.notices
    }
    texts = (
        textwrap.fill(notice, width, initial_indent=marker, subsequent_indent=marker)
        for notice in notices
    )
    assert (
        dict(
            zip(notices, (row.license for row in run_license_scan(spark, model, texts)))
        )
        == notices
    )


def test_prefers_grant_over_reserved_rights_and_notice_over_mention(spark, model):
    # These license headers are synthetic test data.
    expected = {
        "Copyright 2031 Example Press.\nAll rights reserved.\n\nMIT License": "MIT",
        "// (c) Example. All rights reserved. Use of this code is governed by a BSD-style license.": "BSD",
        f"You may link it with works under the GNU Affero General Public License.\n{FAMILIES['GPL'].notices[0]}": "GPL",
        "Copyright (c) 2020 the authors. All rights reserved.": "proprietary",
    }
    assert (
        dict(
            zip(
                expected,
                (row.license for row in run_license_scan(spark, model, expected)),
            )
        )
        == expected
    )


def test_prediction_without_template_match_yields_unknown_license(spark, model):
    (row,) = run_license_scan(
        spark,
        model,
        [
            "Redistribution and use in source and binary forms, with or without modification"
        ],
    )
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("BSD", False)
    ]
    assert (row.license, row.families) == ("unknown", [])


def test_reports_only_explicitly_stated_licenses(spark, corpus_dir, corpus):
    keywords = {
        "Apache L": "Apache",
        "MIT L": "MIT",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    report = queries.license_report(spark, corpus_dir).select(
        "doc_id", F.array_join("families", " ")
    )
    assert Counter(map(tuple, report.collect())) == Counter(
        (
            row["doc_id"],
            " ".join(
                sorted(
                    name
                    for keyword, name in keywords.items()
                    if keyword in (row["text"] or "")
                )
            ),
        )
        for row in corpus
    )
