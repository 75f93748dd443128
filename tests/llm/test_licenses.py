"""Tests for the licence classifier on held-out examples. The notices and copyright holders are fictional."""

import pytest
from pyspark.sql.functions import size

from tapeworks.llm.license_notices import labelled_texts
from tapeworks.llm.licenses import fit_license_classifier, scan_licenses
from tapeworks.llm.queries import license_scan, read_corpus
from tapeworks.sources.scratch import materialize
from tests.comparison import rows_of
from tests.llm.corpora import documents, generate_text

HELD_OUT_EXAMPLES = {
    "This project is made available under the Apache License 2.0.": "Apache",
    "SPDX-License-Identifier: Apache-2.0": "Apache",
    "Code by Example Ltd, MIT license.": "MIT",
    "permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    'and associated documentation files (the "Software"), to deal in it': "MIT",
    "Use of this source code is governed by a BSD-style license.": "BSD",
    "Covered by the GNU General Public License as published by the foundation.": "GPL",
    "This library falls under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server uses the GNU Affero General Public License v3.": "AGPL",
    "These files are governed by the Mozilla Public License 2.0.": "MPL",
    "Photo: A. Person (CC BY 4.0)": "CC-BY",
    "Content is shared under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Course notes, Creative Commons Attribution-NonCommercial 4.0.": "CC-BY-NC",
    "Illustrations: CC BY-ND 4.0.": "CC-BY-ND",
    "The author has released this into the public domain under CC0 1.0.": "public-domain",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The restaurant lost its liquor license last year.": "unknown",
    "Licensed under the Frobnicator Community Terms.": "unknown",
    "The general public was not admitted.": "unknown",
    "Wir fahren mit dem Zug, all the rights and wrongs aside.": "unknown",
    "He flew an Apache helicopter.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark, sample_data):
    return fit_license_classifier(
        read_corpus(spark, str(sample_data / "sf0.01")), sample_paragraphs=500
    )


def test_classifies_held_out_examples_without_assigning_wrong_family(spark, classifier):
    assert not HELD_OUT_EXAMPLES.keys() & {text for _, text in labelled_texts()}
    predictions = dict(
        rows_of(
            scan_licenses(documents(spark, HELD_OUT_EXAMPLES), classifier).select(
                "text", "license"
            )
        )
    )
    assert all(
        predictions[text] in (family, "unknown")
        for text, family in HELD_OUT_EXAMPLES.items()
    )
    assert sum(
        predictions[text] == family for text, family in HELD_OUT_EXAMPLES.items()
    ) >= 0.9 * len(HELD_OUT_EXAMPLES)


def test_query_finds_exactly_the_notices_in_sample_data(spark, sample_data):
    family_by_phrase = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU General": "GPL",
        "MIT License": "MIT",
    }
    family_by_phrase["All rights reserved"] = "proprietary"
    data_dir = str(sample_data / "sf0.01")
    doc_rows = rows_of(read_corpus(spark, data_dir).select("doc_id", "text"))
    expected = [
        (
            doc_id,
            [family for phrase, family in family_by_phrase.items() if phrase in text],
        )
        for doc_id, text in doc_rows
    ]
    assert (
        rows_of(license_scan(spark, data_dir).select("doc_id", "licenses")) == expected
    )


def test_classifies_each_paragraph_and_confirms_only_template_matches(
    spark, classifier
):
    text = f"{generate_text(1, 20_000)} Released under the MIT License.\n\n{generate_text(2, 50)}\nAll rights reserved."
    templates = {"MIT": ["MIT License"], "proprietary": ["all wrongs reserved"]}
    row = scan_licenses(documents(spark, [text]), classifier, templates).first()
    notices = [
        (notice.paragraph, notice.family, notice.similarity, notice.confirmed)
        for notice in row.notices
    ]
    assert notices == [(0, "MIT", 1.0, True), (3, "proprietary", 0.4, False)]
    assert (row.license, row.licenses) == ("MIT", ["MIT"])


def test_scan_plan_has_no_shuffle_or_python_udfs(spark, odd_corpus, classifier, capsys):
    scan_licenses(read_corpus(spark, odd_corpus), classifier).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_edge_case_rows(awkward):
    materialized_df = materialize(awkward)
    scanned_df = scan_licenses(materialized_df, fit_license_classifier(materialized_df))
    actual = rows_of(scanned_df.select("doc_id", "license", size("notices"), "key"))
    assert actual == [
        (doc_id, "unknown", 0, "mine") for doc_id in (None, 1, 1, 2, 3, 3, 4, 5, 6, 7)
    ]


def test_fits_custom_license_families_on_empty_corpus(spark, no_documents):
    training_examples = [
        ("house", "Shared under the house rules."),
        ("unknown", "The house is shared."),
    ] * 5
    classifier = fit_license_classifier(no_documents, training_examples)
    templates = {"house": ["house rules"]}
    assert scan_licenses(no_documents, classifier, templates).collect() == []
    scanned_df = scan_licenses(
        documents(spark, ["Use under the house rules"]), classifier, templates
    )
    assert scanned_df.first().license == "house"
