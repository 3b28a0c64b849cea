"""Test license scanning on held-out wordings and the sample's notices. The sentences are synthetic."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tillstar.llm import queries
from tillstar.llm.license_notices import LICENSE_FAMILIES
from tillstar.llm.licenses import (
    UNKNOWN,
    scan_licenses,
    train_license_classifier,
    generate_training_examples,
)

UNSEEN_WORDINGS = {
    "This library is made available under the MIT license.": ["MIT"],
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");\n# you may not use this file': [
        "Apache"
    ],
    "The code is distributed under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "This program is released under the GNU Affero General Public License.": ["AGPL"],
    "Photo by A. Nonymous, licensed under CC BY-SA 2.0": ["CC-BY-SA"],
    "Our articles are published under CC BY 4.0.": ["CC-BY"],
    "These notes are shared under CC BY-NC 4.0.": ["CC-BY-NC"],
    "These notes are shared under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
    "Shared under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License.": [
        "CC-BY-NC-ND"
    ],
    "Name: widget\nVersion: 1.2\nLicense: MIT": ["MIT"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "(c) Example. All rights reserved. Licensed under the MIT License.": [
        "MIT",
        "proprietary",
    ],
    f"{generate_text(1, 900)} Released under the Mozilla Public License 2.0 {generate_text(2, 900)}": [
        "MPL"
    ],
    "Is the MIT License popular among students?": [],
    "This work is licensed under the Fictional Public License.": [],
    "He lost his license and all his rights.": [],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_license_classifier(
        documents(spark, [generate_text(seed) for seed in range(100)])
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_examples(classifier):
    texts, labels = zip(
        *generate_training_examples(
            LICENSE_FAMILIES,
            [generate_text(-seed) for seed in range(1, 50)],
            100,
            seed=99,
        )
    )
    probabilities = classifier.probabilities(texts)
    is_correct = np.array(classifier.classes)[probabilities.argmax(axis=1)] == labels
    assert is_correct.mean() > 0.98
    assert probabilities.max(axis=1).mean() == pytest.approx(
        is_correct.mean(), abs=0.01
    )
    assert probabilities[:, 0].mean() == pytest.approx(
        labels.count(UNKNOWN) / len(labels), abs=0.01
    )


def test_detects_unseen_wordings_and_ignores_mentions(spark, classifier):
    actual_df = scan_licenses(documents(spark, list(UNSEEN_WORDINGS)), classifier)
    assert_same_rows(
        actual_df.select("doc_id", "families"),
        list(enumerate(UNSEEN_WORDINGS.values())),
    )


def test_prediction_requires_template_match(spark, classifier):
    docs_df = documents(
        spark, ["First.\nSecond.\n\nLicensed under the Apache, Version 2.0."]
    )
    assert scan_licenses(docs_df, classifier).first().license == UNKNOWN
    (finding,) = scan_licenses(docs_df, classifier, min_similarity=0).first().findings
    assert (finding.paragraph, finding.family) == (2, "Apache")


def test_detects_all_sample_notices_without_false_positives(spark, sample_dir):
    keywords = {
        "Apache": "apache license",
        "CC-BY-NC": "cc by-nc",
        "GPL": "general public license",
        "MIT": "mit license",
        "proprietary": "all rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            [
                family
                for family, keyword in keywords.items()
                if keyword in " ".join(row["text"].lower().split())
            ],
        )
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert any(families for _, families in expected)
    assert_same_rows(
        queries.document_licenses(spark, sample_dir).select("doc_id", "families"),
        expected,
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    actual_df = scan_licenses(odd_documents, train_license_classifier(odd_documents))
    assert_same_rows(
        actual_df, [(row[0], UNKNOWN, [], []) for row in EDGE_CASE_DOCUMENTS]
    )
    assert scan_licenses(no_documents, train_license_classifier(no_documents)).isEmpty()
