"""Tests for license detection on wording unseen in training. Copyright holders are fictional."""

import random

import pytest

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)
from wattvane.llm.license_texts import TEMPLATES
from wattvane.llm.licenses import find_notices, fit_license_model, scan_licenses

UNSEEN_NOTICES = {
    "Copyright 2031 Example Ltd. All Rights Reserved": "Proprietary",
    "Widget is released under the MIT license, see below": "MIT",
    " * LICENSED UNDER THE APACHE\n * LICENSE, VERSION 2.0": "Apache",
    "Distributed under the GNU General Public License version 3": "GPL",
    "Widget is under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "Photo by A. Nobody, licensed under CC BY-NC 4.0": "CC-BY-NC",
    "Text is licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Figures are licensed under CC BY 4.0": "CC-BY",
    "Licensed under the Frobnitz Community License, Version 7.": "unknown",
    "Released under the Beerware License.": "unknown",
    "He lost his fishing license in the river.": "none",
    "Sie kam mit dem Zug.": "none",
    "An Apache helicopter flew over the general public.": "none",
    "We reserved a table, and all of the work is done.": "none",
    "Version 2.0 of the software was released under pressure.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_license_family_for_templates_and_unseen_notices(spark, model):
    rng = random.Random(0)
    cases = {
        text: family for family, texts in TEMPLATES.items() for text in texts
    } | UNSEEN_NOTICES
    rows = [
        (doc_id, f"{generate_text(rng, 30)}.\n{text}\n\n{generate_text(rng, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    result_df = scan_licenses(table(spark, rows, DOCUMENTS_SCHEMA), model)

    results = result_df.orderBy("doc_id").collect()

    assert {text: row.family for text, row in zip(cases, results)} == cases
    assert {row.paragraph_no for row in results if row.family != "none"} == {1}
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_family_is_unknown_when_template_match_is_low(spark, model):
    docs_df = table(
        spark, [(1, "Covered by an Apache License of some kind")], DOCUMENTS_SCHEMA
    )
    (notice,) = find_notices(docs_df, model).collect()
    assert notice.family == "unknown" and notice.template_match < 0.6


def test_handles_null_empty_long_and_duplicate_documents(spark, model):
    long_text = f"{generate_text(random.Random(0), 200_000)}.\nAll rights reserved."
    dual_license_text = (
        "Released under the Beerware License.\nReleased under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, dual_license_text),
        (4, dual_license_text),
        (None, dual_license_text),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "family words gram lead"
    )

    results = scan_licenses(docs_df, model).orderBy("doc_id").collect()

    assert [row[:4] for row in results] == [
        (None, "none", [], 0),
        (1, "none", [], 0),
        (2, "none", [], 0),
        (3, "Proprietary", ["Proprietary"], 1),
        *[(4, "MIT", ["MIT", "unknown"], 2)] * 2,
    ]
    assert scan_licenses(table(spark, [], DOCUMENTS_SCHEMA), model).collect() == []
