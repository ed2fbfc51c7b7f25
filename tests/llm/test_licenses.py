"""Test license family classification on paragraphs outside the training set."""

import re

import pytest

from tallyforge.errors import DataError
from tallyforge.llm.licenses import find_licenses, train_license_model
from tallyforge.runtime import create_local_df
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

LICENSE_CASES = {
    "Our widget ships under the MIT license, so have fun.": ["MIT"],
    " * Licensed under the Apache\n * License, Version 2.0 (the 'License').": [
        "Apache"
    ],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "This library is covered by the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "The server is offered under the GNU Affero General Public License v3.": ["AGPL"],
    "This Source Code Form is subject to the terms of the Mozilla Public\r\nLicense, v. 2.0.": [
        "MPL"
    ],
    "All rights reserved. Redistribution and use in source and binary forms, with or without\nmodification, are "
    "permitted provided that the following conditions are met:": ["BSD"],
    "Photo by a reader, CC BY 2.0": ["CC-BY"],
    "Content is shared under CC BY-SA 3.0 unless noted.": ["CC-BY-SA"],
    "LICENSED UNDER CC BY-NC 4.0.": ["CC-BY-NC"],
    "© 2024 Example Corp. All Rights Reserved.": ["proprietary"],
    "The author has dedicated this image to the public domain under CC0.": [
        "public-domain"
    ],
    "Released under the MIT License.\nThe logo: all rights reserved.": [
        "MIT",
        "proprietary",
    ],
    "Licensed under the Frobnicator Community License 1.3.": ["unknown"],
    "This font is distributed under the terms of the Quill Public Licence.": [
        "unknown"
    ],
    "An MIT professor flew an Apache helicopter over the general public.": [],
    "You need a license to fish in the lake, and the rights of way are marked.": [],
    "The prisoners were released under guard, and all of them had reserved a bus.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_known_and_unknown_licenses_and_ignores_unrelated_mentions(
    spark, model
):
    assert (
        dict(
            rows_of(
                find_licenses(
                    make_documents_df(spark, make_document_rows(LICENSE_CASES)), model
                ),
                "text",
                "licenses",
            )
        )
        == LICENSE_CASES
    )


def test_finds_notice_at_end_of_long_text_and_none_in_edge_case_rows(spark, model):
    text = f"First.\n\n{generate_text(1, 100_000)} Released under the MIT License."
    scanned_df = find_licenses(
        with_conflicting_columns(
            make_documents_df(spark, [(1, text, "web"), *make_edge_case_rows()])
        ),
        model,
    )
    results = scanned_df.select("doc_id", "notices").collect()
    ((doc_id, (notice,)),) = (row for row in results if row.notices)
    assert len(results) == len(make_edge_case_rows()) + 1
    assert (doc_id, notice.paragraph, notice.family, notice.similarity) == (
        1,
        2,
        "MIT",
        1,
    ) and notice.probability > 0.9


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, sample_dir):
    plan = get_physical_plan(
        find_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    )
    assert not re.search("Python|Arrow|Exchange|Join", plan.partition("\n\n")[0])


def test_training_supports_custom_families_and_requires_examples(spark):
    text_by_family = {
        "house": "shared under house rules",
        "unknown": "licensed under other terms",
        "none": "plain words",
    }
    rows = [
        (family, f"{generate_text(i, 3)} {text}")
        for family, text in text_by_family.items()
        for i in range(30)
    ]
    examples_df = create_local_df(
        spark, [*rows, (None, "x"), ("none", None)], "family string, text string"
    )
    custom_model = train_license_model(spark, examples_df, {"house": ["house rules"]})
    scanned_df = find_licenses(
        make_documents_df(
            spark, make_document_rows(["Shared under House Rules.", "plain words"])
        ),
        custom_model,
    )
    assert rows_of(scanned_df, "doc_id", "licenses") == [(0, ["house"]), (1, [])]
    with pytest.raises(DataError):
        train_license_model(spark, examples_df)
