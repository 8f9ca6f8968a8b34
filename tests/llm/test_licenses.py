from random import Random

import pytest

from broadsheet.llm.licenses import find_licenses, train_license_model
from broadsheet.llm.queries import document_licenses
from broadsheet.llm.tables import read_table
from tests.builders import get_physical_plan
from tests.llm.prose import collect_by_id, documents, prose

# Synthetic license notices. None of them matches a template verbatim.
LICENSE_NOTICES = {
    "MIT": "Copyright 2021 Ada Example. This library is released under the MIT licence.",
    "Apache": ' * Licensed under the Apache License, Version 2.0 (the "License");',
    "GPL": "This tool is distributed under the terms of the GNU General Public License, version 3 or later.",
    "LGPL": "# modify it under the terms of the GNU Lesser General Public",
    "AGPL": "Our server is licensed under the GNU Affero General Public License.",
    "BSD": "Redistribution and use in source and binary forms, with or without",
    "CC-BY": "Figures are licensed under CC BY 4.0, so please cite us.",
    "CC-BY-NC": "Photos: LICENSED UNDER CC BY-NC-SA 3.0",
    "CC-BY-SA": "Text is available under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "proprietary": "© 2020 Example Press. All Rights Reserved.",
    "public-domain": "This is free and unencumbered code released into the public domain.",
}
NEGATIVE_EXAMPLES = [
    "She studied at MIT and later flew an Apache.",
    "The general public needs a fishing license.",
    "Licensed under the Frobnitz Community License, Version 7.",
    "Tables are reserved for all guests.",
    "This work was released last year.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(17)
    return train_license_model(
        documents(
            spark, [f"{prose(rng, 30)}\nAll rights reserved." for _ in range(200)]
        )
    )


def test_classifies_unseen_notices_and_rejects_negative_examples(spark, model):
    actual = collect_by_id(
        find_licenses(
            documents(spark, [*LICENSE_NOTICES.values(), *NEGATIVE_EXAMPLES]), model
        ).where("confirmed")
    )
    assert {doc_id: row.family for doc_id, row in actual.items()} == dict(
        enumerate(LICENSE_NOTICES)
    )
    assert all(
        0 < row.probability <= 1 - row.unknown_probability for row in actual.values()
    )


def test_scrambled_notice_is_not_confirmed(spark, model):
    scrambled = "public lesser license general gnu redistribute terms modify"
    result_df = find_licenses(documents(spark, [scrambled]), model, max_unknown=1)
    assert result_df.select("confirmed").collect() == [(False,)]


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark, model):
    long_text = prose(Random(18), 40_000)
    notice = LICENSE_NOTICES["MIT"]
    rows = [
        (1, None, "x"),
        (2, "", None),
        *[(3, notice, "x")] * 2,
        (None, f"{long_text}\n\n{long_text} {notice}", "x"),
    ]
    result_df = find_licenses(
        spark.createDataFrame(rows, "doc_id long, text string, family string"), model
    )
    assert [row[:3] for row in result_df.collect()] == [
        (3, 0, "MIT"),
        (3, 0, "MIT"),
        (None, 2, "MIT"),
    ]
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_training_and_inference_handle_empty_input(spark):
    assert (
        find_licenses(
            documents(spark, []), train_license_model(documents(spark, []))
        ).collect()
        == []
    )


def test_document_licenses_matches_sample_notices(spark, corpus):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
    }
    markers["proprietary"] = "All rights reserved"
    actual = collect_by_id(document_licenses(spark, corpus))
    for row in read_table(spark, corpus, "documents").collect():
        assert actual[row.doc_id].families == [
            family for family, marker in markers.items() if marker in row.text
        ]
