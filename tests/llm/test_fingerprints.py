from random import Random

import pytest
from pyspark.sql import functions as F

from broadsheet.llm.fingerprints import (
    combine,
    delete,
    fingerprint,
    fingerprint_documents,
    from_hex,
    add_paragraphs,
    tanimoto_similarity,
    to_hex,
)
from tests.builders import get_physical_plan
from tests.llm.prose import collect_by_id, documents, prose


def of(text: str):
    return fingerprint(F.lit(text))


def values(spark, *columns):
    return spark.range(1).select(*columns).first()


def test_fingerprint_depends_on_paragraph_count_and_content_but_not_order(spark):
    texts = [
        "one\ntwo\nthree",
        "three\n\none\ntwo\n",
        "one\ntwo\nthree\none",
        "one\ntwo\nThree",
        "one two\nthree",
    ]
    actual = collect_by_id(fingerprint_documents(documents(spark, texts)))
    fingerprints = [actual[doc_id].fingerprint for doc_id in range(5)]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_incremental_updates_match_full_recomputation(spark):
    stored = from_hex(to_hex(of("a\nb\nb")))
    inserted = add_paragraphs(stored, F.lit("é\nb"))
    deleted = delete(stored, F.lit("b\na"))
    combined = combine(stored, of("c"))
    assert values(spark, inserted, deleted, combined) == values(
        spark, of("b\nb\né\na\nb"), of("b"), of("a\nb\nb\nc")
    )


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_fingerprint = from_hex(F.lit("7fffffff" * 128))
    wrapped, restored = values(
        spark,
        add_paragraphs(max_fingerprint, F.lit("a")),
        to_hex(delete(add_paragraphs(max_fingerprint, F.lit("a")), F.lit("a"))),
    )
    assert min(wrapped) < 0
    assert restored == "7fffffff" * 128


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    paragraphs = [f"paragraph {index}" for index in range(120)]
    offsets = [0, 3, 20, 40, 60]
    windows = [of("\n".join(paragraphs[offset : offset + 60])) for offset in offsets]
    similarities = values(
        spark, *[tanimoto_similarity(windows[0], window) for window in windows]
    )
    assert similarities[0] == 1 > similarities[1]
    assert list(similarities) == pytest.approx(
        [(60 - offset) / (60 + offset) for offset in offsets], abs=0.15
    )
    assert all(0 <= value <= 1 for value in similarities)
    assert values(
        spark,
        tanimoto_similarity(of(""), of("\n")),
        tanimoto_similarity(of(""), of("a")),
    ) == (1, pytest.approx(0))


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark):
    long_text = prose(Random(16), 30_000).replace(" ba ", "\n")
    rows = [
        (1, None, "x"),
        (1, "", "x"),
        (None, "\n", None),
        (2, long_text, "x"),
        (3, long_text + ".", "x"),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string"
    )
    result_df = fingerprint_documents(docs_df, lanes=4)
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert fingerprints[:3] == ["0" * 32] * 3
    assert len(set(fingerprints)) == 3
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert fingerprint_documents(docs_df.limit(0)).collect() == []
