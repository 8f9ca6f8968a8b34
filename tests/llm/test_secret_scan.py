"""Tests for secret scanning. All keys and passwords in this module are fake."""

import re
import string
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from broadsheet.llm.queries import secret_spans
from broadsheet.llm.randomness import generate_labelled_samples, train_randomness_model
from broadsheet.llm.secret_scan import find_secrets
from broadsheet.llm.tables import read_table
from tests.llm.prose import DOCUMENT_SCHEMA, collect_by_id, documents, prose


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_randomness_model(
        generate_labelled_samples(read_table(spark, corpus, "documents"))
    )


def detect_secrets(spark, model, text: str) -> list[tuple[str, str]]:
    spans = find_secrets(documents(spark, [text]), model).first().spans
    return [(span.kind, text[span.start : span.end]) for span in spans]


def test_known_patterns_match_at_minimum_length_with_code_point_offsets(spark, model):
    hex_key = "0123456789abcdef"
    access_key = "AKIA" + "Z" * 14
    text = f'😀é API_Key\' = "{hex_key}" passwd:elevenchars Token=twelve.chars toKen=twelve.chars'
    text += f" {access_key} {access_key[:-1]} x{hex_key[1:]}x"
    expected = [
        ("assign", hex_key),
        ("hex", hex_key),
        ("assign", "twelve.chars"),
        ("access", access_key),
    ]
    assert [
        secret for secret in detect_secrets(spark, model, text) if secret[0] != "random"
    ] == expected


def test_model_detects_unknown_key_formats_and_ignores_identifiers(spark, model):
    key = "q7Zr2VxK9mWb4TyH1cJs8LpD0fGn"
    assert detect_secrets(
        spark, model, f"call getDefaultConnectionManager with {key}, then stop"
    ) == [("random", key)]


def test_model_distinguishes_held_out_keys_from_identifiers(model):
    rng = Random(22)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randrange(20, 60)))
        for alphabet in alphabets
        for _ in range(300)
    ]
    identifiers = """
        internationalization AbstractSingletonProxyFactoryBean max_retries_before_giving_up DEFAULT_TIMEOUT_SECONDS
        addEventListenerOnce usr/local/share/applications state-of-the-art-results convert_utf8_to_utf16
        Donaudampfschifffahrtsgesellschaft annual_report_2023_final IllegalArgumentException
    """.split()
    assert np.mean(model.log_ratios(keys) >= 0.5) >= 0.98
    assert max(model.log_ratios(identifiers)) < 0.5


def test_edge_case_rows_are_scanned_independently(spark, model):
    long_text = prose(Random(23), 70_000)
    rows = [(1, None, 1), (1, "", None), (None, f"{long_text} secret={'x' * 12}", 3)]
    actual = find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, spans int"), model
    ).collect()
    assert [[span[:3] for span in row.spans] for row in actual] == [
        [],
        [],
        [("assign", len(long_text) + 8, len(long_text) + 20)],
    ]


def test_untrained_model_yields_only_pattern_matches(spark):
    untrained_model = train_randomness_model(
        generate_labelled_samples(documents(spark, []))
    )
    assert find_secrets(documents(spark, []), untrained_model).collect() == []
    assert detect_secrets(
        spark, untrained_model, f"q7Zr2VxK9mWb4TyH1cJs {'a' * 16}"
    ) == [("hex", "a" * 16)]


def test_query_matches_reference_regex_search_for_known_patterns(spark, corpus):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    actual = collect_by_id(secret_spans(spark, corpus))
    for doc_id, text in (
        read_table(spark, corpus, "documents").select("doc_id", "text").collect()
    ):
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        expected_spans = [
            ":".join(map(str, span))
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        ]
        assert actual[doc_id][:5] == (
            doc_id,
            *map(len, spans_by_kind),
            sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(actual[doc_id].spans.split(","))
    assert sum(row.spans.count("random") for row in actual.values()) <= 2


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = {
        "😀 Token = '0123456789abcdef'": "assign:2:27,hex:11:27",
        f"\ufeff\0apikey:AKIA{'Z' * 14}": "assign:2:27,access:9:27",
        f"{'0' * 15}api_key={'=' * 12}": "hex:0:16,assign:15:35",
        "passwd:elevenchars secret\t=twelve.chars ſecret=twelve.chars": "",
        None: "",
    }
    spark.createDataFrame(list(enumerate(cases)), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, spans in enumerate(cases.values()):
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert actual[doc_id][:5] == (
            doc_id,
            *counts,
            sha256(spans.encode()).hexdigest(),
        )
