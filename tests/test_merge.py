"""Tests for merge operators and surrogate key generation."""

from random import Random

import pytest
from pyspark.sql import functions as F

from broadsheet.operators import merge
from broadsheet.operators.keys import fill_surrogate_keys
from tests.builders import make_df, collect_sorted_rows

SCHEMA = "id STRING, fixed STRING, changing STRING"


@pytest.fixture
def stored(spark):
    return make_df(
        spark,
        SCHEMA,
        [("kept", "old", "old"), ("hit", "old", "old"), ("blank", None, "old")],
    )


@pytest.fixture
def batch(spark):
    return make_df(
        spark,
        SCHEMA,
        [("hit", "new", None), ("blank", "new", "new"), ("added", "new", "new")],
    )


def test_upsert_overwrites_only_listed_columns_even_with_nulls(stored, batch):
    expected = [
        ("added", "new", "new"),
        ("blank", None, "new"),
        ("hit", "old", None),
        ("kept", "old", "old"),
    ]
    merged_df = merge.upsert(stored, batch, ["id"], ["changing"])
    assert collect_sorted_rows(merged_df) == expected
    assert (
        collect_sorted_rows(merge.upsert(merged_df, batch, ["id"], ["changing"]))
        == expected
    )


def test_on_update_applies_only_to_matched_rows(stored, batch):
    merged_df = merge.upsert(
        stored, batch, ["id"], [], on_update={"fixed": F.lit("touched")}
    )
    assert collect_sorted_rows(merged_df, "id", "fixed") == [
        ("added", "new"),
        ("blank", "touched"),
        ("hit", "touched"),
        ("kept", "old"),
    ]


def test_insert_if_absent_preserves_existing_rows(stored, batch):
    assert collect_sorted_rows(merge.insert_if_absent(stored, batch, ["id"])) == [
        ("added", "new", "new"),
        *collect_sorted_rows(stored),
    ]


def test_replace_by_key_deletes_keys_without_replacement(stored, batch):
    replaced_df = merge.replace_by_key(stored, batch, batch.where("id = 'hit'"), ["id"])
    assert collect_sorted_rows(replaced_df) == [
        ("hit", "new", None),
        ("kept", "old", "old"),
    ]


def test_update_from_does_not_insert_rows(stored, batch):
    updated_df = merge.update_from(stored, batch.drop("fixed"), ["id"])
    assert collect_sorted_rows(updated_df) == [
        ("blank", None, "new"),
        ("hit", "old", None),
        ("kept", "old", "old"),
    ]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(stored, batch):
    defaults = {"fixed": F.lit("default"), "changing": F.lit("default")}
    filled_df = merge.with_defaults(
        batch.where("id = 'hit'").drop("fixed"), stored, defaults
    )
    assert collect_sorted_rows(filled_df, *stored.columns) == [("hit", "default", None)]


def test_collapse_versions_matches_sequential_upserts(spark):
    rng = Random(3)
    values = [None, "a", "b"]
    log = [
        (rng.choice("hhhabcdef"), rng.choice(values), rng.choice(values), arrival)
        for arrival in range(200)
    ]
    expected = {}
    for key, fixed, changing, _ in log:
        expected[key] = (key, expected[key][1] if key in expected else fixed, changing)
    shuffled_df = make_df(
        spark, f"{SCHEMA}, arrival INT", rng.sample(log, len(log))
    ).repartition(5)
    collapsed_df = merge.collapse_versions(
        shuffled_df, ["id"], ["arrival"], ["changing"]
    )
    assert collect_sorted_rows(collapsed_df, "id", "fixed", "changing") == sorted(
        expected.values()
    )


def test_new_surrogate_keys_are_unique_above_existing_keys_and_independent_of_partitioning(
    spark,
):
    df = spark.range(50_000).selectExpr(
        "string(id) AS name", "if(id < 100, id + 1, NULL) AS key"
    )
    keys = collect_sorted_rows(fill_surrogate_keys(df, "key", "name", after=100))
    assert len({key for _, key in keys}) == 50_000
    assert all(
        key == int(name) + 1 if int(name) < 100 else key > 100 for name, key in keys
    )
    assert (
        collect_sorted_rows(
            fill_surrogate_keys(df.repartition(7), "key", "name", after=100)
        )
        == keys
    )
