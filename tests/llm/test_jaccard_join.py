from importlib import import_module
from random import Random

import pytest

from broadsheet.llm import voronoi
from broadsheet.llm.jaccard_join import drop_near_duplicates, jaccard_join
from broadsheet.llm.queries import near_duplicate_groups
from broadsheet.llm.sql import NEAR_DUPLICATE_GROUPS
from broadsheet.llm.tables import read_table
from tests.comparison import assert_matches_sql
from tests.llm.prose import (
    collect_by_id,
    find_connected_components,
    compute_node_degrees,
    documents,
    edited,
    prose,
    make_shingles,
    find_similar_pairs,
    split_words,
)


def brute_force_jaccard_join(texts: dict, shingle_size: int, threshold: float) -> dict:
    shingle_sets = {
        doc_id: make_shingles(
            [word.encode().lower() for word in split_words(text)], shingle_size
        )
        for doc_id, text in texts.items()
    }
    pairs = find_similar_pairs(shingle_sets, threshold)
    components = find_connected_components(shingle_sets, pairs)
    degrees = compute_node_degrees(pairs)
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    }


def families() -> list[str]:
    """Generate near-duplicate clusters, a long chain of edits, texts with a shared passage, and unrelated texts."""
    rng, texts = Random(2), []
    for length, num_copies in [(30, 6), (120, 40), (400, 12)]:
        original = prose(rng, length)
        texts += [edited(rng, original, rng.randrange(5)) for _ in range(num_copies)]
    texts.append(prose(rng, 150))
    for _ in range(70):
        texts.append(edited(rng, texts[-1], 1))
    passage = prose(rng, 60)
    texts += [f"{passage} {prose(rng, rng.randrange(40))}" for _ in range(30)]
    texts += [prose(rng, rng.randrange(1, 60)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, threshold, options",
    [
        (3, 0.9, {"leaf_size": 12, "pivots": 3}),
        (5, 0.8, {"leaf_size": 40, "pivots": 4, "neighbourhoods": False}),
        (2, 0.5, {}),
    ],
)
def test_components_and_degrees_match_brute_force(spark, size, threshold, options):
    texts = families()
    actual = collect_by_id(
        jaccard_join(documents(spark, texts), size, threshold, **options)
    )
    assert actual == brute_force_jaccard_join(dict(enumerate(texts)), size, threshold)


def test_joins_large_corpus_in_multiple_passes_without_losing_edges(spark, monkeypatch):
    module = import_module("broadsheet.llm.jaccard_join")
    shingle_counts = []
    set_counts = []

    def record_row_counts(func, counts):
        def wrapper(workspace, df, *args):
            counts.append(df.count())
            return func(workspace, df, *args)

        return wrapper

    monkeypatch.setattr(module, "SHINGLES_PER_PASS", 100)
    monkeypatch.setattr(module, "MOST_PASSES", 4)
    monkeypatch.setattr(
        module, "_runs", record_row_counts(module._runs, shingle_counts)
    )
    monkeypatch.setattr(
        module, "voronoi_join", record_row_counts(module.voronoi_join, set_counts)
    )
    texts = families()
    assert collect_by_id(
        jaccard_join(documents(spark, texts), 3, 0.9)
    ) == brute_force_jaccard_join(dict(enumerate(texts)), 3, 0.9)
    assert len(shingle_counts) == 4 and max(shingle_counts) < sum(shingle_counts) / 3
    assert len(set_counts) == 2 and sum(set_counts) <= len(texts)


def test_near_duplicate_groups_matches_brute_force_without_broadcast(
    shuffling_spark, samples
):
    data_dir = str(samples / "sf0.001")
    texts = dict(
        read_table(shuffling_spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_by_id(
        near_duplicate_groups(shuffling_spark, data_dir)
    ) == brute_force_jaccard_join(texts, 3, 0.9)


def test_near_duplicate_groups_matches_sql(spark, corpus):
    assert_matches_sql(
        near_duplicate_groups(spark, corpus).toArrow(), NEAR_DUPLICATE_GROUPS, corpus
    )


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    twelve_words = "a b c d e f g h i j k l"
    long_text = prose(Random(3), 60_000)
    texts = [
        None,
        "",
        " \t",
        "Hi",
        "hI\n",
        "É",
        "é",
        "hi hi",
        twelve_words,
        twelve_words[:-2],
        twelve_words[:-6],
        long_text,
        long_text + " end",
    ]
    actual = collect_by_id(jaccard_join(documents(spark, texts), 3, 0.9))
    assert actual == brute_force_jaccard_join(dict(enumerate(texts)), 3, 0.9)
    assert [actual[doc_id].component_id for doc_id in range(13)] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
    ]


def test_resolves_dense_near_duplicate_cluster_using_only_pivots(spark, monkeypatch):
    original, probe_counts = prose(Random(4), 300), []
    original_seat_in_tiles = voronoi.seat_in_tiles

    def record_probe_count(workspace, assignments_df, *args):
        probe_counts.append(assignments_df.where("probe").count())
        return original_seat_in_tiles(workspace, assignments_df, *args)

    monkeypatch.setattr(voronoi, "seat_in_tiles", record_probe_count)
    result_df = jaccard_join(
        documents(spark, [f"{original} visit{n}" for n in range(600)])
    )
    assert result_df.select("component_id", "n_links").distinct().collect() == [
        (0, 599)
    ]
    assert probe_counts == [0]


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (3, "x y", 1, 2),
        (2, "X y", 3, 4),
        (2, "X y", 3, 4),
        (None, "z", 5, 6),
        (4, None, None, None),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, component_id int, id int"
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == [
        (2, "X y", 3, 4),
        (4, None, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    result_df = jaccard_join(documents(spark, []))
    assert result_df.collect() == []
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
