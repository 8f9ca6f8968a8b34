from collections import Counter
from random import Random

import pytest

from broadsheet.llm.mixing import compute_capped_targets, mix_sources, repeating_weights
from broadsheet.llm.queries import source_mix
from broadsheet.llm.sql import SOURCE_TARGETS
from tests.comparison import assert_matches_sql
from tests.llm.prose import collect_by_id, prose, split_words

SCHEMA = "doc_id long, text string, source string"
SOURCE_WEIGHTS = {"web": 5, "books": 3, "rare": 4, None: 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(15)
    sources = (
        ["web"] * 500
        + ["books"] * 100
        + ["rare"] * 5
        + [None] * 60
        + ["unweighted"] * 20
    )
    rows = [
        (doc_id, prose(rng, 3000 if doc_id == 7 else rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, SOURCE_WEIGHTS, block_words=32)


def test_redistributes_excess_until_no_target_exceeds_cap():
    assert compute_capped_targets(100, [1, 2, 3, 4, 0], [99, 99, 36, 4, 99]) == [
        20,
        40,
        36,
        4,
        0,
    ]
    assert compute_capped_targets(100, [1, 1], [10, 0]) == [10, 0]


def test_sources_meet_targets_without_exceeding_epoch_limit(mix):
    rows = mix.usage().collect()
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
        epochs = row.target / row.source_size
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
    assert sampled_words == {row.source: round(row.target) for row in rows}
    assert sampled_words["rare"] == 3 * sum(
        row.size for row in rows if row.source == "rare"
    )
    assert sampled_words["web"] / sampled_words[None] == pytest.approx(5, rel=0.001)
    assert sampled_words.total() == pytest.approx(sum(row.size for row in rows), abs=2)


def test_blocks_are_full_and_every_prefix_approximates_target_proportions(mix):
    words_by_slot, source_by_slot = Counter(), {}
    for segment in mix.pieces.orderBy("slot", "position").collect():
        assert segment.position == words_by_slot[segment.slot]
        assert segment.source_no == source_by_slot.setdefault(
            segment.slot, segment.source_no
        )
        words_by_slot[segment.slot] += segment.words
    last_slots = {source: slot for slot, source in source_by_slot.items()}
    assert all(
        word_count == 32 or slot in last_slots.values()
        for slot, word_count in words_by_slot.items()
    )
    totals = Counter(source_by_slot.values())
    running_counts = Counter()
    for source in source_by_slot.values():
        running_counts[source] += 1
        assert all(
            abs(
                running_counts[key]
                - running_counts.total() * totals[key] / totals.total()
            )
            <= 4
            for key in totals
        )


def test_mix_depends_on_seed_but_not_partitioning(docs, mix):
    def collect_segments(df, seed):
        return sorted(
            mix_sources(df, SOURCE_WEIGHTS, block_words=32, seed=seed).pieces.collect()
        )

    assert (
        collect_segments(docs.repartition(7), 0)
        == sorted(mix.pieces.collect())
        != collect_segments(docs, 1)
    )


def test_mixed_texts_contain_exactly_the_sampled_words(docs, mix):
    originals = collect_by_id(docs)
    word_counts = Counter()
    for row in mix.apply(docs).collect():
        assert originals[row.doc_id].text.startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(dict(mix.usage().select("doc_id", "taken").collect()))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b", "x", 9),
        (1, "a b", "x", 9),
        (2, None, "x", None),
        (3, " ", "empty", 9),
        (None, "c", "x", 9),
    ]
    docs_df = spark.createDataFrame(
        [(*row, "kept") for row in rows], f"{SCHEMA}, size int, use string"
    )
    mix = mix_sources(docs_df, repeating_weights(1, 2, 3), total_words=5)
    assert sorted(mix.usage().collect()) == [
        (1, 2, 2, 5, 5, "x"),
        (2, 0, 2, 5, 0, "x"),
        (3, 0, 0, 0, 0, "empty"),
    ]
    mixed_df = mix.apply(docs_df).select("epoch", "text", "size", "use")
    assert sorted(mixed_df.collect()) == [
        (0, "a b", 9, "kept"),
        (1, "a b", 9, "kept"),
        (2, "a", 9, "kept"),
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    mix = mix_sources(docs_df, SOURCE_WEIGHTS)
    assert mix.usage().collect() == mix.apply(docs_df).collect() == []


def test_source_mix_targets_match_sql(spark, corpus):
    assert_matches_sql(source_mix(spark, corpus).toArrow(), SOURCE_TARGETS, corpus)
