from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.arrays import SLICE_BYTES, Ragged, iter_text_slices
from broadsheet.llm.frames import (
    Workspace,
    deduplicate_by_doc_id,
    materialize_lookup_table,
)
from broadsheet.llm.tokens import (
    hash_ngrams,
    tokenize_alphanumeric,
    tokenize_whitespace,
)
from broadsheet.llm.union_find import union_find
from tests.builders import get_physical_plan
from tests.llm.prose import (
    collect_by_id,
    find_connected_components,
    make_shingles,
    split_words,
)

TEXTS_STRATEGY = st.lists(
    st.text("abB é\U0001f600\t\n\x00\xa0", max_size=40), max_size=6
)


def ragged_to_lists(ragged: Ragged) -> list[list[int]]:
    return ragged.to_arrow().to_pylist()


@settings(database=None, deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_hashes_preserve_intersection_sizes(texts, size):
    hashed = ragged_to_lists(
        hash_ngrams(
            tokenize_whitespace(pa.array(texts, pa.large_string())).hashes(), size
        ).distinct()
    )
    expected = [
        make_shingles(split_words(text.replace("B", "b")), size) for text in texts
    ]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    punctuated, plain = ragged_to_lists(
        tokenize_alphanumeric(
            pa.array(["“Élan”—VITAL,\xa0no.1!", "élan vital no 1"])
        ).hashes()
    )
    assert punctuated == plain and len(set(plain)) == 4


def test_slices_are_bounded_and_do_not_split_texts():
    texts = ["x" * (3 * SLICE_BYTES), None, *["y" * 1000] * 1000]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == [text or "" for text in texts]
    assert all(sum(map(len, text_slice[1:])) <= SLICE_BYTES for text_slice in slices)


def test_union_find_merges_chains_and_stars_across_tasks(spark):
    rng = Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(n, 2000) for n in range(1000, 1200)]
        + [(-5, 2**62), (7000, 7000)]
    )
    edges += [(rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(90)]
    rng.shuffle(edges)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    del expected[7000]
    with Workspace() as workspace:
        actual = collect_by_id(
            union_find(
                workspace,
                spark.createDataFrame(edges, "id long, other long"),
                links_per_task=60,
            ),
            "id",
        )
    assert {node: row.component for node, row in actual.items()} == expected
    assert actual[2000].members == 201


def test_deduplicate_by_doc_id_keeps_one_row_per_id(spark):
    rows = [(1, "a", 1), (1, "b", 2), (1, "b", 2), (None, "c", 3), (2, None, 4)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, row int")
    assert sorted(deduplicate_by_doc_id(docs_df).collect()) == [
        (1, "b", 2),
        (2, None, 4),
    ]


def test_lookup_table_is_broadcast_only_below_size_threshold(shuffling_spark):
    def get_join_plan():
        return get_physical_plan(
            shuffling_spark.range(9).join(
                materialize_lookup_table(shuffling_spark.range(100)), "id"
            )
        )

    assert "Broadcast" not in get_join_plan()
    shuffling_spark.conf.set("spark.broadsheet.broadcastBytes", "10000")
    assert "Broadcast" in get_join_plan()
