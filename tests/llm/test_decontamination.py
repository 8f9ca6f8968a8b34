from collections import Counter
from math import log
from random import Random

import numpy as np
import pytest

from broadsheet.llm.arrays import Ragged
from broadsheet.llm.bm25 import Bm25Index
from broadsheet.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from broadsheet.llm.queries import benchmark_leaks
from broadsheet.llm.sql import VERBATIM_LEAKS
from tests.builders import get_physical_plan
from tests.comparison import assert_matches_sql
from tests.llm.prose import collect_by_id, documents, edited, prose

ITEM_SCHEMA = "item_id long, question string, answer string"


def make_ragged(rows) -> Ragged:
    return Ragged(
        np.array(sum(rows, []), np.uint64), np.array([len(row) for row in rows])
    )


def compute_normalized_bm25_scores(entries, queries) -> dict:
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    scores = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            term: log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query in enumerate(queries):
            scores[query_id, entry_id] = sum(
                weights.get(term, 0) for term in set(query)
            ) / (sum(weights.values()) or 1)
    return scores


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 0.95])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = Random(12)
    entries, queries = (
        [
            [int(300 * rng.random() ** 3) for _ in range(rng.randrange(length_limit))]
            for _ in range(count)
        ]
        for count, length_limit in [(150, 25), (60, 120)]
    )
    hits = Bm25Index.build(make_ragged(entries)).search(make_ragged(queries), threshold)
    expected = {
        pair: score
        for pair, score in compute_normalized_bm25_scores(entries, queries).items()
        if score >= threshold
    }
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_chars", [4_000_000, 5_000])
def test_detects_verbatim_edited_and_partial_leaks_without_false_positives(
    spark, index_chars
):
    rng = Random(13)
    items = [
        (item_id, prose(rng, 300 if item_id == 5 else 30), prose(rng, 10))
        for item_id in range(40)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    injected_snippets = [
        item_texts[0],
        item_texts[1].upper().replace(" ", ",\n"),
        edited(rng, item_texts[2], 4),
        items[3][1],
        items[4][2],
        " ".join(item_texts[5].split()[100:115]),
        " ".join(item_texts[6].split()[:7]),
        " ".join(sorted(item_texts[7].split())),
    ]
    texts = [
        f"{prose(rng, rng.randrange(400))} {snippet} {prose(rng, 50)}"
        for snippet in injected_snippets
    ]
    texts += [
        f"{prose(rng, 70_000)} {item_texts[8]}",
        *[prose(rng, 300) for _ in range(100)],
    ]
    docs_df = documents(spark, texts)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    leaks = collect_by_id(find_leaks(docs_df, benchmark_df, index_chars=index_chars))
    assert {doc_id: row.item_id for doc_id, row in leaks.items()} == {
        doc_id: doc_id for doc_id in (0, 1, 2, 3, 4, 5, 8)
    }
    assert leaks[0][2:] == leaks[1][2:] == leaks[8][2:] == (pytest.approx(1), 1, 1, 40)
    assert (leaks[3][3:5], leaks[4][3:5]) == ((1, 0), (0, 1))
    clean_df = drop_contaminated(docs_df, benchmark_df, index_chars=index_chars)
    assert ("Join" in get_physical_plan(clean_df)) == (
        index_chars < len("".join(item_texts))
    )
    assert set(collect_by_id(clean_df)) == set(range(len(texts))) - set(leaks)


def test_retrieves_smallest_overlaps_that_qualify_as_leaks(spark):
    # Each case is (question word count, answer word count, copied spans) and forms one index entry of 32 bigrams.
    cases = [
        (25, 8, [(25, 33)]),
        (8, 25, [(0, 8)]),
        (20, 13, [(20, 23), (25, 28), (30, 33)]),
        (21, 12, [(20, 23), (25, 28), (30, 33)]),
        (25, 8, [(26, 33)]),
    ]
    items, texts = [], []
    for item_id, (question_length, answer_length, spans) in enumerate(cases):
        words = [
            f"w{item_id}x{position}"
            for position in range(question_length + answer_length)
        ]
        items.append(
            (
                item_id,
                " ".join(words[:question_length]),
                " ".join(words[question_length:]),
            )
        )
        texts.append(" and ".join(" ".join(words[start:end]) for start, end in spans))
    leaks_df = find_leaks(
        documents(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert {
        doc_id: (row.item_id, row.score)
        for doc_id, row in collect_by_id(leaks_df).items()
    } == {
        doc_id: (doc_id, pytest.approx(num_bigrams / 32))
        for doc_id, num_bigrams in enumerate([7, 7, 6, 6])
    }


def test_scores_are_independent_of_index_shard_count(spark):
    rng = Random(30)
    prefix = prose(rng, 10)
    items = [
        (item_id, f"{prefix} {prose(rng, 8 + 2 * item_id)} ba fi ba fi", prose(rng, 5))
        for item_id in range(20)
    ]
    docs_df = documents(
        spark, [" ".join(question.split()[4:18]) for _, question, _ in items]
    )
    benchmark_df = spark.createDataFrame(
        [*items, (20, None, None)], ITEM_SCHEMA
    ).coalesce(1)
    unsharded, sharded = (
        sorted(find_leaks(docs_df, benchmark_df, index_chars=chars).collect())
        for chars in (10**6, 2_000)
    )
    assert sharded == unsharded and len(unsharded) >= len(items)


def test_split_question_answer_uses_last_sentence_as_answer(spark):
    texts = ["Is 2.5 more? Than 2?\nYes, by 0.5. ", "Only one sentence.", None]
    items_df = split_question_answer(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    assert items_df.collect() == [
        (0, "Is 2.5 more? Than 2?\n", "Yes, by 0.5. "),
        (1, texts[1], ""),
        (2, "", ""),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = prose(Random(14), 20)
    items = [
        (1, question, None),
        (1, question, None),
        (2, None, None),
        (3, "ba", "fi"),
        (None, question, ""),
    ]
    items = spark.createDataFrame(items, ITEM_SCHEMA)
    rows = [
        (1, question, 1),
        (1, question, 1),
        (2, None, None),
        (3, "", 3),
        (4, "ba fi", 4),
        (None, "ba", 5),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, leaks int")
    assert find_leaks(docs_df, items).collect() == [
        (1, 1, pytest.approx(1), 1, None, 20)
    ]
    assert sorted(drop_contaminated(docs_df, items).collect()) == rows[2:5]
    for empty_items_df in (items.limit(0), items.where("item_id = 2")):
        assert find_leaks(docs_df, empty_items_df).collect() == []
        assert sorted(drop_contaminated(docs_df, empty_items_df).collect()) == rows[1:5]
    assert find_leaks(docs_df.limit(0), items).collect() == []


def test_benchmark_leaks_matches_verbatim_leaks_sql(spark, corpus):
    assert_matches_sql(benchmark_leaks(spark, corpus).toArrow(), VERBATIM_LEAKS, corpus)
