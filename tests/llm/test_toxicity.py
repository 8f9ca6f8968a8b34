from collections import Counter
from random import Random

import numpy as np
import pytest

from broadsheet.llm import kneser_ney
from broadsheet.llm.kneser_ney import (
    CONTEXT,
    KINDS,
    LAST_WORD,
    PAIR,
    STEM_BITS,
    STEMS,
    WORD,
    WORD_BITS,
)
from broadsheet.llm.queries import toxicity_scores
from broadsheet.llm.tables import read_table
from broadsheet.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.prose import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    collect_by_id,
    documents,
    prose,
    rude,
)


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels: 20% of distinct texts are toxic, and one text per class is heavily duplicated."""
    rng = Random(8)
    texts = [(rude if doc_id % 5 == 0 else prose)(rng, 150) for doc_id in range(600)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (600 + n, 1 - n % 2) for n in range(600)
    ]
    edge_case_labels = [(1, None), (None, 1), (0, 1), (10**9, 1)]
    return documents(spark, texts + texts[:2] * 300), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def models(training):
    return train_toxicity(*training)


def test_classifies_unseen_texts_of_any_length(spark, models):
    rng = Random(9)
    texts = [
        generate(rng, length)
        for length in [30, 100, 1000] * 20 + [80_000]
        for generate in (prose, rude)
    ]
    scores = collect_by_id(score_toxicity(documents(spark, texts), models))
    assert [scores[doc_id].score >= 0.5 for doc_id in range(len(texts))] == [
        False,
        True,
    ] * 61
    assert scores[1].toxic_log_likelihood > scores[1].ordinary_log_likelihood


def test_out_of_vocabulary_word_backs_off_to_stem(spark, models):
    text = prose(Random(10), 30)
    scores = collect_by_id(
        score_toxicity(
            documents(spark, [f"{text} grobnakish", f"{text} quietly"]), models
        )
    )
    assert scores[0].score > 0.5 > scores[1].score


@pytest.mark.parametrize("max_entries", [200, 500_000])
def test_model_probabilities_sum_to_one_regardless_of_max_entries(
    training, max_entries
):
    models = train_toxicity(*training, max_entries=max_entries)
    head, tail = models.head, [{} for _ in KINDS]
    assert all(0 < len(keys) <= max_entries for keys in head.keys)
    for kind, key, *terms in models.tail.terms.collect() if models.tail else []:
        tail[kind][key] = terms
    words = [*head.keys[WORD], *tail[WORD]]
    oov_placeholders = np.arange(STEMS) << STEM_BITS
    vocabulary = np.concatenate(
        [words, oov_placeholders + np.isin(oov_placeholders, words)]
    )
    for context in [
        bigram >> WORD_BITS
        for bigram in [*head.keys[PAIR][[0, -1]], *sorted(tail[PAIR])[:1]]
    ] + [12345]:
        bigrams = context << WORD_BITS | vocabulary
        log_probs = head.sums(bigrams) + tail[CONTEXT].get(context & LAST_WORD, 0)
        for kind, keys in ((PAIR, bigrams), (WORD, vocabulary)):
            log_probs += [tail[kind].get(key, (0, 0)) for key in keys.tolist()]
        assert np.exp(log_probs).sum(axis=0) == pytest.approx([1, 1], abs=1e-4)


def test_scores_are_independent_of_in_memory_model_size(spark, training, models):
    rng = Random(28)
    texts = [
        generate(rng, length)
        for length in (30, 100, 5000) * 8
        for generate in (prose, rude)
    ]
    rows = [
        *enumerate([*texts, None, "", "..."]),
        (1, texts[1]),
        (1, texts[2]),
        (None, texts[3]),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    capped_models = train_toxicity(*training, max_entries=5)
    actual, expected = (
        score_toxicity(docs, variant).sort("doc_id", "n_pairs").collect()
        for variant in (capped_models, models)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row), abs=1e-6) for row in expected
    ]
    assert Counter(drop_toxic(docs, capped_models).collect()) == Counter(
        row for row in rows if row[1] not in texts[1::2]
    )


def test_large_tail_lookup_shuffles_far_fewer_rows_than_bigrams(
    spark, training, models, monkeypatch
):
    capped_models = train_toxicity(*training, max_entries=5)
    original_answer = kneser_ney._answer
    shuffled_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            shuffled_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(kneser_ney, "TERMS_PER_SHARD", capped_models.tail.size // 20)
    monkeypatch.setattr(kneser_ney, "TERMS_PER_PASS", capped_models.tail.size - 1)
    monkeypatch.setattr(
        kneser_ney,
        "_answer",
        lambda batches: count_rows(original_answer(count_rows(batches))),
    )
    docs = documents(
        spark,
        [
            generate(Random(seed), 5000)
            for seed in range(5)
            for generate in (prose, rude)
        ],
    )
    actual, expected = (
        score_toxicity(docs, variant).sort("doc_id").collect()
        for variant in (capped_models, models)
    )
    assert [tuple(row) for row in actual] == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]
    assert 0 < shuffled_rows.value < sum(row.n_pairs for row in actual) / 10


def test_edge_case_rows_are_scored_independently_and_preserve_columns(spark, models):
    toxic_text = rude(Random(11), 40)
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "", "b"),
        (2, "...", None),
        (3, toxic_text, "c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    rows_without_bigrams = score_toxicity(docs, models).where("n_pairs = 0").collect()
    assert [(row.score, row.toxic_log_likelihood) for row in rows_without_bigrams] == [
        (pytest.approx(models.prior), None)
    ] * 4
    assert drop_toxic(docs, models).collect() == rows[:4]


def test_empty_training_set_flags_nothing_as_toxic(spark):
    models = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), models).collect() == []
    assert drop_toxic(documents(spark, ["any text", None]), models).count() == 2


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    scores = toxicity_scores(spark, corpus)
    assert (
        scores.schema[:4].simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    held_out = (
        scores.where("held_out")
        .join(read_table(spark, corpus, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.95
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.75
