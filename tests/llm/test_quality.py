from random import Random

import numpy as np
import pytest

from broadsheet.llm.logistic import calibrate, fit_logistic
from broadsheet.llm.quality import score_quality
from broadsheet.llm.queries import quality_scores
from broadsheet.llm.tables import read_table
from tests.llm.prose import LABEL_SCHEMA, collect_by_id, prose

SCHEMA = "doc_id long, text string, source string, lang string"


def test_logistic_regression_recovers_weights_and_calibration_corrects_overconfidence():
    rng = np.random.default_rng(19)
    features = rng.normal(3, [1, 5], (20_000, 2))
    log_odds = features @ [2, -0.5] - 4
    labels = rng.random(20_000) < 1 / (1 + np.exp(-log_odds))
    model = fit_logistic(features, labels)
    assert [*model.weights, model.bias] == pytest.approx([2, -0.5, -4], rel=0.1)
    assert calibrate(5 * log_odds[:, None], labels).weights == pytest.approx(
        [0.2], rel=0.1
    )


def test_co_training_lets_content_view_detect_unlabelled_spam_pattern(spark):
    """A synthetic link farm uses uppercase in labelled pages and symbol substitution in unlabelled pages."""
    rng, rows, labels = Random(20), [], []
    groups = [
        ("news", str, 1, 120),
        ("farm", str.upper, 0, 60),
        ("news", str, None, 400),
        ("farm", spangled, None, 300),
    ]
    for source, transform, label, count in groups:
        for _ in range(count):
            labels.append((len(rows), label))
            rows.append(
                (len(rows), transform(prose(rng, rng.randrange(80, 200))), source, "en")
            )
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(
        labels, LABEL_SCHEMA
    )
    baseline, co_trained = (
        collect_by_id(score_quality(docs, labels, exchanges=rounds, confidence=0.9))
        for rounds in (0, 3)
    )
    assert (
        np.mean([baseline[doc_id].content_score < 0.5 for doc_id in range(580, 880)])
        < 0.1
    )
    assert (
        np.mean([co_trained[doc_id].content_score < 0.5 for doc_id in range(580, 880)])
        > 0.95
    )
    assert [co_trained[doc_id].score >= 0.5 for doc_id in range(180, 880)] == [
        True
    ] * 400 + [False] * 300


def spangled(text: str) -> str:
    return text.replace("p", "#").replace("f", "$")


@pytest.mark.parametrize(
    "labelled", [[(1, 1), (1, 1), (2, 0), (3, None), (None, 1)], [(1, 1)], []]
)
def test_edge_case_rows_get_valid_probabilities_with_few_or_no_labels(spark, labelled):
    long_text = prose(Random(21), 60_000)
    rows = [
        (1, "ba", "a", "en", 5),
        (1, "ba", "a", "en", 5),
        (2, None, None, None, None),
        (3, "", "b", "en", 5),
    ]
    docs = spark.createDataFrame(
        [*rows, (4, long_text, "a", "de", 5), (None, "x", "a", "en", 5)],
        f"{SCHEMA}, label int",
    )
    labels = spark.createDataFrame(labelled, LABEL_SCHEMA)
    scores = collect_by_id(score_quality(docs, labels, exchanges=1))
    assert sorted(scores) == [1, 2, 3, 4]
    assert all(0 <= value <= 1 for row in scores.values() for value in row[1:])
    assert score_quality(docs.limit(0), labels).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, corpus):
    labels = read_table(spark, corpus, "labels")
    held_out = (
        quality_scores(spark, corpus).where("held_out").join(labels, "doc_id").collect()
    )
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in held_out]) <= 0.04
