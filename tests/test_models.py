"""Evaluate models on held-out sample data and against brute-force results on edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.functions.labels import CATEGORIES
from broadsheet.models import forecast, queries, recommendations, segments
from broadsheet.models.recommendations import PRIOR_WEIGHT
from broadsheet.sources.files import FileSource
from tests.builders import (
    article,
    parse_utc,
    make_df,
    read,
    collect_sorted_rows,
    write_tables,
)
from tests.comparison import connect_duckdb


@pytest.fixture
def sample_dir(samples):
    return str(samples / "sf0.1")


def split_histories(data_dir: str) -> tuple[dict[str, list[str]], dict[str, str]]:
    """Return each reader's training articles (newest first) and held-out article, if any."""
    first_reads_sql = """
        SELECT reader_id, -epoch_us(min(read_at)) AS age, article_id FROM article_impressions
        WHERE reader_id IS NOT NULL AND article_id IS NOT NULL GROUP BY ALL ORDER BY age, article_id DESC
    """
    histories = defaultdict(list)
    for reader, *entry in connect_duckdb(data_dir).execute(first_reads_sql).fetchall():
        histories[reader].append(entry)
    held_out = {
        reader: history.pop(0)[1]
        for reader, history in histories.items()
        if len(history) > 1
    }
    return {
        reader: [article_id for _, article_id in sorted(history)]
        for reader, history in histories.items()
    }, held_out


def test_completion_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample_dir
):
    scored = queries.predict_read_completion(spark, sample_dir).toArrow().to_pandas()
    assert scored.probability.between(0, 1).all()
    labelled = scored.dropna()
    completed = labelled.is_completed.astype(bool)
    auc = (
        labelled.probability.rank()[completed].mean() - (completed.sum() + 1) / 2
    ) / (~completed).sum()
    assert auc > 0.7
    assert labelled.probability.mean() == pytest.approx(completed.mean(), abs=0.02)


@pytest.mark.parametrize(
    ("label", "probability"), [(None, 0.5), (True, 1.0), (False, 0.0)]
)
def test_completion_model_handles_empty_or_single_class_training_data(
    spark, tmp_path, label, probability
):
    reads = [
        read("early", is_completed=label),
        read("later", "2024-01-15", article_id=None, is_completed=None),
    ]
    scored_df = queries.predict_read_completion(
        spark, write_tables(tmp_path, article_impressions=reads)
    )
    assert collect_sorted_rows(scored_df) == [("later", None, probability)]


def test_category_classifier_meets_accuracy_threshold_on_holdout(spark, sample_dir):
    predictions = (
        queries.classify_missing_category(spark, sample_dir).toArrow().to_pandas()
    )
    assert predictions.predicted_category.isin(CATEGORIES).all()
    assert (predictions.needs_category == ~predictions.category.isin(CATEGORIES)).all()
    labelled = predictions[~predictions.needs_category]
    assert (labelled.predicted_category == labelled.category).mean() > 0.8


@pytest.mark.parametrize(("category", "predicted"), [("mom", "mom"), ("Mom", None)])
def test_category_classifier_handles_single_empty_document_or_no_training_data(
    spark, tmp_path, category, predicted
):
    training_article = article(
        "old",
        title="",
        content=None,
        category=category,
        created_at=queries.CATEGORY_TRAINING_END - timedelta(1),
    )
    data_dir = write_tables(
        tmp_path,
        articles=[training_article, article("undated", category=None, created_at=None)],
    )
    assert collect_sorted_rows(queries.classify_missing_category(spark, data_dir))[
        -1
    ] == ("undated", None, True, predicted)


def test_segments_have_low_inertia_and_assign_readers_to_nearest_centroid(
    spark, sample_dir
):
    source = FileSource(spark, sample_dir)
    profiles_df = segments.build_reader_profiles(
        source.read("article_impressions"), source.read("articles")
    )
    readers = segments.assign_segments(profiles_df).toArrow().to_pandas()
    points = np.stack(readers.profile)
    labels = readers.segment.to_numpy()
    assert set(labels) == set(range(8))
    distances = np.stack(
        [
            ((points - points[labels == segment].mean(0)) ** 2).sum(1)
            for segment in range(8)
        ]
    )
    assert (distances.argmin(0) == labels).mean() > 0.95
    assert (
        distances[labels, np.arange(len(labels))].sum()
        < 0.45 * ((points - points.mean(0)) ** 2).sum()
    )


def test_fewer_profiles_than_segments(spark, tmp_path):
    reads = [
        read("1"),
        read("2", reader_id="r2"),
        read("3", reader_id="r2"),
        read("4", reader_id="r3", article_id="a2"),
    ]
    data_dir = write_tables(
        tmp_path,
        articles=[article("a1"), article("a2", category="other")],
        article_impressions=reads,
    )
    assert collect_sorted_rows(queries.segment_readers(spark, data_dir)) == [
        ("r1", 1, 0),
        ("r2", 2, 0),
    ]


def test_recommendations_match_brute_force_scoring(spark, awkward_dir):
    histories, held_out = split_histories(awkward_dir)
    reader_counts = Counter(
        article_id for history in histories.values() for article_id in history
    )
    transition_counts = Counter(
        pair for history in histories.values() for pair in pairwise(history)
    )
    expected = []
    for reader in sorted(held_out):
        history = histories[reader]
        scores = {
            article_id: transition_counts[article_id, history[0]]
            + count * PRIOR_WEIGHT / reader_counts.total()
            for article_id, count in reader_counts.items()
        }
        top_articles = sorted(
            set(scores) - set(history),
            key=lambda article_id: (-scores[article_id], article_id),
        )[:10]
        expected += [
            (reader, rank, article_id, scores[article_id])
            for rank, article_id in enumerate(top_articles, 1)
        ]
    assert (
        collect_sorted_rows(queries.recommend_articles(spark, awkward_dir)) == expected
    )


def test_recommendations_fall_back_to_full_search_only_when_candidates_are_exhausted(
    spark, monkeypatch
):
    history_lengths = {"casual": 2, "keen": 9, "shared": 20}
    fallback_readers = []
    original_search = recommendations._from_whole_lists
    histories = {
        reader: [f"a{n:02d}" for n in range(length)]
        for reader, length in history_lengths.items()
    }
    histories["other"] = ["b1", "a01", "b2", "b3"]
    rows = [
        (reader, article_id, parse_utc("2024-01-01") + timedelta(hours=hour))
        for reader, article_ids in histories.items()
        for hour, article_id in enumerate(article_ids)
    ]

    def spy_on_search(df, *args):
        fallback_readers.extend(collect_sorted_rows(df.select("reader_id").distinct()))
        return original_search(df, *args)

    monkeypatch.setattr(recommendations, "ARTICLES_PER_ROW", 10)
    monkeypatch.setattr(recommendations, "_from_whole_lists", spy_on_search)
    history_df = make_df(
        spark, "reader_id STRING, article_id STRING, first_read_at TIMESTAMP", rows
    )
    recommended = collect_sorted_rows(
        recommendations.recommend(history_df, count=3),
        "reader_id",
        "place",
        "article_id",
    )
    expected = {
        "casual": "a02 a03 a04",
        "keen": "a09 a10 a11",
        "other": "a00 a02 a03",
        "shared": "b1 b2 b3",
    }
    assert recommended == [
        (reader, *ranked_article)
        for reader, article_ids in expected.items()
        for ranked_article in enumerate(article_ids.split(), 1)
    ]
    assert fallback_readers == [("keen",), ("shared",)]


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, samples):
    data_dir = str(samples / "sf0.01")
    histories, held_out = split_histories(data_dir)
    reader_counts = Counter(
        article_id for history in histories.values() for article_id in history
    )
    popular_articles = sorted(
        reader_counts, key=lambda article_id: (-reader_counts[article_id], article_id)
    )
    baseline_hits = sum(
        article_id
        in [
            candidate
            for candidate in popular_articles
            if candidate not in histories[reader]
        ][:10]
        for reader, article_id in held_out.items()
    )
    recommended = collect_sorted_rows(
        queries.recommend_articles(spark, data_dir), "reader_id", "article_id"
    )
    assert len(set(recommended) & set(held_out.items())) >= 0.9 * baseline_hits


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    daily_reads_sql = """
        SELECT category, read_date, count(*) FROM article_impressions JOIN articles ON id = article_id GROUP BY ALL
    """
    counts = Counter(
        {
            row[:2]: row[2]
            for row in connect_duckdb(sample_dir).execute(daily_reads_sql).fetchall()
        }
    )
    rows = collect_sorted_rows(queries.forecast_daily_reads(spark, sample_dir))
    assert len(rows) == 14 * len({category for category, _ in counts})
    assert all(actual == counts[category, day] for category, day, actual, _ in rows)
    naive_error = sum(
        abs(actual - counts[category, date(2024, 1, 8 + day.weekday())])
        for category, day, actual, _ in rows
    )
    assert sum(abs(actual - predicted) for *_, actual, predicted in rows) < naive_error


def test_forecast_captures_weekly_seasonality_ignores_future_data_and_is_non_negative(
    spark,
):
    start = date(2024, 1, 29)
    day_offsets = {start + timedelta(offset): offset for offset in range(-28, 7)}
    series = {
        None: lambda day: 10 * (day.weekday() < 5),
        "fading": lambda day: max(-day_offsets[day] - 14, 0),
        "new": lambda day: 0,
    }
    rows = [
        (category, day, get_reads(day) if day < start else 999)
        for category, get_reads in series.items()
        for day in day_offsets
    ]
    forecast_df = forecast.forecast_by_category(
        make_df(spark, "category STRING, read_date DATE, actual_reads BIGINT", rows),
        start,
    )
    predicted = collect_sorted_rows(
        forecast_df, "category", "read_date", F.round("forecast_reads", 6)
    )
    assert predicted == [
        (category, day, series[category](day))
        for category in ("fading", None)
        for day in day_offsets
        if day >= start
    ]
