"""Queries that train each model on the earlier data in a directory of source tables and apply it to the rest."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.models import (
    categories,
    completion,
    forecast,
    recommendations,
    segments,
)
from broadsheet.operators.joins import semi_join, anti_join
from broadsheet.sources.files import FileSource
from broadsheet.sources.scratch import materialize
from broadsheet.timeline import PRIOR_SNAPSHOT_AT

CATEGORY_TRAINING_END = datetime(2024, 1, 1, tzinfo=UTC)

FORECAST_HISTORY_START = date(2023, 11, 1)
FORECAST_START = date(2024, 1, 15)
FORECAST_END = date(2024, 1, 28)


def predict_read_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reads before `PRIOR_SNAPSHOT_AT` and predict the completion probability of later reads."""
    source = FileSource(spark, data_dir)
    reads = completion.with_features(
        *map(source.read, ("article_impressions", "articles", "readers"))
    )
    is_training = F.col("read_at") < timestamp_literal(PRIOR_SNAPSHOT_AT)
    scored = completion.predict_completion_probability(
        reads.where(is_training), reads.where(~is_training)
    )
    return scored.select("impression_id", "is_completed", "probability")


def classify_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on older articles with a valid category and predict a category for all remaining articles."""
    articles = FileSource(spark, data_dir).read("articles")
    is_valid = categories.has_valid_category()
    is_training = is_valid & (
        F.col("created_at") < timestamp_literal(CATEGORY_TRAINING_END)
    ).eqNullSafe(True)
    predictions = categories.suggest_categories(
        articles.where(is_training), articles.where(~is_training)
    )
    return predictions.select(
        "id", "category", (~is_valid).alias("needs_category"), "predicted_category"
    )


def segment_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readers into eight segments by the mix of categories that they read."""
    source = FileSource(spark, data_dir)
    profiles = segments.build_reader_profiles(
        source.read("article_impressions"), source.read("articles")
    )
    return segments.assign_segments(profiles).select(
        "reader_id", "total_reads", "segment"
    )


def recommend_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each returning reader's latest article, and recommend ten articles based on the remaining history."""
    history = materialize(
        recommendations.build_reading_history(
            FileSource(spark, data_dir).read("article_impressions")
        )
    )
    holdout = materialize(recommendations.get_holdout_articles(history))
    recommended = recommendations.recommend(
        materialize(anti_join(history, holdout, recommendations.PAIR))
    )
    return semi_join(recommended, holdout, ["reader_id"])


def forecast_daily_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks of daily reads for every category, alongside the actual counts."""
    source = FileSource(spark, data_dir)
    reads = source.read("article_impressions")
    articles = source.read("articles")
    daily_reads = forecast.count_daily_reads(
        reads, articles, FORECAST_HISTORY_START, FORECAST_END
    )
    return forecast.forecast_by_category(daily_reads, FORECAST_START)
