"""Row-level transformations that add derived columns to source data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions import labels, times
from broadsheet.functions.measures import duration_minutes
from broadsheet.functions.text import content_length, word_count

AUDIT_COLUMNS = ("dw_created_at", "dw_updated_at")


def stamp(df: DataFrame, as_of: datetime) -> DataFrame:
    """Set both audit timestamps to `as_of`. Merges preserve the existing `dw_created_at` of updated rows."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, times.timestamp_literal(as_of)))


def enrich_authors(authors_df: DataFrame) -> DataFrame:
    """Add age group, education level and follower tier."""
    return authors_df.withColumns(
        {
            "age_group": labels.age_group(F.col("author_age")),
            "edu_level": labels.edu_level(F.col("author_education")),
            "follower_tier": labels.follower_tier(F.col("follower_count")),
        }
    )


def enrich_readers(readers_df: DataFrame) -> DataFrame:
    """Add age group and preferred device class."""
    return readers_df.withColumns(
        {
            "age_group": labels.age_group(F.col("reader_age")),
            "device_class": labels.device_class(F.col("preferred_device")),
        }
    )


def enrich_articles(articles_df: DataFrame) -> DataFrame:
    """Add text metrics, days to publish and lifecycle flags. Future timestamps also set their flags."""
    return articles_df.withColumns(
        {
            "content_length": content_length(F.col("content")),
            "word_count": word_count(F.col("content")),
            "days_to_publish": times.elapsed_days(
                F.col("created_at"), F.col("published_at")
            ),
            "is_published": F.col("published_at").isNotNull(),
            "is_deleted": F.col("deleted_at").isNotNull(),
        }
    )


def with_star_columns(enriched_df: DataFrame) -> DataFrame:
    """Add star schema columns to enriched articles, including local date keys and initial counter values."""
    events = ("published", "created", "updated")
    return enriched_df.withColumns(
        {
            "article_id": F.col("id"),
            **{
                f"{event}_date_key": times.local_date_key(F.col(f"{event}_at"))
                for event in events
            },
            "like_count": F.lit(0),
            "comment_count": F.lit(0),
            "hard_deleted": F.lit(False),
        }
    )


def enrich_reads(reads: DataFrame) -> DataFrame:
    """Add device class, duration in minutes, UTC hour and weekday, and the key of the client-reported date."""
    return reads.withColumns(
        {
            "read_date_key": times.date_key(F.col("read_date")),
            "device_class": labels.device_class(F.col("device_type")),
            "read_duration_min": duration_minutes(F.col("read_duration_sec")),
            "hour_of_day": times.hour_of_day(F.col("read_at")),
            "day_of_week": times.iso_weekday(times.utc_date(F.col("read_at"))),
        }
    )
