"""Build upserts for the source author and article tables from validated feed stories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.feed.stories import FEED_ORDER
from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.merge import (
    collapse_versions,
    last_per_key,
    get_upserted_rows,
    with_defaults,
)

# Columns that an upsert may update on an existing author or article.
AUTHOR_UPDATES = ("author_name", "is_verified")
ARTICLE_UPDATES = ("title", "content", "category", "published_at", "deleted_at")


def build_author_upserts(
    authors: DataFrame, checked_stories: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return the author rows to upsert, using each author's latest valid story from runs that were not aborted.

    The feed provides only the name and verification status, so a new author defaults to zero followers and a
    join time of `load_time`, falling back to the earliest scrape time.
    """
    valid_stories = checked_stories.where(F.col("dq_ok") & ~F.col("aborted"))
    author_versions = valid_stories.selectExpr(
        "author_id", "author_name", "is_verified_author AS is_verified", *FEED_ORDER
    )
    latest = last_per_key(
        author_versions, ["author_id"], FEED_ORDER, first_seen=F.min("scraped_at")
    )
    joined_at = timestamp_literal(load_time) if load_time else F.col("first_seen")
    defaults = {
        "follower_count": F.lit(0),
        **dict.fromkeys(("joined_at", "created_at", "updated_at"), joined_at),
    }
    return get_upserted_rows(
        authors, with_defaults(latest, authors, defaults), ["author_id"], AUTHOR_UPDATES
    )


def build_article_upserts(
    articles: DataFrame, checked_stories: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Return the article rows to upsert, equivalent to applying the loadable stories sequentially in feed order.

    Every occurrence of an existing id sets `updated_at` to `load_time`, falling back to the scrape time, so that
    the hourly load picks it up. Only a new article that occurs exactly once keeps the feed's `updated_at`.
    """
    loadable = checked_stories.where(F.col("reason").isNull()).select(
        *articles.columns, *FEED_ORDER
    )
    deduplicated = collapse_versions(
        loadable,
        ["id"],
        FEED_ORDER,
        ARTICLE_UPDATES,
        sightings=F.count("*"),
        last_seen=F.max("scraped_at"),
    )
    last_seen = timestamp_literal(load_time) if load_time else F.col("last_seen")
    batch = deduplicated.withColumn(
        "updated_at",
        F.when(F.col("sightings") > 1, last_seen).otherwise(F.col("updated_at")),
    )
    return get_upserted_rows(
        articles, batch, ["id"], ARTICLE_UPDATES, on_update={"updated_at": last_seen}
    )


def get_latest_engagement(stories: DataFrame) -> DataFrame:
    """Return the latest like and comment counts and the number of feed occurrences for each `article_id`."""
    engagement = stories.select(
        F.col("id").alias("article_id"), "like_count", "comment_count", *FEED_ORDER
    )
    latest = last_per_key(
        engagement.dropna(subset="article_id"),
        ["article_id"],
        FEED_ORDER,
        sightings=F.count("*"),
    )
    return latest.select(
        "article_id",
        "like_count",
        "comment_count",
        "sightings",
        F.col("scraped_at").alias("last_scraped_at"),
    )
