"""Flatten and clean feed stories, and extract the new stories from each run."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.feed.pages import (
    MAX_PAGES,
    PAGE_KEY,
    explode_page_entries,
    get_scanned_stories,
    compute_run_extents,
)
from broadsheet.functions.labels import channel_category
from broadsheet.functions.text import clean_text, join_paragraphs, whole_number
from broadsheet.functions.times import timestamp_literal, parse_iso_timestamp
from broadsheet.operators.merge import update_from
from broadsheet.sources.scratch import materialize

RUN_ORDER = ["page_no", "pos"]

# Sort order of stories across runs. Later records overwrite earlier ones.
FEED_ORDER = ["scraped_at", "run_id", "page_no", "pos"]


def extract_story_fields(story: Column) -> dict[str, Column]:
    """Return the twenty cleaned fields of a parsed story. The first ten are the article columns."""
    author, channel, publisher, statistic = (
        story[name] for name in ("author", "channel", "publisher", "statistic")
    )
    return {
        "id": clean_text(story["id"]),
        "title": clean_text(story["title"], 500),
        "content": join_paragraphs(
            clean_text(story["leadText"], 2000),
            clean_text(story["metaDescription"], 1000),
        ),
        "category": channel_category(channel["id"], channel["slug"]),
        "slug": clean_text(story["slug"], 300),
        "published_at": parse_iso_timestamp(story["publishedAt"]),
        "author_id": clean_text(author["id"]),
        "created_at": parse_iso_timestamp(story["createdAt"]),
        "updated_at": parse_iso_timestamp(story["updatedAt"]),
        "deleted_at": parse_iso_timestamp(story["deletedAt"]),
        "author_name": clean_text(author["name"], 200),
        "author_username": clean_text(author["username"], 100),
        "is_verified_author": author["isVerified"].eqNullSafe(True),
        "publisher_id": clean_text(publisher["id"]),
        "publisher_name": clean_text(publisher["name"], 100),
        "like_count": whole_number(statistic["likeCount"]),
        "comment_count": whole_number(statistic["commentCount"]),
        "source": clean_text(story["source"], 50),
        "is_private": story["isPrivate"].eqNullSafe(True),
        "is_age_restricted": story["isAgeRestrictedContent"].eqNullSafe(True),
    }


def flatten(stories: DataFrame) -> DataFrame:
    """Replace the nested `story` struct with its cleaned fields."""
    fields = [
        expr.alias(name) for name, expr in extract_story_fields(F.col("story")).items()
    ]
    return stories.select(
        *[name for name in stories.columns if name != "story"], *fields
    )


def deduplicate_entries(pages: DataFrame) -> DataFrame:
    """Explode and flatten pages, keeping one marker row per page and the first story per run and id.

    Stories with a null id are treated as duplicates of each other. Response bodies are shuffled only
    when there are fewer input files than cores, to parallelize parsing.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if 0 < len(pages.inputFiles()) < parallelism:
        pages = pages.repartition(parallelism, *PAGE_KEY)
    marker_page_no = F.when(F.isnull("pos"), F.col("page_no"))
    occurrence = F.row_number().over(
        Window.partitionBy("run_id", "id", marker_page_no).orderBy(*RUN_ORDER)
    )
    return (
        flatten(explode_page_entries(pages))
        .withColumn("occurrence", occurrence)
        .where("occurrence = 1")
        .drop("occurrence")
    )


def compute_run_cutoffs(
    entries: DataFrame,
    since: datetime | None,
    max_pages: int | None = MAX_PAGES,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Compute each run's extents, watermark (`since`) and cutoff from materialized `deduplicate_entries` output.

    `cut` is the position of the run's first story published before the watermark. If `since` is None,
    all stories are new. Runs present in `earlier` keep the watermark recorded there.
    """
    with_watermark = entries.withColumn(
        "since",
        F.lit(None).cast("timestamp") if since is None else timestamp_literal(since),
    )
    if earlier is not None:
        with_watermark = update_from(
            with_watermark, earlier.select("run_id", "since"), ["run_id"]
        )
    cutoff = F.min(F.when(F.col("published_at") < F.col("since"), F.struct(*RUN_ORDER)))
    return compute_run_extents(
        with_watermark, max_pages, since=F.max("since"), cut=cutoff
    )


def filter_stories_before_cutoff(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the stories before each run's cutoff. Later ones are dropped even if newer than the watermark.

    `runs` is the materialized output of `compute_run_cutoffs`.
    """
    is_new = F.isnull("cut") | (F.struct(*RUN_ORDER) < F.col("cut"))
    return get_scanned_stories(entries, runs, "cut").where(is_new).drop("cut")


def extract_new_stories(
    pages: DataFrame, since: datetime | None, max_pages: int | None = MAX_PAGES
) -> DataFrame:
    """Return each run's deduplicated stories, stopping before the first one older than `since` (None for no cutoff)."""
    entries = materialize(deduplicate_entries(pages))
    return filter_stories_before_cutoff(
        entries, materialize(compute_run_cutoffs(entries, since, max_pages))
    )
