"""Queries that run each feed ingestion stage on the saved pages in a source data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.feed import quality
from broadsheet.feed.load import build_author_upserts, get_latest_engagement
from broadsheet.feed.pages import (
    STORY_KEY,
    distinct_pages,
    explode_page_entries,
    get_scanned_stories,
    compute_run_extents,
    extract_saved_stories,
)
from broadsheet.feed.replay import replay_runs
from broadsheet.feed.stories import (
    RUN_ORDER,
    deduplicate_entries,
    flatten,
    extract_new_stories,
    compute_run_cutoffs,
    filter_stories_before_cutoff,
)
from broadsheet.session import run_concurrently
from broadsheet.sources.files import EditableSource, FileSource
from broadsheet.sources.scratch import materialize, new_scratch_folder
from broadsheet.timeline import CURRENT_SNAPSHOT_AT, FEED_SINCE
from broadsheet.warehouse.articles import build_activity, update_engagement
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.views import read_activity_with_ids

ARTICLE_FIELDS = "id title content category slug published_at author_id created_at updated_at deleted_at".split()
DETAIL_FIELDS = (
    "id author_name author_username is_verified_author publisher_id publisher_name like_count comment_count "
    "source is_private is_age_restricted"
).split()


def feed_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stories that each run scanned before it ended, including duplicates."""
    return _read_scanned_stories(spark, data_dir).select(*STORY_KEY, "scraped_at", "id")


def feed_story_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every saved story into cleaned article columns."""
    return flatten(extract_saved_stories(_read_pages(spark, data_dir))).select(
        *STORY_KEY, *ARTICLE_FIELDS
    )


def feed_story_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every saved story's author, publisher, engagement counts and access flags."""
    return flatten(extract_saved_stories(_read_pages(spark, data_dir))).select(
        *STORY_KEY, *DETAIL_FIELDS
    )


def feed_new_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's deduplicated stories, stopping before the first one older than the watermark."""
    stories = extract_new_stories(_read_pages(spark, data_dir), FEED_SINCE)
    return stories.select(*STORY_KEY, "scraped_at", "id", "title", "published_at")


def feed_duplicate_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report story ids that occur more than once in a run. Ingestion drops these duplicates silently."""
    stories = _read_scanned_stories(spark, data_dir).where(F.col("id").isNotNull())
    first_position = F.min(F.struct(*RUN_ORDER))
    title = F.struct("title")
    story_counts = stories.groupBy("run_id", "id").agg(
        F.count("*").alias("occurrences"),
        first_position["page_no"].alias("first_page_no"),
        first_position["pos"].alias("first_pos"),
        (F.min(title) != F.max(title)).alias("titles_differ"),
    )
    return story_counts.where("occurrences > 1")


def feed_replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saved runs in order, each using the watermark set by earlier runs."""
    return replay_runs(_read_pages(spark, data_dir), FEED_SINCE)


def dq_story_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven quality flags and the overall `dq_ok` result for every saved story."""
    return quality.with_quality_flags(
        flatten(extract_saved_stories(_read_pages(spark, data_dir)))
    ).select(*STORY_KEY, "id", *quality.FLAGS)


def dq_run_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the quality of each run's new stories and report whether its load is aborted."""
    summary = _build_run_summaries(spark, data_dir)
    count_columns = quality.FLAG_COUNTS.values()
    return summary.select(
        "run_id", "total", "passed", "failed", "failure_rate", *count_columns, "aborted"
    )


def feed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each run's timestamp, page count, and how many new stories failed, lacked an id, or were loaded."""
    runs_table = Warehouse.scratch(spark).feed_runs
    runs_table.append(_build_run_summaries(spark, data_dir))
    return runs_table.read()


def dq_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quality flags by article and scrape time, and return the stored report."""
    warehouse = Warehouse.scratch(spark)
    quality.merge_quality_report(warehouse, _read_flagged_stories(spark, data_dir))
    return warehouse.dq_report.read().drop("scrape_date_key")


def dq_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passed and failed stories per day in the quality report, newest day first."""
    daily_counts = quality.summarize_days(dq_report_upsert(spark, data_dir))
    return daily_counts.select(
        "scrape_date", "total_scraped", "total_passed", "total_failed"
    ).orderBy(F.desc("scrape_date"))


def mart_dq_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily quality mart from the stored report."""
    warehouse = Warehouse.scratch(spark)
    quality.merge_quality_report(warehouse, _read_flagged_stories(spark, data_dir))
    quality.refresh_quality_mart(warehouse)
    return warehouse.mart_dq_daily.read()


def feed_rejected_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the new stories that are rejected, each with the first matching reason."""
    warehouse = Warehouse.scratch(spark)
    quality.quarantine_stories(warehouse, _read_validated_stories(spark, data_dir))
    return warehouse.rejected_stories.read().select(*STORY_KEY, "id", "title", "reason")


def feed_load_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the authors of passing stories into the source, and return the updated authors table."""
    source = EditableSource(
        FileSource(spark, data_dir), new_scratch_folder(spark, "source")
    )
    validated = materialize(
        _read_validated_stories(spark, data_dir).drop("title", "content", "slug")
    )
    source.put("authors", build_author_upserts(source.read("authors"), validated))
    return source.merged("authors")


def activity_engagement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the activity fact's like and comment counts from each article's latest feed record."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    engagement, _ = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_engagement(
                flatten(extract_saved_stories(source.read("feed_pages")))
            )
        ),
        lambda: build_activity(warehouse, source, CURRENT_SNAPSHOT_AT),
    )
    update_engagement(warehouse, engagement, CURRENT_SNAPSHOT_AT)
    counts = read_activity_with_ids(warehouse).select(
        "article_id", "like_count", "comment_count"
    )
    scrape_stats = engagement.select("article_id", "sightings", "last_scraped_at")
    return counts.join(scrape_stats, "article_id", "left").fillna({"sightings": 0})


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("feed_pages")


def _read_scanned_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = flatten(
        explode_page_entries(distinct_pages(_read_pages(spark, data_dir)))
    )
    entries = materialize(
        entries.select(*STORY_KEY, "scraped_at", "ends_run", "id", "title")
    )
    return get_scanned_stories(entries, materialize(compute_run_extents(entries)))


def _build_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = materialize(deduplicate_entries(_read_pages(spark, data_dir)))
    runs = materialize(compute_run_cutoffs(entries, FEED_SINCE))
    return quality.summarize_runs(
        quality.apply_quality_gate(filter_stories_before_cutoff(entries, runs)), runs
    )


def _read_flagged_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.with_quality_flags(
        extract_new_stories(_read_pages(spark, data_dir), FEED_SINCE)
    )


def _read_validated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.apply_quality_gate(
        extract_new_stories(_read_pages(spark, data_dir), FEED_SINCE)
    )
