"""Report entry points, each computed directly from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from broadsheet.reports import (
    audience,
    editorial,
    history,
    navigation,
    readership,
    sketches,
)
from broadsheet.sources.files import FileSource
from broadsheet.sources.scratch import new_scratch_folder
from broadsheet.sources.tables import Table
from broadsheet.warehouse.star import VirtualStarSchema


def articles_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live articles by creation year in local time."""
    return editorial.live_articles_per_year(_build_source_star(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten authors with the most live articles."""
    return editorial.most_prolific_authors(_build_source_star(spark, data_dir))


def author_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article counts and readership metrics for each author."""
    return editorial.author_output_and_reach(_build_source_star(spark, data_dir))


def publishing_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report article counts and days from creation to publication by month and category."""
    return editorial.publishing_lag(_build_source_star(spark, data_dir))


def daily_category_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads, articles and readers per day and category."""
    return readership.by_day_and_category(_build_source_star(spark, data_dir))


def readership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute read and reader subtotals for every combination of month, category and membership type."""
    return readership.subtotals(_build_source_star(spark, data_dir))


def top_articles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most read articles per day."""
    return readership.most_read_each_day(_build_source_star(spark, data_dir))


def reads_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads by weekday, hour and device class."""
    return readership.by_weekday_and_hour(_build_source_star(spark, data_dir))


def audience_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reads and completion rates by age group, membership type and category."""
    return readership.by_audience_and_category(_build_source_star(spark, data_dir))


def reads_by_article_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads by category and days since publication."""
    return readership.count_reads_by_article_age(
        _reads(spark, data_dir), _read_articles(spark, data_dir)
    )


def rolling_active_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active readers for each day over rolling 1-, 7- and 28-day windows."""
    return audience.active_readers(_reads(spark, data_dir))


def reader_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, assigning readers to cohorts by the week of their first read."""
    return audience.compute_weekly_retention(_reads(spark, data_dir))


def reading_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reader's reads using a 30-minute inactivity timeout."""
    return audience.sessionize_reads(_reads(spark, data_dir))


def read_next_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five articles that readers most often open after each article."""
    return navigation.get_top_next_articles(
        navigation.count_transitions(_reads(spark, data_dir))
    )


def article_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles by weighted PageRank over reader transitions."""
    return navigation.compute_navigation_rank(
        navigation.count_transitions(_reads(spark, data_dir))
    )


def story_thread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into story threads based on reader transitions."""
    return navigation.story_threads(
        navigation.count_transitions(_reads(spark, data_dir))
    )


def article_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each article's history of title, category, author and deletion status from the raw change log."""
    return history.build_version_history(
        FileSource(spark, data_dir).read("raw_articles")
    )


def reads_by_category_at_read_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily reads by the article's category at read time."""
    return history.count_reads_by_point_in_time_category(
        _reads(spark, data_dir), FileSource(spark, data_dir).read("raw_articles")
    )


def approx_unique_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily reader sketches per category, then estimate daily, monthly and all-time distinct readers."""
    sketch_table = Table(
        spark,
        new_scratch_folder(spark, "reader_sketches"),
        sketches.DAILY_SKETCH_SCHEMA,
    )
    sketch_table.overwrite(
        sketches.build_daily_reader_sketches(
            _reads(spark, data_dir), _read_articles(spark, data_dir)
        )
    )
    return sketches.estimate_readers_per_period(sketch_table.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared readers for each pair of categories."""
    return sketches.estimate_audience_overlap(
        _reads(spark, data_dir), _read_articles(spark, data_dir)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail read durations per month and device class."""
    return sketches.estimate_duration_quantiles(_reads(spark, data_dir))


def _build_source_star(spark: SparkSession, data_dir: str) -> VirtualStarSchema:
    return VirtualStarSchema(FileSource(spark, data_dir))


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("article_impressions")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FileSource(spark, data_dir).read("articles")
