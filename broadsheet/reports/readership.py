"""Readership reports. Distinct counts come from the fact tables because they are not additive across mart rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.times import elapsed_days
from broadsheet.operators.windows import top_per_group
from broadsheet.warehouse.calendar import in_calendar
from broadsheet.warehouse.star import Star


def by_day_and_category(star: Star) -> DataFrame:
    """Count reads, distinct articles and distinct readers per calendar day and category."""
    reads = star.reads("article").where(in_calendar(F.col("read_date")))
    return reads.groupBy("read_date", "category").agg(
        _total_reads(),
        F.count_distinct("article_key").alias("unique_articles"),
        _unique_readers(),
    )


def subtotals(star: Star) -> DataFrame:
    """Count reads and exact distinct readers for every grouping set of month, category and membership type.

    Facts are pre-aggregated to one row per reader, month and category before the cube expands them eightfold.
    """
    grouping_flags = {
        "read_month": "all_months",
        "category": "all_categories",
        "membership_type": "all_memberships",
    }
    per_reader = (
        star.reads("article", "reader")
        .withColumn("read_month", F.trunc("read_date", "month"))
        .groupBy(*grouping_flags, "reader_key")
        .agg(_total_reads(), _completed_reads())
    )
    cube = per_reader.cube(*grouping_flags).agg(
        *[
            (F.grouping(column) == 1).alias(flag)
            for column, flag in grouping_flags.items()
        ],
        F.sum("total_reads").alias("total_reads"),
        F.sum("completed_reads").alias("completed_reads"),
        _unique_readers(),
    )
    return cube.select(
        *grouping_flags.values(),
        *grouping_flags,
        "total_reads",
        "completed_reads",
        "unique_readers",
    )


def most_read_each_day(star: Star, count: int = 10) -> DataFrame:
    """Return the `count` most read articles per day, breaking ties by ascending article ID."""
    daily_counts = (
        star.reads("article")
        .groupBy("read_date", "article_id")
        .agg(_total_reads(), _unique_readers())
    )
    top_articles = top_per_group(
        daily_counts, ["read_date"], [F.desc("total_reads"), "article_id"], count
    )
    with_titles = top_articles.join(
        star.articles.select("article_id", "title"), "article_id"
    )
    return with_titles.select(
        "read_date", "place", "article_id", "title", "total_reads", "unique_readers"
    )


def by_weekday_and_hour(star: Star) -> DataFrame:
    """Compute read counts and mean duration by UTC weekday, hour and device class."""
    mean_duration = F.avg("read_duration_sec").alias("avg_read_duration_sec")
    grouped = star.reads().groupBy("day_of_week", "hour_of_day", "device_class")
    return grouped.agg(_total_reads(), _completed_reads(), mean_duration)


def by_audience_and_category(star: Star) -> DataFrame:
    """Compute each category's readership, completion rate and share of reads per age group and membership type."""
    segment_columns = ("age_group", "membership_type")
    completion_rate = (F.count_if("is_completed") / F.count("*")).alias(
        "completion_rate"
    )
    grouped = star.reads("article", "reader").groupBy(*segment_columns, "category")
    share = F.col("total_reads") / F.sum("total_reads").over(
        Window.partitionBy(*segment_columns)
    )
    return grouped.agg(_total_reads(), _unique_readers(), completion_rate).withColumn(
        "category_share", share
    )


def count_reads_by_article_age(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Count each category's reads by whole days since publication, with their cumulative share."""
    article_metadata = articles.select(
        F.col("id").alias("article_id"), "category", "published_at"
    )
    reads_by_age = (
        reads.join(article_metadata, "article_id")
        .where(F.col("read_at") >= F.col("published_at"))
        .groupBy(
            "category",
            elapsed_days(F.col("published_at"), F.col("read_at")).alias("age_days"),
        )
        .agg(_total_reads())
    )
    window = Window.partitionBy("category")
    running_total = F.sum("total_reads").over(window.orderBy("age_days"))
    category_total = F.sum("total_reads").over(window)
    return reads_by_age.withColumn("cumulative_share", running_total / category_total)


def _total_reads() -> Column:
    return F.count("*").alias("total_reads")


def _completed_reads() -> Column:
    return F.count_if("is_completed").alias("completed_reads")


def _unique_readers() -> Column:
    return F.count_distinct("reader_key").alias("unique_readers")
