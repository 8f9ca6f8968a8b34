"""Editorial reports: article output by year, month and author."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.warehouse.star import Star


def live_articles_per_year(star: Star) -> DataFrame:
    """Count non-deleted articles by local creation year, excluding dates outside the calendar."""
    years = star.calendar.select(F.col("date_key").alias("created_date_key"), "year")
    # Safe to broadcast: the date dimension has a fixed 7,305 rows.
    live_articles = star.activity.where(~F.col("is_deleted")).join(
        F.broadcast(years), "created_date_key"
    )
    return (
        live_articles.groupBy("year")
        .agg(F.count("*").alias("articles"))
        .orderBy("year")
    )


def most_prolific_authors(star: Star, count: int = 10) -> DataFrame:
    """Return the top `count` authors by number of non-deleted articles, breaking ties by lowest author ID."""
    totals = (
        star.activity.where(~F.col("is_deleted"))
        .groupBy("author_key")
        .agg(F.count("*").alias("total"))
    )
    sort_cols = (F.desc("total"), "author_id")
    top_authors = (
        totals.join(star.authors, "author_key")
        .select("author_id", "total")
        .orderBy(*sort_cols)
        .limit(count)
    )
    return top_authors.withColumn(
        "place", F.row_number().over(Window.orderBy(*sort_cols))
    )


def author_output_and_reach(star: Star) -> DataFrame:
    """Return article counts and read metrics for every author, attributing each read by its own author key."""
    article_counts = star.activity.groupBy("author_key").agg(
        F.count_if(~F.col("is_deleted")).alias("live_articles"),
        F.count_if("is_deleted").alias("deleted_articles"),
    )
    read_metrics = (
        star.reads()
        .groupBy("author_key")
        .agg(
            F.count("*").alias("total_reads"),
            F.count_distinct("reader_key").alias("unique_readers"),
            (F.count_if("is_completed") / F.count("*")).alias("completion_rate"),
        )
    )
    count_cols = ["live_articles", "deleted_articles", "total_reads", "unique_readers"]
    scorecard = star.authors.join(article_counts, "author_key", "left").join(
        read_metrics, "author_key", "left"
    )
    return scorecard.select(
        "author_id", "follower_tier", *count_cols, "completion_rate"
    ).fillna(0, count_cols)


def publishing_lag(star: Star) -> DataFrame:
    """Summarize days to publish for published, non-deleted articles by local month and category.

    The exact median is computed from the frequency of each lag, so no task holds all the articles in a group.
    """
    published = star.activity_by_category().where(
        F.col("is_published") & ~F.col("is_deleted")
    )
    month = F.expr(
        "make_date(published_date_key DIV 10000, published_date_key DIV 100 % 100, 1)"
    )
    lag_counts = published.groupBy(
        month.alias("published_month"), "category", "days_to_publish"
    ).count()
    lag = F.col("days_to_publish")
    count = F.col("count")
    return lag_counts.groupBy("published_month", "category").agg(
        F.sum(count).alias("articles"),
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("backdated_articles"),
        (F.sum(lag * count) / F.sum(F.when(lag.isNotNull(), count))).alias(
            "avg_days_to_publish"
        ),
        F.percentile(lag, 0.5, count).alias("median_days_to_publish"),
    )
