"""Queries that replay a full log from a source directory through each stream, restarting it midway."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.files import FileSource, open_prior_snapshot
from broadsheet.sources.scratch import new_scratch_folder
from broadsheet.streaming import loads, monitors
from broadsheet.streaming.runner import replay_log
from broadsheet.timeline import PRIOR_SNAPSHOT_AT
from broadsheet.warehouse import views
from broadsheet.warehouse.articles import build_activity, build_article_dimension
from broadsheet.warehouse.enrich import AUDIT_COLUMNS
from broadsheet.warehouse.layout import Warehouse


def stream_impressions_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream read events into the read fact table and return the refreshed mart."""
    source = FileSource(spark, data_dir)
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    build_article_dimension(Warehouse(spark, warehouse_dir), source, PRIOR_SNAPSHOT_AT)
    replay_log(
        source.read("raw_impressions"),
        F.col("row_id"),
        lambda inbox: loads.stream_reads(inbox, source, warehouse_dir),
    )
    return Warehouse(spark, warehouse_dir).mart_article.read().drop(*AUDIT_COLUMNS)


def stream_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the article change log into the warehouse and return the article dimension."""
    source = FileSource(spark, data_dir)
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    replay_log(
        source.read("raw_articles"),
        F.col("row_id"),
        lambda inbox: loads.stream_articles(inbox, source, warehouse_dir),
    )
    date_cols = ("published_date_key", "created_date_key", "days_to_publish")
    articles_df = views.read_articles_with_ids(Warehouse(spark, warehouse_dir))
    return articles_df.select(
        "article_id",
        "title",
        "category",
        "author_id",
        *date_cols,
        "is_deleted",
        "deleted_at"
    )


def stream_delete_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delete log into a warehouse built from the prior snapshot and return each article's delete state."""
    source = FileSource(spark, data_dir)
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    build_activity(
        Warehouse(spark, warehouse_dir),
        open_prior_snapshot(spark, data_dir),
        PRIOR_SNAPSHOT_AT,
    )
    arrival_order = F.unix_micros("deleted_at")
    replay_log(
        source.read("article_deleted"),
        arrival_order,
        lambda inbox: loads.stream_deletes(inbox, source, warehouse_dir),
    )
    return views.read_delete_states(Warehouse(spark, warehouse_dir)).drop(
        "activity_is_deleted"
    )


def stream_hourly_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream read events and return the counts per hour and category."""
    source = FileSource(spark, data_dir)
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    log_df = source.read("raw_impressions")
    replay_log(
        log_df,
        F.col("row_id"),
        lambda inbox: monitors.stream_read_counts(inbox, source, warehouse_dir),
    )
    return Warehouse(spark, warehouse_dir).hourly_reads.read().drop("date_key")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved feed pages and return hourly data quality metrics with an alert flag."""
    pages_df = FileSource(spark, data_dir).read("feed_pages")
    warehouse_dir = new_scratch_folder(spark, "warehouse")
    replay_log(
        pages_df,
        F.unix_micros("scraped_at"),
        lambda inbox: monitors.stream_page_counts(inbox, warehouse_dir),
    )
    return Warehouse(spark, warehouse_dir).hourly_feed_quality.read().drop("date_key")
