"""Streaming hourly aggregates for dashboards and alerts.

Each read or page is inserted once into a date-partitioned deduplication table, and the dates
affected by a batch are then re-aggregated. This makes batch processing idempotent.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.feed.pages import PAGE_KEY, distinct_pages, parse_pages
from broadsheet.feed.quality import REQUIRED_FIELDS, exceeds_failure_rate
from broadsheet.feed.stories import extract_story_fields
from broadsheet.functions.times import date_key, hour_start, utc_date
from broadsheet.operators.joins import sum_tables_by_key
from broadsheet.operators.merge import first_per_key, filter_new_rows
from broadsheet.sources import schemas
from broadsheet.sources.base import Source
from broadsheet.sources.tables import get_partition_values
from broadsheet.streaming.runner import Inbox
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.merging import replace_where
from broadsheet.warehouse.reads import READ_KEY


def stream_read_counts(
    inbox: Inbox, source: Source, warehouse_dir: str
) -> StreamingQuery:
    """Aggregate reads by hour and article category, counting only the first delivery of each read."""

    def load_batch(batch_df: DataFrame, _now: datetime) -> None:
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        dedup_table = warehouse.counted_reads
        date_keys = get_partition_values(batch_df, "date_key")
        categories_df = source.read("articles").select(
            F.col("id").alias("article_id"), "category"
        )
        new_reads_df = filter_new_rows(batch_df, dedup_table.read(date_keys), READ_KEY)
        dedup_table.append(new_reads_df.join(categories_df, "article_id", "left"))
        timestamped_df = (
            dedup_table.read(date_keys).dropna(subset="read_hour").drop(*READ_KEY)
        )
        hourly_df = sum_tables_by_key(
            [timestamped_df], ["date_key", "read_hour", "category"]
        )
        replace_where(
            warehouse.hourly_reads, F.col("date_key").isin(*date_keys), hourly_df
        )

    counts_df = inbox.read(schemas.IMPRESSION_LOG_SCHEMA).select(
        *READ_KEY,
        "row_id",
        "article_id",
        date_key(utc_date(F.col("read_at"))).alias("date_key"),
        hour_start(F.col("read_at")).alias("read_hour"),
        F.lit(1).alias("total_reads"),
        F.col("is_completed").eqNullSafe(True).cast("int").alias("completed_reads"),
        F.coalesce("read_duration_sec", F.lit(0)).alias("total_duration_sec"),
    )
    return inbox.start_on_reads(
        counts_df,
        lambda batch_df: first_per_key(batch_df, READ_KEY, ["row_id"]),
        load_batch,
    )


def stream_page_counts(inbox: Inbox, warehouse_dir: str) -> StreamingQuery:
    """Count saved feed pages and invalid stories by hour, flagging hours that exceed the failure rate threshold."""

    def load_batch(batch_df: DataFrame, _now: datetime) -> None:
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        dedup_table = warehouse.counted_pages
        date_keys = get_partition_values(batch_df, "date_key")
        # A duplicate page always falls in the same date partition as the original, however late it arrives.
        dedup_table.append(
            filter_new_rows(batch_df, dedup_table.read(date_keys), PAGE_KEY)
        )
        hourly_df = sum_tables_by_key(
            [dedup_table.read(date_keys).drop(*PAGE_KEY)], ["date_key", "scrape_hour"]
        )
        alert = exceeds_failure_rate(F.col("failed_stories"), F.col("total_stories"))
        replace_where(
            warehouse.hourly_feed_quality,
            F.col("date_key").isin(*date_keys),
            hourly_df.withColumn("alert", alert),
        )

    return inbox.start(
        _compute_page_counts(inbox.read(schemas.FEED_PAGES_SCHEMA)),
        distinct_pages,
        load_batch,
    )


def _compute_page_counts(pages_df: DataFrame) -> DataFrame:
    """Compute per-page counts map-side to avoid shuffling page bodies."""
    parsed_df = parse_pages(pages_df).withColumn(
        "stories", F.coalesce(F.array_compact("stories"), F.array())
    )
    return parsed_df.select(
        *PAGE_KEY,
        date_key(utc_date(F.col("scraped_at"))).alias("date_key"),
        hour_start(F.col("scraped_at")).alias("scrape_hour"),
        F.lit(1).alias("total_pages"),
        (F.size("stories") == 0).cast("int").alias("empty_pages"),
        F.size("stories").alias("total_stories"),
        F.size(F.filter("stories", _is_missing_required_field)).alias("failed_stories"),
    )


def _is_missing_required_field(story: Column) -> Column:
    fields = extract_story_fields(story)
    return F.greatest(*[fields[name].isNull() for name in REQUIRED_FIELDS])
