"""Streaming warehouse loads. Rows for the same read or article must arrive in `row_id` order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.times import local_date_key
from broadsheet.operators.joins import semi_join, filter_referenced
from broadsheet.operators.merge import collapse_versions
from broadsheet.session import run_concurrently
from broadsheet.sources import schemas
from broadsheet.sources.base import Source
from broadsheet.sources.scratch import temporary
from broadsheet.streaming.runner import Inbox
from broadsheet.warehouse import articles, reads
from broadsheet.warehouse.calendar import ensure_calendar
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.mart import refresh_mart
from broadsheet.warehouse.people import merge_authors, merge_readers
from broadsheet.warehouse.rules import HOURLY_RULES
from broadsheet.warehouse.tombstones import find_hard_deletes, flag_hard_deletes


def stream_reads(inbox: Inbox, source: Source, warehouse_dir: str) -> StreamingQuery:
    """Stream read events into the intermediate table, reader dimension, fact table and mart.

    Only the first delivery of a read can enter the fact table. A late read refreshes its own date in the mart.
    """

    def deduplicate_reads(batch_df: DataFrame) -> DataFrame:
        return collapse_versions(
            batch_df,
            reads.READ_KEY,
            ["row_id"],
            (),
            last_device=F.max_by("device_type", "row_id"),
        )

    def load_batch(batch_df: DataFrame, now: datetime) -> None:
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        date_keys, *_ = run_concurrently(
            inbox.spark,
            lambda: reads.get_read_date_keys(batch_df),
            lambda: merge_readers(
                warehouse,
                filter_referenced(source.read("readers"), batch_df, "reader_id"),
                now,
                HOURLY_RULES,
            ),
            lambda: ensure_calendar(warehouse),
        )
        corrected_df = batch_df.withColumn("device_type", F.col("last_device"))
        run_concurrently(
            inbox.spark,
            lambda: reads.merge_intermediate_reads(
                warehouse, corrected_df, now, HOURLY_RULES, date_keys
            ),
            lambda: reads.append_facts(warehouse, batch_df, now, date_keys),
        )
        refresh_mart(warehouse, date_keys, now)

    return inbox.start_on_reads(
        inbox.read(schemas.IMPRESSION_LOG_SCHEMA), deduplicate_reads, load_batch
    )


def stream_articles(inbox: Inbox, source: Source, warehouse_dir: str) -> StreamingQuery:
    """Stream article versions into the intermediate table, author and article dimensions, and activity fact table."""

    def load_batch(batch_df: DataFrame, now: datetime) -> None:
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        run_concurrently(
            inbox.spark,
            lambda: articles.store_intermediate_articles(
                warehouse, batch_df, now, HOURLY_RULES
            ),
            lambda: merge_authors(
                warehouse,
                filter_referenced(source.read("authors"), batch_df, "author_id"),
                now,
                HOURLY_RULES,
            ),
        )
        merged_df = warehouse.int_articles.read().join(
            batch_df.select("id", "first_published_at"), "id"
        )
        with temporary(articles.with_author_keys(warehouse, merged_df)) as (
            current_df,
            _,
        ):
            # The dimension keeps the first version's publish date, even if the batch contains later versions.
            dimension_df = current_df.withColumn(
                "published_date_key", local_date_key(F.col("first_published_at"))
            )
            articles.merge_article_dimension(warehouse, dimension_df, now, HOURLY_RULES)
            articles.replace_activity(warehouse, current_df, now)

    return inbox.start(
        inbox.read(schemas.ARTICLE_LOG_SCHEMA), articles.replay_versions, load_batch
    )


def stream_deletes(inbox: Inbox, source: Source, warehouse_dir: str) -> StreamingQuery:
    """Flag hard deletes from the delete log ahead of the daily reconciliation, using the latest logged timestamp.

    Entries are ignored if the article is already soft-deleted or has been reinserted in the source.
    """

    def get_latest_deletes(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(F.col("id").alias("article_id")).agg(
            F.max("deleted_at").alias("logged_at")
        )

    def load_batch(batch_df: DataFrame, now: datetime) -> None:
        warehouse = Warehouse(inbox.spark, warehouse_dir)
        is_new_delete = ~F.col("is_deleted") | (
            F.col("hard_deleted") & (F.col("logged_at") > F.col("deleted_at"))
        )
        candidates_df = (
            warehouse.dim_article.read()
            .join(batch_df, "article_id")
            .where(is_new_delete)
        )
        reinserted_df = semi_join(
            source.read("articles"),
            batch_df.withColumnRenamed("article_id", "id"),
            ["id"],
        )
        deletes_df = find_hard_deletes(candidates_df, reinserted_df)
        flag_hard_deletes(
            warehouse, deletes_df.withColumn("deleted_at", F.col("logged_at")), now
        )

    return inbox.start(
        inbox.read(schemas.DELETE_LOG_SCHEMA), get_latest_deletes, load_batch
    )
