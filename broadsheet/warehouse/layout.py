"""Warehouse table definitions: schemas, storage paths and partitioning."""

from pyspark.sql import SparkSession

from broadsheet.session import apply_defaults
from broadsheet.sources import schemas
from broadsheet.sources.scratch import new_scratch_folder
from broadsheet.sources.tables import Table
from broadsheet.warehouse.enrich import enrich_reads

HOURLY_JOB = "hourly_load"
FEED_JOB = "feed_ingest"

_AUDIT = "dw_created_at TIMESTAMP, dw_updated_at TIMESTAMP"

INT_ARTICLES_SCHEMA = f"""
    id STRING, title STRING, content_hash BIGINT, category STRING, slug STRING, published_at TIMESTAMP,
    author_id STRING, created_at TIMESTAMP, updated_at TIMESTAMP, deleted_at TIMESTAMP, content_length INT,
    word_count INT, days_to_publish INT, is_published BOOLEAN, is_deleted BOOLEAN, created_year INT, {_AUDIT}
"""

ARTICLE_TEXTS_SCHEMA = (
    "id STRING, content_hash BIGINT, content STRING, load_month STRING"
)

INT_IMPRESSIONS_SCHEMA = f"""
    {schemas.IMPRESSIONS_SCHEMA}, device_class STRING, read_duration_min DECIMAL(10,2),
    hour_of_day INT, day_of_week INT, read_date_key INT, {_AUDIT}
"""

DIM_DATE_SCHEMA = """
    date_key INT, full_date DATE, day_of_week INT, day_name STRING, day_of_month INT, day_of_year INT,
    week_of_year INT, month_num INT, month_name STRING, quarter INT, year INT, is_weekend BOOLEAN
"""

DIM_AUTHOR_SCHEMA = f"""
    author_key BIGINT, author_id STRING, author_name STRING, author_age INT, age_group STRING,
    author_city STRING, author_province STRING, author_education STRING, edu_level INT, specialty STRING,
    is_verified BOOLEAN, follower_count INT, follower_tier STRING, joined_at TIMESTAMP, {_AUDIT}
"""

DIM_READER_SCHEMA = f"""
    reader_key BIGINT, reader_id STRING, reader_age INT, age_group STRING, reader_city STRING,
    reader_province STRING, membership_type STRING, preferred_device STRING, device_class STRING,
    registered_at TIMESTAMP, {_AUDIT}
"""

DIM_ARTICLE_SCHEMA = f"""
    article_key BIGINT, article_id STRING, title STRING, category STRING, slug STRING, word_count INT,
    author_key BIGINT, published_date_key INT, created_date_key INT, days_to_publish INT,
    is_deleted BOOLEAN, deleted_at TIMESTAMP, hard_deleted BOOLEAN, {_AUDIT}
"""

FACT_ACTIVITY_SCHEMA = f"""
    activity_key BIGINT, article_key BIGINT, author_key BIGINT, published_date_key INT, created_date_key INT,
    updated_date_key INT, content_length INT, word_count INT, days_to_publish INT, like_count INT,
    comment_count INT, is_published BOOLEAN, is_deleted BOOLEAN, {_AUDIT}
"""

FACT_IMPRESSION_SCHEMA = f"""
    impression_id STRING, article_key BIGINT, reader_key BIGINT, author_key BIGINT, read_date_key INT,
    read_date DATE, read_at TIMESTAMP, device_type STRING, device_class STRING, platform STRING,
    read_duration_sec INT, read_duration_min DECIMAL(10,2), is_completed BOOLEAN,
    hour_of_day INT, day_of_week INT, {_AUDIT}
"""

MART_ARTICLE_SCHEMA = f"""
    read_date DATE, read_date_key INT, category STRING, author_province STRING, reader_province STRING,
    device_class STRING, platform STRING, membership_type STRING, total_reads BIGINT,
    unique_articles BIGINT, unique_readers BIGINT, avg_read_duration_sec DECIMAL(10,2),
    completed_reads BIGINT, completion_rate DECIMAL(6,4), {_AUDIT}
"""

DQ_REPORT_SCHEMA = """
    article_id STRING, scraped_at TIMESTAMP, dq_missing_title BOOLEAN, dq_missing_content BOOLEAN,
    dq_missing_published_at BOOLEAN, dq_missing_author_id BOOLEAN, dq_missing_category BOOLEAN,
    dq_future_published_at BOOLEAN, dq_is_deleted BOOLEAN, dq_ok BOOLEAN, scrape_date_key INT
"""

MART_DQ_DAILY_SCHEMA = """
    scrape_date DATE, total_scraped INT, total_passed INT, total_failed INT, failure_rate DECIMAL(5,4),
    missing_title INT, missing_content INT, missing_author INT, future_published INT, already_deleted INT
"""

REJECTED_IMPRESSIONS_SCHEMA = (
    f"{schemas.IMPRESSIONS_SCHEMA}, reason STRING, read_date_key INT"
)

REJECTED_STORIES_SCHEMA = f"""
    run_id STRING, page_no INT, pos INT, scraped_at TIMESTAMP, {schemas.ARTICLES_SCHEMA}, reason STRING, scrape_date_key INT
"""

FEED_RUNS_SCHEMA = """
    run_id STRING, run_at TIMESTAMP, pages BIGINT, pages_cut BIGINT, since TIMESTAMP, last_scraped_at TIMESTAMP,
    total BIGINT, failed BIGINT, without_id BIGINT, loaded BIGINT, aborted BOOLEAN
"""

APPLIED_STORIES_SCHEMA = "run_id STRING, page_no INT, pos INT, scrape_date_key INT"

LOAD_RUNS_SCHEMA = """
    as_of TIMESTAMP, articles_extracted BIGINT, reads_extracted BIGINT, dim_articles BIGINT, facts_added BIGINT,
    reads_rejected BIGINT, dates_refreshed BIGINT, article_watermark TIMESTAMP, read_watermark TIMESTAMP
"""

HOURLY_READS_SCHEMA = """
    read_hour TIMESTAMP, category STRING, total_reads BIGINT, completed_reads BIGINT, total_duration_sec BIGINT,
    date_key INT
"""

HOURLY_FEED_QUALITY_SCHEMA = """
    scrape_hour TIMESTAMP, total_pages BIGINT, empty_pages BIGINT, total_stories BIGINT, failed_stories BIGINT,
    date_key INT
"""

COUNTED_READS_SCHEMA = f"impression_id STRING, {HOURLY_READS_SCHEMA}"

COUNTED_PAGES_SCHEMA = f"run_id STRING, page_no INT, {HOURLY_FEED_QUALITY_SCHEMA}"


class Warehouse:
    """The warehouse tables under a root directory. Create a new instance to see later writes by other jobs.

    Tables that grow with traffic are partitioned, so a load only touches the date partitions in its batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        apply_defaults(spark)
        self.spark = spark
        self.folder = folder
        self.tables: dict[str, Table] = {}
        add = self._add

        log_options = {
            "partition_by": "load_id",
            "key_column": "row_id",
            "rebalance": False,
        }
        self.raw_articles = add(
            "raw/articles",
            f"{schemas.ARTICLE_LOG_SCHEMA}, load_id STRING",
            **log_options,
        )
        self.raw_impressions = add(
            "raw/article_impressions",
            f"{schemas.IMPRESSION_LOG_SCHEMA}, load_id STRING",
            **log_options,
        )
        self.stg_articles = add("raw/stg_articles", schemas.ARTICLES_SCHEMA)
        self.stg_impressions = add("raw/stg_impressions", schemas.IMPRESSIONS_SCHEMA)
        self.dq_report = add(
            "raw/dq_report", DQ_REPORT_SCHEMA, partition_by="scrape_date_key"
        )
        by_scrape_date = {"partition_by": "scrape_date_key", "rebalance": False}
        self.feed_pages = add(
            "raw/feed_pages",
            f"{schemas.FEED_PAGES_SCHEMA}, scrape_date_key INT",
            **by_scrape_date,
        )

        self.article_texts = add(
            "intermediate/texts",
            ARTICLE_TEXTS_SCHEMA,
            partition_by="load_month",
            rebalance=False,
        )
        # There are few year partitions, so each task can write to all of them without a shuffle.
        self.int_articles = add(
            "intermediate/articles",
            INT_ARTICLES_SCHEMA,
            partition_by="created_year",
            rebalance=False,
        )
        enriched_by_date = {"partition_by": "read_date_key", "derive": enrich_reads}
        self.int_impressions = add(
            "intermediate/article_impressions",
            INT_IMPRESSIONS_SCHEMA,
            **enriched_by_date,
        )

        self.dim_date = add("gold/dim_date", DIM_DATE_SCHEMA)
        self.dim_author = add(
            "gold/dim_author", DIM_AUTHOR_SCHEMA, key_column="author_key"
        )
        self.dim_reader = add(
            "gold/dim_reader", DIM_READER_SCHEMA, key_column="reader_key"
        )
        self.dim_article = add(
            "gold/dim_article", DIM_ARTICLE_SCHEMA, key_column="article_key"
        )
        self.fact_activity = add(
            "gold/fact_article_activity",
            FACT_ACTIVITY_SCHEMA,
            key_column="activity_key",
        )
        self.fact_impression = add(
            "gold/fact_article_impression", FACT_IMPRESSION_SCHEMA, **enriched_by_date
        )

        self.mart_article = add(
            "mart/mart_article", MART_ARTICLE_SCHEMA, partition_by="read_date_key"
        )
        self.mart_dq_daily = add("mart/mart_dq_daily", MART_DQ_DAILY_SCHEMA)

        self.rejected_impressions = add(
            "quarantine/impressions",
            REJECTED_IMPRESSIONS_SCHEMA,
            partition_by="read_date_key",
        )
        self.rejected_stories = add(
            "quarantine/stories",
            REJECTED_STORIES_SCHEMA,
            partition_by="scrape_date_key",
        )

        self.hourly_reads = add("monitors/hourly_reads", HOURLY_READS_SCHEMA)
        self.hourly_feed_quality = add(
            "monitors/hourly_feed_quality",
            f"{HOURLY_FEED_QUALITY_SCHEMA}, alert BOOLEAN",
        )
        self.counted_reads = add(
            "monitors/counted_reads", COUNTED_READS_SCHEMA, partition_by="date_key"
        )
        self.counted_pages = add(
            "monitors/counted_pages", COUNTED_PAGES_SCHEMA, partition_by="date_key"
        )

        # These two jobs may run concurrently, so each has its own watermark table.
        self.watermarks = {
            job: add(f"control/watermarks/{job}", schemas.WATERMARKS_SCHEMA)
            for job in (HOURLY_JOB, FEED_JOB)
        }
        self.backfill_progress = add(
            "control/backfill_progress", schemas.WATERMARKS_SCHEMA
        )
        self.load_runs = add("control/load_runs", LOAD_RUNS_SCHEMA)
        self.feed_runs = add("control/feed_runs", FEED_RUNS_SCHEMA)
        self.applied_stories = add(
            "control/applied_stories", APPLIED_STORIES_SCHEMA, **by_scrape_date
        )
        self.stale_mart_dates = add("control/stale_mart_dates", "read_date_key INT")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def _add(self, name: str, schema: str, **table_options) -> Table:
        self.tables[name] = Table(
            self.spark, f"{self.folder}/{name}", schema, **table_options
        )
        return self.tables[name]
