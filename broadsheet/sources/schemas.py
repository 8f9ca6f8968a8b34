"""Explicit schemas for all external inputs. Schemas are never inferred from files."""

AUTHORS_SCHEMA = """
    author_id STRING, author_name STRING, author_age INT, author_city STRING, author_province STRING,
    author_education STRING, specialty STRING, is_verified BOOLEAN, follower_count INT,
    joined_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP
"""

READERS_SCHEMA = """
    reader_id STRING, reader_age INT, reader_city STRING, reader_province STRING, membership_type STRING,
    preferred_device STRING, registered_at TIMESTAMP, created_at TIMESTAMP, updated_at TIMESTAMP
"""

ARTICLES_SCHEMA = """
    id STRING, title STRING, content STRING, category STRING, slug STRING, published_at TIMESTAMP,
    author_id STRING, created_at TIMESTAMP, updated_at TIMESTAMP, deleted_at TIMESTAMP
"""

IMPRESSIONS_SCHEMA = """
    impression_id STRING, article_id STRING, reader_id STRING, author_id STRING, read_date DATE,
    read_at TIMESTAMP, device_type STRING, platform STRING, read_duration_sec INT, is_completed BOOLEAN
"""

DELETE_LOG_SCHEMA = "id STRING, deleted_at TIMESTAMP"

ARTICLE_LOG_SCHEMA = (
    f"row_id BIGINT, {ARTICLES_SCHEMA}, extracted_at TIMESTAMP, batch_id STRING"
)

IMPRESSION_LOG_SCHEMA = (
    f"row_id BIGINT, {IMPRESSIONS_SCHEMA}, extracted_at TIMESTAMP, batch_id STRING"
)

FEED_PAGES_SCHEMA = "run_id STRING, page_no INT, scraped_at TIMESTAMP, body STRING"

WATERMARKS_SCHEMA = (
    "dag_id STRING, table_name STRING, last_updated_at TIMESTAMP, updated_at TIMESTAMP"
)

# Key columns of an externally built star schema, in which authors and readers share one dimension table.
GOLD_SCHEMAS = {
    "gold_dim_person": "person_key BIGINT, role STRING, person_id STRING",
    "gold_dim_article": """
        article_key BIGINT, article_id STRING, author_key BIGINT, published_date_key BIGINT, created_date_key BIGINT
    """,
    "gold_fact_activity": """
        activity_key BIGINT, article_key BIGINT, author_key BIGINT,
        published_date_key BIGINT, created_date_key BIGINT, updated_date_key BIGINT
    """,
    "gold_fact_impression": """
        impression_id STRING, article_key BIGINT, reader_key BIGINT, author_key BIGINT, read_date_key BIGINT
    """,
}

SCHEMAS_BY_TABLE = {
    "authors": AUTHORS_SCHEMA,
    "readers": READERS_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "article_impressions": IMPRESSIONS_SCHEMA,
    "article_deleted": DELETE_LOG_SCHEMA,
    "raw_articles": ARTICLE_LOG_SCHEMA,
    "raw_impressions": IMPRESSION_LOG_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "etl_watermark": WATERMARKS_SCHEMA,
    **GOLD_SCHEMAS,
}

# The last-modified timestamp column of each source database table.
CHANGE_TIME_COLUMNS = {
    "authors": "updated_at",
    "readers": "updated_at",
    "articles": "updated_at",
    "article_impressions": "read_at",
    "article_deleted": "deleted_at",
}

# For each source database table, a timestamp column that never changes after insert.
IMMUTABLE_TIME_COLUMNS = CHANGE_TIME_COLUMNS | dict.fromkeys(
    ("authors", "readers", "articles"), "created_at"
)

PRIMARY_KEYS = {
    "authors": ["author_id"],
    "readers": ["reader_id"],
    "articles": ["id"],
    "article_impressions": ["impression_id"],
    "article_deleted": ["id", "deleted_at"],
}
