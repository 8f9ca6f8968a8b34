"""DuckDB reference SQL for this package's queries. Surrogate keys are omitted because their values are arbitrary."""

from broadsheet.functions import sql as fn
from broadsheet.functions.sql import CURRENT_SNAPSHOT_AT, PRIOR_SNAPSHOT_AT


def facts(reads: str = "article_impressions", prefix: str = "") -> str:
    """Return a subquery joining impressions to the article, reader and author tables with the given name prefix."""
    return f"""(
        SELECT i.*, a.title, a.category, a.author_id AS article_author_id, w.author_province,
            r.reader_province, r.membership_type, r.reader_age
        FROM {reads} i
        JOIN {known_author_articles_sql(prefix)} a ON a.id = i.article_id
        JOIN {prefix}readers r ON r.reader_id = i.reader_id
        JOIN {prefix}authors w ON w.author_id = i.author_id
    )"""


def known_author_articles_sql(prefix: str = "") -> str:
    return (
        f"(SELECT * FROM {prefix}articles SEMI JOIN {prefix}authors USING (author_id))"
    )


def filtered_reads_sql(condition: str) -> str:
    return f"(SELECT * FROM article_impressions WHERE {condition})"


def mart(fact_relation: str) -> str:
    return f"""
    SELECT read_date, {fn.date_key("read_date")} AS read_date_key, category, author_province, reader_province,
        {fn.device_class("device_type")} AS device_class, platform, membership_type, count(*) AS total_reads,
        count(DISTINCT article_id) AS unique_articles, count(DISTINCT reader_id) AS unique_readers,
        {fn.rounded_ratio("sum(read_duration_sec)", "count(read_duration_sec)", 10, 2)} AS avg_read_duration_sec,
        count(*) FILTER (is_completed) AS completed_reads,
        {fn.rounded_ratio("(count(*) FILTER (is_completed))", "count(*)", 6, 4)} AS completion_rate
    FROM {fact_relation} WHERE {fn.in_calendar("read_date")} GROUP BY ALL
    """


def enriched_articles_sql(relation: str) -> str:
    """Return a subquery that adds all derived columns to an articles relation."""
    return f"""(
        SELECT *, id AS article_id, {fn.word_count("content")} AS word_count,
            length(coalesce(content, ''))::INT AS content_length,
            {fn.local_date_key("published_at")} AS published_date_key,
            {fn.local_date_key("created_at")} AS created_date_key,
            {fn.local_date_key("updated_at")} AS updated_date_key,
            {fn.elapsed_days("created_at", "published_at")} AS days_to_publish, 0 AS like_count, 0 AS comment_count,
            published_at IS NOT NULL AS is_published, deleted_at IS NOT NULL AS is_deleted
        FROM {relation}
    )"""


def hourly_article_merge_sql(
    since: str = PRIOR_SNAPSHOT_AT, articles: str = "articles", authors: str = "authors"
) -> str:
    """Return CTEs ending in `merged_articles`, the article dimension after an hourly load."""
    return f"""
    batch AS (SELECT * FROM {articles} WHERE {fn.between("updated_at", since)}),
    merged_authors AS (
        SELECT * FROM prior_authors
        UNION ALL BY NAME
        SELECT * FROM {authors} SEMI JOIN batch USING (author_id) ANTI JOIN prior_authors USING (author_id)
    ),
    kept AS (SELECT * FROM {enriched_articles_sql(known_author_articles_sql("prior_"))}),
    changed AS (
        SELECT * FROM (
            SELECT b.* REPLACE (
                if(p.id IS NULL, b.author_id, p.author_id) AS author_id,
                if(p.id IS NULL, b.created_date_key, {fn.local_date_key("p.created_at")}) AS created_date_key
            )
            FROM {enriched_articles_sql("batch")} b LEFT JOIN prior_articles p ON p.id = b.id
        ) SEMI JOIN merged_authors USING (author_id)
    ),
    merged_articles AS (
        SELECT * FROM kept ANTI JOIN changed USING (id)
        UNION ALL BY NAME SELECT * FROM changed ANTI JOIN kept USING (id)
        UNION ALL BY NAME
        SELECT c.* REPLACE (
            k.author_id AS author_id, k.published_date_key AS published_date_key, k.created_date_key AS created_date_key
        )
        FROM changed c JOIN kept k ON k.id = c.id
    )"""


_AUTHOR = f"""
    author_id, author_name, author_age, {fn.age_group("author_age")} AS age_group, author_city, author_province,
    author_education, coalesce(list_position(['SMA', 'D3', 'S1', 'S2', 'S3'], author_education), 0) AS edu_level,
    specialty, is_verified, follower_count, {fn.follower_tier("follower_count")} AS follower_tier, joined_at
"""
_READER = f"""
    reader_id, reader_age, {fn.age_group("reader_age")} AS age_group, reader_city, reader_province, membership_type,
    preferred_device, {fn.device_class("preferred_device")} AS device_class, registered_at
"""
_INT_ARTICLE = """
    id, title, content, category, word_count, published_at, author_id, created_at, updated_at, deleted_at,
    is_deleted, is_published, days_to_publish
"""
_DIM_ARTICLE = """
    article_id, title, category, word_count, author_id, published_date_key, created_date_key, days_to_publish,
    is_deleted, deleted_at
"""
_ACTIVITY = """
    article_id, author_id, published_date_key, created_date_key, updated_date_key, content_length, word_count,
    days_to_publish, like_count, comment_count, is_published, is_deleted
"""
_READ_IDS = "impression_id, article_id, reader_id, author_id"
_READ_DETAILS = f"""
    read_at, device_type, {fn.device_class("device_type")} AS device_class, platform, read_duration_sec,
    {fn.rounded_ratio("nullif(read_duration_sec, 0)", "60", 10, 2)} AS read_duration_min, is_completed,
    hour(read_at)::INT AS hour_of_day, isodow(read_at)::INT AS day_of_week
"""
_EXTRACTED_NOW = f"{CURRENT_SNAPSHOT_AT} AS extracted_at, strftime({CURRENT_SNAPSHOT_AT}, '%Y%m%d%H%M%S') AS batch_id"

EARLIER_READS = filtered_reads_sql(f"read_at < {PRIOR_SNAPSHOT_AT}")
NEW_READS = filtered_reads_sql(fn.between("read_at"))
CHANGED_ARTICLES = f"(SELECT * FROM articles WHERE {fn.between('updated_at')})"
FIRST_DELIVERIES = "(SELECT * FROM raw_impressions QUALIFY row_id = min(row_id) OVER (PARTITION BY impression_id))"

DIM_AUTHOR_BUILD = f"SELECT {_AUTHOR} FROM authors"

DIM_READER_BUILD = f"SELECT {_READER} FROM readers"

DIM_ARTICLE_BUILD = (
    f"SELECT {_DIM_ARTICLE} FROM {enriched_articles_sql(known_author_articles_sql())}"
)

FACT_ACTIVITY_BUILD = (
    f"SELECT {_ACTIVITY} FROM {enriched_articles_sql(known_author_articles_sql())}"
)

FACT_IMPRESSION_BUILD = f"""
SELECT {_READ_IDS}, {fn.date_key("read_date")} AS read_date_key, {_READ_DETAILS} FROM {facts()}
"""

REJECTED_IMPRESSIONS = f"""
SELECT {_READ_IDS}, read_date, CASE
    WHEN NOT EXISTS (FROM articles a WHERE a.id = i.article_id) THEN 'no_article'
    WHEN NOT EXISTS (FROM {known_author_articles_sql()} a WHERE a.id = i.article_id) THEN 'article_without_author'
    WHEN NOT EXISTS (FROM readers r WHERE r.reader_id = i.reader_id) THEN 'no_reader'
    ELSE 'no_author' END AS reason
FROM article_impressions i ANTI JOIN {facts()} USING (impression_id)
"""

MART_ARTICLE = mart(facts())

EXTRACT_CHANGED_ARTICLES = f"""
SELECT * EXCLUDE (slug), {_EXTRACTED_NOW}
FROM articles WHERE {fn.between("updated_at", fn.watermark("hourly_load", "articles"))}
"""

EXTRACT_NEW_IMPRESSIONS = f"""
SELECT *, {_EXTRACTED_NOW} FROM article_impressions WHERE read_at > {fn.watermark("hourly_load", "article_impressions")}
"""

INT_ARTICLES_UPSERT = f"""
SELECT {_INT_ARTICLE} FROM {enriched_articles_sql("prior_articles")} ANTI JOIN {CHANGED_ARTICLES} USING (id)
UNION ALL
SELECT {_INT_ARTICLE} FROM (
    SELECT b.* REPLACE (
        coalesce(b.content, '') AS content,
        if(p.id IS NULL, b.author_id, p.author_id) AS author_id,
        if(p.id IS NULL, b.created_at, p.created_at) AS created_at
    )
    FROM {enriched_articles_sql(CHANGED_ARTICLES)} b LEFT JOIN prior_articles p ON p.id = b.id
)
"""

INT_IMPRESSIONS_UPSERT = f"""
SELECT {_READ_IDS}, read_date, {_READ_DETAILS} FROM (
    SELECT * REPLACE (first_value(device_type) OVER (PARTITION BY impression_id ORDER BY row_id DESC) AS device_type)
    FROM raw_impressions QUALIFY row_id = min(row_id) OVER (PARTITION BY impression_id)
)
"""

RAW_LOG_REBUILD_ARTICLES = f"""
SELECT {_INT_ARTICLE}, log_rows FROM (
    SELECT * REPLACE (
        coalesce(content, '') AS content,
        first_value(author_id) OVER arrival AS author_id, first_value(created_at) OVER arrival AS created_at
    ), count(*) OVER arrival AS log_rows
    FROM {enriched_articles_sql("raw_articles")}
    WINDOW arrival AS (PARTITION BY id ORDER BY row_id)
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id)
)
"""

DIM_AUTHOR_UPSERT = f"""
WITH batch AS (SELECT * FROM authors SEMI JOIN {CHANGED_ARTICLES} USING (author_id))
SELECT {_AUTHOR} FROM (
    SELECT * FROM prior_authors ANTI JOIN batch USING (author_id)
    UNION ALL SELECT * FROM batch ANTI JOIN prior_authors USING (author_id)
    UNION ALL
    SELECT p.* REPLACE (
        b.author_name AS author_name, b.author_age AS author_age,
        b.follower_count AS follower_count, b.is_verified AS is_verified
    )
    FROM prior_authors p JOIN batch b ON b.author_id = p.author_id
)
"""

DIM_READER_UPSERT = f"""
WITH batch AS (SELECT * FROM readers SEMI JOIN {NEW_READS} USING (reader_id))
SELECT {_READER} FROM (
    SELECT * FROM prior_readers ANTI JOIN batch USING (reader_id)
    UNION ALL SELECT * FROM batch ANTI JOIN prior_readers USING (reader_id)
    UNION ALL
    SELECT p.* REPLACE (
        b.reader_age AS reader_age, b.membership_type AS membership_type, b.preferred_device AS preferred_device
    )
    FROM prior_readers p JOIN batch b ON b.reader_id = p.reader_id
)
"""

SURROGATE_KEY_ASSIGNMENT = """
SELECT reader_id, false AS is_new FROM prior_readers
UNION ALL SELECT reader_id, true FROM readers ANTI JOIN prior_readers USING (reader_id)
"""

DIM_ARTICLE_UPSERT = (
    f"WITH {hourly_article_merge_sql()} SELECT {_DIM_ARTICLE} FROM merged_articles"
)

FACT_ACTIVITY_REPLACE = f"""
WITH {hourly_article_merge_sql()}
SELECT {_ACTIVITY}, false AS from_batch FROM kept ANTI JOIN batch USING (id)
UNION ALL SELECT {_ACTIVITY}, true FROM changed
"""

SOFT_DELETE_PROPAGATION = f"""
SELECT article_id, now_deleted_at AS deleted_at, now_deleted_at IS NOT NULL AS int_is_deleted,
    int_is_deleted AS dim_is_deleted, int_is_deleted AS activity_is_deleted,
    CASE WHEN was_deleted = int_is_deleted THEN 'none' WHEN was_deleted THEN 'restored' ELSE 'deleted' END AS transition
FROM (
    SELECT p.id AS article_id, p.deleted_at IS NOT NULL AS was_deleted,
        if(b.id IS NULL, p.deleted_at, b.deleted_at) AS now_deleted_at
    FROM {known_author_articles_sql("prior_")} p LEFT JOIN {CHANGED_ARTICLES} b ON b.id = p.id
)
"""

FACT_IMPRESSION_APPEND = f"""
WITH earlier AS {facts(EARLIER_READS)}
SELECT {_READ_IDS}, {fn.date_key("read_date")} AS read_date_key, read_at, device_type, read_duration_sec,
    is_completed, appended
FROM (
    SELECT *, false AS appended FROM earlier
    UNION ALL BY NAME
    SELECT *, true AS appended FROM {facts(FIRST_DELIVERIES)} ANTI JOIN earlier USING (impression_id)
)
"""

RETRY_REJECTED_IMPRESSIONS = f"""
WITH later_articles AS (SELECT id FROM {known_author_articles_sql("prior_")} UNION SELECT id FROM {known_author_articles_sql()}),
later_readers AS (SELECT reader_id FROM prior_readers UNION SELECT reader_id FROM readers),
later_authors AS (SELECT author_id FROM prior_authors UNION SELECT author_id FROM authors)
SELECT impression_id, read_date, CASE
    WHEN NOT EXISTS (FROM later_articles a WHERE a.id = i.article_id) THEN 'no_article'
    WHEN NOT EXISTS (FROM later_readers r WHERE r.reader_id = i.reader_id) THEN 'no_reader'
    WHEN NOT EXISTS (FROM later_authors w WHERE w.author_id = i.author_id) THEN 'no_author'
    ELSE 'loaded' END AS outcome
FROM {EARLIER_READS} i ANTI JOIN {facts(EARLIER_READS, "prior_")} USING (impression_id)
"""

MART_ARTICLE_REFRESH = f"""
SELECT *, false AS refreshed FROM ({mart(facts(EARLIER_READS, "prior_"))}) ANTI JOIN {NEW_READS} USING (read_date)
UNION ALL
SELECT *, true FROM ({mart(facts(filtered_reads_sql(f"read_at < {CURRENT_SNAPSHOT_AT}")))}) SEMI JOIN {NEW_READS} USING (read_date)
"""
