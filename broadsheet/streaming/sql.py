"""DuckDB SQL equivalents of this package's queries."""

from broadsheet.feed.sql import build_feed_ctes
from broadsheet.warehouse.sql import (
    FIRST_DELIVERIES,
    enriched_articles_sql,
    facts,
    mart,
    known_author_articles_sql,
)

STREAM_IMPRESSIONS_TO_MART = mart(facts(FIRST_DELIVERIES))

STREAM_ARTICLE_CHANGES = f"""
WITH versions AS {enriched_articles_sql("raw_articles")},
firsts AS (FROM versions QUALIFY row_id = min(row_id) OVER (PARTITION BY id)),
lasts AS (FROM versions QUALIFY row_id = max(row_id) OVER (PARTITION BY id))
SELECT f.article_id, l.title, l.category, f.author_id, f.published_date_key, f.created_date_key,
    l.days_to_publish, l.is_deleted, l.deleted_at
FROM firsts f JOIN lasts l ON l.id = f.id WHERE f.author_id IN (SELECT author_id FROM authors)
"""

STREAM_DELETE_LOG = f"""
SELECT id AS article_id, coalesce(p.deleted_at, logged_at) IS NOT NULL AS is_deleted,
    coalesce(p.deleted_at, logged_at) AS deleted_at, p.deleted_at IS NULL AND logged_at IS NOT NULL AS hard_deleted
FROM {known_author_articles_sql("prior_")} p LEFT JOIN (
    SELECT id, max(deleted_at) AS logged_at FROM article_deleted ANTI JOIN articles USING (id) GROUP BY id
) USING (id)
"""

STREAM_HOURLY_READS = f"""
SELECT date_trunc('hour', read_at) AS read_hour, category, count(*) AS total_reads,
    count(*) FILTER (is_completed) AS completed_reads, coalesce(sum(read_duration_sec), 0)::BIGINT AS total_duration_sec
FROM {FIRST_DELIVERIES} i LEFT JOIN articles a ON a.id = i.article_id WHERE read_at IS NOT NULL GROUP BY ALL
"""

STREAM_FEED_QUALITY = f"""
WITH {build_feed_ctes()}
SELECT date_trunc('hour', scraped_at) AS scrape_hour, count(DISTINCT (run_id, page_no)) AS total_pages,
    count(*) - count(dq_ok) AS empty_pages, count(dq_ok) AS total_stories,
    count(*) FILTER (NOT dq_ok) AS failed_stories, 5 * failed_stories > total_stories AS alert
FROM pages LEFT JOIN stories USING (run_id, page_no, scraped_at) GROUP BY 1
"""
