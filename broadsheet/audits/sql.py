"""DuckDB SQL equivalents of the audit queries."""

from broadsheet.audits.extraction import COMPARED_COLUMNS
from broadsheet.functions import sql as fn
from broadsheet.functions.sql import CURRENT_SNAPSHOT_AT
from broadsheet.warehouse.sql import (
    EARLIER_READS,
    FIRST_DELIVERIES,
    facts,
    known_author_articles_sql,
)


def _key_check_sql(table: str, key: str, *required: str) -> str:
    has_null = " OR ".join(f"{name} IS NULL" for name in (*key.split(","), *required))
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) FILTER (copy = 2) AS duplicate_keys,
        count(*) FILTER (copy > 1) AS surplus_rows, count(*) FILTER ({has_null}) AS null_rows,
        duplicate_keys + null_rows = 0 AS passed
    FROM (SELECT *, row_number() OVER (PARTITION BY {key}) AS copy FROM {table})
    """


def _violations_sql(table: str, column: str, key: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS child_table, '{column}' AS child_column, {key} AS missing_key, count(*) AS orphan_rows
    FROM {table} WHERE {column} IS NOT NULL AND NOT ({condition}) GROUP BY missing_key
    """


def _orphan_keys_sql(
    table: str, column: str, parent_table: str, parent_key: str
) -> str:
    return _violations_sql(
        table, column, column, f"{column} IN (SELECT {parent_key} FROM {parent_table})"
    )


def _dates_outside_calendar_sql(table: str, column: str, day: str) -> str:
    return _violations_sql(
        table, column, f"strftime({day}, '%Y%m%d')", fn.in_calendar(day)
    )


def _batch_summary_sql(log_table: str, key: str) -> str:
    return f"""
    SELECT '{log_table}' AS log_table, batch_id, count(*) AS total_rows, count(DISTINCT {key}) AS distinct_keys,
        count(*) FILTER (copy = 1) AS new_rows, count(*) FILTER (copy > 1) AS repeat_rows,
        max(extracted_at) AS last_extracted_at
    FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY row_id) AS copy FROM {log_table}) GROUP BY batch_id
    """


def _backlog_sql(table: str, time_column: str) -> str:
    watermark = fn.watermark("hourly_load", table)
    return f"""
    SELECT '{table}' AS table_name, {watermark} AS watermark, count(*) FILTER {fn.between(time_column, watermark)} AS waiting_rows,
        min({time_column}) FILTER {fn.between(time_column, watermark)} AS oldest_waiting_at,
        count(*) FILTER ({time_column} >= {CURRENT_SNAPSHOT_AT}) AS future_rows, count(*) - count({time_column}) AS untimed_rows
    FROM {table}
    """


KEY_AUDIT = "UNION ALL".join(
    [
        _key_check_sql("authors", "author_id"),
        _key_check_sql("readers", "reader_id"),
        _key_check_sql("articles", "id", "title"),
        _key_check_sql("raw_articles", "id", "title"),
        _key_check_sql("article_impressions", "impression_id", "read_date", "read_at"),
        _key_check_sql("raw_impressions", "impression_id", "read_date", "read_at"),
        _key_check_sql("feed_pages", "run_id, page_no"),
    ]
)

FOREIGN_KEY_AUDIT = "UNION ALL".join(
    [
        _orphan_keys_sql("articles", "author_id", "authors", "author_id"),
        _orphan_keys_sql("article_impressions", "author_id", "authors", "author_id"),
        _orphan_keys_sql("article_impressions", "article_id", "articles", "id"),
        _orphan_keys_sql("article_impressions", "reader_id", "readers", "reader_id"),
        _dates_outside_calendar_sql("article_impressions", "read_date", "read_date"),
        *[
            _dates_outside_calendar_sql("articles", column, fn.local_date(column))
            for column in ("published_at", "created_at", "updated_at")
        ],
    ]
)

RAW_BATCH_SUMMARY = f"{_batch_summary_sql('raw_articles', 'id')} UNION ALL {_batch_summary_sql('raw_impressions', 'impression_id')}"

WATERMARK_BACKLOG = f"{_backlog_sql('articles', 'updated_at')} UNION ALL {_backlog_sql('article_impressions', 'read_at')}"

LATE_IMPRESSION_AUDIT = f"""
SELECT extracted_at, watermark, count(row_id) AS new_reads, count(*) FILTER (read_at <= watermark) AS missed_reads,
    count(*) FILTER (read_at > extracted_at) AS future_reads, count(row_id) FILTER (read_at IS NULL) AS untimed_reads,
    max({fn.elapsed("read_at", "extracted_at", 1_000_000)}) AS max_delay_sec
FROM (
    SELECT extracted_at, lag(extracted_at) OVER (ORDER BY extracted_at) AS watermark
    FROM raw_impressions WHERE extracted_at IS NOT NULL GROUP BY extracted_at
) LEFT JOIN {FIRST_DELIVERIES} USING (extracted_at)
GROUP BY extracted_at, watermark
"""

_DIFFERING = ", ".join(
    f"if(p.{name} IS DISTINCT FROM c.{name}, '{name}', NULL)"
    for name in COMPARED_COLUMNS
)

ARTICLE_SNAPSHOT_DIFF = f"""
SELECT id, change_type, changed_columns, {fn.between("updated_at")} IS NOT TRUE AS missed FROM (
    SELECT c.id, 'updated' AS change_type, concat_ws(',', {_DIFFERING}) AS changed_columns, c.updated_at
    FROM articles c JOIN prior_articles p ON p.id = c.id WHERE changed_columns != ''
    UNION ALL SELECT id, 'inserted', NULL, updated_at FROM articles ANTI JOIN prior_articles USING (id)
    UNION ALL SELECT id, 'removed', NULL, NULL FROM prior_articles ANTI JOIN articles USING (id)
)
"""

TABLE_ROW_COUNTS = f"""
SELECT 'dim_author' AS table_name, count(*) AS row_count FROM authors
UNION ALL SELECT 'dim_article', count(*) FROM {known_author_articles_sql()}
UNION ALL SELECT 'fact_article_activity', count(*) FROM {known_author_articles_sql()}
UNION ALL SELECT 'fact_article_impression', count(*) FROM {facts()}
"""

DAILY_READ_RECONCILIATION = f"""
SELECT i.read_date, count(*) AS source_reads, count(f.impression_id) AS fact_reads,
    source_reads - fact_reads AS rejected_reads,
    count(*) FILTER (f.author_id != f.article_author_id) AS other_author_reads,
    count(*) FILTER (f.read_date != {fn.local_date("f.read_at")}) AS off_local_date_reads,
    count(*) FILTER (f.read_date != f.read_at::DATE) AS off_utc_date_reads
FROM article_impressions i LEFT JOIN {facts()} f ON f.impression_id = i.impression_id GROUP BY i.read_date
"""

MART_DRIFT_AUDIT = f"""
WITH earlier AS (FROM {facts(EARLIER_READS, "prior_")} WHERE {fn.in_calendar("read_date")})
SELECT read_date, category, count(*) FILTER (NOT restated) AS stored_reads,
    count(*) FILTER (restated) AS restated_reads, restated_reads - stored_reads AS drift
FROM (
    SELECT read_date, category, false AS restated FROM earlier
    UNION ALL
    SELECT read_date, if(a.id IS NULL, e.category, a.category), true
    FROM earlier e LEFT JOIN articles a ON a.id = article_id
)
GROUP BY read_date, category HAVING drift != 0
"""

DELETE_LOG_RECONCILIATION = """
SELECT id, CASE
    WHEN id IN (SELECT id FROM articles) THEN 'reinserted'
    WHEN id IN (SELECT id FROM prior_articles) THEN 'confirmed'
    ELSE 'never_seen' END AS status, count(*) AS log_entries, max(deleted_at) AS last_deleted_at
FROM article_deleted GROUP BY id
UNION ALL
SELECT id, 'unlogged', 0, NULL FROM prior_articles ANTI JOIN articles USING (id) ANTI JOIN article_deleted USING (id)
"""

_STAR_TABLES = {
    "gold_dim_author": "SELECT person_key author_key, person_id author_id FROM gold_dim_person WHERE role = 'author'",
    "gold_dim_reader": "SELECT person_key reader_key, person_id reader_id FROM gold_dim_person WHERE role = 'reader'",
    **{
        name: f"FROM {name}"
        for name in ("gold_dim_article", "gold_fact_activity", "gold_fact_impression")
    },
}
_STAR_CELLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, key_value
    FROM (SELECT COLUMNS(*)::TEXT FROM ({subquery})) UNPIVOT INCLUDE NULLS (key_value FOR column_name IN (COLUMNS(*)))"""
    for name, subquery in _STAR_TABLES.items()
)

STAR_SCHEMA_AUDIT = f"""
WITH counted AS (
    SELECT *, count(*) AS row_count, table_name = 'gold_dim_' || split_part(column_name, '_', 1) AS is_own
    FROM ({_STAR_CELLS}) GROUP BY table_name, column_name, key_value
)
SELECT table_name, column_name, if(key_value IS NULL, 'missing', 'duplicate') AS problem, key_value, row_count
FROM counted WHERE (key_value IS NULL OR row_count > 1) AND (
    is_own OR column_name IN ('activity_key', 'impression_id')
    OR (table_name, column_name) = ('gold_fact_activity', 'article_key'))
UNION ALL
SELECT table_name, column_name, 'orphan', key_value, row_count FROM counted c WHERE key_value IS NOT NULL AND CASE
    WHEN column_name LIKE '%_date_key' THEN key_value NOT IN (
        SELECT strftime(day, '%Y%m%d') FROM range(DATE '2016-01-01', DATE '2036-01-01', INTERVAL 1 DAY) days(day))
    WHEN column_name IN ('author_key', 'reader_key', 'article_key') THEN NOT EXISTS (
        FROM counted p WHERE p.is_own AND p.column_name = c.column_name AND p.key_value = c.key_value)
    END
"""
