"""DuckDB reference SQL for the exact (non-approximate) reports in this package."""

from broadsheet.functions import sql as fn
from broadsheet.warehouse.sql import facts, known_author_articles_sql

ARTICLES_PER_YEAR = f"""
SELECT year({fn.local_date("created_at")})::INT AS year, count(*) AS articles FROM {known_author_articles_sql()}
WHERE deleted_at IS NULL AND {fn.in_calendar(fn.local_date("created_at"))} GROUP BY 1 ORDER BY 1
"""

TOP_AUTHORS = f"""
SELECT author_id, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, author_id)::INT AS place
FROM {known_author_articles_sql()} WHERE deleted_at IS NULL GROUP BY author_id QUALIFY place <= 10
"""

AUTHOR_SCORECARD = f"""
SELECT w.author_id, {fn.follower_tier("follower_count")} AS follower_tier,
    (SELECT count(*) - count(deleted_at) FROM articles a WHERE a.author_id = w.author_id) AS live_articles,
    (SELECT count(deleted_at) FROM articles a WHERE a.author_id = w.author_id) AS deleted_articles,
    count(impression_id) AS total_reads, count(DISTINCT reader_id) AS unique_readers,
    count(*) FILTER (is_completed) / nullif(count(impression_id), 0) AS completion_rate
FROM authors w LEFT JOIN {facts()} f ON f.author_id = w.author_id GROUP BY w.author_id, follower_count
"""

PUBLISHING_LAG_BY_MONTH = f"""
SELECT date_trunc('month', {fn.local_date("published_at")})::DATE AS published_month, category, count(*) AS articles,
    count(*) FILTER (days < 0) AS backdated_articles, avg(days) AS avg_days_to_publish,
    median(days)::DOUBLE AS median_days_to_publish
FROM (SELECT *, {fn.elapsed_days("created_at", "published_at")} AS days FROM {known_author_articles_sql()})
WHERE published_at IS NOT NULL AND deleted_at IS NULL GROUP BY ALL
"""

DAILY_CATEGORY_READS = f"""
SELECT read_date, category, count(*) AS total_reads, count(DISTINCT article_id) AS unique_articles,
    count(DISTINCT reader_id) AS unique_readers
FROM {facts()} WHERE {fn.in_calendar("read_date")} GROUP BY ALL
"""

READERSHIP_ROLLUP = f"""
SELECT grouping(read_month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
    grouping(membership_type) = 1 AS all_memberships, read_month, category, membership_type, count(*) AS total_reads,
    count(*) FILTER (is_completed) AS completed_reads, count(DISTINCT reader_id) AS unique_readers
FROM (SELECT *, date_trunc('month', read_date)::DATE AS read_month FROM {facts()})
GROUP BY CUBE (read_month, category, membership_type) HAVING count(*) > 0
"""

TOP_ARTICLES_DAILY = f"""
SELECT read_date, row_number() OVER (PARTITION BY read_date ORDER BY count(*) DESC, article_id)::INT AS place,
    article_id, title, count(*) AS total_reads, count(DISTINCT reader_id) AS unique_readers
FROM {facts()} GROUP BY read_date, article_id, title QUALIFY place <= 10
"""

READS_BY_WEEKDAY_HOUR = f"""
SELECT isodow(read_at)::INT AS day_of_week, hour(read_at)::INT AS hour_of_day,
    {fn.device_class("device_type")} AS device_class, count(*) AS total_reads,
    count(*) FILTER (is_completed) AS completed_reads, avg(read_duration_sec) AS avg_read_duration_sec
FROM {facts()} GROUP BY ALL
"""

AUDIENCE_BY_AGE_GROUP = f"""
SELECT *, total_reads / sum(total_reads) OVER (PARTITION BY age_group, membership_type) AS category_share FROM (
    SELECT {fn.age_group("reader_age")} AS age_group, membership_type, category, count(*) AS total_reads,
        count(DISTINCT reader_id) AS unique_readers, count(*) FILTER (is_completed) / count(*) AS completion_rate
    FROM {facts()} GROUP BY ALL
)
"""

READS_BY_ARTICLE_AGE = f"""
SELECT category, age_days, count(*) AS total_reads, max(share) AS cumulative_share FROM (
    SELECT category, {fn.elapsed_days("published_at", "read_at")} AS age_days,
        cume_dist() OVER (PARTITION BY category ORDER BY age_days) AS share
    FROM article_impressions JOIN articles ON id = article_id WHERE age_days >= 0
) GROUP BY ALL
"""

ROLLING_ACTIVE_READERS = """
WITH days AS (SELECT DISTINCT reader_id, read_date FROM article_impressions WHERE reader_id IS NOT NULL)
SELECT d.read_date, count(DISTINCT reader_id) FILTER (days.read_date = d.read_date) AS readers_1d,
    count(DISTINCT reader_id) FILTER (days.read_date > d.read_date - 7) AS readers_7d,
    count(DISTINCT reader_id) AS readers_28d
FROM (SELECT DISTINCT read_date FROM days) d JOIN days ON days.read_date BETWEEN d.read_date - 27 AND d.read_date
GROUP BY d.read_date
"""

READER_RETENTION_COHORTS = f"""
WITH weeks AS (
    SELECT reader_id, date_trunc('week', read_date)::DATE AS week,
        min(week) OVER (PARTITION BY reader_id) AS cohort_week
    FROM article_impressions WHERE reader_id IS NOT NULL AND {fn.in_calendar("read_date")}
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT reader_id) AS active_readers,
    cohort_size, active_readers / cohort_size AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT reader_id) AS cohort_size FROM weeks GROUP BY 1) USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
"""

READING_SESSIONS = """
SELECT reader_id, min(read_at) AS session_start, max(read_at) AS session_end, count(*) AS total_reads,
    count(DISTINCT article_id) AS unique_articles, count(*) FILTER (is_completed) AS completed_reads,
    coalesce(sum(read_duration_sec), 0)::BIGINT AS total_duration_sec
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY reader_id ORDER BY read_at) AS session_no FROM (
        SELECT *, read_at > lag(read_at) OVER visit + INTERVAL 30 MINUTE AS after_silence
        FROM article_impressions WHERE reader_id IS NOT NULL WINDOW visit AS (PARTITION BY reader_id ORDER BY read_at)
    )
) GROUP BY reader_id, session_no
"""

MOVES = """(
    SELECT lag(article_id) OVER visit AS src, article_id AS dst FROM article_impressions
    WHERE reader_id IS NOT NULL AND article_id IS NOT NULL
    WINDOW visit AS (PARTITION BY reader_id ORDER BY read_at, impression_id)
    QUALIFY src != dst AND read_at <= lag(read_at) OVER visit + INTERVAL 30 MINUTE
)"""

READ_NEXT_ARTICLES = f"""
SELECT src AS article_id, row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst)::INT AS place,
    dst AS next_article_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY src) AS move_share
FROM {MOVES} GROUP BY src, dst QUALIFY place <= 5
"""

_RANK_ITERATIONS = ", ".join(f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT node, exits, n, 0.15 / n + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE exits = 0) / n) AS score
        FROM scores_{step} LEFT JOIN (
            SELECT dst, sum(score / exits) AS received FROM moves JOIN scores_{step} ON node = src GROUP BY dst
        ) ON dst = node
    )""" for step in range(10))

ARTICLE_NAVIGATION_RANK = f"""
WITH moves AS MATERIALIZED {MOVES},
scores_0 AS MATERIALIZED (
    SELECT node, sum(is_exit) AS exits, count(*) OVER () AS n, 1 / n AS score
    FROM (SELECT src AS node, 1 AS is_exit FROM moves UNION ALL SELECT dst, 0 FROM moves) GROUP BY node
), {_RANK_ITERATIONS}
SELECT node AS article_id, score FROM scores_10
"""

STORY_THREAD_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
    SELECT src, dst, count(*) AS n FROM (FROM {MOVES} UNION ALL SELECT dst, src FROM {MOVES}) GROUP BY src, dst
),
links AS MATERIALIZED (
    SELECT src, dst FROM pairs
    QUALIFY n >= 2 AND 20 * n >= sum(n) OVER (PARTITION BY src) AND 20 * n >= sum(n) OVER (PARTITION BY dst)
),
reach AS (FROM links UNION SELECT reach.src, links.dst FROM reach JOIN links ON links.src = reach.dst)
SELECT src AS article_id, min(dst) AS thread_id, count(*) AS thread_size FROM reach GROUP BY src
"""

_STATES = """(
    SELECT *, deleted_at IS NOT NULL AS is_deleted FROM raw_articles WHERE updated_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY id, updated_at)
)"""

ARTICLE_VERSION_HISTORY = f"""
SELECT id, row_number() OVER life::INT AS version_no, title, category, author_id, is_deleted,
    updated_at AS valid_from, lead(updated_at) OVER life AS valid_to
FROM (
    SELECT *, json_array(title, category, author_id, is_deleted) AS state FROM {_STATES}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY updated_at)
)
WINDOW life AS (PARTITION BY id ORDER BY updated_at)
"""

READS_BY_CATEGORY_AT_READ_TIME = f"""
SELECT read_date, v.id IS NOT NULL AS has_version, category, count(*) AS total_reads,
    count(DISTINCT article_id) AS unique_articles
FROM article_impressions i ASOF LEFT JOIN {_STATES} v ON v.id = i.article_id AND i.read_at >= v.updated_at
GROUP BY ALL
"""
