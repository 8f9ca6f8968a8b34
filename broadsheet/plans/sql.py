"""DuckDB reference SQL for the expected results of this package's queries."""

from broadsheet.feed.sql import UPSERTED_AUTHORS, fed_articles, build_feed_ctes
from broadsheet.functions import sql as fn
from broadsheet.functions.sql import (
    CURRENT_SNAPSHOT_AT,
    HISTORY_START,
    PRIOR_SNAPSHOT_AT,
)
from broadsheet.warehouse.sql import (
    enriched_articles_sql,
    facts,
    hourly_article_merge_sql,
    mart,
    filtered_reads_sql,
    known_author_articles_sql,
)

_FEED_WATERMARK = fn.watermark("feed_ingest", "feed_articles")
_ARTICLE_WATERMARK = fn.watermark("hourly_load", "articles")
_READ_WATERMARK = fn.watermark("hourly_load", "article_impressions")

FEED_INGEST = f"WITH {build_feed_ctes(_FEED_WATERMARK)} SELECT * FROM {fed_articles()}"

_WITH_BACKFILL = f"""
WITH loaded_authors AS (FROM authors), loaded_readers AS (FROM readers),
loaded_articles AS (FROM articles WHERE {fn.between("updated_at", HISTORY_START)}),
loaded_reads AS {filtered_reads_sql(fn.between("read_at", HISTORY_START))},
loaded_facts AS {facts("loaded_reads", "loaded_")}
"""

WAREHOUSE_BACKFILL = f"{_WITH_BACKFILL} {mart('loaded_facts')}"

BACKFILL_RESUME = f"""{_WITH_BACKFILL}
SELECT source_table, strftime(changed_at, '%Y%m') AS batch_id, count(*) AS raw_rows, count(*) AS intermediate_rows,
    count(*) FILTER (in_gold) AS gold_rows
FROM (
    SELECT 'articles' AS source_table, updated_at AS changed_at, author_id IN (SELECT author_id FROM authors) AS in_gold
    FROM loaded_articles
    UNION ALL
    SELECT 'article_impressions', read_at, impression_id IN (SELECT impression_id FROM loaded_facts) FROM loaded_reads
)
GROUP BY ALL
"""

BACKFILL_RERUN = f"""
WITH merged_authors AS (
    SELECT coalesce(p.author_id, c.author_id) AS author_id,
        if(c.author_id IS NULL, p.author_name, c.author_name) AS author_name,
        if(p.author_id IS NULL, c.author_age, p.author_age) AS author_age,
        if(c.author_id IS NULL, p.follower_count, c.follower_count) AS follower_count
    FROM prior_authors p FULL JOIN authors c ON c.author_id = p.author_id
),
kept AS (FROM {enriched_articles_sql(known_author_articles_sql("prior_"))}),
changed AS (
    FROM {enriched_articles_sql("articles")} SEMI JOIN merged_authors USING (author_id)
    WHERE {fn.between("updated_at", "TIMESTAMPTZ '2024-01-01 00:00:00+00'")}
)
SELECT article_id, title, category, days_to_publish, is_deleted, deleted_at,
    author_id, author_name, author_age, follower_count
FROM (
    SELECT * FROM kept ANTI JOIN changed USING (id)
    UNION ALL SELECT * FROM changed ANTI JOIN kept USING (id)
    UNION ALL
    SELECT c.* REPLACE (k.author_id AS author_id, k.days_to_publish AS days_to_publish)
    FROM changed c JOIN kept k ON k.id = c.id
) JOIN merged_authors USING (author_id)
"""

_EARLIER_READS = filtered_reads_sql(f"read_at < {_READ_WATERMARK}")
_LATE_READS = f"(SELECT impression_id FROM raw_impressions GROUP BY 1 HAVING min(extracted_at) > {_READ_WATERMARK})"
_DELIVERED_SINCE = f"impression_id IN (SELECT impression_id FROM raw_impressions WHERE extracted_at > {_READ_WATERMARK})"


def _with_increment(stored_reads: str = _EARLIER_READS, is_late: str = "false") -> str:
    return f"""
    WITH {hourly_article_merge_sql(_ARTICLE_WATERMARK)},
    read_batch AS {filtered_reads_sql(f"{fn.between('read_at', _READ_WATERMARK)} OR read_at < {_READ_WATERMARK} AND {is_late}")},
    merged_readers AS (
        SELECT coalesce(p.reader_id, b.reader_id) AS reader_id,
            if(p.reader_id IS NULL, b.reader_province, p.reader_province) AS reader_province,
            if(b.reader_id IS NULL, p.membership_type, b.membership_type) AS membership_type,
            if(b.reader_id IS NULL, p.reader_age, b.reader_age) AS reader_age
        FROM prior_readers p
        FULL JOIN (FROM readers SEMI JOIN read_batch USING (reader_id)) b ON b.reader_id = p.reader_id
    ),
    stored_facts AS {facts(stored_reads, "prior_")},
    candidates AS (FROM read_batch UNION FROM article_impressions SEMI JOIN stored_facts USING (impression_id)),
    all_facts AS {facts("candidates", "merged_")}
    """


_REFRESHED_MART = f"""
SELECT * FROM ({mart("stored_facts")}) ANTI JOIN read_batch USING (read_date)
UNION ALL SELECT * FROM ({mart("all_facts")}) SEMI JOIN read_batch USING (read_date)
"""

INCREMENTAL_LOAD = _with_increment() + _REFRESHED_MART

INCREMENTAL_LOAD_LOOKBACK = (
    _with_increment(
        f"(FROM {_EARLIER_READS} ANTI JOIN {_LATE_READS} USING (impression_id))",
        _DELIVERED_SINCE,
    )
    + _REFRESHED_MART
)

INCREMENTAL_LOAD_RESTART = f"""{_with_increment()}
SELECT read_date,
    count(*) + count(*) FILTER {fn.between("read_at", _READ_WATERMARK, f"{CURRENT_SNAPSHOT_AT} - INTERVAL 1 DAY")} AS raw_rows,
    count(*) AS intermediate_rows,
    count(*) FILTER (impression_id IN (SELECT impression_id FROM all_facts)) AS fact_rows,
    if({fn.in_calendar("read_date")}, count(*) FILTER (impression_id IN (SELECT impression_id FROM all_facts)), 0)
        AS mart_reads
FROM article_impressions WHERE read_at < greatest({_READ_WATERMARK}, {CURRENT_SNAPSHOT_AT}) GROUP BY read_date
"""


def _with_runs(run_times_sql: str) -> str:
    """Build CTEs for the rows extracted by consecutive incremental loads at each `as_of`, and which become facts."""
    return f"""
    WITH runs AS ({run_times_sql}),
    article_batches AS (
        SELECT a.*, as_of FROM articles a ASOF JOIN runs ON a.updated_at < as_of WHERE a.updated_at >= {_ARTICLE_WATERMARK}
    ),
    read_batches AS (
        SELECT i.*, as_of FROM article_impressions i ASOF JOIN runs ON i.read_at < as_of WHERE read_at >= {_READ_WATERMARK}
    ),
    author_arrivals AS (
        SELECT author_id, min(as_of) AS known_at FROM (
            SELECT author_id, {PRIOR_SNAPSHOT_AT} AS as_of FROM prior_authors
            UNION ALL SELECT author_id, as_of FROM article_batches SEMI JOIN authors USING (author_id)
        ) GROUP BY author_id
    ),
    article_loads AS (
        SELECT b.id, b.as_of FROM article_batches b LEFT JOIN prior_articles p ON p.id = b.id
        JOIN author_arrivals w ON w.author_id = if(p.id IS NULL, b.author_id, p.author_id) AND w.known_at <= b.as_of
    ),
    article_arrivals AS (
        SELECT id, min(as_of) AS known_at
        FROM (SELECT id, {PRIOR_SNAPSHOT_AT} AS as_of FROM {known_author_articles_sql("prior_")} UNION ALL FROM article_loads)
        GROUP BY id
    ),
    outcomes AS (
        SELECT impression_id, as_of, read_date, a.known_at <= as_of AND w.known_at <= as_of
            AND reader_id IN (SELECT reader_id FROM prior_readers UNION SELECT reader_id FROM readers) AS is_fact
        FROM read_batches i
        LEFT JOIN article_arrivals a ON a.id = i.article_id LEFT JOIN author_arrivals w ON w.author_id = i.author_id
    )"""


_WEEKLY_RUNS = f"SELECT {PRIOR_SNAPSHOT_AT} + to_days(7 * week::INT) AS as_of FROM range(1, 5) weeks(week)"

INCREMENTAL_CATCH_UP = f"""{_with_runs(_WEEKLY_RUNS)}
SELECT as_of,
    (SELECT count(*) FROM article_batches WHERE as_of = r.as_of) AS articles_extracted,
    (SELECT count(*) FROM outcomes WHERE as_of = r.as_of) AS reads_extracted,
    (SELECT count(*) FROM article_arrivals WHERE known_at <= r.as_of) AS dim_articles,
    (SELECT count(*) FROM outcomes WHERE as_of = r.as_of AND is_fact) AS facts_added,
    (SELECT count(*) FROM outcomes WHERE as_of = r.as_of AND is_fact IS NOT TRUE) AS reads_rejected,
    (SELECT count(DISTINCT read_date) FROM outcomes WHERE as_of = r.as_of) AS dates_refreshed,
    coalesce((SELECT max(as_of) FROM article_batches WHERE as_of <= r.as_of), {_ARTICLE_WATERMARK}) AS article_watermark,
    coalesce((SELECT max(as_of) FROM outcomes WHERE as_of <= r.as_of), {_READ_WATERMARK}) AS read_watermark
FROM runs r
"""

HARD_DELETE_SYNC = f"""
SELECT id AS article_id, vanished OR p.deleted_at IS NOT NULL AS is_deleted,
    if(vanished, {CURRENT_SNAPSHOT_AT}, p.deleted_at) AS deleted_at,
    is_deleted AS activity_is_deleted, vanished AS hard_deleted
FROM (
    SELECT *, deleted_at IS NULL AND id NOT IN (SELECT id FROM articles) AS vanished FROM {known_author_articles_sql("prior_")}
) p
"""

FEED_TO_WAREHOUSE_CYCLE = f"""
WITH {build_feed_ctes(_FEED_WATERMARK)}, fed_articles AS {fed_articles()}, fed_authors AS {UPSERTED_AUTHORS},
{hourly_article_merge_sql(_ARTICLE_WATERMARK, "fed_articles", "fed_authors")}
SELECT article_id, author_id, title, category, word_count, published_date_key, m.is_deleted OR vanished AS is_deleted,
    if(vanished, {CURRENT_SNAPSHOT_AT}, m.deleted_at) AS deleted_at
FROM (SELECT *, NOT is_deleted AND id NOT IN (SELECT id FROM fed_articles) AS vanished FROM merged_articles) m
"""

_LOAD_TIME = f"({CURRENT_SNAPSHOT_AT} + INTERVAL 1 DAY)"

FEED_BACKFILL = f"""
WITH {build_feed_ctes("NULL", None)}, fed_articles AS {fed_articles(_LOAD_TIME)}, fed_authors AS {UPSERTED_AUTHORS},
{hourly_article_merge_sql(_ARTICLE_WATERMARK)},
last_batch AS (
    FROM {enriched_articles_sql("fed_articles")} WHERE updated_at < {_LOAD_TIME} + INTERVAL 1 HOUR
        AND updated_at >= if(EXISTS (FROM batch), {CURRENT_SNAPSHOT_AT}, {_ARTICLE_WATERMARK})
),
first_authors AS (
    SELECT id, author_id FROM prior_articles
    UNION ALL SELECT id, author_id FROM batch ANTI JOIN prior_articles USING (id)
),
known_authors AS (
    SELECT author_id FROM merged_authors UNION SELECT author_id FROM fed_authors SEMI JOIN last_batch USING (author_id)
),
reloaded AS (
    SELECT b.* FROM last_batch b LEFT JOIN first_authors f ON f.id = b.id
    WHERE if(f.id IS NULL, b.author_id, f.author_id) IN (FROM known_authors)
),
dimension AS (FROM reloaded UNION ALL BY NAME FROM merged_articles ANTI JOIN reloaded USING (id))
SELECT a.id, a.title, a.updated_at, a.id IN (SELECT id FROM last_batch) AS extracted, d.id IS NOT NULL AS in_warehouse,
    d.title AS dim_title, d.category AS dim_category, d.word_count AS dim_word_count, d.is_deleted AS dim_is_deleted
FROM fed_articles a LEFT JOIN dimension d ON d.id = a.id
"""

WAREHOUSE_EXPORT = f"""{_with_runs(f"SELECT unnest([{PRIOR_SNAPSHOT_AT} + INTERVAL 7 DAY, {CURRENT_SNAPSHOT_AT}]) AS as_of")},
loaded AS (
    SELECT impression_id FROM {facts(_EARLIER_READS, "prior_")}
    UNION ALL SELECT impression_id FROM outcomes WHERE is_fact
),
final_articles AS (
    FROM articles SEMI JOIN article_loads USING (id) UNION ALL FROM prior_articles ANTI JOIN article_loads USING (id)
),
fresh_authors AS (FROM authors SEMI JOIN article_batches USING (author_id)),
fresh_readers AS (FROM readers SEMI JOIN read_batches USING (reader_id))
SELECT impression_id, {fn.date_key("read_date")} AS read_date_key,
    if({fn.in_calendar("read_date")}, read_date, NULL) AS full_date,
    i.article_id, category, is_deleted, updated_date_key,
    i.reader_id, membership_type, i.author_id, follower_count,
    if({fn.in_calendar("read_date")}, count(*) OVER (PARTITION BY read_date), 0) AS mart_reads
FROM article_impressions i SEMI JOIN loaded USING (impression_id)
JOIN {enriched_articles_sql("final_articles")} a ON a.id = i.article_id
JOIN (FROM fresh_readers UNION ALL FROM prior_readers ANTI JOIN fresh_readers USING (reader_id)) r
    ON r.reader_id = i.reader_id
JOIN (FROM fresh_authors UNION ALL FROM prior_authors ANTI JOIN fresh_authors USING (author_id)) w
    ON w.author_id = i.author_id
"""
