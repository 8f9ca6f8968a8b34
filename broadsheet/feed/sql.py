"""DuckDB SQL reference implementations of the feed queries."""

from broadsheet.functions import sql as fn
from broadsheet.functions.labels import CHANNEL_CATEGORIES
from broadsheet.functions.sql import FEED_SINCE
from broadsheet.warehouse.sql import known_author_articles_sql


def _field(path: str) -> str:
    return f"json_extract_string(story, '$.{path}')"


def _clean(path: str, max_length: int | None = None) -> str:
    return fn.clean_text(_field(path), max_length)


def _is_true(path: str) -> str:
    return f"coalesce(json_extract(story, '$.{path}')::TEXT = 'true', false)"


_CHANNELS = " ".join(
    f"WHEN '{channel_id}' THEN '{category}'"
    for channel_id, category in CHANNEL_CATEGORIES.items()
)


def build_feed_ctes(since: str = FEED_SINCE, max_pages: int | None = 50) -> str:
    """Build the CTEs that transform saved pages (`pages`) into validated new stories (`judged`)."""
    return f"""
    pages AS (
        SELECT run_id, page_no, scraped_at, if(json_valid(body), body, NULL) AS response,
            coalesce(json_extract(response, '$.data.FindAllActiveHeadlines.edges[*]'), []) AS edges
        FROM (SELECT DISTINCT * FROM feed_pages)
    ),
    nested AS (
        SELECT run_id, page_no, (place - 1)::INT AS pos, scraped_at, json_extract(edge, '$.story') AS story
        FROM (SELECT *, unnest(edges) AS edge, generate_subscripts(edges, 1) AS place FROM pages)
        WHERE json_type(story) = 'OBJECT' AND len(json_keys(story)) > 0
    ),
    flat AS (
        SELECT run_id, page_no, pos, scraped_at, {_clean("id")} AS id, {_clean("title", 500)} AS title,
            nullif(concat_ws(E'\\n\\n', {_clean("leadText", 2000)}, {_clean("metaDescription", 1000)}), '') AS content,
            coalesce(
                nullif({_field("channel.slug")}, ''), CASE {_field("channel.id")} {_CHANNELS} ELSE 'other' END
            ) AS category,
            {_clean("slug", 300)} AS slug, {_clean("author.id")} AS author_id,
            {fn.parse_iso_timestamp(_field("publishedAt"))} AS published_at,
            {fn.parse_iso_timestamp(_field("createdAt"))} AS created_at,
            {fn.parse_iso_timestamp(_field("updatedAt"))} AS updated_at,
            {fn.parse_iso_timestamp(_field("deletedAt"))} AS deleted_at,
            {_clean("author.name", 200)} AS author_name, {_clean("author.username", 100)} AS author_username,
            {_clean("publisher.id")} AS publisher_id, {_clean("publisher.name", 100)} AS publisher_name,
            {fn.parse_int_or_zero(_field("statistic.likeCount"))} AS like_count,
            {fn.parse_int_or_zero(_field("statistic.commentCount"))} AS comment_count,
            {_clean("source", 50)} AS source, {_is_true("author.isVerified")} AS is_verified_author,
            {_is_true("isPrivate")} AS is_private, {_is_true("isAgeRestrictedContent")} AS is_age_restricted
        FROM nested
    ),
    stories AS (
        SELECT *, title IS NULL AS dq_missing_title, content IS NULL AS dq_missing_content,
            published_at IS NULL AS dq_missing_published_at, author_id IS NULL AS dq_missing_author_id,
            category = 'other' AS dq_missing_category,
            coalesce(published_at > scraped_at, false) AS dq_future_published_at,
            deleted_at IS NOT NULL AS dq_is_deleted,
            NOT (dq_missing_title OR dq_missing_content OR dq_missing_published_at OR dq_missing_author_id) AS dq_ok
        FROM flat
    ),
    before_end AS (
        SELECT run_id, page_no, row_number() OVER (PARTITION BY run_id ORDER BY page_no) AS place FROM pages
        QUALIFY page_no <= coalesce(
            min(page_no) FILTER (coalesce(json_extract_string(edges[-1], '$.story.id'), '') = '')
            OVER (PARTITION BY run_id), page_no)
    ),
    taken AS (FROM before_end WHERE place <= {max_pages or "place"}),
    reached AS (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY page_no, pos) AS turn
        FROM stories SEMI JOIN taken USING (run_id, page_no)
    ),
    firsts AS (SELECT * FROM reached QUALIFY turn = min(turn) OVER (PARTITION BY run_id, id)),
    fresh AS (
        SELECT * FROM firsts
        QUALIFY turn < coalesce(min(turn) FILTER (published_at < {since}) OVER (PARTITION BY run_id), turn + 1)
    ),
    judged AS (
        SELECT *, 5 * count(*) FILTER (NOT dq_ok) OVER run > count(*) OVER run AS aborted,
            row_number() OVER (ORDER BY scraped_at, run_id, page_no, pos) AS arrival
        FROM fresh WINDOW run AS (PARTITION BY run_id)
    )"""


UPSERTED_AUTHORS = """(
    WITH seen AS (
        SELECT author_id, author_name, is_verified_author, min(scraped_at) OVER (PARTITION BY author_id) AS first_seen
        FROM judged WHERE dq_ok AND NOT aborted QUALIFY arrival = max(arrival) OVER (PARTITION BY author_id)
    )
    SELECT * FROM authors ANTI JOIN seen USING (author_id)
    UNION ALL BY NAME
    SELECT a.* REPLACE (s.author_name AS author_name, s.is_verified_author AS is_verified)
    FROM authors a JOIN seen s ON s.author_id = a.author_id
    UNION ALL BY NAME
    SELECT author_id, author_name, is_verified_author AS is_verified, 0 AS follower_count,
        first_seen AS joined_at, first_seen AS created_at, first_seen AS updated_at
    FROM seen ANTI JOIN authors USING (author_id)
)"""

_ARTICLE = "id, title, content, category, slug, published_at, author_id, created_at, updated_at, deleted_at"


def fed_articles(updated_at_expr: str = "scraped_at") -> str:
    """Build a subquery of articles with the `judged` stories upserted, using `updated_at_expr` to timestamp updates."""
    return f"""(
        SELECT id, title, content, category, first_value(slug) OVER past AS slug, published_at,
            first_value(author_id) OVER past AS author_id, first_value(created_at) OVER past AS created_at,
            if(count(*) OVER past > 1, {updated_at_expr}, updated_at) AS updated_at, deleted_at
        FROM (
            SELECT {_ARTICLE}, scraped_at, arrival FROM judged WHERE dq_ok AND NOT aborted AND id IS NOT NULL
            UNION ALL SELECT {_ARTICLE}, NULL, 0 FROM articles
        )
        WINDOW past AS (PARTITION BY id ORDER BY arrival)
        QUALIFY arrival = max(arrival) OVER (PARTITION BY id)
    )"""


_WITH_FEED = f"WITH {build_feed_ctes()}"
_FLAGS = """
    dq_missing_title, dq_missing_content, dq_missing_published_at, dq_missing_author_id, dq_missing_category,
    dq_future_published_at, dq_is_deleted, dq_ok
"""

FEED_PAGE_SCAN = (
    f"{_WITH_FEED} SELECT run_id, page_no, pos, scraped_at, id FROM reached"
)

FEED_STORY_ARTICLES = (
    f"{_WITH_FEED} SELECT run_id, page_no, pos, {_ARTICLE} FROM stories"
)

FEED_STORY_DETAILS = f"""{_WITH_FEED}
SELECT run_id, page_no, pos, id, author_name, author_username, is_verified_author, publisher_id, publisher_name,
    like_count, comment_count, source, is_private, is_age_restricted
FROM stories
"""

FEED_NEW_STORIES = f"{_WITH_FEED} SELECT run_id, page_no, pos, scraped_at, id, title, published_at FROM fresh"

FEED_DUPLICATE_STORIES = f"""{_WITH_FEED}
SELECT run_id, id, count(*) AS occurrences, arg_min(page_no, turn) AS first_page_no, arg_min(pos, turn) AS first_pos,
    count(DISTINCT coalesce(title, '')) > 1 AS titles_differ
FROM reached WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1
"""

FEED_REPLAY_RUNS = f"""
WITH RECURSIVE {build_feed_ctes()},
runs AS MATERIALIZED (
    SELECT run_id, max(scraped_at) AS run_time, row_number() OVER (ORDER BY max(scraped_at), run_id) AS step
    FROM pages GROUP BY run_id
),
reaching AS MATERIALIZED (
    SELECT run_id, dq_ok, min(published_at) OVER (PARTITION BY run_id ORDER BY turn) AS oldest FROM firsts
),
replay(step, run_id, since, total, failed, outcome, watermark_after) AS (
    SELECT 0::BIGINT, '', {FEED_SINCE}, 0::BIGINT, 0::BIGINT, '', {FEED_SINCE}
    UNION ALL
    SELECT step, run_id, since, total, failed,
        CASE WHEN total = 0 THEN 'empty' WHEN 5 * failed > total THEN 'aborted' ELSE 'loaded' END AS outcome,
        if(outcome = 'loaded', run_time, since)
    FROM (
        SELECT r.step, r.run_id, r.run_time, p.watermark_after AS since,
            count(s.dq_ok) AS total, count(*) FILTER (NOT s.dq_ok) AS failed
        FROM replay p JOIN runs r ON r.step = p.step + 1
        LEFT JOIN reaching s ON s.run_id = r.run_id AND coalesce(s.oldest, 'infinity') >= p.watermark_after
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (step) FROM replay WHERE step > 0
"""

DQ_STORY_FLAGS = f"{_WITH_FEED} SELECT run_id, page_no, pos, id, {_FLAGS} FROM stories"

DQ_RUN_GATE = f"""{_WITH_FEED}
SELECT run_id, count(dq_ok) AS total, count(*) FILTER (dq_ok) AS passed, total - passed AS failed,
    if(total = 0, 0, failed / total) AS failure_rate,
    count(*) FILTER (dq_missing_title) AS missing_title, count(*) FILTER (dq_missing_content) AS missing_content,
    count(*) FILTER (dq_missing_published_at) AS missing_published_at,
    count(*) FILTER (dq_missing_author_id) AS missing_author, count(*) FILTER (dq_missing_category) AS missing_category,
    count(*) FILTER (dq_future_published_at) AS future_published, count(*) FILTER (dq_is_deleted) AS already_deleted,
    5 * failed > total AS aborted
FROM (SELECT DISTINCT run_id FROM feed_pages) LEFT JOIN judged USING (run_id) GROUP BY run_id
"""

FEED_RUN_SUMMARY = f"""{_WITH_FEED}
SELECT run_id, run_at, pages, pages_cut, {FEED_SINCE} AS since, max(scraped_at) AS last_scraped_at,
    count(dq_ok) AS total, count(*) FILTER (NOT dq_ok) AS failed,
    count(*) FILTER (dq_ok AND id IS NULL) AS without_id,
    if(5 * failed > total, 0, total - failed - without_id) AS loaded, 5 * failed > total AS aborted
FROM (
    SELECT run_id, max(scraped_at) AS run_at, count(*) AS pages, count(*) FILTER (place > 50) AS pages_cut
    FROM pages LEFT JOIN before_end USING (run_id, page_no) GROUP BY run_id
) LEFT JOIN fresh USING (run_id) GROUP BY run_id, run_at, pages, pages_cut
"""

DQ_REPORT_UPSERT = f"""{_WITH_FEED}
SELECT id AS article_id, scraped_at, {_FLAGS} FROM judged WHERE id IS NOT NULL
QUALIFY run_id = max(run_id) OVER (PARTITION BY id, scraped_at)
"""

DQ_DAILY_REPORT = f"""
SELECT scraped_at::DATE AS scrape_date, count(*) AS total_scraped, count(*) FILTER (dq_ok) AS total_passed,
    count(*) FILTER (NOT dq_ok) AS total_failed
FROM ({DQ_REPORT_UPSERT}) GROUP BY 1 ORDER BY 1 DESC
"""

MART_DQ_DAILY = f"""
SELECT scraped_at::DATE AS scrape_date, count(*)::INT AS total_scraped, sum(dq_ok::INT)::INT AS total_passed,
    total_scraped - total_passed AS total_failed,
    {fn.rounded_ratio("total_failed", "total_scraped", 5, 4)} AS failure_rate,
    sum(dq_missing_title::INT)::INT AS missing_title, sum(dq_missing_content::INT)::INT AS missing_content,
    sum(dq_missing_author_id::INT)::INT AS missing_author, sum(dq_future_published_at::INT)::INT AS future_published,
    sum(dq_is_deleted::INT)::INT AS already_deleted
FROM ({DQ_REPORT_UPSERT}) GROUP BY 1
"""

FEED_REJECTED_STORIES = f"""{_WITH_FEED}
SELECT run_id, page_no, pos, id, title, CASE
    WHEN title IS NULL THEN 'missing_title' WHEN content IS NULL THEN 'missing_content'
    WHEN published_at IS NULL THEN 'missing_published_at' WHEN author_id IS NULL THEN 'missing_author_id'
    WHEN id IS NULL THEN 'missing_id' ELSE 'run_aborted' END AS reason
FROM judged WHERE aborted OR NOT dq_ok OR id IS NULL
"""

FEED_LOAD_AUTHORS = f"{_WITH_FEED} SELECT * FROM {UPSERTED_AUTHORS}"

ACTIVITY_ENGAGEMENT_LOAD = f"""{_WITH_FEED}
SELECT a.id AS article_id, coalesce(like_count, 0) AS like_count, coalesce(comment_count, 0) AS comment_count,
    count(s.id) OVER (PARTITION BY a.id) AS sightings, scraped_at AS last_scraped_at
FROM {known_author_articles_sql()} a LEFT JOIN stories s ON s.id = a.id
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY scraped_at DESC, run_id DESC, page_no DESC, pos DESC) = 1
"""
