"""DuckDB SQL equivalents of this package's queries."""

from broadsheet.functions.sql import CURRENT_SNAPSHOT_AT

CAPTURE_ARTICLE_DELETES = f"""
SELECT id, deleted_at, false AS captured FROM article_deleted
UNION ALL
SELECT *, true FROM (
    SELECT id, {CURRENT_SNAPSHOT_AT} FROM prior_articles ANTI JOIN articles USING (id)
    EXCEPT SELECT id, deleted_at FROM article_deleted
)
"""

APPLY_DELETE_RULES = """
WITH gone_articles AS (SELECT id AS article_id FROM prior_articles EXCEPT SELECT id FROM articles),
gone_readers AS (SELECT reader_id FROM prior_readers EXCEPT SELECT reader_id FROM readers),
gone_authors AS (SELECT author_id FROM prior_authors EXCEPT SELECT author_id FROM authors)
SELECT row_id, impression_id, article_id,
    CASE WHEN r.reader_id IS NULL THEN i.reader_id END AS reader_id,
    CASE WHEN w.author_id IS NULL THEN i.author_id END AS author_id,
    r.reader_id IS NOT NULL AS reader_cleared, w.author_id IS NOT NULL AS author_cleared
FROM raw_impressions i ANTI JOIN gone_articles USING (article_id)
LEFT JOIN gone_readers r ON r.reader_id = i.reader_id
LEFT JOIN gone_authors w ON w.author_id = i.author_id
"""
