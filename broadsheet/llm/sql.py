"""DuckDB reference queries for the parts of this package's results that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""

# Water-filling: a source is capped if its cap per unit weight is below the level it would share with later sources.
SOURCE_TARGETS = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sizes GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
        / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sizes JOIN sources ON sources.source IS NOT DISTINCT FROM sizes.source
"""

VERBATIM_LEAKS = """
SELECT doc_id, EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text)) AS contaminated FROM documents
"""
