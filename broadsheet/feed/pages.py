"""Parse saved feed responses into one row per story.

A run is one crawl of the feed, saved page by page. Order matters within a run and is defined by
`page_no` and `pos`, the index of a story's edge within its page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import date_key, utc_date
from broadsheet.operators.joins import skew_aware_join
from broadsheet.operators.windows import top_per_group

MAX_PAGES = 50

PAGE_KEY = ["run_id", "page_no"]
STORY_KEY = ["run_id", "page_no", "pos"]

# Read edges as strings in the first pass so that one malformed edge cannot corrupt the others.
RESPONSE_SCHEMA = "data STRUCT<FindAllActiveHeadlines: STRUCT<edges: ARRAY<STRING>>>"

# Ids and counts arrive as either numbers or strings, so read them as strings.
EDGE_SCHEMA = """
    story STRUCT<
        id: STRING, title: STRING, slug: STRING, leadText: STRING, metaDescription: STRING, source: STRING,
        publishedAt: STRING, createdAt: STRING, updatedAt: STRING, deletedAt: STRING,
        isPrivate: BOOLEAN, isAgeRestrictedContent: BOOLEAN,
        author: STRUCT<id: STRING, name: STRING, username: STRING, isVerified: BOOLEAN>,
        channel: STRUCT<id: STRING, slug: STRING>,
        publisher: STRUCT<id: STRING, name: STRING>,
        statistic: STRUCT<likeCount: STRING, commentCount: STRING>
    >
"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a numeric field value with a fraction or an exponent. These are quoted before parsing, since
# Spark would normalize 1.50 to 1.5. The cheap lookahead runs before the expensive lookbehind on the key.
_DECIMAL_VALUE = (
    r':(?=\s*+-?[0-9]++[.eE])(?<=[A-Za-z]"\s{0,16}:)'
    r"\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by run and page number. Rows that share this key are identical."""
    return pages.dropDuplicates(PAGE_KEY)


def with_scrape_date(df: DataFrame) -> DataFrame:
    """Add `scrape_date_key`, the UTC date used to partition the feed tables."""
    return df.withColumn("scrape_date_key", date_key(utc_date(F.col("scraped_at"))))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse `body` into a `stories` array with one element per edge, null where the edge has no story.

    A body that is null, invalid JSON or an error response yields no edges and never fails the job.
    """
    stories = F.transform(
        F.transform(_extract_edges(F.col("body")), _parse_edge), _story_or_null
    )
    return pages.select(*PAGE_KEY, "scraped_at", stories.alias("stories"))


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per nested story, plus a marker row with a null `pos` per page, even if empty.

    The pagination cursor is the id of a page's last story, so `ends_run` is true if a page has no edges or no cursor.
    """
    next_cursor = F.try_element_at("stories", F.lit(-1))["id"]
    parsed = parse_pages(pages).withColumn(
        "ends_run", F.coalesce(next_cursor == "", F.lit(True))
    )
    # With a plain posexplode, Spark could infer a filter on the array size and parse each body twice.
    exploded = F.posexplode_outer(F.concat(F.array(F.lit(None)), "stories")).alias(
        "place", "story"
    )
    entries = parsed.select(*PAGE_KEY, "scraped_at", "ends_run", exploded)
    entries = entries.withColumn("pos", F.nullifzero("place") - 1).drop("place")
    return entries.where("pos IS NULL OR story IS NOT NULL")


def extract_saved_stories(pages: DataFrame) -> DataFrame:
    """Return the nested stories from all saved pages, including pages past the end of their run."""
    return _filter_story_entries(explode_page_entries(distinct_pages(pages)))


def compute_run_extents(
    entries: DataFrame, max_pages: int | None = MAX_PAGES, **aggregates: Column
) -> DataFrame:
    """Compute each run's latest scrape time (`run_at`), page count (`pages`) and last scanned page (`last_page`).

    `entries` is the materialized output of `explode_page_entries`, without duplicate pages. Any extra
    `aggregates` are computed over it. A run stops after its first `ends_run` page or after `max_pages`
    (None for no limit). `pages_cut` counts the pages skipped only because of that limit.
    """
    end_page = F.coalesce(
        F.min(F.when(F.col("ends_run"), F.col("page_no"))), F.max("page_no")
    )
    agg_exprs = {"run_at": F.max("scraped_at"), "end_page": end_page, **aggregates}
    runs = entries.groupBy("run_id").agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    page_keys = entries.where("pos IS NULL").select(*PAGE_KEY)
    within_limit = (
        page_keys
        if max_pages is None
        else top_per_group(page_keys, ["run_id"], ["page_no"], max_pages)
    )
    runs = runs.join(
        within_limit.groupBy("run_id").agg(F.max("page_no").alias("limit_page")),
        "run_id",
    )
    run_pages = skew_aware_join(page_keys, runs, ["run_id"]).withColumn(
        "last_page", F.least("end_page", "limit_page")
    )
    return run_pages.groupBy("run_id", "run_at", "last_page", *aggregates).agg(
        F.count("*").alias("pages"),
        F.expr("count_if(limit_page < page_no AND page_no <= end_page) AS pages_cut"),
    )


def get_scanned_stories(
    entries: DataFrame, runs: DataFrame, *run_columns: str
) -> DataFrame:
    """Return stories up to each run's `last_page`, with `run_columns` from materialized `compute_run_extents` output."""
    stories = _filter_story_entries(entries).join(
        runs.select("run_id", "last_page", *run_columns), "run_id"
    )
    return stories.where("page_no <= last_page").drop("last_page")


def _filter_story_entries(entries: DataFrame) -> DataFrame:
    return entries.where("pos IS NOT NULL").drop("ends_run")


def _extract_edges(body: Column) -> Column:
    # from_json stops after the first JSON value and would silently accept trailing content.
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    response = F.from_json(
        F.regexp_replace(body, _DECIMAL_VALUE, ':"$1"'), RESPONSE_SCHEMA, _STRICT_JSON
    )
    return F.when(is_single_value, response["data"]["FindAllActiveHeadlines"]["edges"])


def _parse_edge(edge: Column) -> Column:
    return F.struct(
        edge.alias("text"), F.from_json(edge, EDGE_SCHEMA)["story"].alias("story")
    )


def _story_or_null(edge: Column) -> Column:
    # Parse as a map, since a struct cannot distinguish an empty object from one with only unknown keys.
    has_keys = (
        F.size(F.from_json(edge["text"], "story MAP<STRING, STRING>")["story"]) > 0
    )
    return F.when(edge["story"]["id"].isNotNull() | has_keys, edge["story"])
