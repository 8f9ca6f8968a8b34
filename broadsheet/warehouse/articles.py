"""Load articles through the intermediate table into the article dimension and activity fact table.

Soft deletes and restores are processed as ordinary updates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal, month_label, utc_date
from broadsheet.operators.joins import semi_join
from broadsheet.operators.keys import generate_row_ids
from broadsheet.operators.merge import (
    last_per_key,
    replace_by_key,
    filter_new_rows,
    update_from,
)
from broadsheet.session import run_concurrently
from broadsheet.sources.base import Source
from broadsheet.sources.scratch import temporary
from broadsheet.warehouse.enrich import enrich_articles, stamp, with_star_columns
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.merging import merge_dimension, merge_partitions
from broadsheet.warehouse.people import merge_authors
from broadsheet.warehouse.rules import BACKFILL_RULES, LoadRules

TEXT_KEY = ["id", "content_hash"]


def load_articles(
    warehouse: Warehouse,
    batch: DataFrame,
    authors: DataFrame,
    as_of: datetime,
    rules: LoadRules,
) -> None:
    """Load a batch of source articles and their `authors` into the intermediate and star schema tables."""
    _load_star(
        warehouse,
        prepare_articles(warehouse, batch, authors, as_of, rules),
        as_of,
        rules,
    )


def prepare_articles(
    warehouse: Warehouse,
    batch: DataFrame,
    authors: DataFrame,
    as_of: datetime,
    rules: LoadRules,
) -> DataFrame:
    """Merge into the intermediate table and author dimension, and return the rows for the star schema."""
    articles_df, _ = run_concurrently(
        warehouse.spark,
        lambda: merge_intermediate_articles(warehouse, batch, as_of, rules),
        lambda: merge_authors(warehouse, authors, as_of, rules),
    )
    return with_author_keys(warehouse, articles_df)


def merge_intermediate_articles(
    warehouse: Warehouse, batch: DataFrame, as_of: datetime, rules: LoadRules
) -> DataFrame:
    """Enrich the batch, upsert it into the intermediate table and return its enriched rows without `content`."""
    table = warehouse.int_articles
    is_first_load = not table.has_rows()
    enriched_df = enrich_articles(
        batch.fillna({"content": ""}) if rules.null_content_as_empty else batch
    )
    store_intermediate_articles(warehouse, enriched_df, as_of, rules)
    if is_first_load:
        # The table contains only this batch, so read it back to avoid recomputing word counts.
        return table.read()
    return (
        semi_join(table.read(), batch, ["id"])
        if rules.star_from_intermediate
        else enriched_df.drop("content")
    )


def store_intermediate_articles(
    warehouse: Warehouse, enriched_df: DataFrame, as_of: datetime, rules: LoadRules
) -> None:
    """Upsert enriched articles. The input DataFrame is evaluated more than once.

    New content is written to a separate append-only table first. The narrow rows that reference it are
    then merged, rewriting the `created_year` partitions that contain updated articles.
    """
    updates_df = stamp(enriched_df, as_of).withColumns(
        {
            "content_hash": F.xxhash64("content"),
            "load_month": month_label(timestamp_literal(as_of)),
            "created_year": F.year(utc_date(F.col("created_at"))),
        }
    )
    text_table = warehouse.article_texts
    text_table.append(filter_new_rows(updates_df, text_table.read(), TEXT_KEY))
    merge_partitions(
        warehouse.int_articles,
        updates_df.drop("content"),
        ["id"],
        [*rules.int_articles, "dw_updated_at"],
    )


def replay_versions(log: DataFrame) -> DataFrame:
    """Collapse the change log to one enriched row per article, equivalent to hourly loads in `row_id` order.

    `author_id`, `created_at` and the added `first_published_at` come from the first version.
    All other columns, including derived ones, depend only on the latest version.
    """
    first_version = F.min_by(
        F.struct("author_id", "created_at", "published_at"), "row_id"
    )
    latest_df = last_per_key(
        log.drop("extracted_at", "batch_id"), ["id"], ["row_id"], first=first_version
    )
    preserved_fields = {
        "author_id": "author_id",
        "created_at": "created_at",
        "first_published_at": "published_at",
    }
    enriched_df = enrich_articles(latest_df.fillna({"content": ""}))
    return enriched_df.withColumns(
        {name: F.col("first")[field] for name, field in preserved_fields.items()}
    ).drop("first")


def with_author_keys(warehouse: Warehouse, enriched_df: DataFrame) -> DataFrame:
    """Add star schema columns and `author_key`, dropping articles whose author is not in the dimension."""
    author_keys_df = warehouse.dim_author.read().select("author_id", "author_key")
    return with_star_columns(enriched_df).join(author_keys_df, "author_id")


def merge_article_dimension(
    warehouse: Warehouse, articles_df: DataFrame, as_of: datetime, rules: LoadRules
) -> None:
    """Merge rows from `with_author_keys` into the article dimension."""
    merge_dimension(
        warehouse.dim_article, articles_df, "article_id", rules.dim_article, as_of
    )


def replace_activity(
    warehouse: Warehouse, articles_df: DataFrame, as_of: datetime
) -> None:
    """Replace the lifecycle snapshots of the given articles, which must already exist in the dimension."""
    fact_table = warehouse.fact_activity
    keyed_df = articles_df.join(
        warehouse.dim_article.read().select("article_id", "article_key"), "article_id"
    )
    snapshots_df = stamp(keyed_df, as_of).withColumn(
        "activity_key", generate_row_ids(fact_table.last_key)
    )
    fact_table.overwrite(
        replace_by_key(fact_table.read(), keyed_df, snapshots_df, ["article_key"])
    )


def prepare_source_articles(
    warehouse: Warehouse, source: Source, as_of: datetime
) -> DataFrame:
    """Merge source authors into their dimension and return their articles for the star schema, without `content`."""
    authors_df = source.read("authors")
    merge_authors(warehouse, authors_df, as_of, BACKFILL_RULES)
    author_keys_df = semi_join(
        warehouse.dim_author.read(), authors_df, ["author_id"]
    ).select("author_id", "author_key")
    return (
        with_star_columns(enrich_articles(source.read("articles")))
        .drop("content")
        .join(author_keys_df, "author_id")
    )


def build_article_dimension(
    warehouse: Warehouse, source: Source, as_of: datetime
) -> None:
    """Merge source authors and all their articles into the two dimensions, bypassing the intermediate table."""
    with temporary(prepare_source_articles(warehouse, source, as_of)) as (
        articles_df,
        _,
    ):
        merge_article_dimension(warehouse, articles_df, as_of, BACKFILL_RULES)


def build_activity(warehouse: Warehouse, source: Source, as_of: datetime) -> None:
    """Like `build_article_dimension`, but also load the activity fact table."""
    _load_star(
        warehouse,
        prepare_source_articles(warehouse, source, as_of),
        as_of,
        BACKFILL_RULES,
    )


def update_engagement(
    warehouse: Warehouse, engagement_df: DataFrame, as_of: datetime
) -> None:
    """Update `like_count` and `comment_count` in the activity fact table. Expects one row per `article_id`."""
    updates_df = engagement_df.join(warehouse.dim_article.read(), "article_id").select(
        "article_key",
        "like_count",
        "comment_count",
        timestamp_literal(as_of).alias("dw_updated_at"),
    )
    fact_table = warehouse.fact_activity
    fact_table.overwrite(update_from(fact_table.read(), updates_df, ["article_key"]))


def _load_star(
    warehouse: Warehouse, keyed_df: DataFrame, as_of: datetime, rules: LoadRules
) -> None:
    with temporary(keyed_df) as (articles_df, _):
        merge_article_dimension(warehouse, articles_df, as_of, rules)
        replace_activity(warehouse, articles_df, as_of)
