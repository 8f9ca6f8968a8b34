"""Denormalized views of warehouse tables that expose natural keys alongside surrogate keys."""

from pyspark.sql import DataFrame

from broadsheet.warehouse.articles import TEXT_KEY
from broadsheet.warehouse.layout import Warehouse


def read_articles_with_content(warehouse: Warehouse) -> DataFrame:
    """Return the intermediate articles with their current `content`."""
    return warehouse.int_articles.read().join(
        warehouse.article_texts.read().drop("load_month"), TEXT_KEY
    )


def read_articles_with_ids(warehouse: Warehouse) -> DataFrame:
    """Return the article dimension with `author_id`."""
    return warehouse.dim_article.read().join(_read_author_ids(warehouse), "author_key")


def read_activity_with_ids(warehouse: Warehouse) -> DataFrame:
    """Return the activity fact table with `article_id` and `author_id`."""
    article_ids_df = warehouse.dim_article.read().select("article_key", "article_id")
    return (
        warehouse.fact_activity.read()
        .join(article_ids_df, "article_key")
        .join(_read_author_ids(warehouse), "author_key")
    )


def read_delete_states(warehouse: Warehouse) -> DataFrame:
    """Return each article's delete state from the dimension, along with its activity row's delete flag."""
    activity_df = warehouse.fact_activity.read().selectExpr(
        "article_key", "is_deleted AS activity_is_deleted"
    )
    states_df = warehouse.dim_article.read().join(activity_df, "article_key")
    return states_df.select(
        "article_id", "is_deleted", "deleted_at", "activity_is_deleted", "hard_deleted"
    )


def _read_author_ids(warehouse: Warehouse) -> DataFrame:
    return warehouse.dim_author.read().select("author_key", "author_id")
