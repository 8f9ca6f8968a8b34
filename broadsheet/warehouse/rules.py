"""Columns that an upsert updates on existing rows. All other columns keep their originally inserted values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadRules:
    """The update columns for each keyed table, and options for loading articles into the star schema.

    Attributes:
        null_content_as_empty: Whether null article content is stored as an empty string.
        star_from_intermediate: If true, load the star schema from the merged intermediate rows, which
            preserve an article's original author and creation time. Otherwise, use the extracted batch.
    """

    int_articles: tuple[str, ...]
    int_impressions: tuple[str, ...]
    dim_author: tuple[str, ...]
    dim_reader: tuple[str, ...]
    dim_article: tuple[str, ...]
    null_content_as_empty: bool
    star_from_intermediate: bool


_DELETE_STATE_COLUMNS = ("deleted_at", "is_deleted")
_CONTENT_COLUMNS = ("content_hash", "content_length", "word_count")
_PUBLICATION_COLUMNS = ("published_at", "is_published", "days_to_publish")

HOURLY_RULES = LoadRules(
    int_articles=(
        "title",
        "category",
        "updated_at",
        *_CONTENT_COLUMNS,
        *_PUBLICATION_COLUMNS,
        *_DELETE_STATE_COLUMNS,
    ),
    int_impressions=("device_type", "device_class"),
    dim_author=(
        "author_name",
        "author_age",
        "age_group",
        "follower_count",
        "follower_tier",
        "is_verified",
    ),
    dim_reader=(
        "reader_age",
        "age_group",
        "membership_type",
        "preferred_device",
        "device_class",
    ),
    dim_article=(
        "title",
        "category",
        "word_count",
        "days_to_publish",
        *_DELETE_STATE_COLUMNS,
        "hard_deleted",
    ),
    null_content_as_empty=True,
    star_from_intermediate=True,
)

# Backfilling an already populated warehouse updates as few columns as possible.
BACKFILL_RULES = LoadRules(
    int_articles=("updated_at", *_DELETE_STATE_COLUMNS),
    int_impressions=(),
    dim_author=("author_name", "follower_count", "follower_tier"),
    dim_reader=("reader_age", "membership_type"),
    dim_article=("title", "category", *_DELETE_STATE_COLUMNS, "hard_deleted"),
    null_content_as_empty=False,
    star_from_intermediate=False,
)
