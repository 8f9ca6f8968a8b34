"""Database ON DELETE semantics for file-based tables.

Deletes are detected by comparing two snapshots, so a row inserted and deleted between them is missed.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import flag_members, skew_aware_join, anti_join
from broadsheet.sources.base import Source, WritableSource


def find_deleted_keys(before: Source, after: Source, table: str, key: str) -> DataFrame:
    """Return the keys present in the `before` snapshot of a table but missing from `after`."""
    return anti_join(before.read(table).select(key), after.read(table), [key])


def cascade_delete(child_df: DataFrame, deleted_keys: DataFrame, key: str) -> DataFrame:
    """ON DELETE CASCADE: drop rows that reference a deleted parent."""
    return skew_aware_join(child_df, deleted_keys, [key], "left_anti")


def set_null_on_delete(
    child_df: DataFrame, deleted_keys: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """ON DELETE SET NULL: null out foreign keys to deleted parents and mark the affected rows in `flag_column`."""
    return flag_members(child_df, deleted_keys, key, flag_column).withColumn(
        key, F.when(~F.col(flag_column), F.col(key))
    )


def log_deleted_articles(
    before: Source, after: WritableSource, as_of: datetime
) -> None:
    """Add a delete log entry with timestamp `as_of` for each article deleted between the snapshots."""
    after.put(
        "article_deleted",
        find_deleted_keys(before, after, "articles", "id").withColumn(
            "deleted_at", timestamp_literal(as_of)
        ),
    )


def apply_deletes_to_reads(
    reads: DataFrame, before: Source, after: Source
) -> DataFrame:
    """Drop reads of deleted articles and null out references to deleted readers and authors."""
    deleted_articles = find_deleted_keys(
        before, after, "articles", "id"
    ).withColumnRenamed("id", "article_id")
    reads = cascade_delete(reads, deleted_articles, "article_id")
    reads = set_null_on_delete(
        reads,
        find_deleted_keys(before, after, "readers", "reader_id"),
        "reader_id",
        "reader_cleared",
    )
    return set_null_on_delete(
        reads,
        find_deleted_keys(before, after, "authors", "author_id"),
        "author_id",
        "author_cleared",
    )


def get_orphaned_articles(before: Source, after: Source) -> DataFrame:
    """Return articles in the `before` snapshot whose author was deleted, with `author_id` set to null."""
    deleted_authors = find_deleted_keys(before, after, "authors", "author_id")
    return (
        set_null_on_delete(
            before.read("articles"), deleted_authors, "author_id", "cleared"
        )
        .where("cleared")
        .drop("cleared")
    )
