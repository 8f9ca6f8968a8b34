"""Entry points that apply delete rules by comparing the prior and current source snapshots in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.deletes import (
    log_deleted_articles,
    get_orphaned_articles,
    apply_deletes_to_reads,
)
from broadsheet.sources.files import EditableSource, FileSource, open_prior_snapshot
from broadsheet.sources.schemas import IMPRESSION_LOG_SCHEMA
from broadsheet.sources.scratch import new_scratch_folder
from broadsheet.sources.tables import Table
from broadsheet.timeline import CURRENT_SNAPSHOT_AT


def capture_article_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add hard-deleted articles to the delete log and return it, with `captured` marking the new entries."""
    source = EditableSource(
        FileSource(spark, data_dir), new_scratch_folder(spark, "source")
    )
    delete_log = source.read("article_deleted")
    log_deleted_articles(
        open_prior_snapshot(spark, data_dir), source, CURRENT_SNAPSHOT_AT
    )
    existing = delete_log.withColumn("captured", F.lit(False))
    return (
        source.read("article_deleted")
        .join(existing, ["id", "deleted_at"], "left")
        .fillna({"captured": True})
    )


def apply_delete_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ON DELETE rules to the raw reads and prior articles, write both and return the cleaned reads."""
    before = open_prior_snapshot(spark, data_dir)
    after = FileSource(spark, data_dir)
    output_dir = new_scratch_folder(spark, "source")
    EditableSource(before, output_dir).put(
        "articles", get_orphaned_articles(before, after)
    )
    flags = ("reader_cleared", "author_cleared")
    schema = ", ".join([IMPRESSION_LOG_SCHEMA, *[f"{flag} BOOLEAN" for flag in flags]])
    reads_table = Table(spark, f"{output_dir}/cleaned_impressions", schema)
    reads_table.overwrite(
        apply_deletes_to_reads(after.read("raw_impressions"), before, after)
    )
    return reads_table.read().select(
        "row_id", "impression_id", "article_id", "reader_id", "author_id", *flags
    )
