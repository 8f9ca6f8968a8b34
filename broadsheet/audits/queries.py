"""Audit queries that run against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.audits import constraints, extraction, reconciliation
from broadsheet.operators.joins import union_all
from broadsheet.sources.files import FileSource, open_prior_snapshot
from broadsheet.timeline import CURRENT_SNAPSHOT_AT, PRIOR_SNAPSHOT_AT
from broadsheet.warehouse.layout import HOURLY_JOB
from broadsheet.warehouse.raw import reads_between
from broadsheet.warehouse.star import VirtualStarSchema
from broadsheet.warehouse.watermarks import HOURLY_TABLES, read_watermarks


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the keys and required columns of the source and raw tables."""
    return constraints.check_source_keys(FileSource(spark, data_dir))


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan foreign keys and dates outside the calendar."""
    return constraints.find_source_orphans(FileSource(spark, data_dir))


def star_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unique and foreign key violations in the `gold_` star schema tables."""
    source = FileSource(spark, data_dir)
    tables = {
        name: source.read(f"gold_{name}")
        for name in ("dim_article", "fact_activity", "fact_impression")
    }
    for role in ("author", "reader"):
        people = source.read("gold_dim_person").where(F.col("role") == role)
        tables[f"dim_{role}"] = people.selectExpr(
            f"person_key AS {role}_key", f"person_id AS {role}_id"
        )
    return constraints.find_key_violations(tables).withColumn(
        "table_name", F.concat(F.lit("gold_"), "table_name")
    )


def raw_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch of the raw article and impression logs."""
    source = FileSource(spark, data_dir)
    return union_all(
        extraction.summarize_batches(source.read(log_table), key).select(
            F.lit(log_table).alias("log_table"), "*"
        )
        for log_table, key in (
            ("raw_articles", "id"),
            ("raw_impressions", "impression_id"),
        )
    )


def late_impression_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving reads in each delivery that an event-time watermark would miss."""
    return extraction.summarize_late_arrivals(
        FileSource(spark, data_dir).read("raw_impressions")
    )


def article_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the prior and current article snapshots and flag the changes that the hourly load misses."""
    before = open_prior_snapshot(spark, data_dir).read("articles")
    after = FileSource(spark, data_dir).read("articles")
    return extraction.diff_articles(
        before, after, PRIOR_SNAPSHOT_AT, CURRENT_SNAPSHOT_AT
    )


def watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the hourly load's watermark and the number of rows pending extraction for each table."""
    source = FileSource(spark, data_dir)
    watermarks = read_watermarks(
        source.read("etl_watermark"), HOURLY_JOB, HOURLY_TABLES
    )
    return extraction.summarize_backlog(source, watermarks, CURRENT_SNAPSHOT_AT)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a full load produces in the main dimensions and both fact tables."""
    return reconciliation.row_counts(VirtualStarSchema(FileSource(spark, data_dir)))


def daily_read_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily read counts between the source and the fact table."""
    source = FileSource(spark, data_dir)
    return reconciliation.reconcile_reads_with_facts(
        source.read("article_impressions"), VirtualStarSchema(source)
    )


def mart_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the stored read counts no longer match the articles' current categories."""
    source = FileSource(spark, data_dir)
    prior_star = VirtualStarSchema(
        open_prior_snapshot(spark, data_dir),
        reads_between(source, None, PRIOR_SNAPSHOT_AT),
    )
    return reconciliation.find_category_drift(prior_star, source.read("articles"))


def delete_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delete log with the articles removed between the prior and current snapshots."""
    source = FileSource(spark, data_dir)
    before = open_prior_snapshot(spark, data_dir).read("articles")
    return reconciliation.reconcile_deletes_with_snapshots(
        source.read("article_deleted"), before, source.read("articles")
    )
