"""Reconciliation checks for row counts, read totals and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import local_date, utc_date
from broadsheet.operators.joins import sum_tables_by_key, union_all
from broadsheet.operators.merge import update_from
from broadsheet.warehouse.calendar import in_calendar
from broadsheet.warehouse.star import Star


def row_counts(star: Star) -> DataFrame:
    """Return row counts for the main dimensions and both fact tables."""
    tables = {
        "dim_author": star.authors,
        "dim_article": star.articles,
        "fact_article_activity": star.activity,
        "fact_article_impression": star.reads(),
    }
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def reconcile_reads_with_facts(reads: DataFrame, star: Star) -> DataFrame:
    """Count source, fact and rejected reads per date, along with fact rows that have an author or date mismatch."""
    read_date = F.col("read_date")
    read_at = F.col("read_at")
    mismatch_checks = {
        "other_author_reads": F.col("author_key") != F.col("article_author_key"),
        "off_local_date_reads": read_date != local_date(read_at),
        "off_utc_date_reads": read_date != utc_date(read_at),
    }
    facts = star.reads("article").select(
        read_date,
        F.lit(1).alias("fact_reads"),
        *[check.cast("int").alias(name) for name, check in mismatch_checks.items()]
    )
    daily_counts = sum_tables_by_key(
        [reads.select(read_date, F.lit(1).alias("source_reads")), facts], ["read_date"]
    )
    rejected_reads = (F.col("source_reads") - F.col("fact_reads")).alias(
        "rejected_reads"
    )
    return daily_counts.select(
        read_date, "source_reads", "fact_reads", rejected_reads, *mismatch_checks
    )


def find_category_drift(star: Star, articles: DataFrame) -> DataFrame:
    """Find the dates and categories whose read counts would change if restated with the categories in `articles`."""
    reads_in_calendar = star.reads("article").where(in_calendar(F.col("read_date")))
    counts = reads_in_calendar.groupBy(
        "read_date", "article_id", F.col("category").alias("stored")
    ).count()
    categories = articles.selectExpr("id AS article_id", "category AS restated")
    restated = update_from(
        counts.withColumn("restated", F.col("stored")), categories, ["article_id"]
    )
    unpivoted = restated.selectExpr(
        "read_date",
        "stack(2, stored, count, 0L, restated, 0L, count) AS (category, stored_reads, restated_reads)",
    )
    totals = sum_tables_by_key([unpivoted], ["read_date", "category"])
    return totals.withColumn(
        "drift", F.col("restated_reads") - F.col("stored_reads")
    ).where("drift != 0")


def reconcile_deletes_with_snapshots(
    delete_log: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return a reconciliation status for each article that is in the delete log or was removed between snapshots."""
    snapshots = [
        before.selectExpr("id", "true AS was_there"),
        after.selectExpr("id", "true AS is_there"),
    ]
    combined = union_all([delete_log, *snapshots])
    in_log, in_prior, in_current = (
        F.count(name) > 0 for name in ("deleted_at", "was_there", "is_there")
    )
    status = first_matching_label(
        {
            "reinserted": in_log & in_current,
            "confirmed": in_log & in_prior,
            "never_seen": in_log,
            "unlogged": in_prior & ~in_current,
        }
    )
    article_statuses = combined.groupBy("id").agg(
        status.alias("status"),
        F.count("deleted_at").alias("log_entries"),
        F.max("deleted_at").alias("last_deleted_at"),
    )
    return article_statuses.where(F.col("status").isNotNull())
