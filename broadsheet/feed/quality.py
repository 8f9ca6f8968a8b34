"""Data quality checks for feed stories: per-story flags, a per-run quality gate, and report tables."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.feed.pages import with_scrape_date
from broadsheet.functions.labels import OTHER_CATEGORY, first_matching_label
from broadsheet.functions.measures import rounded_ratio
from broadsheet.functions.times import date_key, utc_date
from broadsheet.operators.joins import broadcast_if_small, skew_aware_join
from broadsheet.operators.merge import last_per_key, replace_by_key
from broadsheet.sources.tables import Partition
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.merging import (
    merge_partitions,
    find_partitions_with_keys,
    replace_where,
)

MAX_FAILURE_RATE = Fraction(1, 5)

# A story missing any of these fields fails validation. The other flags are informational.
REQUIRED_FIELDS = ("title", "content", "published_at", "author_id")

# Maps each flag to its count column in the summaries.
FLAG_COUNTS = {
    "dq_missing_title": "missing_title",
    "dq_missing_content": "missing_content",
    "dq_missing_published_at": "missing_published_at",
    "dq_missing_author_id": "missing_author",
    "dq_missing_category": "missing_category",
    "dq_future_published_at": "future_published",
    "dq_is_deleted": "already_deleted",
}
FLAGS = (*FLAG_COUNTS, "dq_ok")


def with_quality_flags(stories: DataFrame) -> DataFrame:
    """Add the seven quality flags and the overall `dq_ok` result to flattened stories. All are non-null."""
    missing_flags = {
        f"dq_missing_{field}": F.col(field).isNull() for field in REQUIRED_FIELDS
    }
    return stories.withColumns(
        {
            **missing_flags,
            "dq_missing_category": F.col("category") == OTHER_CATEGORY,
            "dq_future_published_at": (
                F.col("published_at") > F.col("scraped_at")
            ).eqNullSafe(True),
            "dq_is_deleted": F.col("deleted_at").isNotNull(),
            "dq_ok": ~F.greatest(*missing_flags.values()),
        }
    )


def exceeds_failure_rate(
    failed: Column, total: Column, threshold: Fraction = MAX_FAILURE_RATE
) -> Column:
    """Check whether the failure rate is strictly above the threshold, using exact integer arithmetic."""
    return failed * threshold.denominator > total * threshold.numerator


def apply_quality_gate(
    stories: DataFrame, threshold: Fraction = MAX_FAILURE_RATE
) -> DataFrame:
    """Add quality flags, the run-level `aborted` flag and any rejection `reason` to each run's new stories."""
    flagged = with_quality_flags(stories)
    aborted = exceeds_failure_rate(F.count_if(~F.col("dq_ok")), F.count("*"), threshold)
    reasons = {
        f"missing_{field}": F.col(field).isNull() for field in (*REQUIRED_FIELDS, "id")
    }
    run_statuses = broadcast_if_small(
        flagged.groupBy("run_id").agg(aborted.alias("aborted"))
    )
    joined = skew_aware_join(flagged, run_statuses, ["run_id"])
    return with_scrape_date(
        joined.withColumn(
            "reason", first_matching_label({**reasons, "run_aborted": F.col("aborted")})
        )
    )


def summarize_runs(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Add story counts and the quality gate result to `runs` (one row per run). A run without stories passes.

    `without_id` counts only stories that passed, since the rest are counted under `failed`.
    `last_scraped_at` is the latest scrape time of the run's new stories, or null if it has none.
    """
    stories = runs.select("run_id").unionByName(validated, allowMissingColumns=True)
    summary = stories.groupBy("run_id").agg(
        F.count("dq_ok").alias("total"),
        F.count_if("dq_ok").alias("passed"),
        F.count_if(~F.col("dq_ok")).alias("failed"),
        *[F.count_if(flag).alias(name) for flag, name in FLAG_COUNTS.items()],
        F.count_if(F.col("reason") == "missing_id").alias("without_id"),
        F.count_if(F.col("dq_ok") & F.col("reason").isNull()).alias("loaded"),
        (F.count_if("aborted") > 0).alias("aborted"),
        F.max("scraped_at").alias("last_scraped_at"),
    )
    failure_rate = F.coalesce(F.try_divide("failed", "total"), F.lit(0.0))
    return runs.join(summary, "run_id").withColumn("failure_rate", failure_rate)


def summarize_days(report: DataFrame) -> DataFrame:
    """Count scraped, passed and failed stories per UTC date, with per-flag counts and the failure rate."""
    daily_counts = report.groupBy(
        utc_date(F.col("scraped_at")).alias("scrape_date")
    ).agg(
        F.count("*").alias("total_scraped"),
        F.count_if("dq_ok").alias("total_passed"),
        F.count_if(~F.col("dq_ok")).alias("total_failed"),
        *[F.count_if(flag).alias(name) for flag, name in FLAG_COUNTS.items()],
    )
    return daily_counts.withColumn(
        "failure_rate",
        rounded_ratio(F.col("total_failed"), F.col("total_scraped"), 5, 4),
    )


def merge_quality_report(
    warehouse: Warehouse, flagged: DataFrame, date_keys: list[Partition] | None = None
) -> None:
    """Upsert quality flags by article and scrape time, breaking ties by the highest run id."""
    merge_key = ["article_id", "scraped_at"]
    article_flags = flagged.where(F.col("id").isNotNull()).withColumnRenamed(
        "id", "article_id"
    )
    latest = last_per_key(
        article_flags.select(*merge_key, "run_id", *FLAGS), merge_key, ["run_id"]
    )
    merge_partitions(
        warehouse.dq_report, with_scrape_date(latest), merge_key, FLAGS, date_keys
    )


def refresh_quality_mart(
    warehouse: Warehouse, date_keys: list[Partition] | None = None
) -> None:
    """Recompute the daily quality mart from the stored report for `date_keys`, or for all dates if None."""
    should_refresh = (
        F.lit(True)
        if date_keys is None
        else date_key(F.col("scrape_date")).isin(*date_keys)
    )
    replace_where(
        warehouse.mart_dq_daily,
        should_refresh,
        summarize_days(warehouse.dq_report.read(date_keys)),
    )


def quarantine_stories(
    warehouse: Warehouse, validated: DataFrame, date_keys: list[Partition] | None = None
) -> None:
    """Quarantine rejected stories with their reasons, replacing any existing rows for the same runs."""
    quarantine = warehouse.rejected_stories
    run_ids = validated.select("run_id").distinct()
    partitions = find_partitions_with_keys(quarantine, run_ids, ["run_id"], date_keys)
    rejected = validated.where(F.col("reason").isNotNull())
    quarantine.replace_partitions(
        partitions,
        replace_by_key(quarantine.read(partitions), run_ids, rejected, ["run_id"]),
    )
