"""Audits for duplicate, missed and pending rows in watermark-based extraction."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import elapsed_seconds, in_period, timestamp_literal
from broadsheet.operators.joins import union_all
from broadsheet.operators.merge import first_per_key
from broadsheet.operators.windows import SplitWindow, lag_scan
from broadsheet.sources.base import Source
from broadsheet.sources.schemas import CHANGE_TIME_COLUMNS
from broadsheet.sources.scratch import materialize

# Article columns used for change detection. `updated_at` is excluded because it only records when a change happened.
COMPARED_COLUMNS = (
    "title",
    "content",
    "category",
    "slug",
    "published_at",
    "author_id",
    "created_at",
    "deleted_at",
)


def summarize_batches(raw_log: DataFrame, key: str) -> DataFrame:
    """Count the total rows, distinct keys, and first and repeat occurrences of a key in each raw log batch."""
    key_counts = raw_log.groupBy(key, "batch_id").agg(
        F.count("*").alias("rows"),
        F.min("row_id").alias("row_id"),
        F.max("extracted_at").alias("extracted_at"),
    )
    first_seen = raw_log.groupBy(key).agg(
        F.min_by("batch_id", "row_id").alias("batch_id"), F.lit(True).alias("is_debut")
    )
    return (
        union_all([key_counts, first_seen])
        .groupBy("batch_id")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.count("rows").alias("distinct_keys"),
            F.count("is_debut").alias("new_rows"),
            (F.sum("rows") - F.count("is_debut")).alias("repeat_rows"),
            F.max("extracted_at").alias("last_extracted_at"),
        )
    )


def summarize_late_arrivals(raw_log: DataFrame) -> DataFrame:
    """Count the new reads per delivery time that a watermark at the previous delivery would miss or re-extract."""
    read_at = F.col("read_at")
    extracted_at = F.col("extracted_at")
    first_deliveries = first_per_key(
        raw_log.select("impression_id", "row_id", read_at, extracted_at),
        ["impression_id"],
        ["row_id"],
    )
    delivery_times = materialize(
        raw_log.select(extracted_at).where(extracted_at.isNotNull()).distinct()
    )
    window = SplitWindow.over(delivery_times, [], ["extracted_at"])
    watermarks = materialize(
        window.with_columns(watermark=lag_scan(extracted_at)).rows()
    )
    return (
        union_all([watermarks, first_deliveries.join(watermarks, "extracted_at")])
        .groupBy("extracted_at", "watermark")
        .agg(
            F.count("row_id").alias("new_reads"),
            F.count_if(read_at <= F.col("watermark")).alias("missed_reads"),
            F.count_if(read_at > extracted_at).alias("future_reads"),
            (F.count("row_id") - F.count(read_at)).alias("untimed_reads"),
            F.max(elapsed_seconds(read_at, extracted_at)).alias("max_delay_sec"),
        )
    )


def diff_articles(
    before: DataFrame, after: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Diff two article snapshots, flagging as `missed` the changes that extracting [since, until) would not capture."""
    old = before.select("id", F.struct(*COMPARED_COLUMNS).alias("old"))
    new = after.select("id", F.struct(*COMPARED_COLUMNS).alias("new"), "updated_at")
    column_diffs = [
        F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
        for name in COMPARED_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *column_diffs)
    change_type = first_matching_label(
        {
            "inserted": F.col("old").isNull(),
            "removed": F.col("new").isNull(),
            "updated": changed_columns != "",
        }
    )
    return (
        old.join(new, "id", "full")
        .where(change_type.isNotNull())
        .select(
            "id",
            change_type.alias("change_type"),
            F.when(change_type == "updated", changed_columns).alias("changed_columns"),
            (~in_period(F.col("updated_at"), since, until).eqNullSafe(True)).alias(
                "missed"
            ),
        )
    )


def summarize_backlog(
    source: Source, watermarks: Mapping[str, datetime], as_of: datetime
) -> DataFrame:
    """Return each table's watermark and its counts of pending, future-dated and null-timestamp rows at `as_of`."""

    def summarize_table(table: str, watermark: datetime) -> DataFrame:
        change_time = F.col(CHANGE_TIME_COLUMNS[table])
        is_pending = in_period(change_time, watermark, as_of)
        return source.read(table).agg(
            F.lit(table).alias("table_name"),
            timestamp_literal(watermark).alias("watermark"),
            F.count_if(is_pending).alias("waiting_rows"),
            F.min(F.when(is_pending, change_time)).alias("oldest_waiting_at"),
            F.count_if(change_time >= timestamp_literal(as_of)).alias("future_rows"),
            F.count_if(change_time.isNull()).alias("untimed_rows"),
        )

    return union_all(
        summarize_table(table, watermark) for table, watermark in watermarks.items()
    )
