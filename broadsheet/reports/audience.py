"""Reader activity, retention and session reports. Includes all reads with a reader ID, even for unknown readers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.times import elapsed_micros
from broadsheet.operators.windows import SplitWindow, lag_scan, running_max
from broadsheet.warehouse.calendar import in_calendar

SESSION_GAP = timedelta(minutes=30)


def is_same_session(
    previous_read_at: Column, read_at: Column, gap: timedelta = SESSION_GAP
) -> Column:
    """Return whether two consecutive read timestamps are at most `gap` apart."""
    return elapsed_micros(previous_read_at, read_at) <= gap // timedelta(microseconds=1)


def active_readers(
    reads: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Return exact distinct reader counts over trailing windows (in days) for each date with reads.

    A reader is counted via their latest active date, until their next one. Readers are pre-aggregated by
    date and days until the next read, so only a small number of rows are exploded across dates.
    """
    reader_days = (
        reads.where(F.col("reader_id").isNotNull())
        .select("reader_id", "read_date")
        .distinct()
    )
    next_date = F.lead("read_date").over(
        Window.partitionBy("reader_id").orderBy("read_date")
    )
    gaps = reader_days.withColumn(
        "wait", F.least(F.datediff(next_date, "read_date"), F.lit(max(window_sizes)))
    )
    exploded = (
        gaps.groupBy("read_date", "wait")
        .count()
        .withColumn("days_ago", F.expr("explode(sequence(0, wait - 1))"))
    )
    reader_counts = [
        F.sum(F.when(F.col("days_ago") < days, F.col("count"))).alias(
            f"readers_{days}d"
        )
        for days in window_sizes
    ]
    by_date = exploded.groupBy(F.date_add("read_date", "days_ago").alias("read_date"))
    return (
        by_date.agg(*reader_counts, F.min("days_ago").alias("quiet_days"))
        .where("quiet_days = 0")
        .drop("quiet_days")
    )


def compute_weekly_retention(reads: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week (starting Monday) of each reader's first read."""
    valid_reads = reads.where(
        F.col("reader_id").isNotNull() & in_calendar(F.col("read_date"))
    )
    # collect_set is bounded per reader by the calendar's 1,045 weeks.
    reader_weeks = valid_reads.groupBy("reader_id").agg(
        F.collect_set(F.trunc("read_date", "week")).alias("weeks")
    )
    cohort_activity = (
        reader_weeks.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_readers"))
    )
    cohorts = cohort_activity.withColumn(
        "cohort_size", F.max("active_readers").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_readers") / F.col("cohort_size")
    )


def sessionize_reads(reads: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each reader's reads into sessions, starting a new one after more than `gap` of inactivity."""
    read_at = F.col("read_at")
    is_session_start = ~is_same_session(
        F.col("previous_read_at"), read_at, gap
    ).eqNullSafe(True)
    sessionized = (
        SplitWindow.over(
            reads.where(F.col("reader_id").isNotNull()),
            ["reader_id"],
            ["read_at", "impression_id"],
        )
        .with_columns(previous_read_at=lag_scan(read_at))
        .with_columns(session_start=running_max(F.when(is_session_start, read_at)))
    )
    return sessionized.aggregate(
        ["session_start"],
        F.max(read_at).alias("session_end"),
        F.count("*").alias("total_reads"),
        F.count_distinct("article_id").alias("unique_articles"),
        F.count_if("is_completed").alias("completed_reads"),
        F.coalesce(F.sum("read_duration_sec"), F.lit(0)).alias("total_duration_sec"),
    )
