"""Replay archived feed runs in order, each using the watermark set by earlier runs.

Each run depends on its predecessors, but no task processes them sequentially. Instead, each run's
outcome is precomputed for all possible watermarks. Each run is then linked to the next run that would
load if it did. Traversing these links from the initial watermark gives the runs that actually load.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.feed.quality import exceeds_failure_rate, with_quality_flags
from broadsheet.feed.stories import RUN_ORDER, extract_new_stories
from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.graph import traverse_chain
from broadsheet.operators.ranges import min_over_covering_ranges
from broadsheet.operators.windows import (
    SplitWindow,
    lag_scan,
    row_number,
    running_max,
    running_sum,
)
from broadsheet.session import run_concurrently
from broadsheet.sources.scratch import materialize, materialize_with_metrics

# Timestamps are epoch microseconds here, so the int64 limits can act as sentinels for unbounded ranges.
_EARLIEST, _LATEST = -(2**63), 2**63 - 1


def replay_runs(pages: DataFrame, since: datetime) -> DataFrame:
    """Return each run's watermarks before and after, new and failed story counts, and outcome.

    Runs are ordered by latest scrape time, then by id. A loaded run advances the watermark to its own
    timestamp. An empty or aborted run leaves it unchanged, so the next run has a longer lookback.
    """
    initial_watermark = F.unix_micros(timestamp_literal(since))
    ranges, (runs, metrics) = run_concurrently(
        pages.sparkSession,
        lambda: materialize(_build_watermark_ranges(pages)),
        lambda: materialize_with_metrics(_number_runs(pages), count=F.count("*")),
    )
    loaded = _find_loaded_run_numbers(
        runs,
        ranges.where(_run_outcome() == "loaded").join(runs, "run_id"),
        initial_watermark,
        metrics["count"],
    )
    flagged_runs = materialize(
        runs.join(loaded.withColumn("is_loaded", F.lit(True)), "turn", "left")
    )
    with_watermarks = (
        SplitWindow.over(flagged_runs, [], ["turn"])
        .with_columns(after=running_max(F.when(F.col("is_loaded"), F.col("time"))))
        .with_columns(before=lag_scan(F.col("after")))
        .rows()
        .withColumns(
            {name: F.coalesce(name, initial_watermark) for name in ("before", "after")}
        )
    )
    join_condition = (F.col("span_of") == F.col("run_id")) & _range_contains(
        F.col("before")
    )
    return (
        with_watermarks.join(
            ranges.withColumnRenamed("run_id", "span_of"), join_condition, "left"
        )
        .fillna(0, ["total", "failed"])
        .select(
            "run_id",
            F.timestamp_micros("before").alias("since"),
            "total",
            "failed",
            _run_outcome().alias("outcome"),
            F.timestamp_micros("after").alias("watermark_after"),
        )
    )


def _build_watermark_ranges(pages: DataFrame) -> DataFrame:
    """Count new and failed stories per run and watermark range (`above`, `up_to`]. None are new past the last range."""
    # The page limit bounds the partition size of both per-run windows.
    cumulative_window = (
        Window.partitionBy("run_id")
        .orderBy(*RUN_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_watermark = F.coalesce(
        F.unix_micros(F.min("published_at").over(cumulative_window)), F.lit(_LATEST)
    )
    stories = with_quality_flags(extract_new_stories(pages, since=None)).withColumn(
        "up_to", max_watermark
    )
    counts_by_bound = stories.groupBy("run_id", "up_to").agg(
        F.count("*").alias("total"), F.count_if(~F.col("dq_ok")).alias("failed")
    )
    descending_window = Window.partitionBy("run_id").orderBy(F.desc("up_to"))
    return counts_by_bound.withColumns(
        {
            "above": F.coalesce(
                F.lead("up_to").over(descending_window), F.lit(_EARLIEST)
            ),
            "total": F.sum("total").over(descending_window),
            "failed": F.sum("failed").over(descending_window),
        }
    )


def _number_runs(pages: DataFrame) -> DataFrame:
    runs = pages.groupBy("run_id").agg(F.unix_micros(F.max("scraped_at")).alias("time"))
    return (
        SplitWindow.over(runs, [], ["time", "run_id"])
        .with_columns(turn=row_number())
        .rows()
    )


def _find_loaded_run_numbers(
    runs: DataFrame,
    loadable_ranges: DataFrame,
    initial_watermark: Column,
    run_count: int,
) -> DataFrame:
    """Return the run number (`turn`) of every run that loads. Number 0 represents the initial watermark."""
    initial_ranges = loadable_ranges.where(
        _range_contains(initial_watermark)
    ).selectExpr("0L AS start", "1L AS end", "turn AS value")
    predecessor_ranges = _find_prior_runs_in_range(runs, loadable_ranges).unionByName(
        initial_ranges
    )
    run_numbers = runs.sparkSession.range(run_count + 1).toDF("point")
    links = min_over_covering_ranges(
        run_numbers, predecessor_ranges, run_count + 1
    ).selectExpr("point AS node", "value AS next")
    return traverse_chain(links, F.col("node") == 0).selectExpr("node AS turn")


def _find_prior_runs_in_range(runs: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each watermark range of run number `value`, find the earlier runs [`start`, `end`) timestamped within it.

    Range bounds and runs are sorted together to count the runs at or before each bound.
    """
    bounds = ranges.selectExpr(
        "explode(array(above, up_to)) AS time", "1 AS is_bound", "turn", "up_to"
    )
    timeline = materialize(
        bounds.unionByName(
            runs.selectExpr("time", "0 AS is_bound", "turn", "time AS up_to")
        )
    )
    running_counts = SplitWindow.over(timeline, [], timeline.columns).with_columns(
        runs=running_sum(1 - F.col("is_bound"))
    )
    return (
        running_counts.rows()
        .where("is_bound = 1")
        .groupBy("turn", "up_to")
        .agg(
            (F.min("runs") + 1).alias("start"),
            F.least(F.max("runs") + 1, "turn").alias("end"),
        )
        .selectExpr("start", "end", "turn AS value")
    )


def _range_contains(watermark: Column) -> Column:
    return (F.col("above") < watermark) & (watermark <= F.col("up_to"))


def _run_outcome() -> Column:
    total, failed = F.col("total"), F.col("failed")
    return first_matching_label(
        {"empty": total == 0, "aborted": exceeds_failure_rate(failed, total)},
        otherwise="loaded",
    )
