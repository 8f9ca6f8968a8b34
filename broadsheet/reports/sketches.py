"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import device_class
from broadsheet.operators.windows import SplitWindow, row_number
from broadsheet.sources.scratch import materialize

# 2^14 registers or samples per sketch give a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

DAILY_SKETCH_SCHEMA = (
    "read_date DATE, category STRING, total_reads BIGINT, readers BINARY"
)


def build_daily_reader_sketches(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of readers per day and category, to be stored and merged later."""
    grouped = _readers_by_category(reads, articles).groupBy("read_date", "category")
    return grouped.agg(
        F.count("*").alias("total_reads"),
        F.hll_sketch_agg("reader", SKETCH_BITS).alias("readers"),
    )


def estimate_readers_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into daily, monthly and all-time read counts and approximate distinct readers per category."""
    periods = daily_sketches.selectExpr(
        "stack(3, 'day', read_date, 'month', trunc(read_date, 'month'), 'all', NULL) AS (grain, period_start)",
        "*",
    )
    return periods.groupBy("grain", "period_start", "category").agg(
        F.sum("total_reads").alias("total_reads"),
        F.hll_sketch_estimate(F.hll_union_agg("readers")).alias("approx_readers"),
    )


def estimate_audience_overlap(reads: DataFrame, articles: DataFrame) -> DataFrame:
    """Estimate the size of the reader intersection and union for each pair of categories.

    Joins one theta sketch per category instead of individual readers, so each output row needs only one pairing.
    """
    categorised = _readers_by_category(reads, articles).where(
        F.col("category").isNotNull()
    )
    # Pre-aggregate by day so that no single task merges a partial sketch from every input partition.
    daily_sketches = categorised.groupBy("category", "read_date").agg(
        F.theta_sketch_agg("reader", SKETCH_BITS).alias("sketch")
    )
    sketches = materialize(
        daily_sketches.groupBy("category").agg(
            F.theta_union_agg("sketch", SKETCH_BITS).alias("sketch")
        )
    )
    numbered = (
        SplitWindow.over(sketches, [], ["category"])
        .with_columns(number=row_number())
        .rows()
    )
    left = numbered.selectExpr("number", "category AS category_a", "sketch AS a")
    right = numbered.where("number > 1").selectExpr(
        "explode(sequence(1, number - 1)) AS number",
        "category AS category_b",
        "sketch AS b",
    )
    return left.join(right, "number").select(
        "category_a",
        "category_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("approx_shared"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias(
            "approx_combined"
        ),
    )


def estimate_duration_quantiles(
    reads: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate read duration percentiles per month and device class."""
    month = F.trunc("read_date", "month")
    device = device_class(F.col("device_type"))
    quantiles = F.percentile_approx(
        "read_duration_sec",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        reads.where(F.col("read_duration_sec").isNotNull())
        .groupBy(month.alias("read_month"), device.alias("device_class"))
        .agg(
            F.count("*").alias("timed_reads"),
            *[
                quantiles[index].alias(f"p{percentile}_sec")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def _readers_by_category(reads: DataFrame, articles: DataFrame) -> DataFrame:
    categories = articles.select(F.col("id").alias("article_id"), "category")
    # Hash reader IDs because sketches ignore empty strings and integers are cheaper to shuffle.
    readers = reads.where(F.col("reader_id").isNotNull()).withColumn(
        "reader", F.xxhash64("reader_id")
    )
    return readers.join(categories, "article_id")
