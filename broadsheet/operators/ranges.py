"""Match points to their covering ranges without enumerating every point-range pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import skew_aware_join


def min_over_covering_ranges(
    points: DataFrame, ranges: DataFrame, size: int
) -> DataFrame:
    """For each `point` in [0, size), return the minimum `value` of the ranges [`start`, `end`) covering it, or null.

    Each range is decomposed into aligned power-of-two blocks (dyadic intervals), at most two per level,
    and each point falls in one block per level. This replaces the range join with an equi-join on
    blocks, so the cost is O(rows * log(size)) regardless of how much the ranges overlap.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(size.bit_length())))
    # At each level, the range fully covers blocks [`first`, `last`). Only a block at an odd
    # boundary lacks a sibling to merge with into a block of the next level.
    block_spans = ranges.withColumn("level", levels).selectExpr(
        "value",
        "level",
        "-shiftright(-start, level) AS first",
        "shiftright(end, level) AS last",
    )
    first, last = F.col("first"), F.col("last")
    unpaired_blocks = F.array_compact(
        F.array(F.when(first % 2 == 1, first), F.when(last % 2 == 1, last - 1))
    )
    blocks = (
        block_spans.where(first < last)
        .select("value", "level", F.explode(unpaired_blocks).alias("block"))
        .groupBy("level", "block")
        .agg(F.min("value").alias("value"))
    )
    point_blocks = points.withColumn("level", levels).selectExpr(
        "point", "level", "shiftright(point, level) AS block"
    )
    return (
        skew_aware_join(point_blocks, blocks, ["level", "block"], "left")
        .groupBy("point")
        .agg(F.min("value").alias("value"))
    )
