"""Distributed surrogate key generation, in place of a database sequence."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_STRIPES = 16_384


def fill_surrogate_keys(
    rows: DataFrame, key: str, natural_id: str, after: int
) -> DataFrame:
    """Fill null values of `key` with new surrogate keys greater than `after`, preserving existing keys.

    Natural ids are hashed into independently numbered stripes, and stripe `s` allocates the offsets
    `s`, `s + KEY_STRIPES` and so on. Keys depend only on the ids, not on partitioning, so they are
    deterministic across task retries. The sequence may contain a few gaps.
    """
    stripe = F.pmod(F.xxhash64(natural_id), F.lit(KEY_STRIPES))
    null_keys_first = Window.partitionBy(stripe).orderBy(
        F.col(key).isNotNull(), natural_id
    )
    row_index = F.row_number().over(null_keys_first).cast("bigint") - 1
    return rows.withColumn(
        key, F.coalesce(key, row_index * KEY_STRIPES + stripe + (after + 1))
    )


def generate_row_ids(after: int) -> Column:
    """Generate unique ids greater than `after` without a shuffle, for rows that no other table references.

    The ids depend on partitioning, so materialize them before any shuffle or downstream read.
    """
    return F.monotonically_increasing_id() + (after + 1)
