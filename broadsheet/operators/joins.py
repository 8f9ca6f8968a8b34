"""Join helpers shared by the load jobs.

Only `broadcast_if_small` forces a broadcast. Elsewhere, Spark broadcasts a side that it measures to be
small, or shuffles both sides and handles skewed keys through adaptive query execution (AQE).
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.session import get_broadcast_limit

# Per-row overhead in a join's hash table, excluding the column values.
HASHED_ROW_BYTES = 48


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a lookup table of keys and labels if its estimated size is within `get_broadcast_limit`.

    Spark's own threshold is low because it estimates sizes from compressed files. Each dimension above
    that threshold would otherwise require a full shuffle of the fact table.
    """
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    size_bytes = F.sum(
        2 * sum(string_sizes, F.lit(0).cast("bigint"))
        + 8 * len(df.columns)
        + HASHED_ROW_BYTES
    )
    return (
        F.broadcast(df)
        if (df.agg(size_bytes).first()[0] or 0) <= get_broadcast_limit(df.sparkSession)
        else df
    )


def semi_join(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `batch`, which is expected to have unique keys."""
    return df.join(batch.select(*keys), list(keys), "left_semi")


def anti_join(df: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `batch`."""
    return df.join(batch.select(*keys), list(keys), "left_anti")


def filter_referenced(entities: DataFrame, events: DataFrame, key: str) -> DataFrame:
    """Return the entities referenced by any event. Event keys are deduplicated first, as they may be skewed."""
    return semi_join(entities, events.select(key).distinct(), [key])


def skew_aware_join(
    df: DataFrame, derived_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to one that was just grouped or joined on the same keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle. By default Spark
    would reuse the partitioning of `derived_df`, so that side is rebalanced first.
    """
    return df.join(derived_df.hint("rebalance"), list(keys), how)


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` for whether a row's key is in `members`, which must have unique keys."""
    joined = skew_aware_join(
        df, members.select(key, F.lit(True).alias(flag_col)), [key], "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_tables_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column by key across all DataFrames, using 0 where a key has no values.

    Equivalent to a null-safe full outer join of the per-table sums, but needs only one shuffle.
    """
    combined = union_all(dfs)
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name not in keys
    ]
    return combined.groupBy(*keys).agg(*sums)
