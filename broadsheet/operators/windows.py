"""Window operations for skewed data, where one group may be too large for a single task.

`Window.partitionBy(reader)` sends all rows of a shared account or a bot to one task. A
`SplitWindow` returns the same results, but splits large groups into consecutive slices, evaluates
the window within each slice, and carries one value per slice across the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BOUNDARIES_PER_PARTITION = 8
MAX_BOUNDARIES = 65_535


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit in each input partition before the shuffle, so skewed groups stay small.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_num).where(F.col("place") <= limit)


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed slice by slice.

    Attributes:
        value: The input expression, evaluated for each row.
        within: Computes the local result within a slice.
        summary: Aggregates a slice to a single value, given the input expression and the sort key.
        across: Computes the value carried into a slice from the summaries of the group's other slices.
        combine: Combines the outputs of `within` and `across` into the final result.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_scan(value: Column) -> WindowScan:
    """Return a scan for the value in the group's previous row, like `lag`."""
    return _offset_scan(value, F.lag, F.max_by)


def lead_scan(value: Column) -> WindowScan:
    """Return a scan for the value in the group's next row, like `lead`."""
    return _offset_scan(value, F.lead, F.min_by)


def running_sum(value: Column) -> WindowScan:
    """Return a scan for the cumulative sum, including the current row. `value` must not be null."""
    return _cumulative_scan(
        value, F.sum, lambda local, carry: local + F.coalesce(carry, F.lit(0))
    )


def running_max(value: Column) -> WindowScan:
    """Return a scan for the cumulative maximum, including the current row and ignoring nulls."""
    return _cumulative_scan(value, F.max, F.greatest)


def running_min(value: Column) -> WindowScan:
    """Return a scan for the cumulative minimum, including the current row and ignoring nulls."""
    return _cumulative_scan(value, F.min, F.least)


def row_number() -> WindowScan:
    """Return a scan for the 1-based row number within each group."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class SplitWindow:
    """Ordered groups of rows, split into slices of similar size. Create one with `SplitWindow.over`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SplitWindow":
        """Partition by `keys`, if any, and sort ascending by `order`, which must be unique within a group.

        Slice boundaries are the rows with the smallest hashes. This deterministic sample splits groups
        in proportion to their size and leaves most unsplit. There are at most `MAX_BOUNDARIES`, which
        bounds the size of every broadcast. `df` is shuffled only once but scanned several times, starting
        with this call, so pass a materialized table rather than an expensive query.
        """
        if not keys:
            # Always 0. A literal would be constant-folded, turning the joins into nested loop joins.
            df = df.withColumn("_all", F.hash(*order).bitwiseAND(0))
            keys = ["_all"]
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_boundaries = min(
            BOUNDARIES_PER_PARTITION * num_partitions - 1, MAX_BOUNDARIES
        )
        boundaries = _sample_boundaries(df, keys, order, num_boundaries)
        sliced = _assign_slices(
            _left_join_null_safe(df, boundaries, keys), F.struct(*order), num_boundaries
        )
        return cls(
            sliced.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts"),
            keys,
            order,
        )

    def with_columns(self, **scans: WindowScan) -> "SplitWindow":
        """Add one column per scan. Chained calls can use these columns, and reshuffle only split groups."""
        slice_keys = [*self.keys, "_slice"]
        sort_key = F.struct(*self.order)
        # Partitioning by `_is_cut` lets Spark push a chained call's filter below this window.
        slice_window = Window.partitionBy(*slice_keys, "_is_cut").orderBy(*self.order)
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_cols = {name: f"_carried_{name}" for name in scans}
        carry_df = (
            self.sliced.where("_is_cut")
            .groupBy(*slice_keys)
            .agg(
                *[
                    scan.summary(scan.value, sort_key).alias(carry_cols[name])
                    for name, scan in scans.items()
                ]
            )
            .withColumns(
                {
                    carry_cols[name]: scan.across(F.col(carry_cols[name]), group_window)
                    for name, scan in scans.items()
                }
            )
        )
        local_df = self.sliced.withColumns(
            {
                name: scan.within(scan.value, slice_window)
                for name, scan in scans.items()
            }
        )
        combined_df = _left_join_null_safe(local_df, carry_df, slice_keys).withColumns(
            {
                name: scan.combine(F.col(name), F.col(carry_cols[name]))
                for name, scan in scans.items()
            }
        )
        return SplitWindow(
            combined_df.drop(*carry_cols.values()), self.keys, self.order
        )

    def aggregate(self, group_cols: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by the window keys and `group_cols`. Unsplit groups need no additional shuffle."""
        unsplit_df = (
            self.sliced.where(~F.col("_is_cut"))
            .groupBy(*self.keys, "_slice", "_is_cut", *group_cols)
            .agg(*aggregates)
        )
        split_df = (
            self.sliced.where("_is_cut")
            .groupBy(*self.keys, *group_cols)
            .agg(*aggregates)
        )
        return unsplit_df.drop("_slice", "_is_cut").unionByName(split_df).drop("_all")

    def rows(self) -> DataFrame:
        """Return the original rows with the added scan columns."""
        return self.sliced.drop("_all", "_slice", "_is_cut")


def _sample_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], num_boundaries: int
) -> DataFrame:
    """Return the sorted slice boundaries (`_cuts`) of each group with more than one sampled row."""
    # Pre-filter by hash; otherwise every input partition would send `num_boundaries` rows to a single task.
    sample_fraction = min(1.0, 2 * num_boundaries / max(df.count(), 1))
    return (
        df.select(*keys, *order, F.xxhash64(*keys, *order).alias("_hash"))
        .where(F.col("_hash") <= (2 * sample_fraction - 1) * 2.0**63)
        .orderBy("_hash", *keys, *order)
        .limit(num_boundaries)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("_cuts"))
        .where(F.size("_cuts") > 1)
    )


def _assign_slices(df: DataFrame, sort_key: Column, num_boundaries: int) -> DataFrame:
    """Add `_slice`, the number of sorted boundaries in `_cuts` at or before `sort_key`, using binary search."""
    df = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range(num_boundaries.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate_slice - 1) <= sort_key
        df = df.withColumn(
            "_slice",
            F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
        )
    # The generator acts as an optimiser barrier. Without it, Catalyst would trace a join key by
    # inlining each step into the next, which takes exponential time.
    return df.withColumn("_slice", F.explode(F.array("_slice")))


def _offset_scan(
    value: Column, offset_fn: Callable[..., Column], summary_fn: Callable[..., Column]
) -> WindowScan:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_fn(column).over(window)

    # Wrap the value in a struct to distinguish a null in the adjacent row from a missing adjacent row.
    wrapped = F.struct(value.alias("value"))
    return WindowScan(
        wrapped,
        apply_offset,
        summary_fn,
        apply_offset,
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _cumulative_scan(
    value: Column, agg_fn: Callable[..., Column], combine_fn: Callable[..., Column]
) -> WindowScan:
    return WindowScan(
        value,
        within=lambda column, window: agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda column, _sort_key: agg_fn(column),
        across=lambda column, window: agg_fn(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=combine_fn,
    )


def _left_join_null_safe(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on null-safe keys, broadcasting `small_df`, which has at most 2 * `MAX_BOUNDARIES` rows."""
    key_aliases = {key: f"_key_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)), conditions, "left"
    ).drop(*key_aliases.values())
