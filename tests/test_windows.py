"""Tests that split windows match native window functions without processing a skewed group in a single task."""

import time
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from broadsheet.operators import windows
from broadsheet.operators.windows import SplitWindow
from tests.builders import make_df, get_physical_plan, collect_sorted_rows, settings


@pytest.mark.parametrize("keys", [["name"], []])
@pytest.mark.parametrize("size", [0, 1, 20, 2_000])
def test_split_window_matches_native_window_functions(spark, keys, size):
    rng = Random(size)
    names = ["hot"] * 40 + [None] * 20 + [f"cold{i}" for i in range(60)]
    data = [
        (rng.choice(names), rng.randrange(9), i, rng.choice([None, -4, 1, i]))
        for i in range(size)
    ]
    df = make_df(spark, "name STRING, time INT, tie INT, value INT", data)
    value = F.col("value")
    amount = F.coalesce("value", F.lit(0))
    window = Window.partitionBy(*keys).orderBy("time", "tie")
    function_pairs = {
        "before": (windows.lag_scan(value), F.lag(value)),
        "after": (windows.lead_scan(value), F.lead(value)),
        "total": (windows.running_sum(amount), F.sum(amount)),
        "highest": (windows.running_max(value), F.max(value)),
        "lowest": (windows.running_min(value), F.min(value)),
        "place": (windows.row_number(), F.row_number()),
    }
    split_window = SplitWindow.over(df, keys, ["time", "tie"]).with_columns(
        **{name: pair[0] for name, pair in function_pairs.items()}
    )
    expected_df = df.withColumns(
        {name: pair[1].over(window) for name, pair in function_pairs.items()}
    )
    assert collect_sorted_rows(split_window.rows()) == collect_sorted_rows(expected_df)


def test_skewed_group_with_identical_timestamps_is_split_into_small_slices(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS reader", "0 AS time", "id"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        slice_counts_df = (
            SplitWindow.over(df, ["reader"], ["time", "id"])
            .sliced.groupBy("reader", "_slice")
            .count()
        )
        assert slice_counts_df.agg(F.max("count")).first()[0] < 90_000 / 64


def test_planning_stays_fast_with_many_shuffle_partitions(spark):
    df = spark.range(100).selectExpr("id % 3 AS reader", "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        numbered_df = (
            SplitWindow.over(df, ["reader"], ["id"])
            .with_columns(place=windows.row_number())
            .rows()
        )
        start_time = time.monotonic()
        get_physical_plan(numbered_df)
    assert time.monotonic() - start_time < 30


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS parity", "id")
    top_df = windows.top_per_group(df, ["parity"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "Partial" in get_physical_plan(top_df)
