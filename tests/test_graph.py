"""Tests that compare graph and range operators with brute-force results."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from broadsheet.operators.graph import connected_components, traverse_chain, page_rank
from broadsheet.operators.ranges import min_over_covering_ranges
from tests.builders import make_df, collect_sorted_rows


def test_page_rank_matches_power_iteration_with_dangling_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (3, 2, 5), (1, 4, 1)]
    weights = np.zeros((5, 5))
    for src, dst, weight in edges:
        weights[src, dst] = weight
    weights[4] = 1
    expected = np.full(5, 1 / 5)
    for _ in range(5):
        expected = 0.15 / 5 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    scores = collect_sorted_rows(
        page_rank(
            make_df(spark, "src INT, dst INT, weight BIGINT", edges), iterations=5
        )
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-12)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = list(range(200))
    star = list(range(300, 400))
    pair = [500, 501]
    edges = [
        *pairwise(chain),
        *[(star[-1], leaf) for leaf in star[:-1]],
        tuple(pair),
        tuple(reversed(pair)),
    ]
    expected = [
        (node, component[0], len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "src INT, dst INT", edges)),
            "node",
            "component",
            "size",
        )
        == expected
    )


@pytest.mark.parametrize("length", [1, 2, 5, 37])
def test_traverse_chain_returns_full_chain_without_side_branches(spark, length):
    chain = list(range(0, 2 * length, 2))
    edges = [*pairwise([*chain, None]), *[(node + 1, node + 2) for node in chain[:-1]]]
    actual = traverse_chain(
        make_df(spark, "node INT, next INT", edges), F.col("node") == 0
    )
    assert collect_sorted_rows(actual) == [(node,) for node in chain]


@pytest.mark.parametrize("size", [1, 64, 77])
def test_min_over_covering_ranges_matches_brute_force(spark, size):
    rng = Random(size)
    ranges = [
        (rng.randint(0, size), rng.randint(0, size), value) for value in range(30)
    ]
    expected = [
        (
            point,
            min(
                (value for start, end, value in ranges if start <= point < end),
                default=None,
            ),
        )
        for point in range(size)
    ]
    actual = min_over_covering_ranges(
        spark.range(size).toDF("point"),
        make_df(spark, "start BIGINT, end BIGINT, value INT", ranges),
        size,
    )
    assert collect_sorted_rows(actual) == expected
