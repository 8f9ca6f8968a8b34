"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from broadsheet.functions import sql as fn
from broadsheet.reports import queries
from tests.builders import collect_sorted_rows
from tests.comparison import connect_duckdb

VALID_READS_SQL = (
    "article_impressions JOIN articles ON id = article_id WHERE reader_id IS NOT NULL"
)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, samples, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(samples / "sf0.1")


def test_merged_sketches_count_returning_readers_once(spark, data_dir):
    periods = {
        "day": "read_date",
        "month": "date_trunc('month', read_date)::DATE",
        "all": "NULL::DATE",
    }
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, category, count(*), count(DISTINCT reader_id) FROM {VALID_READS_SQL} GROUP BY ALL"
        for grain, start in periods.items()
    )
    expected = {
        row[:4]: row[4]
        for row in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(queries.approx_unique_readers(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.03, abs=1)


def test_audience_overlap_covers_all_category_pairs(spark, data_dir):
    exact_sql = f"SELECT category, list(DISTINCT reader_id) FROM {VALID_READS_SQL} AND category IS NOT NULL GROUP BY 1"
    audiences = {
        category: set(readers)
        for category, readers in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    estimates = collect_sorted_rows(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for category_a, category_b, intersection_estimate, union_estimate in estimates:
        intersection = audiences[category_a] & audiences[category_b]
        union = audiences[category_a] | audiences[category_b]
        assert (intersection_estimate, union_estimate) == pytest.approx(
            (len(intersection), len(union)), abs=0.03 * len(union)
        )


def test_quantiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT date_trunc('month', read_date)::DATE, {fn.device_class("device_type")},
            list_sort(list(read_duration_sec))
        FROM article_impressions WHERE read_duration_sec IS NOT NULL GROUP BY ALL
    """
    groups = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    estimates = collect_sorted_rows(queries.approx_duration_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(durations) for group, durations in groups.items()
    }
    for month, device, count, *quantiles in estimates:
        durations, tolerance = groups[month, device], 0.005 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(durations, value) + 1
            max_rank = bisect_right(durations, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance
