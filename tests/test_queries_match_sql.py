"""Check that every query with an exact result matches its reference SQL."""

import re
from importlib import import_module

import pyarrow.compute as pc
import pytest

from broadsheet.catalog import discover_queries
from tests.comparison import assert_has_sql_columns, assert_matches_sql

QUERIES = discover_queries()

SURROGATE_KEYS = ("author_key", "reader_key", "article_key")


def get_reference_sql(name: str) -> str | None:
    package = QUERIES[name].__module__.removesuffix(".queries")
    return (
        None
        if package.endswith("models")
        else getattr(import_module(f"{package}.sql"), name.upper(), None)
    )


CASES = [
    (name, data)
    for data in ("awkward", "sample")
    for name in QUERIES
    if get_reference_sql(name)
]


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_its_sql(query_results, data_dirs, name, data):
    result, plan = query_results[name, data].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert_matches_sql(result, get_reference_sql(name), data_dirs[data])
    assert_has_sql_columns(
        result,
        get_reference_sql(name),
        data_dirs[data],
        may_add=(*SURROGATE_KEYS, "first_key", "row_id"),
    )
    for key in set(SURROGATE_KEYS) & set(result.column_names):
        assert pc.count_distinct(result[key]).as_py() == result.num_rows
        assert pc.min(result[key]).as_py() > 0


def test_only_model_and_approximate_queries_lack_reference_sql():
    queries_without_sql = {name for name in QUERIES if not get_reference_sql(name)}
    assert all(
        name.startswith("approx_") or ".models." in QUERIES[name].__module__
        for name in queries_without_sql
    )
