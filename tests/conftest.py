import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from broadsheet.catalog import discover_queries
from broadsheet.session import build_session
from tests.awkward import write_edge_case_tables
from tests.builders import get_physical_plan

# The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "broadsheet-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # Deliberately unusual: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def data_dirs(samples, awkward_dir) -> dict[str, str]:
    return {"awkward": awkward_dir, "sample": str(samples / "sf0.001")}


@pytest.fixture(scope="session", autouse=True)
def query_results(request):
    """Yield futures for each selected query's rows and physical plan, keyed by query name and dataset.

    A single small query leaves most cores idle, so the queries run concurrently in a separate
    Spark session while the other tests run.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if _is_query_comparison_test(item)
    ]
    if not cases:
        yield {}
        return
    session = request.getfixturevalue("spark").newSession()
    dataset_dirs = request.getfixturevalue("data_dirs")
    queries = discover_queries()

    def run_query(name: str, data: str):
        result_df = queries[name](session, dataset_dirs[data])
        return result_df.toArrow(), get_physical_plan(result_df)

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=_is_query_comparison_test)


def _is_query_comparison_test(item) -> bool:
    return item.name.startswith("test_query_matches_its_sql")
