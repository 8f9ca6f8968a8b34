"""Compare Spark query results against DuckDB reference SQL run on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return conn


def assert_matches_sql(result: pa.Table, sql: str, data_dir) -> None:
    """Assert that the result's rows match the reference query's, ignoring row order and extra columns."""
    with connect_duckdb(data_dir) as conn:
        conn.register("spark_result", result)
        conn.execute(f"CREATE TABLE expected AS {sql}")
        relation = conn.table("expected")
        # Sort by DOUBLE columns last so that floating-point differences do not change the row order.
        columns = [
            name
            for name, _ in sorted(
                zip(relation.columns, relation.types), key=lambda c: c[1] == "DOUBLE"
            )
        ]
        select_list = ", ".join(f'"{name}"' for name in columns)
        expected, actual = (
            conn.execute(f"SELECT {select_list} FROM {table} ORDER BY ALL").fetchall()
            for table in ("expected", "spark_result")
        )
    for expected_row, actual_row in zip(expected, actual):
        assert expected_row == actual_row or all(
            map(_values_match, expected_row, actual_row)
        ), f"{columns}\nexpected {expected_row}\nactual   {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_has_sql_columns(result: pa.Table, sql: str, data_dir, may_add=()) -> None:
    """Assert that column names and types match the reference query, allowing only the extra columns in `may_add`."""
    with connect_duckdb(data_dir) as conn:
        conn.register("spark_result", result)
        expected, actual = (
            {
                row[0]: row[1].replace("HUGEINT", "BIGINT")
                for row in conn.execute(f"DESCRIBE {query}").fetchall()
            }
            for query in (sql, "spark_result")
        )
    actual = {
        name: data_type
        for name, data_type in actual.items()
        if name in expected or name not in may_add
    }
    assert actual == expected, f"expected {expected}\nactual   {actual}"


def _values_match(expected, actual) -> bool:
    both_doubles = isinstance(expected, float) and isinstance(actual, float)
    return (
        math.isclose(expected, actual, rel_tol=1e-9)
        if both_doubles
        else expected == actual
    )
