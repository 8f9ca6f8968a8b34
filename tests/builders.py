"""Builders for small test source tables. All people, articles and feed responses are synthetic."""

import json
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from broadsheet.sources.schemas import SCHEMAS_BY_TABLE

ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

TABLES = [*SCHEMAS_BY_TABLE, "prior_authors", "prior_readers", "prior_articles"]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(ddl: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and dict or tuple rows. Missing columns are null."""
    schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def make_df(spark, ddl: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `collect`, this is the final adaptive query execution (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a shuffle-free query and return the number of rows scanned from files."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def write_tables(output_dir: Path, **rows_by_table) -> str:
    """Write every source table as Parquet and return the directory path. Unspecified tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        table = make_arrow_table(
            SCHEMAS_BY_TABLE[name.removeprefix("prior_")], rows_by_table.get(name, [])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@contextmanager
def settings(spark, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def counted_files():
    """Yield a set that records the input files of every `DataFrame.count` call within the block."""
    input_files = set()
    original_count = ClassicDataFrame.count

    def count_spy(df):
        input_files.update(df.inputFiles())
        return original_count(df)

    with patch.object(ClassicDataFrame, "count", count_spy):
        yield input_files


def article(article_id: str, updated_at: str = "2024-01-02", **overrides) -> dict:
    timestamps = {
        "created_at": parse_utc("2024-01-01"),
        "published_at": parse_utc("2024-01-02"),
        "updated_at": parse_utc(updated_at),
    }
    return (
        {
            "id": article_id,
            "title": "Title",
            "content": "one two",
            "category": "news",
            "author_id": "au1",
        }
        | timestamps
        | overrides
    )


def read(impression_id: str, read_at: str = "2024-01-03T08:00", **overrides) -> dict:
    ids = {
        "impression_id": impression_id,
        "article_id": "a1",
        "reader_id": "r1",
        "author_id": "au1",
    }
    details = {
        "device_type": "mobile",
        "platform": "app",
        "read_duration_sec": 60,
        "is_completed": True,
    }
    return (
        ids
        | {"read_at": parse_utc(read_at), "read_date": parse_utc(read_at).date()}
        | details
        | overrides
    )


def story(
    story_id, published: str | None = "2024-01-22T00:00:00Z", **overrides
) -> dict:
    author = {"id": "au1", "name": "Ani"}
    return {
        "id": story_id,
        "title": "Title",
        "leadText": "Lead",
        "publishedAt": published,
        "author": author,
    } | overrides


def make_feed_response(*edges) -> str:
    return json.dumps({"data": {"FindAllActiveHeadlines": {"edges": edges}}})


def page(
    run_id: str,
    page_no: int,
    *stories,
    scraped_at: str = "2024-01-23",
    body: str | None = None,
) -> dict:
    body = (
        make_feed_response(*[{"story": item} for item in stories]) if stories else body
    )
    return {
        "run_id": run_id,
        "page_no": page_no,
        "scraped_at": parse_utc(scraped_at),
        "body": body,
    }
