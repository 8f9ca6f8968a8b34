"""Extraction watermarks per job and table. Jobs advance their watermarks last, so a failed run loses no data."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import union_all
from broadsheet.session import run_concurrently
from broadsheet.sources.tables import Table
from broadsheet.timeline import HISTORY_START, from_micros
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.merging import replace_where

HOURLY_TABLES = ("articles", "article_impressions")
FEED_TABLE = "feed_articles"


def read_watermarks(
    state_df: DataFrame,
    job: str,
    table_names: Iterable[str],
    default: datetime = HISTORY_START,
) -> dict[str, datetime]:
    """Return the job's watermark for each table, falling back to `default`."""
    watermarks = dict.fromkeys(table_names, default)
    job_state_df = state_df.where(
        (F.col("dag_id") == job) & F.col("table_name").isin(*watermarks)
    )
    for table_name, micros in job_state_df.select(
        "table_name", F.unix_micros("last_updated_at")
    ).collect():
        watermarks[table_name] = from_micros(micros)
    return watermarks


def set_watermarks(
    state_table: Table, job: str, watermarks: Mapping[str, datetime], as_of: datetime
) -> None:
    """Upsert the job's watermarks in a single write, leaving all other rows unchanged."""
    if not watermarks:
        return
    watermark_map = F.create_map(
        *[
            expr
            for table_name, watermark in watermarks.items()
            for expr in (F.lit(table_name), timestamp_literal(watermark))
        ]
    )
    updates_df = state_table.spark.range(1, numPartitions=1).select(
        F.lit(job).alias("dag_id"),
        F.explode(watermark_map).alias("table_name", "last_updated_at"),
        timestamp_literal(as_of).alias("updated_at"),
    )
    replace_where(
        state_table,
        (F.col("dag_id") == job) & F.col("table_name").isin(*watermarks),
        updates_df,
    )


def all_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return the watermarks of all jobs."""
    return union_all(table.read() for table in warehouse.watermarks.values())


def import_watermarks(warehouse: Warehouse, df: DataFrame) -> None:
    """Overwrite each job's watermarks with its rows from an external watermark table, so it resumes from there."""
    state_tables = warehouse.watermarks.items()
    run_concurrently(
        warehouse.spark,
        *[
            partial(table.overwrite, df.where(df.dag_id == job))
            for job, table in state_tables
        ]
    )
