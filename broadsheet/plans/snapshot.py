"""Bootstrap a warehouse from a single source snapshot without replaying its history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import month_label
from broadsheet.session import run_concurrently
from broadsheet.sources.base import Source
from broadsheet.sources.tables import Table
from broadsheet.timeline import format_batch_id
from broadsheet.warehouse.articles import load_articles
from broadsheet.warehouse.calendar import ensure_calendar
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.mart import rebuild_mart
from broadsheet.warehouse.people import merge_readers
from broadsheet.warehouse.raw import append_to_log, changed_articles, reads_between
from broadsheet.warehouse.reads import append_facts, merge_intermediate_reads
from broadsheet.warehouse.rules import BACKFILL_RULES
from broadsheet.warehouse.watermarks import (
    HOURLY_TABLES,
    import_watermarks,
    set_watermarks,
)


def run_snapshot_load(
    source: Source,
    warehouse_dir: str,
    as_of: datetime,
    reads: DataFrame | None = None,
    watermarks: DataFrame | None = None,
) -> None:
    """Load all authors, readers and articles from the `as_of` snapshot into every layer, regardless of timestamp.

    Args:
        reads: The reads to load; defaults to the source's reads before `as_of`.
        watermarks: The watermark table to resume from; by default the hourly load resumes from `as_of`.
    """
    warehouse = Warehouse(source.spark, warehouse_dir)
    reads = reads_between(source, None, as_of) if reads is None else reads
    articles = changed_articles(source, None, None)
    load_id = f"snapshot-{format_batch_id(as_of)}"

    def append_raw(table: Table, df: DataFrame, timestamp_col: str) -> None:
        if not table.has_rows([load_id]):
            append_to_log(
                table, df, as_of, month_label(F.col(timestamp_col)), F.lit(load_id)
            )

    run_concurrently(
        source.spark,
        lambda: ensure_calendar(warehouse),
        lambda: append_raw(warehouse.raw_articles, articles, "updated_at"),
        lambda: append_raw(warehouse.raw_impressions, reads, "read_at"),
        lambda: merge_readers(warehouse, source.read("readers"), as_of, BACKFILL_RULES),
        lambda: load_articles(
            warehouse, articles, source.read("authors"), as_of, BACKFILL_RULES
        ),
        lambda: merge_intermediate_reads(warehouse, reads, as_of, BACKFILL_RULES),
    )
    append_facts(warehouse, reads, as_of)
    rebuild_mart(warehouse, as_of)
    if watermarks is None:
        set_watermarks(
            warehouse.watermarks[HOURLY_JOB],
            HOURLY_JOB,
            dict.fromkeys(HOURLY_TABLES, as_of),
            as_of,
        )
    else:
        import_watermarks(warehouse, watermarks)
