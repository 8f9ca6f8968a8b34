"""Run the three scheduled jobs end to end, from feed ingestion to the star schema."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from broadsheet.plans.delete_sync import run_delete_sync
from broadsheet.plans.feed_ingest import FeedIngestResult, run_feed_ingest
from broadsheet.plans.increment import run_increment
from broadsheet.sources.base import WritableSource


def run_cycle(
    pages: DataFrame,
    source: WritableSource,
    warehouse_dir: str,
    as_of: datetime,
    **feed_options: Any
) -> FeedIngestResult:
    """Ingest the feed, run the incremental load, then flag hard deletes. Return the `run_feed_ingest` result.

    Each job reads the previous job's output and tracks its own watermarks, so the whole cycle is
    safe to rerun after a failure. An aborted feed run does not block the other two jobs.
    """
    ingest_result = run_feed_ingest(pages, source, warehouse_dir, **feed_options)
    updated_source = source.as_written()
    run_increment(updated_source, warehouse_dir, as_of)
    run_delete_sync(updated_source, warehouse_dir, as_of)
    return ingest_result
