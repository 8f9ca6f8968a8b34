"""The raw layer: append-only logs of every extracted row, and the staged batch of the current run.

Logs are partitioned by `load_id`, which identifies the run that extracted the rows. This detects
replayed runs, while rows extracted again by a later run are kept as history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import semi_join, filter_referenced
from broadsheet.operators.keys import generate_row_ids
from broadsheet.sources.base import Source
from broadsheet.sources.scratch import Scratch
from broadsheet.sources.tables import Table
from broadsheet.timeline import format_batch_id


def changed_articles(
    source: Source, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return articles inserted, updated or soft-deleted in [since, until), with `slug` set to null."""
    return source.changed("articles", since, until).withColumn(
        "slug", F.lit(None).cast("string")
    )


def reads_between(
    source: Source, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Return the reads in [since, until). Consecutive intervals have no overlaps or gaps."""
    return source.changed("article_impressions", since, until)


def extract_late_reads(
    source: Source, delivery_log: DataFrame, since: datetime, scratch: Scratch
) -> DataFrame:
    """Return late-arriving reads of any age: those that occurred before `since` but were delivered after it.

    Late arrivals are rare, so their ids are materialized first to avoid shuffling the full history.
    """
    history = reads_between(source, None, since)
    new_arrivals = delivery_log.where(F.col("extracted_at") > timestamp_literal(since))
    late_ids = scratch.table(
        filter_referenced(
            history.select("impression_id"), new_arrivals, "impression_id"
        )
    )
    return semi_join(history, late_ids, ["impression_id"])


def extract_reads_after(source: Source, watermark: datetime) -> DataFrame:
    """Return all reads after the watermark, including any with future timestamps caused by clock skew."""
    return source.read("article_impressions").where(
        F.col("read_at") > timestamp_literal(watermark)
    )


def hourly_load_id(as_of: datetime) -> str:
    """Return the `load_id` partition value for the hourly run at `as_of`."""
    return f"hourly-{format_batch_id(as_of)}"


def import_log(log: Table, history: DataFrame) -> None:
    """Seed a log with rows from another system, preserving their row ids."""
    log.replace_partitions(
        ["imported"], history.withColumn("load_id", F.lit("imported"))
    )


def append_to_log(
    log: Table, batch: DataFrame, as_of: datetime, batch_id: Column, load_id: Column
) -> int:
    """Append extracted rows with new row ids, and return the row count."""
    metadata_columns = {
        "row_id": generate_row_ids(log.last_key),
        "extracted_at": timestamp_literal(as_of),
        "batch_id": batch_id,
        "load_id": load_id,
    }
    return log.append(batch.withColumns(metadata_columns))


def extract(log: Table, staging: Table, batch: DataFrame, as_of: datetime) -> int:
    """Log and stage the batch of an hourly run, and return its row count.

    The source is read once. Replaying a run appends nothing and restages the rows it already logged;
    an empty batch leaves the staging table unchanged.
    """
    load_id = hourly_load_id(as_of)
    if not log.has_rows([load_id]):
        append_to_log(log, batch, as_of, F.lit(format_batch_id(as_of)), F.lit(load_id))
    return staging.overwrite(log.read([load_id])) if log.has_rows([load_id]) else 0
