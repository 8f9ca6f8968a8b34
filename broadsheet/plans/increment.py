"""Hourly incremental load of changed articles and new reads into the raw, intermediate, star schema and mart layers."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import filter_referenced
from broadsheet.session import run_concurrently
from broadsheet.sources.base import Source
from broadsheet.sources.scratch import Scratch
from broadsheet.sources.tables import Partition
from broadsheet.timeline import as_utc
from broadsheet.warehouse.articles import load_articles
from broadsheet.warehouse.calendar import ensure_calendar
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.mart import refresh_mart
from broadsheet.warehouse.merging import replace_where
from broadsheet.warehouse.people import merge_readers
from broadsheet.warehouse.raw import (
    changed_articles,
    extract,
    extract_late_reads,
    reads_between,
)
from broadsheet.warehouse.reads import (
    FactLoadResult,
    append_facts,
    merge_intermediate_reads,
    get_read_date_keys,
)
from broadsheet.warehouse.rules import HOURLY_RULES
from broadsheet.warehouse.watermarks import (
    HOURLY_TABLES,
    read_watermarks,
    set_watermarks,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementResult:
    """Summary of one incremental run, stored as a row in the warehouse's `control/load_runs`."""

    as_of: datetime
    articles_extracted: int
    reads_extracted: int
    dim_articles: int
    facts_added: int
    reads_rejected: int
    dates_refreshed: int
    article_watermark: datetime
    read_watermark: datetime


def run_increment(
    source: Source,
    warehouse_dir: str,
    as_of: datetime,
    *,
    lookback: timedelta = timedelta(0),
    deliveries: DataFrame | None = None,
    check: Callable[[Warehouse], None] | None = None,
) -> IncrementResult:
    """Load the rows that changed between the stored watermarks and `as_of`.

    Watermarks advance last, and only for non-empty batches. After a failure the next run
    re-extracts the same rows; the keyed layers deduplicate them and the raw logs keep the duplicates.

    Args:
        lookback: How far before the watermarks to start extracting, to capture late-arriving rows.
        deliveries: Log of when each read reached the source (`impression_id`, `extracted_at`). If given,
            every read that arrived since the watermark is extracted, regardless of its event time.
        check: Called after the facts are written. If it raises, the mart and watermarks are left unchanged.
    """
    as_of = as_utc(as_of)
    warehouse = Warehouse(source.spark, warehouse_dir)
    watermarks = read_watermarks(
        warehouse.watermarks[HOURLY_JOB].read(), HOURLY_JOB, HOURLY_TABLES
    )
    # Skip tables whose watermark has reached `as_of`, so that replaying an old run cannot revert newer data.
    since = {
        table: watermark - lookback
        for table, watermark in watermarks.items()
        if watermark < as_of
    }
    article_count, (read_count, dates), _ = run_concurrently(
        source.spark,
        lambda: _load_changed_articles(source, warehouse, since.get("articles"), as_of),
        lambda: _stage_new_reads(
            source, warehouse, since.get("article_impressions"), as_of, deliveries
        ),
        lambda: ensure_calendar(warehouse),
    )
    fact_result = FactLoadResult()
    if read_count:
        fact_result = append_facts(
            warehouse, warehouse.stg_impressions.read(), as_of, dates, read_count
        )
    if check:
        check(warehouse)
    if dates:
        refresh_mart(warehouse, dates, as_of)

    new_watermarks = {
        table: as_of
        for table, count in zip(HOURLY_TABLES, (article_count, read_count), strict=True)
        if count
    }
    watermarks |= new_watermarks
    summary = IncrementResult(
        as_of=as_of,
        articles_extracted=article_count,
        reads_extracted=read_count,
        dim_articles=warehouse.dim_article.count(),
        facts_added=fact_result.added,
        reads_rejected=fact_result.rejected,
        dates_refreshed=len(dates),
        article_watermark=watermarks["articles"],
        read_watermark=watermarks["article_impressions"],
    )
    if (
        new_watermarks
        or warehouse.load_runs.read()
        .where(F.col("as_of") == timestamp_literal(as_of))
        .isEmpty()
    ):
        _record(warehouse, summary)
    set_watermarks(warehouse.watermarks[HOURLY_JOB], HOURLY_JOB, new_watermarks, as_of)
    logger.info("%s", summary)
    return summary


def _load_changed_articles(
    source: Source, warehouse: Warehouse, since: datetime | None, as_of: datetime
) -> int:
    if since is None:
        return 0
    count = extract(
        warehouse.raw_articles,
        warehouse.stg_articles,
        changed_articles(source, since, as_of),
        as_of,
    )
    if count:
        batch = warehouse.stg_articles.read()
        load_articles(
            warehouse,
            batch,
            filter_referenced(source.read("authors"), batch, "author_id"),
            as_of,
            HOURLY_RULES,
        )
    return count


def _stage_new_reads(
    source: Source,
    warehouse: Warehouse,
    since: datetime | None,
    as_of: datetime,
    deliveries: DataFrame | None,
) -> tuple[int, list[Partition]]:
    """Run the load steps for reads that do not depend on articles; return the row count and date partitions."""
    if since is None:
        return 0, []
    reads = reads_between(source, since, as_of)
    with Scratch() as scratch:
        if deliveries is not None:
            reads = reads.unionByName(
                extract_late_reads(source, deliveries, since, scratch)
            )
        count = extract(
            warehouse.raw_impressions, warehouse.stg_impressions, reads, as_of
        )
    if not count:
        return 0, []
    batch = warehouse.stg_impressions.read()
    dates = get_read_date_keys(batch)
    run_concurrently(
        source.spark,
        lambda: merge_intermediate_reads(
            warehouse, batch, as_of, HOURLY_RULES, dates, count
        ),
        lambda: merge_readers(
            warehouse,
            filter_referenced(source.read("readers"), batch, "reader_id"),
            as_of,
            HOURLY_RULES,
        ),
    )
    return count, dates


def _record(warehouse: Warehouse, summary: IncrementResult) -> None:
    summary_df = warehouse.spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in asdict(summary).items()]
    )
    replace_where(
        warehouse.load_runs,
        F.col("as_of") == timestamp_literal(summary.as_of),
        summary_df,
    )
