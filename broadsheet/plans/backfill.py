"""Backfill the warehouse from historical source data, then set the watermarks for the hourly load."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import batched

from pyspark.sql import functions as F

from broadsheet.functions.times import month_label
from broadsheet.session import run_concurrently
from broadsheet.sources.base import Source
from broadsheet.timeline import as_utc, month_start, format_batch_id
from broadsheet.warehouse.articles import load_articles
from broadsheet.warehouse.calendar import ensure_calendar
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.mart import rebuild_mart
from broadsheet.warehouse.people import merge_readers
from broadsheet.warehouse.raw import append_to_log, changed_articles, reads_between
from broadsheet.warehouse.reads import load_reads, get_read_date_keys
from broadsheet.warehouse.rules import BACKFILL_RULES, LoadRules
from broadsheet.warehouse.watermarks import (
    HOURLY_TABLES,
    read_watermarks,
    set_watermarks,
)

logger = logging.getLogger(__name__)

MONTHS_PER_STEP = 6


def run_backfill(
    source: Source,
    warehouse_dir: str,
    start: datetime,
    end: datetime,
    *,
    as_of: datetime | None = None,
    months_per_step: int = MONTHS_PER_STEP,
    stop_at: datetime | None = None,
    rules: LoadRules = BACKFILL_RULES,
) -> bool:
    """Load all authors and readers, plus the articles and reads in [start, end). Return whether it completed.

    `start` is truncated to the month. Existing rows are never deleted, so a range can be loaded into a
    populated warehouse. Progress is checkpointed after the dimensions and after each batch of reads. To
    resume a failed or stopped backfill, rerun it with the same `start`, `end` and `as_of`.

    Args:
        as_of: The audit timestamp. Defaults to `end`; pass a later value to re-extract a completed range.
        months_per_step: Number of months of reads per batch; a failure loses at most one batch of work.
        stop_at: Stop before loading this month's reads, without rebuilding the mart or setting the hourly
            watermarks, e.g. at the end of a maintenance window.
        rules: Which columns of existing rows are overwritten.
    """
    warehouse = Warehouse(source.spark, warehouse_dir)
    backfill = _Backfill(
        source, warehouse, month_start(start), as_utc(end), as_utc(as_of or end), rules
    )
    until = min(month_start(stop_at), backfill.end) if stop_at else backfill.end
    progress = read_watermarks(
        warehouse.backfill_progress.read(),
        backfill.name,
        HOURLY_TABLES,
        default=backfill.start,
    )

    def load_dimensions_if_needed() -> None:
        if progress["articles"] == backfill.start:
            backfill.load_dimensions()

    run_concurrently(
        source.spark, load_dimensions_if_needed, lambda: backfill.extract_reads(until)
    )
    pending_months = [
        month
        for month in backfill.extracted_months()
        if progress["article_impressions"] <= month < until
    ]
    for months in batched(pending_months, months_per_step):
        backfill.load_months(months)
    if until < backfill.end:
        logger.info("Backfill stopped before %s", until)
        return False
    rebuild_mart(warehouse, backfill.as_of)
    set_watermarks(
        warehouse.watermarks[HOURLY_JOB],
        HOURLY_JOB,
        dict.fromkeys(HOURLY_TABLES, backfill.end),
        backfill.as_of,
    )
    return True


@dataclass(frozen=True)
class _Backfill:
    source: Source
    warehouse: Warehouse
    start: datetime
    end: datetime
    as_of: datetime
    rules: LoadRules

    @property
    def name(self) -> str:
        return f"backfill-{self.start:%Y%m}-{format_batch_id(self.end)}-{format_batch_id(self.as_of)}"

    def load_dimensions(self) -> None:
        run_concurrently(
            self.source.spark,
            lambda: ensure_calendar(self.warehouse),
            lambda: merge_readers(
                self.warehouse, self.source.read("readers"), self.as_of, self.rules
            ),
            self._load_articles,
        )
        self._record("articles", self.end)

    def extract_reads(self, until: datetime) -> None:
        """Extract the months not yet in the raw log in a single source scan, writing one partition per month."""
        since = max(map(_next_month, self.extracted_months()), default=self.start)
        if since < until:
            month = month_label(F.col("read_at"))
            load_id = F.concat(F.lit(f"{self.name}-"), month)
            reads = reads_between(self.source, since, until)
            append_to_log(
                self.warehouse.raw_impressions, reads, self.as_of, month, load_id
            )

    def extracted_months(self) -> list[datetime]:
        load_ids = [
            load_id
            for load_id in self.warehouse.raw_impressions.partitions()
            if load_id.startswith(self.name)
        ]
        return [
            datetime.strptime(load_id, f"{self.name}-%Y%m").replace(tzinfo=UTC)
            for load_id in load_ids
        ]

    def load_months(self, months: tuple[datetime, ...]) -> None:
        reads = self.warehouse.raw_impressions.read(
            [f"{self.name}-{month:%Y%m}" for month in months]
        )
        result = load_reads(
            self.warehouse, reads, self.as_of, self.rules, get_read_date_keys(reads)
        )
        self._record("article_impressions", _next_month(months[-1]))
        logger.info(
            "Loaded the reads of %s to %s: %s",
            f"{months[0]:%Y-%m}",
            f"{months[-1]:%Y-%m}",
            result,
        )

    def _load_articles(self) -> None:
        raw_log = self.warehouse.raw_articles
        if not raw_log.has_rows([self.name]):
            articles = changed_articles(self.source, self.start, self.end)
            append_to_log(
                raw_log,
                articles,
                self.as_of,
                month_label(F.col("updated_at")),
                F.lit(self.name),
            )
        load_articles(
            self.warehouse,
            raw_log.read([self.name]),
            self.source.read("authors"),
            self.as_of,
            self.rules,
        )

    def _record(self, table: str, watermark: datetime) -> None:
        set_watermarks(
            self.warehouse.backfill_progress, self.name, {table: watermark}, self.as_of
        )


def _next_month(month: datetime) -> datetime:
    return month_start(month + timedelta(days=31))
