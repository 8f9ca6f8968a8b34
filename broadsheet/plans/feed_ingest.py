"""Ingest saved feed responses: validate them, apply the quality gate per run, and upsert authors and articles."""

import logging
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.feed import quality
from broadsheet.feed.load import (
    build_article_upserts,
    build_author_upserts,
    get_latest_engagement,
)
from broadsheet.feed.pages import (
    MAX_PAGES,
    PAGE_KEY,
    STORY_KEY,
    extract_saved_stories,
    with_scrape_date,
)
from broadsheet.feed.stories import (
    deduplicate_entries,
    flatten,
    compute_run_cutoffs,
    filter_stories_before_cutoff,
)
from broadsheet.operators.joins import semi_join, filter_referenced
from broadsheet.operators.merge import replace_by_key, filter_new_rows
from broadsheet.session import run_concurrently
from broadsheet.sources.base import WritableSource
from broadsheet.sources.scratch import Scratch
from broadsheet.sources.tables import Partition, get_partition_values
from broadsheet.timeline import from_micros
from broadsheet.warehouse.articles import update_engagement
from broadsheet.warehouse.layout import FEED_JOB, Warehouse
from broadsheet.warehouse.merging import find_partitions_with_keys
from broadsheet.warehouse.watermarks import FEED_TABLE, read_watermarks, set_watermarks

logger = logging.getLogger(__name__)

FROM_WATERMARK = "watermark"


@dataclass(frozen=True)
class FeedIngestResult:
    """Total counts for the validated runs. Per-run counts are stored in the warehouse's `control/feed_runs`."""

    stories: int
    loaded: int
    failed: int
    without_id: int
    in_aborted_runs: int
    pages_cut: int

    @property
    def passed(self) -> bool:
        """Whether every run passed the quality gate."""
        return not self.in_aborted_runs


def run_feed_ingest(
    pages: DataFrame,
    source: WritableSource,
    warehouse_dir: str,
    *,
    load_time: datetime | None = None,
    since: datetime | Literal["watermark"] | None = FROM_WATERMARK,
    max_pages: int | None = MAX_PAGES,
    max_failure_rate: Fraction = quality.MAX_FAILURE_RATE,
    again: bool = False,
) -> FeedIngestResult:
    """Ingest the feed runs that have at least one new page in `pages`.

    Pages are archived in the warehouse. A run with a new page is revalidated in full against its
    original watermark, and only stories that have not been applied yet are loaded. The quality report is
    written first so that it also covers aborted runs. An aborted run loads no further stories and does not
    advance the watermark or block other runs.

    Args:
        load_time: The `updated_at` of edited articles; defaults to their scrape time. Set it if an hourly
            load may have run since the scrape, otherwise the edits would land behind that load's watermark.
        since: Publication time cutoff for each run; None includes all stories.
        max_pages: Maximum number of pages per run; None means no limit.
        again: Also reprocess runs with no new pages, e.g. after changing `since`, `max_pages` or `max_failure_rate`.
    """
    spark = source.spark
    warehouse = Warehouse(source.spark, warehouse_dir)
    metric_exprs = {
        "dates": F.collect_set("scrape_date_key"),
        "stories": F.count("*"),
        "loaded": F.count_if(F.col("reason").isNull()),
        "failed": F.count_if(~F.col("dq_ok")),
        "without_id": F.count_if(F.col("reason") == "missing_id"),
        "in_aborted_runs": F.count_if("aborted"),
    }
    with Scratch() as scratch:
        new_pages, run_pages = _get_pages_to_validate(
            scratch, warehouse, with_scrape_date(pages), again
        )
        entries = scratch.table(deduplicate_entries(run_pages))
        runs, cutoff_metrics = scratch.measured(
            _runs(warehouse, entries, since, max_pages), pages=F.sum("pages_cut")
        )
        validated, metrics = scratch.measured(
            quality.apply_quality_gate(
                filter_stories_before_cutoff(entries, runs), max_failure_rate
            ),
            **metric_exprs,
        )
        dates = metrics.pop("dates")
        result = FeedIngestResult(**metrics, pages_cut=cutoff_metrics["pages"] or 0)
        run_concurrently(
            spark,
            lambda: quality.merge_quality_report(warehouse, validated, dates),
            lambda: quality.quarantine_stories(warehouse, validated, dates),
        )
        if result.pages_cut or not result.passed:
            logger.warning(
                "Some runs were aborted or cut at the page limit; see %s",
                warehouse.feed_runs.path,
            )
        run_concurrently(
            spark,
            lambda: _load_validated_runs(
                source, warehouse, validated, dates, load_time
            ),
            lambda: quality.refresh_quality_mart(warehouse, dates),
        )
        summaries = quality.summarize_runs(validated, runs)
        warehouse.feed_runs.overwrite(
            replace_by_key(warehouse.feed_runs.read(), runs, summaries, ["run_id"])
        )
        # Archiving marks the pages as processed, so do it last to let a retry pick them up after a failure.
        warehouse.feed_pages.append(new_pages)
    _advance_watermark(warehouse)
    logger.info("%s", result)
    return result


def run_engagement_load(pages: DataFrame, warehouse_dir: str, as_of: datetime) -> None:
    """Update the activity fact table with each article's latest like and comment counts from `pages`."""
    engagement = get_latest_engagement(flatten(extract_saved_stories(pages)))
    update_engagement(Warehouse(pages.sparkSession, warehouse_dir), engagement, as_of)


def _get_pages_to_validate(
    scratch: Scratch, warehouse: Warehouse, pages: DataFrame, again: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the new pages, and all pages of the runs that need validation."""
    archive = warehouse.feed_pages
    if not archive.has_rows():
        return pages, pages
    # Duplicate pages share a date partition, and only previously validated runs can have pages in other partitions.
    new_pages = scratch.table(
        filter_new_rows(
            pages,
            archive.read(get_partition_values(pages, "scrape_date_key")),
            PAGE_KEY,
        )
    )
    existing_runs = filter_referenced(
        warehouse.feed_runs.read().select("run_id"),
        pages if again else new_pages,
        "run_id",
    )
    existing_runs, metrics = scratch.measured(existing_runs, count=F.count("*"))
    dates = (
        find_partitions_with_keys(archive, existing_runs, ["run_id"])
        if metrics["count"]
        else []
    )
    return new_pages, semi_join(
        archive.read(dates), existing_runs, ["run_id"]
    ).unionByName(new_pages)


def _runs(
    warehouse: Warehouse,
    entries: DataFrame,
    since: datetime | str | None,
    max_pages: int | None,
) -> DataFrame:
    if since != FROM_WATERMARK:
        return compute_run_cutoffs(entries, since, max_pages)
    watermark = read_watermarks(
        warehouse.watermarks[FEED_JOB].read(), FEED_JOB, [FEED_TABLE]
    )[FEED_TABLE]
    return compute_run_cutoffs(
        entries, watermark, max_pages, earlier=warehouse.feed_runs.read()
    )


def _load_validated_runs(
    source: WritableSource,
    warehouse: Warehouse,
    validated: DataFrame,
    dates: list[Partition],
    load_time: datetime | None,
) -> None:
    applied = warehouse.applied_stories
    stories = filter_new_rows(
        validated.where("dq_ok AND NOT aborted"), applied.read(dates), STORY_KEY
    )
    # Upsert authors first so that no article references a missing author.
    source.put(
        "authors", build_author_upserts(source.read("authors"), stories, load_time)
    )
    source.put(
        "articles", build_article_upserts(source.read("articles"), stories, load_time)
    )
    applied.append(stories)


def _advance_watermark(warehouse: Warehouse) -> None:
    """Derive the watermark from the recorded runs, so that it catches up after a failure just before this step."""
    passed_runs = warehouse.feed_runs.read().where(~F.col("aborted"))
    micros = passed_runs.agg(F.max(F.unix_micros("last_scraped_at"))).first()[0]
    if micros is not None:
        watermark = from_micros(micros)
        set_watermarks(
            warehouse.watermarks[FEED_JOB], FEED_JOB, {FEED_TABLE: watermark}, watermark
        )
