"""End-to-end jobs that run on a directory of source tables and return the resulting warehouse data.

Jobs that need existing state first load it from the prior source snapshot. All writes
go to new directories under `spark.checkpoint.dir`; the data directory is never modified.
"""

from contextlib import suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal, month_label
from broadsheet.operators.joins import (
    broadcast_if_small,
    skew_aware_join,
    semi_join,
    sum_tables_by_key,
    anti_join,
)
from broadsheet.plans.backfill import run_backfill
from broadsheet.plans.cycle import run_cycle
from broadsheet.plans.delete_sync import run_delete_sync
from broadsheet.plans.feed_ingest import run_feed_ingest
from broadsheet.plans.increment import run_increment
from broadsheet.plans.snapshot import run_snapshot_load
from broadsheet.sources.files import EditableSource, FileSource, open_prior_snapshot
from broadsheet.sources.scratch import materialize, new_scratch_folder
from broadsheet.timeline import CURRENT_SNAPSHOT_AT, HISTORY_START, PRIOR_SNAPSHOT_AT
from broadsheet.warehouse import views
from broadsheet.warehouse.articles import build_activity
from broadsheet.warehouse.enrich import AUDIT_COLUMNS
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.publishing import Publication
from broadsheet.warehouse.raw import hourly_load_id, reads_between
from broadsheet.warehouse.reads import READ_KEY
from broadsheet.warehouse.watermarks import (
    HOURLY_TABLES,
    import_watermarks,
    read_watermarks,
)

BACKFILL_STOP = datetime(2023, 12, 1, tzinfo=UTC)
RERUN_START = datetime(2024, 1, 20, tzinfo=UTC)
FAILED_RUN_AT = CURRENT_SNAPSHOT_AT - timedelta(days=1)
FEED_BACKFILL_AT = CURRENT_SNAPSHOT_AT + timedelta(days=1)
CATCH_UP_RUNS = [PRIOR_SNAPSHOT_AT + timedelta(weeks=week) for week in (1, 2, 3, 4)]

PUBLISHED_READ_COLUMNS = (
    "impression_id read_date_key full_date article_id category is_deleted updated_date_key reader_id membership_type "
    "author_id follower_count mart_reads"
).split()


class InjectedFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved feed pages and return the updated source articles."""
    source = EditableSource(
        FileSource(spark, data_dir), new_scratch_folder(spark, "source")
    )
    warehouse = Warehouse.scratch(spark)
    import_watermarks(warehouse, source.read("etl_watermark"))
    run_feed_ingest(source.read("feed_pages"), source, warehouse.folder)
    return source.merged("articles")


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every layer from the source history and return the mart."""
    folder = new_scratch_folder(spark, "warehouse")
    run_backfill(
        FileSource(spark, data_dir), folder, HISTORY_START, CURRENT_SNAPSHOT_AT
    )
    return Warehouse(spark, folder).mart_article.read().drop(*AUDIT_COLUMNS)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a backfill, then return monthly row counts for each layer."""
    source = FileSource(spark, data_dir)
    folder = new_scratch_folder(spark, "warehouse")
    run_backfill(
        source, folder, HISTORY_START, CURRENT_SNAPSHOT_AT, stop_at=BACKFILL_STOP
    )
    run_backfill(source, folder, HISTORY_START, CURRENT_SNAPSHOT_AT)

    warehouse = Warehouse(spark, folder)
    articles = warehouse.int_articles.read()
    activity = (
        views.read_activity_with_ids(warehouse)
        .select(F.col("article_id").alias("id"))
        .join(articles, "id")
    )
    batch_id = F.col("batch_id")
    updated_month = month_label(F.col("updated_at"))
    read_month = month_label(F.col("read_at"))
    layers = [
        ("articles", "raw_rows", warehouse.raw_articles.read(), batch_id),
        ("articles", "intermediate_rows", articles, updated_month),
        ("articles", "gold_rows", activity, updated_month),
        ("article_impressions", "raw_rows", warehouse.raw_impressions.read(), batch_id),
        (
            "article_impressions",
            "intermediate_rows",
            warehouse.int_impressions.read(),
            read_month,
        ),
        (
            "article_impressions",
            "gold_rows",
            warehouse.fact_impression.read(),
            read_month,
        ),
    ]
    layer_counts = [
        df.select(
            F.lit(table).alias("source_table"),
            month.alias("batch_id"),
            F.lit(1).alias(count_col),
        )
        for table, count_col, df, month in layers
    ]
    return sum_tables_by_key(layer_counts, ["source_table", "batch_id"])


def backfill_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the last month's backfill on a populated warehouse and return the articles with their authors."""
    source = FileSource(spark, data_dir)
    folder = new_scratch_folder(spark, "warehouse")
    run_snapshot_load(
        open_prior_snapshot(spark, data_dir),
        folder,
        PRIOR_SNAPSHOT_AT,
        reads_between(source, None, PRIOR_SNAPSHOT_AT),
    )
    run_backfill(source, folder, RERUN_START, CURRENT_SNAPSHOT_AT)
    warehouse = Warehouse(spark, folder)
    articles = warehouse.dim_article.read().join(
        warehouse.dim_author.read(), "author_key"
    )
    author_cols = ("author_id", "author_name", "author_age", "follower_count")
    return articles.select(
        "article_id",
        "title",
        "category",
        "days_to_publish",
        "is_deleted",
        "deleted_at",
        *author_cols,
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental load on the prior warehouse and return the mart."""
    folder = _build_prior_warehouse(spark, data_dir)
    run_increment(FileSource(spark, data_dir), folder, CURRENT_SNAPSHOT_AT)
    return Warehouse(spark, folder).mart_article.read().drop(*AUDIT_COLUMNS)


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail an incremental load after the fact write, run the next one, and return daily read counts per layer."""
    source = FileSource(spark, data_dir)
    folder = _build_prior_warehouse(spark, data_dir)
    with suppress(InjectedFailure):
        run_increment(source, folder, FAILED_RUN_AT, check=_inject_failure)
    run_increment(source, folder, CURRENT_SNAPSHOT_AT)

    warehouse = Warehouse(spark, folder)
    layer_counts = [
        warehouse.raw_impressions.read().selectExpr("read_date", "1 AS raw_rows"),
        warehouse.int_impressions.read().selectExpr(
            "read_date", "1 AS intermediate_rows"
        ),
        warehouse.fact_impression.read().selectExpr("read_date", "1 AS fact_rows"),
        warehouse.mart_article.read().selectExpr(
            "read_date", "total_reads AS mart_reads"
        ),
    ]
    return sum_tables_by_key(layer_counts, ["read_date"])


def incremental_load_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load that includes late-arriving reads of any age, and return the mart.

    The prior warehouse excludes reads that arrived after its watermark according to the delivery log.
    This run loads or quarantines all of them, without duplicating existing reads that were redelivered.
    """
    source = FileSource(spark, data_dir)
    deliveries = source.read("raw_impressions")
    folder = _build_prior_warehouse(spark, data_dir, deliveries)
    run_increment(source, folder, CURRENT_SNAPSHOT_AT, deliveries=deliveries)
    return Warehouse(spark, folder).mart_article.read().drop(*AUDIT_COLUMNS)


def incremental_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a backlog in weekly incremental loads and return the run history."""
    source = FileSource(spark, data_dir)
    folder = _build_prior_warehouse(spark, data_dir)
    for as_of in CATCH_UP_RUNS:
        run_increment(source, folder, as_of)
    return Warehouse(spark, folder).load_runs.read()


def hard_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored articles with the current source and return each article's deletion status."""
    warehouse = Warehouse.scratch(spark)
    build_activity(warehouse, open_prior_snapshot(spark, data_dir), PRIOR_SNAPSHOT_AT)
    run_delete_sync(FileSource(spark, data_dir), warehouse.folder, CURRENT_SNAPSHOT_AT)
    return views.read_delete_states(Warehouse(spark, warehouse.folder))


def feed_to_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feed ingest, incremental load and delete sync in order, and return the article dimension."""
    source = EditableSource(
        FileSource(spark, data_dir), new_scratch_folder(spark, "source")
    )
    folder = _build_prior_warehouse(spark, data_dir)
    run_cycle(source.read("feed_pages"), source, folder, CURRENT_SNAPSHOT_AT)
    return views.read_articles_with_ids(Warehouse(spark, folder)).select(
        "article_id",
        "author_id",
        "title",
        "category",
        "word_count",
        "published_date_key",
        "is_deleted",
        "deleted_at",
    )


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full feed archive after the hourly watermarks have passed it; return each article's load status."""
    base_source = FileSource(spark, data_dir)
    folder = _build_prior_warehouse(spark, data_dir)
    run_increment(base_source, folder, CURRENT_SNAPSHOT_AT)
    source = EditableSource(base_source, new_scratch_folder(spark, "source"))
    next_run_at = FEED_BACKFILL_AT + timedelta(hours=1)
    run_feed_ingest(
        base_source.read("feed_pages"),
        source,
        folder,
        load_time=FEED_BACKFILL_AT,
        since=None,
        max_pages=None,
    )
    run_increment(source.as_written(), folder, next_run_at)

    warehouse = Warehouse(spark, folder)
    batch = warehouse.raw_articles.read([hourly_load_id(next_run_at)]).selectExpr(
        "id", "true AS extracted"
    )
    dim_exprs = [
        f"{name} AS dim_{name}"
        for name in ("title", "category", "word_count", "is_deleted")
    ]
    dimension = warehouse.dim_article.read().selectExpr(
        "article_id AS id", "true AS in_warehouse", *dim_exprs
    )
    articles = source.merged("articles").select("id", "title", "updated_at")
    return (
        articles.join(batch, "id", "left")
        .join(dimension, "id", "left")
        .fillna(False, ["extracted", "in_warehouse"])
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plain Parquet after each of two incremental loads; join the published facts to their dimensions."""
    source = FileSource(spark, data_dir)
    folder = _build_prior_warehouse(spark, data_dir)
    publication = Publication(spark, new_scratch_folder(spark, "publication"))
    for as_of in (CATCH_UP_RUNS[0], CURRENT_SNAPSHOT_AT):
        run_increment(source, folder, as_of)
        publication.publish(folder)

    read_table = publication.read
    dates = read_table("dim_date").selectExpr("date_key AS read_date_key", "full_date")
    totals = (
        read_table("mart_article")
        .groupBy("read_date_key")
        .agg(F.sum("total_reads").alias("mart_reads"))
    )
    articles = read_table("dim_article").select(
        "article_key", "article_id", "category", "is_deleted"
    )
    articles = articles.join(
        read_table("fact_article_activity").select("article_key", "updated_date_key"),
        "article_key",
    )
    readers = read_table("dim_reader").select(
        "reader_key", "reader_id", "membership_type"
    )
    authors = read_table("dim_author").select(
        "author_key", "author_id", "follower_count"
    )
    return (
        skew_aware_join(
            read_table("fact_article_impression"),
            broadcast_if_small(articles),
            ["article_key"],
        )
        .join(broadcast_if_small(readers), "reader_key")
        .join(broadcast_if_small(authors), "author_key")
        # Safe to broadcast: the date dimension has a fixed 7,305 rows.
        .join(
            F.broadcast(dates.join(totals, "read_date_key", "left")),
            "read_date_key",
            "left",
        )
        .fillna({"mart_reads": 0})
        .select(*PUBLISHED_READ_COLUMNS)
    )


def _build_prior_warehouse(
    spark: SparkSession, data_dir: str, deliveries: DataFrame | None = None
) -> str:
    """Build a warehouse from the prior snapshot and the reads before their watermark, and return its path.

    If a `deliveries` log is given, reads that first arrived after the watermark are excluded.
    """
    source = FileSource(spark, data_dir)
    folder = new_scratch_folder(spark, "warehouse")
    watermarks = source.read("etl_watermark")
    loaded_until = read_watermarks(watermarks, HOURLY_JOB, HOURLY_TABLES)[
        "article_impressions"
    ]
    reads = reads_between(source, None, loaded_until)
    if deliveries is not None:
        arrivals = deliveries.groupBy(*READ_KEY).agg(
            F.min("extracted_at").alias("arrived_at")
        )
        late_arrivals = semi_join(
            arrivals.where(F.col("arrived_at") > timestamp_literal(loaded_until)),
            reads,
            READ_KEY,
        )
        reads = anti_join(reads, materialize(late_arrivals), READ_KEY)
    run_snapshot_load(
        open_prior_snapshot(spark, data_dir),
        folder,
        PRIOR_SNAPSHOT_AT,
        reads,
        watermarks,
    )
    return folder


def _inject_failure(warehouse: Warehouse) -> None:
    raise InjectedFailure(f"Stopping the load of {warehouse.folder} before the mart")
