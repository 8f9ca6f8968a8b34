"""Standalone load steps. Each runs on a directory of source tables and returns the table it wrote.

Steps that update existing rows first seed them from the prior source snapshot. All writes go
to a new warehouse under `spark.checkpoint.dir`; the data directory is not modified.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import filter_referenced
from broadsheet.operators.merge import collapse_versions, first_per_key
from broadsheet.session import run_concurrently
from broadsheet.sources.base import Source
from broadsheet.sources.files import FileSource, open_prior_snapshot
from broadsheet.sources.scratch import materialize, temporary
from broadsheet.sources.tables import Table
from broadsheet.timeline import CURRENT_SNAPSHOT_AT, PRIOR_SNAPSHOT_AT
from broadsheet.warehouse import articles, mart, raw, reads, views
from broadsheet.warehouse.enrich import AUDIT_COLUMNS, enrich_reads
from broadsheet.warehouse.layout import HOURLY_JOB, Warehouse
from broadsheet.warehouse.people import merge_authors, merge_readers
from broadsheet.warehouse.rules import BACKFILL_RULES, HOURLY_RULES, LoadRules
from broadsheet.warehouse.star import VirtualStarSchema, MaterializedStarSchema
from broadsheet.warehouse.watermarks import read_watermarks

INT_ARTICLE_COLUMNS = (
    "id title content category word_count published_at author_id created_at updated_at deleted_at "
    "is_deleted is_published days_to_publish"
).split()
DIM_ARTICLE_COLUMNS = (
    "article_key article_id title category word_count author_id published_date_key created_date_key "
    "days_to_publish is_deleted deleted_at"
).split()
ACTIVITY_COLUMNS = (
    "article_id author_id published_date_key created_date_key updated_date_key content_length word_count "
    "days_to_publish like_count comment_count is_published is_deleted"
).split()
READ_ID_COLUMNS = "impression_id article_id reader_id author_id".split()
READ_DETAIL_COLUMNS = (
    "read_at device_type device_class platform read_duration_sec read_duration_min is_completed hour_of_day day_of_week"
).split()


def dim_author_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension, with age group, education level and follower tier."""
    warehouse = Warehouse.scratch(spark)
    merge_authors(
        warehouse,
        FileSource(spark, data_dir).read("authors"),
        CURRENT_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    return warehouse.dim_author.read().drop(*AUDIT_COLUMNS)


def dim_reader_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reader dimension, with age group and device class."""
    warehouse = Warehouse.scratch(spark)
    merge_readers(
        warehouse,
        FileSource(spark, data_dir).read("readers"),
        CURRENT_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    return warehouse.dim_reader.read().drop(*AUDIT_COLUMNS)


def dim_article_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the article dimension from all articles with a known author."""
    warehouse = Warehouse.scratch(spark)
    articles.build_article_dimension(
        warehouse, FileSource(spark, data_dir), CURRENT_SNAPSHOT_AT
    )
    return views.read_articles_with_ids(warehouse).select(*DIM_ARTICLE_COLUMNS)


def fact_activity_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity fact table: a lifecycle snapshot of every article with a known author."""
    warehouse = Warehouse.scratch(spark)
    articles.build_activity(warehouse, FileSource(spark, data_dir), CURRENT_SNAPSHOT_AT)
    return views.read_activity_with_ids(warehouse).select(*ACTIVITY_COLUMNS)


def fact_impression_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the read fact table from reads whose article, reader and author exist in the dimensions."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _build_dimensions(warehouse, source, CURRENT_SNAPSHOT_AT)
    star = MaterializedStarSchema(warehouse)
    warehouse.fact_impression.overwrite(
        reads.fact_rows(source.read("article_impressions"), star, CURRENT_SNAPSHOT_AT)
    )
    return star.reads("article", "reader", "author").select(
        *READ_ID_COLUMNS, "read_date_key", *READ_DETAIL_COLUMNS
    )


def rejected_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reads that fail a dimension lookup, each with the first applicable rejection reason."""
    source = FileSource(spark, data_dir)
    quarantine = Warehouse.scratch(spark).rejected_impressions
    rejected = reads.resolve_keys(
        source.read("article_impressions"), VirtualStarSchema(source)
    ).where("reason IS NOT NULL")
    quarantine.overwrite(
        enrich_reads(
            reads.refine_missing_article_reasons(rejected, source.read("articles"))
        )
    )
    return quarantine.read().select(*READ_ID_COLUMNS, "read_date", "reason")


def mart_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily readership mart from all reads with matching dimension rows."""
    warehouse = Warehouse.scratch(spark)
    mart.rebuild_mart(
        warehouse, CURRENT_SNAPSHOT_AT, VirtualStarSchema(FileSource(spark, data_dir))
    )
    return warehouse.mart_article.read().drop(*AUDIT_COLUMNS)


def extract_changed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and stage the articles changed since the watermark, and return the rows added to the log."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batch = raw.changed_articles(
        source, _read_watermark(source, "articles"), CURRENT_SNAPSHOT_AT
    )
    return _log_and_stage_batch(
        warehouse.raw_articles,
        source.read("raw_articles"),
        warehouse.stg_articles,
        batch,
    ).drop("slug")


def extract_new_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and stage all reads after the watermark, and return the rows added to the log."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    batch = raw.extract_reads_after(
        source, _read_watermark(source, "article_impressions")
    )
    return _log_and_stage_batch(
        warehouse.raw_impressions,
        source.read("raw_impressions"),
        warehouse.stg_impressions,
        batch,
    )


def int_articles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed articles into the intermediate table. Author and creation time are never updated."""
    prior = open_prior_snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    articles.merge_intermediate_articles(
        warehouse, prior.read("articles"), PRIOR_SNAPSHOT_AT, BACKFILL_RULES
    )
    articles.merge_intermediate_articles(
        warehouse,
        _read_changed_articles(FileSource(spark, data_dir)),
        CURRENT_SNAPSHOT_AT,
        HOURLY_RULES,
    )
    return views.read_articles_with_content(warehouse).select(*INT_ARTICLE_COLUMNS)


def int_impressions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw reads and upsert them into the intermediate table. Duplicates only update the device."""
    warehouse = Warehouse.scratch(spark)
    raw_reads = FileSource(spark, data_dir).read("raw_impressions")
    deduplicated = collapse_versions(
        raw_reads, reads.READ_KEY, ["row_id"], latest=["device_type"]
    )
    reads.merge_intermediate_reads(
        warehouse, deduplicated, CURRENT_SNAPSHOT_AT, HOURLY_RULES
    )
    return warehouse.int_impressions.read().select(
        *READ_ID_COLUMNS, "read_date", *READ_DETAIL_COLUMNS
    )


def raw_log_rebuild_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the intermediate articles from the raw log alone, and include the log row count per article."""
    warehouse = Warehouse.scratch(spark)
    log = FileSource(spark, data_dir).read("raw_articles")
    with temporary(articles.replay_versions(log)) as (replayed, _):
        articles.store_intermediate_articles(
            warehouse, replayed, CURRENT_SNAPSHOT_AT, HOURLY_RULES
        )
    row_counts = log.groupBy("id").agg(F.count("*").alias("log_rows"))
    return (
        views.read_articles_with_content(warehouse)
        .join(row_counts, "id")
        .select(*INT_ARTICLE_COLUMNS, "log_rows")
    )


def dim_author_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the authors of changed articles into the author dimension."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_authors(
        warehouse,
        open_prior_snapshot(spark, data_dir).read("authors"),
        PRIOR_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    merge_authors(
        warehouse,
        filter_referenced(
            source.read("authors"), _read_changed_articles(source), "author_id"
        ),
        CURRENT_SNAPSHOT_AT,
        HOURLY_RULES,
    )
    return warehouse.dim_author.read().drop(*AUDIT_COLUMNS)


def dim_reader_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readers referenced by new reads into the reader dimension."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    merge_readers(
        warehouse,
        open_prior_snapshot(spark, data_dir).read("readers"),
        PRIOR_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    new_reads = raw.reads_between(source, PRIOR_SNAPSHOT_AT, CURRENT_SNAPSHOT_AT)
    merge_readers(
        warehouse,
        filter_referenced(source.read("readers"), new_reads, "reader_id"),
        CURRENT_SNAPSHOT_AT,
        HOURLY_RULES,
    )
    return warehouse.dim_reader.read().drop(*AUDIT_COLUMNS)


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prior and current reader snapshots, and return every reader's surrogate key after each load."""
    warehouse = Warehouse.scratch(spark)
    merge_readers(
        warehouse,
        open_prior_snapshot(spark, data_dir).read("readers"),
        PRIOR_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    initial_keys = warehouse.dim_reader.read().select(
        "reader_id", F.col("reader_key").alias("first_key")
    )
    merge_readers(
        warehouse,
        FileSource(spark, data_dir).read("readers"),
        CURRENT_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    joined = warehouse.dim_reader.read().join(initial_keys, "reader_id", "left")
    return joined.select(
        "reader_id",
        F.col("first_key").isNull().alias("is_new"),
        "first_key",
        "reader_key",
    )


def dim_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed articles into the article dimension. Author and date keys keep their original values."""

    def load_dimension(
        warehouse: Warehouse,
        batch: DataFrame,
        authors: DataFrame,
        as_of: datetime,
        rules: LoadRules,
    ) -> None:
        with temporary(
            articles.prepare_articles(warehouse, batch, authors, as_of, rules)
        ) as (prepared, _):
            articles.merge_article_dimension(warehouse, prepared, as_of, rules)

    return views.read_articles_with_ids(
        _load_prior_then_changes(spark, data_dir, load_dimension)
    ).select(*DIM_ARTICLE_COLUMNS)


def fact_activity_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the activity snapshot of each changed article, leaving other rows unchanged."""
    warehouse = _load_prior_then_changes(spark, data_dir, articles.load_articles)
    return views.read_activity_with_ids(warehouse).select(
        *ACTIVITY_COLUMNS, _is_created_in_current_run().alias("from_batch")
    )


def soft_delete_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the changed articles, and return each existing article's soft-delete state in every layer."""
    prior = open_prior_snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    authors = prior.read("authors")
    articles.load_articles(
        warehouse, prior.read("articles"), authors, PRIOR_SNAPSHOT_AT, BACKFILL_RULES
    )
    prior_states = warehouse.dim_article.read().selectExpr(
        "article_id", "is_deleted AS was_deleted"
    )
    articles.load_articles(
        warehouse,
        _read_changed_articles(FileSource(spark, data_dir)),
        authors,
        CURRENT_SNAPSHOT_AT,
        HOURLY_RULES,
    )

    intermediate = warehouse.int_articles.read().selectExpr(
        "id AS article_id", "is_deleted AS int_is_deleted"
    )
    was_deleted = F.col("was_deleted")
    is_deleted = F.col("is_deleted")
    transition = first_matching_label(
        {"deleted": is_deleted & ~was_deleted, "restored": was_deleted & ~is_deleted},
        otherwise="none",
    )
    states = (
        views.read_delete_states(warehouse)
        .join(prior_states, "article_id")
        .join(intermediate, "article_id")
    )
    return states.withColumns(
        {"dim_is_deleted": is_deleted, "transition": transition}
    ).select(
        "article_id",
        "deleted_at",
        "int_is_deleted",
        "dim_is_deleted",
        "activity_is_deleted",
        "transition",
    )


def fact_impression_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first delivery of each new read to the fact table. Replays never overwrite existing facts."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _build_dimensions(warehouse, source, PRIOR_SNAPSHOT_AT)
    star = MaterializedStarSchema(warehouse)
    prior_facts = reads.fact_rows(
        raw.reads_between(source, None, PRIOR_SNAPSHOT_AT), star, PRIOR_SNAPSHOT_AT
    )
    _, batch = run_concurrently(
        spark,
        lambda: warehouse.fact_impression.overwrite(prior_facts),
        lambda: materialize(
            first_per_key(source.read("raw_impressions"), reads.READ_KEY, ["row_id"])
        ),
    )
    reads.append_facts(warehouse, batch, CURRENT_SNAPSHOT_AT)
    detail_columns = (
        "read_date_key",
        "read_at",
        "device_type",
        "read_duration_sec",
        "is_completed",
    )
    return star.reads("article", "reader", "author").select(
        *READ_ID_COLUMNS,
        *detail_columns,
        _is_created_in_current_run().alias("appended")
    )


def retry_rejected_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reads with no match in the prior dimensions, then retry them against the current dimensions."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _build_dimensions(
        warehouse, open_prior_snapshot(spark, data_dir), PRIOR_SNAPSHOT_AT
    )
    reads.append_facts(
        warehouse, raw.reads_between(source, None, PRIOR_SNAPSHOT_AT), PRIOR_SNAPSHOT_AT
    )
    _build_dimensions(warehouse, source, CURRENT_SNAPSHOT_AT)
    reads.retry_quarantine(warehouse, CURRENT_SNAPSHOT_AT)

    columns = ("impression_id", "read_date")
    loaded = (
        warehouse.fact_impression.read()
        .where(_is_created_in_current_run())
        .select(*columns, F.lit("loaded").alias("outcome"))
    )
    return loaded.unionByName(
        warehouse.rejected_impressions.read().select(
            *columns, F.col("reason").alias("outcome")
        )
    )


def mart_article_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart's date partitions that have new reads, leaving other partitions unchanged."""
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    prior_star = VirtualStarSchema(
        open_prior_snapshot(spark, data_dir),
        raw.reads_between(source, None, PRIOR_SNAPSHOT_AT),
    )
    mart.rebuild_mart(warehouse, PRIOR_SNAPSHOT_AT, prior_star)
    date_keys = reads.get_read_date_keys(
        raw.reads_between(source, PRIOR_SNAPSHOT_AT, CURRENT_SNAPSHOT_AT)
    )
    current_star = VirtualStarSchema(
        source, raw.reads_between(source, None, CURRENT_SNAPSHOT_AT)
    )
    mart.refresh_mart(warehouse, date_keys, CURRENT_SNAPSHOT_AT, current_star)
    return (
        warehouse.mart_article.read()
        .withColumn("refreshed", _is_created_in_current_run())
        .drop(*AUDIT_COLUMNS)
    )


def _read_changed_articles(source: Source) -> DataFrame:
    return raw.changed_articles(source, PRIOR_SNAPSHOT_AT, CURRENT_SNAPSHOT_AT)


def _is_created_in_current_run() -> Column:
    return F.col("dw_created_at") == timestamp_literal(CURRENT_SNAPSHOT_AT)


def _read_watermark(source: Source, table_name: str) -> datetime:
    return read_watermarks(source.read("etl_watermark"), HOURLY_JOB, [table_name])[
        table_name
    ]


def _log_and_stage_batch(
    log: Table, history: DataFrame, staging: Table, batch: DataFrame
) -> DataFrame:
    raw.import_log(log, history)
    raw.extract(log, staging, batch, CURRENT_SNAPSHOT_AT)
    return log.read([raw.hourly_load_id(CURRENT_SNAPSHOT_AT)]).drop("load_id")


def _build_dimensions(warehouse: Warehouse, source: Source, as_of: datetime) -> None:
    run_concurrently(
        source.spark,
        lambda: articles.build_article_dimension(warehouse, source, as_of),
        lambda: merge_readers(warehouse, source.read("readers"), as_of, BACKFILL_RULES),
    )


def _load_prior_then_changes(
    spark: SparkSession, data_dir: str, load_fn: Callable[..., None]
) -> Warehouse:
    prior = open_prior_snapshot(spark, data_dir)
    source = FileSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_fn(
        warehouse,
        prior.read("articles"),
        prior.read("authors"),
        PRIOR_SNAPSHOT_AT,
        BACKFILL_RULES,
    )
    batch = _read_changed_articles(source)
    load_fn(
        warehouse,
        batch,
        filter_referenced(source.read("authors"), batch, "author_id"),
        CURRENT_SNAPSHOT_AT,
        HOURLY_RULES,
    )
    return warehouse
