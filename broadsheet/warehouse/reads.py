"""Load reads into the intermediate and fact tables, quarantining those that fail a dimension lookup.

Each step deduplicates its batch against existing rows, so replays are idempotent. Only the partitions
in `date_keys` are scanned, or all partitions if it is None. A read's date never changes in the source
table, so `get_read_date_keys` is sufficient for source batches. A redelivery may have a different
date than the original, so streaming jobs pass the first delivery instead.

The join strategy depends on the batch's row count. Pass `batch_size`, if known, to avoid a count.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import date_key, timestamp_literal
from broadsheet.operators.joins import (
    broadcast_if_small,
    semi_join,
    union_all,
    anti_join,
)
from broadsheet.operators.merge import conform_to_schema, replace_by_key, update_from
from broadsheet.session import run_concurrently, get_table_codec
from broadsheet.sources.scratch import DataFrameWithCount, Scratch
from broadsheet.sources.tables import Partition, get_partition_values
from broadsheet.warehouse.enrich import enrich_reads, stamp
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.rules import LoadRules
from broadsheet.warehouse.star import Star, MaterializedStarSchema

READ_KEY = ["impression_id"]
# Above this ratio of batch rows to existing rows, try to broadcast the existing ids to avoid shuffling the batch.
LARGE_BATCH_RATIO = 4

DatePartitions = Collection[Partition] | None


@dataclass(frozen=True)
class FactLoadResult:
    """Counts of added and rejected reads in a batch, excluding those already in the fact table."""

    added: int = 0
    rejected: int = 0


def get_read_date_keys(reads: DataFrame) -> list[Partition]:
    """Return the distinct date keys of the given reads."""
    return get_partition_values(
        reads.withColumn("read_date_key", date_key(F.col("read_date"))), "read_date_key"
    )


def load_reads(
    warehouse: Warehouse,
    batch: DataFrame,
    as_of: datetime,
    rules: LoadRules,
    date_keys: DatePartitions,
) -> FactLoadResult:
    """Load source reads into the intermediate and fact tables. The dimensions must be loaded first."""
    _, result = run_concurrently(
        warehouse.spark,
        lambda: merge_intermediate_reads(warehouse, batch, as_of, rules, date_keys),
        lambda: append_facts(warehouse, batch, as_of, date_keys),
    )
    return result


def merge_intermediate_reads(
    warehouse: Warehouse,
    batch: DataFrame,
    as_of: datetime,
    rules: LoadRules,
    date_keys: DatePartitions = None,
    batch_size: int | None = None,
) -> None:
    """Upsert enriched reads into the intermediate table, including those with missing dimension rows.

    New reads are appended. A date partition is rewritten only if a duplicate changes one of its rows.
    """
    table = warehouse.int_impressions
    enriched = stamp(enrich_reads(batch), as_of)
    existing = table.read(date_keys)
    changed_partitions = []
    with Scratch(get_table_codec(warehouse.spark)) as scratch:
        duplicates, duplicate_count = (
            existing.select(*READ_KEY, table.partition_by, *rules.int_impressions),
            0,
        )
        if table.has_rows(date_keys):
            duplicates, metrics = scratch.measured(
                _find_existing_reads(duplicates, batch, batch_size), count=F.count("*")
            )
            duplicate_count = metrics["count"]
        output_rows = conform_to_schema(
            _exclude_existing_reads(
                scratch, enriched, duplicates, duplicate_count, batch_size
            ),
            existing.schema,
        )
        if rules.int_impressions and duplicate_count:
            updatable_values = F.struct(*rules.int_impressions)
            duplicates = duplicates.join(
                enriched.select(*READ_KEY, updatable_values.alias("latest")), READ_KEY
            )
            changed_rows = duplicates.where(updatable_values != F.col("latest"))
            if changed_partitions := get_partition_values(
                changed_rows, table.partition_by
            ):
                updates = changed_rows.select(
                    *READ_KEY,
                    "latest.*",
                    timestamp_literal(as_of).alias("dw_updated_at"),
                )
                output_rows = output_rows.unionByName(
                    update_from(table.read(changed_partitions), updates, READ_KEY)
                )
        table.replace_partitions(changed_partitions, output_rows)


def append_facts(
    warehouse: Warehouse,
    batch: DataFrame,
    as_of: datetime,
    date_keys: DatePartitions = None,
    batch_size: int | None = None,
) -> FactLoadResult:
    """Append new reads to the fact table, and quarantine those with a missing dimension row.

    Facts are immutable. A quarantined read that is redelivered is retried with its original values.
    """
    fact_table = warehouse.fact_impression
    quarantine = warehouse.rejected_impressions
    with Scratch(get_table_codec(warehouse.spark)) as scratch:
        (duplicates, duplicate_count), (retries, retry_count) = (
            _find_loaded_and_quarantined(
                scratch, warehouse, batch, date_keys, batch_size
            )
        )
        retry_partitions = (
            get_partition_values(retries, quarantine.partition_by)
            if retry_count
            else []
        )
        retries = retries.drop("reason", "read_date_key")
        new_reads = anti_join(
            _exclude_existing_reads(
                scratch, batch, duplicates, duplicate_count, batch_size
            ),
            retries,
            READ_KEY,
        )
        candidates = anti_join(retries, duplicates, READ_KEY).unionByName(
            conform_to_schema(new_reads, retries.schema)
        )
        resolved = resolve_keys(
            candidates, MaterializedStarSchema(warehouse)
        ).withColumn("is_fact", F.isnull("reason"))
        (facts, added_count), (rejected, rejected_count) = scratch.split(
            resolved, "is_fact"
        )
        quarantined = replace_by_key(
            quarantine.read(retry_partitions), retries, enrich_reads(rejected), READ_KEY
        )
        write_facts = partial(fact_table.append, stamp(enrich_reads(facts), as_of))
        write_quarantine = partial(
            quarantine.replace_partitions, retry_partitions, quarantined
        )
        if retry_partitions:
            # Commit reads to the fact table before removing them from quarantine, so a failure cannot lose them.
            write_facts()
            write_quarantine()
        else:
            run_concurrently(warehouse.spark, write_facts, write_quarantine)
    return FactLoadResult(added_count, rejected_count)


def retry_quarantine(warehouse: Warehouse, as_of: datetime) -> FactLoadResult:
    """Move quarantined reads into the fact table if their article, reader and author now exist.

    Their mart dates are marked stale first, because the affected dates cannot be identified after the move.
    """
    quarantine = warehouse.rejected_impressions
    resolved = MaterializedStarSchema(warehouse).with_keys(quarantine.read(), "inner")
    warehouse.stale_mart_dates.append(resolved.select("read_date_key").distinct())
    return append_facts(warehouse, quarantine.read(), as_of, quarantine.partitions())


def resolve_keys(reads: DataFrame, star: Star) -> DataFrame:
    """Look up the article, reader and author surrogate keys, recording the first missing one, if any, in `reason`."""
    reasons = {
        f"no_{name}": F.col(f"{name}_key").isNull()
        for name in ("article", "reader", "author")
    }
    return star.with_keys(reads, "left").withColumn(
        "reason", first_matching_label(reasons)
    )


def fact_rows(reads: DataFrame, star: Star, as_of: datetime) -> DataFrame:
    """Build fact rows from reads, dropping unmatched reads instead of quarantining them."""
    return stamp(enrich_reads(star.with_keys(reads, "inner")), as_of)


def refine_missing_article_reasons(
    rejected: DataFrame, articles: DataFrame
) -> DataFrame:
    """Change `no_article` to `article_without_author` where the article is in the source but not the dimension."""
    existing_articles = articles.select(
        F.col("id").alias("article_id"), F.lit(True).alias("article_exists")
    )
    lacks_author = (F.col("reason") == "no_article") & F.col("article_exists")
    return (
        rejected.join(existing_articles, "article_id", "left")
        .withColumn(
            "reason",
            F.when(lacks_author, "article_without_author").otherwise(F.col("reason")),
        )
        .drop("article_exists")
    )


def _find_existing_reads(
    existing: DataFrame, batch: DataFrame, batch_size: int | None
) -> DataFrame:
    """Return existing reads that also appear in the batch. Materialize the result so Spark knows its actual size.

    Otherwise Spark estimates it to be as large as `existing` and shuffles the whole batch to join it. A backfill step
    overlaps earlier steps only on its boundary dates, so in that case the existing ids are broadcast if small enough.
    """
    ids = batch.select(*READ_KEY)
    if LARGE_BATCH_RATIO * existing.count() < (batch_size or batch.count()):
        ids = semi_join(ids, broadcast_if_small(existing.select(*READ_KEY)), READ_KEY)
    return semi_join(existing, ids, READ_KEY)


def _find_loaded_and_quarantined(
    scratch: Scratch,
    warehouse: Warehouse,
    batch: DataFrame,
    date_keys: DatePartitions,
    batch_size: int | None,
) -> list[DataFrameWithCount]:
    """Return the loaded and the quarantined reads that match the batch, with row counts, using a single lookup."""
    fact_table = warehouse.fact_impression
    quarantine = warehouse.rejected_impressions
    loaded_ids = fact_table.read(date_keys).select(*READ_KEY)
    quarantined = quarantine.read(date_keys)
    if not fact_table.has_rows(date_keys) and not quarantine.has_rows(date_keys):
        return [(loaded_ids, 0), (quarantined, 0)]
    existing = union_all(
        [
            quarantined.withColumn("is_fact", F.lit(False)),
            loaded_ids.withColumn("is_fact", F.lit(True)),
        ]
    )
    return scratch.split(_find_existing_reads(existing, batch, batch_size), "is_fact")


def _exclude_existing_reads(
    scratch: Scratch,
    batch: DataFrame,
    duplicates: DataFrame,
    duplicate_count: int,
    batch_size: int | None,
) -> DataFrame:
    """Remove `duplicates` from the batch, using the smaller id set (duplicate or new) as the broadcast candidate.

    After a failed run nearly all reads are duplicates, too many to broadcast, and would be shuffled only to be dropped.
    """
    if not duplicate_count:
        return batch
    if 2 * duplicate_count <= (batch_size or batch.count()):
        return anti_join(
            batch, broadcast_if_small(duplicates.select(*READ_KEY)), READ_KEY
        )
    new_ids = scratch.table(
        anti_join(batch.select(*READ_KEY), duplicates, READ_KEY).toDF("new_id")
    )
    return batch.join(
        broadcast_if_small(new_ids),
        F.col(*READ_KEY).eqNullSafe(new_ids["new_id"]),
        "left_semi",
    )
