"""The daily readership mart: read metrics by category, province, device, platform and membership type."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from broadsheet.functions.measures import rounded_ratio
from broadsheet.sources.tables import Partition
from broadsheet.warehouse.enrich import stamp
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.star import Star, MaterializedStarSchema

GRAIN = "read_date_key category author_province reader_province device_class platform membership_type".split()
READS_PER_TASK = 200_000


def mart_rows(star: Star) -> DataFrame:
    """Aggregate read facts within the date dimension's range, including null groups and deleted articles.

    Reads are shuffled once, with the partition count scaled to their volume. Distinct articles and readers are
    counted with `dense_rank`, as two distinct counts in one aggregation would buffer and shuffle each row three times.
    """
    reads = star.reads("article", "reader", "author", only=GRAIN)
    grain_window = Window.partitionBy(*GRAIN)
    ranks = {
        f"{name}_rank": F.dense_rank().over(grain_window.orderBy(f"{name}_key"))
        for name in ("article", "reader")
    }
    totals = (
        reads.select(
            *GRAIN, "article_key", "reader_key", "read_duration_sec", "is_completed"
        )
        .repartition(star.most_reads() // READS_PER_TASK + 1, *GRAIN)
        .withColumns(ranks)
        .groupBy(*GRAIN)
        .agg(
            F.count("*").alias("total_reads"),
            F.max("article_rank").cast("bigint").alias("unique_articles"),
            F.max("reader_rank").cast("bigint").alias("unique_readers"),
            F.sum("read_duration_sec").alias("seconds"),
            F.count("read_duration_sec").alias("timed_reads"),
            F.count_if("is_completed").alias("completed_reads"),
        )
    )
    date_lookup = star.calendar.select(
        F.col("date_key").alias("read_date_key"), F.col("full_date").alias("read_date")
    )
    # The date dimension is fixed at 7,305 rows, so it is safe to broadcast.
    return totals.join(F.broadcast(date_lookup), "read_date_key").withColumns(
        {
            "avg_read_duration_sec": rounded_ratio(
                F.col("seconds"), F.col("timed_reads"), 10, 2
            ),
            "completion_rate": rounded_ratio(
                F.col("completed_reads"), F.col("total_reads"), 6, 4
            ),
        }
    )


def rebuild_mart(
    warehouse: Warehouse, as_of: datetime, star: Star | None = None
) -> None:
    """Overwrite the entire mart, restating every date with the current dimensions."""
    warehouse.mart_article.overwrite(
        stamp(mart_rows(star or MaterializedStarSchema(warehouse)), as_of)
    )


def refresh_mart(
    warehouse: Warehouse,
    date_keys: Collection[Partition],
    as_of: datetime,
    star: Star | None = None,
) -> None:
    """Recompute the given date partitions. Other partitions are not restated, even if a dimension has changed.

    Distinct counts are not additive across batches, so each date is recomputed from all of its facts.
    """
    aggregates = mart_rows(
        (star or MaterializedStarSchema(warehouse)).on_dates(date_keys)
    )
    warehouse.mart_article.replace_partitions(date_keys, stamp(aggregates, as_of))
