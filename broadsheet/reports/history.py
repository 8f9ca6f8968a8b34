"""Point-in-time article reports, built from the raw change log because the dimension keeps no history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import union_all
from broadsheet.operators.merge import last_per_key
from broadsheet.operators.windows import (
    SplitWindow,
    lead_scan,
    lag_scan,
    row_number,
    running_max,
)
from broadsheet.sources.scratch import materialize

TRACKED_COLUMNS = ("title", "category", "author_id", "is_deleted")


def build_version_history(change_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 article history. Each version is valid from its first `updated_at` until the next version."""
    deduplicated = _deduplicate_change_log(
        change_log.withColumn("is_deleted", F.col("deleted_at").isNotNull()),
        *TRACKED_COLUMNS
    )
    state = F.struct(*TRACKED_COLUMNS)
    updated_at = F.col("updated_at")
    with_previous = (
        SplitWindow.over(deduplicated, ["id"], ["updated_at"])
        .with_columns(before=lag_scan(state))
        .rows()
    )
    changes = materialize(
        with_previous.where(~state.eqNullSafe(F.col("before"))).drop("before")
    )
    versions = SplitWindow.over(changes, ["id"], ["updated_at"]).with_columns(
        version_no=row_number(), valid_to=lead_scan(updated_at)
    )
    return versions.rows().selectExpr(
        "id",
        "int(version_no) AS version_no",
        *TRACKED_COLUMNS,
        "updated_at AS valid_from",
        "valid_to"
    )


def count_reads_by_point_in_time_category(
    reads: DataFrame, change_log: DataFrame
) -> DataFrame:
    """Count daily reads by the article's category at read time.

    Implements an as-of join by sorting reads and versions together and forward-filling the latest version.
    A range join would pair every read of a frequently updated article with every one of its versions.
    """
    version_events = _deduplicate_change_log(change_log, "category").selectExpr(
        "id AS article_id",
        "updated_at AS time",
        "false AS is_read",
        "struct(updated_at, category) AS version",
    )
    # The hash tiebreaker only lets the window split reads with the same timestamp; their order does not matter.
    read_events = reads.selectExpr(
        "article_id",
        "read_at AS time",
        "true AS is_read",
        "xxhash64(impression_id) AS tie",
        "read_date",
    )
    window = SplitWindow.over(
        union_all([version_events, read_events]),
        ["article_id"],
        ["time", "is_read", "tie"],
    )
    versioned_reads = (
        window.with_columns(current=running_max(F.col("version")))
        .rows()
        .where("is_read")
    )
    has_version = F.col("current").isNotNull().alias("has_version")
    return versioned_reads.groupBy(
        "read_date", has_version, F.col("current.category").alias("category")
    ).agg(
        F.count("*").alias("total_reads"),
        F.count_distinct("article_id").alias("unique_articles"),
    )


def _deduplicate_change_log(change_log: DataFrame, *columns: str) -> DataFrame:
    """Keep the last ingested row per article and `updated_at`, dropping rows with a null `updated_at`."""
    timestamped = change_log.where(F.col("updated_at").isNotNull()).select(
        "id", "updated_at", "row_id", *columns
    )
    return materialize(
        last_per_key(timestamped, ["id", "updated_at"], ["row_id"]).drop("row_id")
    )
