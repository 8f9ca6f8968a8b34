"""Post-load validation of primary key, not-null and foreign key constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.labels import first_matching_label
from broadsheet.functions.times import date_from_key, local_date
from broadsheet.operators.joins import union_all, anti_join
from broadsheet.sources.base import Source
from broadsheet.warehouse.calendar import in_calendar
from broadsheet.warehouse.layout import Warehouse

# Maps each source and raw table to (key columns, other required columns).
SOURCE_KEYS = {
    "authors": (["author_id"], []),
    "readers": (["reader_id"], []),
    "articles": (["id"], ["title"]),
    "article_impressions": (["impression_id"], ["read_date", "read_at"]),
    "raw_articles": (["id"], ["title"]),
    "raw_impressions": (["impression_id"], ["read_date", "read_at"]),
    "feed_pages": (["run_id", "page_no"], []),
}

# Maps each star schema table to its unique columns. Other columns ending in `_key` are foreign keys.
STAR_KEYS = {
    "dim_author": ("author_key", "author_id"),
    "dim_reader": ("reader_key", "reader_id"),
    "dim_article": ("article_key", "article_id"),
    "fact_activity": ("activity_key", "article_key"),
    "fact_impression": ("impression_id",),
}


def check_key_constraints(
    df: DataFrame, key: Sequence[str], required_columns: Sequence[str] = ()
) -> DataFrame:
    """Return a one-row summary counting duplicate keys and rows with a null key or required column."""
    has_null = F.array_contains(
        F.array(*[F.col(name).isNull() for name in (*key, *required_columns)]), True
    )
    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("rows"), F.count_if(has_null).alias("null_rows")
    )
    totals = key_counts.agg(
        _sum_or_zero(F.col("rows")).alias("total_rows"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        _sum_or_zero(F.col("rows") - 1).alias("surplus_rows"),
        _sum_or_zero(F.col("null_rows")).alias("null_rows"),
    )
    return totals.withColumn(
        "passed", (F.col("duplicate_keys") == 0) & (F.col("null_rows") == 0)
    )


def find_orphan_keys(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count rows per foreign key value missing from the parent table. Aggregates before the join to avoid skew."""
    grouped = child_df.where(F.col(foreign_key).isNotNull()).groupBy(
        F.col(foreign_key).alias("missing_key")
    )
    parent_keys = parent_df.select(F.col(parent_key).alias("missing_key"))
    orphans = anti_join(
        grouped.agg(F.count("*").alias("orphan_rows")), parent_keys, ["missing_key"]
    )
    return orphans.select(
        F.lit(foreign_key).alias("child_column"),
        F.col("missing_key").cast("string"),
        "orphan_rows",
    )


def find_dates_outside_calendar(
    df: DataFrame, date_columns: Mapping[str, Column]
) -> DataFrame:
    """Find dates missing from the date dimension in a single scan. Returns the same schema as `find_orphan_keys`."""
    date_map = F.create_map(
        *[expr for name, day in date_columns.items() for expr in (F.lit(name), day)]
    )
    out_of_range = df.select(F.explode(date_map).alias("child_column", "day")).where(
        ~in_calendar(F.col("day"))
    )
    grouped = out_of_range.groupBy(
        "child_column", F.date_format("day", "yyyyMMdd").alias("missing_key")
    )
    return grouped.agg(F.count("*").alias("orphan_rows"))


def check_source_keys(source: Source) -> DataFrame:
    """Run `check_key_constraints` on every source and raw table.

    Raw logs contain duplicate keys by design, so they are expected to fail.
    """
    return union_all(
        check_key_constraints(source.read(table), key, required_columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, (key, required_columns) in SOURCE_KEYS.items()
    )


def find_source_orphans(source: Source) -> DataFrame:
    """Find orphan foreign keys and dates outside the calendar in the source articles and reads."""
    authors, articles, reads = (
        source.read(table) for table in ("authors", "articles", "article_impressions")
    )
    article_dates = {
        name: local_date(F.col(name))
        for name in ("published_at", "created_at", "updated_at")
    }
    violations = [
        ("articles", find_orphan_keys(articles, "author_id", authors, "author_id")),
        ("articles", find_dates_outside_calendar(articles, article_dates)),
        ("article_impressions", find_orphan_keys(reads, "article_id", articles, "id")),
        (
            "article_impressions",
            find_orphan_keys(reads, "reader_id", source.read("readers"), "reader_id"),
        ),
        (
            "article_impressions",
            find_orphan_keys(reads, "author_id", authors, "author_id"),
        ),
        (
            "article_impressions",
            find_dates_outside_calendar(reads, {"read_date": F.col("read_date")}),
        ),
    ]
    return union_all(
        df.select(F.lit(table).alias("child_table"), "*") for table, df in violations
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that violates a key constraint in the `STAR_KEYS` tables, with its row count.

    `problem` is `duplicate` or `missing` (null) for a unique column, and `orphan` for a foreign key with no
    matching dimension row or a date key that is not in the calendar. The result is empty if all constraints hold.
    """
    violations = []
    for table, unique_columns in STAR_KEYS.items():
        table_df = tables[table]
        table_violations = [
            _find_unique_key_violations(table_df, column) for column in unique_columns
        ]
        for column in table_df.columns:
            dimension = f"dim_{column.removesuffix('_key')}"
            if dimension in STAR_KEYS and dimension != table:
                orphans = find_orphan_keys(table_df, column, tables[dimension], column)
                table_violations.append(
                    orphans.select(
                        "child_column", F.lit("orphan"), "missing_key", "orphan_rows"
                    )
                )
        if date_keys := [
            column for column in table_df.columns if column.endswith("_date_key")
        ]:
            table_violations.append(_find_orphan_date_keys(table_df, date_keys))
        violations += [df.select(F.lit(table), "*") for df in table_violations]
    return union_all(
        df.toDF("table_name", "column_name", "problem", "key_value", "row_count")
        for df in violations
    )


def check_star(warehouse: Warehouse) -> DataFrame:
    """Run `find_key_violations` on the stored star schema and sum `row_count` by table, column and problem."""
    violations = find_key_violations(
        {name: getattr(warehouse, name).read() for name in STAR_KEYS}
    )
    return violations.groupBy("table_name", "column_name", "problem").agg(
        F.sum("row_count").alias("row_count")
    )


def _find_unique_key_violations(df: DataFrame, column: str) -> DataFrame:
    violation_type = first_matching_label(
        {"missing": F.isnull(column), "duplicate": F.col("count") > 1}
    )
    violations = df.groupBy(column).count().where(violation_type.isNotNull())
    return violations.select(
        F.lit(column).alias("name"),
        violation_type,
        F.col(column).cast("string"),
        "count",
    )


def _find_orphan_date_keys(df: DataFrame, date_keys: Sequence[str]) -> DataFrame:
    key_counts = (
        df.unpivot([], list(date_keys), "name", "key")
        .dropna()
        .groupBy("name", "key")
        .count()
    )
    orphans = key_counts.where(
        ~in_calendar(date_from_key(F.col("key"))).eqNullSafe(True)
    )
    return orphans.select("name", F.lit("orphan"), F.col("key").cast("string"), "count")


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
