"""Registry of named queries and reports."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from broadsheet.audits.reconciliation import row_counts
from broadsheet.reports import editorial, readership
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.star import Star, MaterializedStarSchema
from broadsheet.warehouse.watermarks import all_watermarks

PACKAGES = (
    "plans",
    "warehouse",
    "sources",
    "feed",
    "streaming",
    "audits",
    "reports",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's `queries` module. Each takes a directory of source tables."""
    modules = [import_module(f"broadsheet.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _wrap_star_report(
    report: Callable[[Star], DataFrame],
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: report(MaterializedStarSchema(warehouse))


# Reports on a stored warehouse. After a full load, each matches the built-in query of the same name, if one exists.
WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "watermarks": all_watermarks,
    "load_runs": lambda warehouse: warehouse.load_runs.read().orderBy(
        "as_of", ascending=False
    ),
    "feed_runs": lambda warehouse: warehouse.feed_runs.read().orderBy(
        "run_at", ascending=False
    ),
    "mart_dq_daily": lambda warehouse: warehouse.mart_dq_daily.read().orderBy(
        "scrape_date", ascending=False
    ),
    "mart_article": lambda warehouse: warehouse.mart_article.read(),
    "hourly_reads": lambda warehouse: warehouse.hourly_reads.read(),
    "hourly_feed_quality": lambda warehouse: warehouse.hourly_feed_quality.read(),
    "table_row_counts": _wrap_star_report(row_counts),
    "articles_per_year": _wrap_star_report(editorial.live_articles_per_year),
    "top_authors": _wrap_star_report(editorial.most_prolific_authors),
    "author_scorecard": _wrap_star_report(editorial.author_output_and_reach),
    "publishing_lag_by_month": _wrap_star_report(editorial.publishing_lag),
    "daily_category_reads": _wrap_star_report(readership.by_day_and_category),
    "readership_rollup": _wrap_star_report(readership.subtotals),
    "top_articles_daily": _wrap_star_report(readership.most_read_each_day),
    "reads_by_weekday_hour": _wrap_star_report(readership.by_weekday_and_hour),
    "audience_by_age_group": _wrap_star_report(readership.by_audience_and_category),
}
