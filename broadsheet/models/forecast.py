"""Forecasting daily reads per category with a linear trend and multiplicative day-of-week seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_daily_reads(
    reads: DataFrame, articles: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count `actual_reads` per category and day from `start_date` to `end_date` inclusive, filling gaps with 0."""
    categories = articles.select(F.col("id").alias("article_id"), "category")
    per_article = (
        reads.where(F.col("read_date").between(start_date, end_date))
        .groupBy("article_id", "read_date")
        .count()
    )
    per_day = per_article.join(categories, "article_id").groupBy(
        "category", "read_date"
    )
    counts = per_day.agg(F.sum("count").alias("count"))
    # A category's map has at most one entry for each day of the range.
    counts_by_day = F.map_from_entries(F.collect_list(F.struct("read_date", "count")))
    series = counts.groupBy("category").agg(counts_by_day.alias("days"))
    date_spine = series.withColumn(
        "read_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    )
    actual_reads = F.coalesce(F.try_element_at("days", F.col("read_date")), F.lit(0))
    return date_spine.select(
        "category", "read_date", actual_reads.alias("actual_reads")
    )


def forecast_by_category(daily_reads: DataFrame, forecast_start: date) -> DataFrame:
    """Fit each category on the days before `forecast_start`, and return the remaining days with `forecast_reads`.

    Categories with no reads in the training period are excluded.
    """
    training_reads = F.when(F.col("read_date") < forecast_start, F.col("actual_reads"))
    category_window = Window.partitionBy("category")
    weekday_window = category_window.orderBy(F.weekday("read_date")).rangeBetween(0, 0)
    seasonal = daily_reads.withColumn(
        "factor",
        F.try_divide(
            F.avg(training_reads).over(weekday_window),
            F.avg(training_reads).over(category_window),
        ),
    )

    day_offset = F.datediff("read_date", F.lit(forecast_start))
    adjusted_reads = F.try_divide(training_reads, "factor")
    trend = (
        F.regr_intercept(adjusted_reads, day_offset).over(category_window)
        + F.regr_slope(adjusted_reads, day_offset).over(category_window) * day_offset
    )
    fitted = seasonal.withColumn(
        "forecast_reads", F.greatest(trend * F.col("factor"), F.lit(0.0))
    )
    return fitted.where((day_offset >= 0) & F.col("factor").isNotNull()).drop("factor")
