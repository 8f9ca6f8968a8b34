"""The date dimension. Reads outside its range remain in the fact table but are excluded from the mart."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.times import date_key, iso_weekday
from broadsheet.warehouse.layout import Warehouse

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2036, 1, 1)


def in_calendar(date_col: Column) -> Column:
    """Check whether a date is within the range of the date dimension."""
    return (date_col >= CALENDAR_START) & (date_col < CALENDAR_END)


def build_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Generate one row per day in [start, end). Week 1 begins on a year's first Monday; earlier days are week 0."""
    days_df = spark.range((end - start).days, numPartitions=1)
    date_col = F.col("full_date")
    return days_df.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date")
    ).withColumns(
        {
            "date_key": date_key(date_col),
            "day_of_week": iso_weekday(date_col),
            "day_name": F.date_format(date_col, "EEEE"),
            "day_of_month": F.dayofmonth(date_col),
            "day_of_year": F.dayofyear(date_col),
            "week_of_year": F.floor(
                (F.dayofyear(date_col) + 6 - F.weekday(date_col)) / 7
            ).cast("int"),
            "month_num": F.month(date_col),
            "month_name": F.date_format(date_col, "MMMM"),
            "quarter": F.quarter(date_col),
            "year": F.year(date_col),
            "is_weekend": iso_weekday(date_col) >= 6,
        }
    )


def ensure_calendar(warehouse: Warehouse) -> None:
    """Populate the date dimension if it is empty."""
    if not warehouse.dim_date.has_rows():
        warehouse.dim_date.overwrite(build_calendar(warehouse.spark))
