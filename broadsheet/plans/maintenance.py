"""Maintenance jobs that run between scheduled loads: quarantine retry and small-file compaction."""

from collections import Counter
from datetime import datetime

from pyspark.sql import SparkSession

from broadsheet.sources.tables import get_partition_values
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.mart import refresh_mart
from broadsheet.warehouse.reads import FactLoadResult, retry_quarantine


def run_retry(
    spark: SparkSession, warehouse_dir: str, as_of: datetime
) -> FactLoadResult:
    """Load quarantined reads that are now valid into the fact table, and refresh the mart for their dates.

    Dates left stale by a failed run are also refreshed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    result = retry_quarantine(warehouse, as_of)
    stale_dates = warehouse.stale_mart_dates
    if dates := get_partition_values(stale_dates.read(), "read_date_key"):
        refresh_mart(warehouse, dates, as_of)
        stale_dates.overwrite(stale_dates.read().limit(0))
    return result


def run_compaction(
    spark: SparkSession, warehouse_dir: str, max_writes: int = 8
) -> dict[str, int]:
    """Compact partitions with more than `max_writes` writes; return the number compacted per table.

    Late-arriving reads cause every hourly load to add small files to the partitions of recent weeks.
    """
    compacted = {}
    for name, table in Warehouse(spark, warehouse_dir).tables.items():
        fragmented = [
            partition
            for partition, writes in Counter(table.partitions()).items()
            if writes > max_writes
        ]
        if fragmented:
            table.replace_partitions(fragmented, table.read(fragmented))
            compacted[name] = len(fragmented)
    return compacted
