"""Daily id reconciliation to detect hard deletes, which watermark-based loads cannot capture."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.sources.base import Source
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.tombstones import find_hard_deletes, flag_hard_deletes

logger = logging.getLogger(__name__)


def run_delete_sync(source: Source, warehouse_dir: str, as_of: datetime) -> int:
    """Flag active articles missing from the source as deleted at `as_of`, and return the number flagged."""
    warehouse = Warehouse(source.spark, warehouse_dir)
    active_articles = warehouse.dim_article.read().where(~F.col("is_deleted"))
    hard_deletes = find_hard_deletes(active_articles, source.read("articles"))
    deleted_count = flag_hard_deletes(
        warehouse,
        hard_deletes.withColumn("deleted_at", timestamp_literal(as_of)),
        as_of,
    )
    logger.info("Flagged %d hard deletes", deleted_count)
    return deleted_count
