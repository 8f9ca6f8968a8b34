"""Flag articles that were hard-deleted from the source. Their rows are retained in the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.times import timestamp_literal
from broadsheet.operators.joins import anti_join
from broadsheet.operators.merge import update_from
from broadsheet.sources.scratch import temporary
from broadsheet.warehouse.layout import Warehouse


def find_hard_deletes(dim_df: DataFrame, articles_df: DataFrame) -> DataFrame:
    """Return dimension rows whose article is missing from the source. Soft-deleted articles count as present."""
    return anti_join(
        dim_df, articles_df.select(F.col("id").alias("article_id")), ["article_id"]
    )


def flag_hard_deletes(
    warehouse: Warehouse, deletes_df: DataFrame, as_of: datetime
) -> int:
    """Flag each `article_key` as hard-deleted at its `deleted_at`, and return the number of deletes.

    Nothing is written if there are none. Impressions and the mart are unchanged, since past reads remain valid.
    """
    flags = {
        "is_deleted": F.lit(True),
        "hard_deleted": F.lit(True),
        "dw_updated_at": timestamp_literal(as_of),
    }
    with temporary(
        deletes_df.select("article_key", "deleted_at"), count=F.count("*")
    ) as (staged_df, metrics):
        if metrics["count"]:
            # Deletes are detected from the dimension, so update it last to let a retry detect them again.
            for table in (warehouse.fact_activity, warehouse.dim_article):
                table.overwrite(
                    update_from(
                        table.read(), staged_df.withColumns(flags), ["article_key"]
                    )
                )
    return metrics["count"]
