"""The author and reader dimensions (SCD Type 1). Changes overwrite the existing row; no history is kept."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from broadsheet.sources.scratch import Scratch
from broadsheet.sources.tables import Table
from broadsheet.warehouse.enrich import enrich_authors, enrich_readers
from broadsheet.warehouse.layout import Warehouse
from broadsheet.warehouse.merging import merge_dimension
from broadsheet.warehouse.rules import LoadRules


def merge_authors(
    warehouse: Warehouse, authors: DataFrame, as_of: datetime, rules: LoadRules
) -> None:
    """Merge source authors into the author dimension."""
    _merge_people(
        warehouse.dim_author,
        enrich_authors(authors),
        "author_id",
        rules.dim_author,
        as_of,
    )


def merge_readers(
    warehouse: Warehouse, readers: DataFrame, as_of: datetime, rules: LoadRules
) -> None:
    """Merge source readers into the reader dimension."""
    _merge_people(
        warehouse.dim_reader,
        enrich_readers(readers),
        "reader_id",
        rules.dim_reader,
        as_of,
    )


def _merge_people(
    dimension: Table,
    batch: DataFrame,
    key: str,
    update_columns: Collection[str],
    as_of: datetime,
) -> None:
    """Upsert the batch, materializing it first if the dimension already has rows.

    Merging into existing rows scans the batch several times, and a live source could change between scans.
    """
    with Scratch() as scratch:
        merge_dimension(
            dimension,
            scratch.table(batch) if dimension.has_rows() else batch,
            key,
            update_columns,
            as_of,
        )
