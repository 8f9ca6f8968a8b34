"""Helpers for merging a batch into an existing table with minimal rewrites."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.operators.joins import semi_join
from broadsheet.operators.keys import fill_surrogate_keys
from broadsheet.operators.merge import (
    conform_to_schema,
    get_upserted_rows,
    replace_by_key,
    upsert,
)
from broadsheet.sources.tables import Partition, Table, get_partition_values
from broadsheet.warehouse.enrich import stamp


def merge_dimension(
    dimension: Table,
    batch: DataFrame,
    natural_id: str,
    update_columns: Collection[str],
    as_of: datetime,
) -> None:
    """Upsert a materialized batch by natural key. Existing rows keep their surrogate keys; new rows get higher ones."""
    unkeyed = stamp(batch, as_of).withColumn(
        dimension.key_column, F.lit(None).cast("bigint")
    )
    assign_keys = partial(
        fill_surrogate_keys,
        key=dimension.key_column,
        natural_id=natural_id,
        after=dimension.last_key,
    )
    if dimension.has_rows():
        existing = dimension.read()
        upserted = get_upserted_rows(
            existing, unkeyed, [natural_id], [*update_columns, "dw_updated_at"]
        )
        dimension.overwrite(
            replace_by_key(existing, batch, assign_keys(upserted), [natural_id])
        )
    else:
        dimension.overwrite(assign_keys(unkeyed))


def find_partitions_with_keys(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    candidate_partitions: Collection[Partition] | None = None,
) -> list[Partition]:
    """Return the partitions containing any key in the batch, searching only `candidate_partitions` if given."""
    if not table.has_rows(candidate_partitions):
        return []
    return get_partition_values(
        semi_join(table.read(candidate_partitions), batch, keys), table.partition_by
    )


def merge_partitions(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    update_columns: Collection[str],
    candidate_partitions: Collection[Partition] | None = None,
) -> None:
    """Upsert into a partitioned table. Only partitions with an updated row are rewritten."""
    affected = find_partitions_with_keys(table, batch, keys, candidate_partitions)
    table.replace_partitions(
        affected,
        (
            upsert(table.read(affected), batch, keys, update_columns)
            if affected
            else batch
        ),
    )


def replace_where(table: Table, condition: Column, replacements: DataFrame) -> None:
    """Replace the rows matching `condition` with `replacements`. Rewrites the whole table, so it should be small."""
    retained = table.read().where(~condition.eqNullSafe(True))
    table.overwrite(
        retained.unionByName(conform_to_schema(replacements, retained.schema)).hint(
            "rebalance"
        )
    )
