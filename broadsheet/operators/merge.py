"""Keyed merges: what INSERT ... ON CONFLICT does in a database, as functions of DataFrames.

Keys are never null, and a batch holds each key once. `first_per_key` and `collapse_versions`
bring a log with repeats into that form.

The stored side only ever meets the batch's keys in semi and anti joins. A small batch is then
broadcast and the stored table is not shuffled, which a full outer join could not offer.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.joins import semi_join, anti_join


def collapse_versions(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    latest: Collection[str],
    **aggregates: Column,
) -> DataFrame:
    """One row per key, as if its rows had been upserted one by one in `order`.

    The columns in `latest` come from the key's last row and all others from its first, nulls
    included. This is an aggregation, not a window, so copies of a hot key meet before the shuffle.
    """
    position = F.struct(*order)
    values = [name for name in rows.columns if name not in keys]
    sides = {
        "_first": (F.min_by, [name for name in values if name not in latest]),
        "_last": (F.max_by, [name for name in values if name in latest]),
    }
    picks = {
        side: pick(F.struct(*names), position)
        for side, (pick, names) in sides.items()
        if names
    }
    collapsed = rows.groupBy(*keys).agg(
        *[value.alias(name) for name, value in (picks | aggregates).items()]
    )
    return collapsed.select(*keys, *[f"{side}.*" for side in picks], *aggregates)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's first row in `order`."""
    return collapse_versions(rows, keys, order, latest=())


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Each key's last row in `order`, with any `aggregates` of all its rows."""
    return collapse_versions(rows, keys, order, latest=rows.columns, **aggregates)


def get_upserted_rows(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str],
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """The rows that `upsert` inserts or updates, without those it leaves alone."""
    kept = [
        name for name in stored.columns if name not in keys and name not in overwrite
    ]
    merged = _overwrite_from_match(batch, semi_join(stored, batch, keys), keys, kept)
    is_update = F.col("_match").isNotNull()
    for name, value in (on_update or {}).items():
        merged = merged.withColumn(
            name, F.when(is_update, value).otherwise(F.col(name))
        )
    return conform_to_schema(merged, stored.schema)


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    overwrite: Collection[str],
    on_update: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Insert new keys whole; a stored key takes only the `overwrite` columns, even if they are null.

    `on_update` sets further columns of the updated rows from the batch row, as a trigger would.
    """
    return replace_by_key(
        stored,
        batch,
        get_upserted_rows(stored, batch, keys, overwrite, on_update),
        keys,
    )


def update_from(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Give stored rows the values of `changes` in the columns that both have. No row is added."""
    shared = [
        name for name in changes.columns if name in stored.columns and name not in keys
    ]
    return _overwrite_from_match(stored, changes, keys, shared).drop("_match")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The batch rows whose key is not stored."""
    return anti_join(batch, semi_join(stored, batch, keys), keys)


def insert_if_absent(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the batch rows with a new key; a stored row always wins."""
    return stored.unionByName(
        conform_to_schema(filter_new_rows(batch, stored, keys), stored.schema)
    )


def replace_by_key(
    stored: DataFrame, scope: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove every stored row whose key is in `scope`, then add `rows`."""
    return anti_join(stored, scope, keys).unionByName(
        conform_to_schema(rows, stored.schema)
    )


def with_defaults(
    rows: DataFrame, stored: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Add the stored table's columns that `rows` lack, as their default or null. Explicit nulls stay."""
    omitted = [column for column in stored.schema if column.name not in rows.columns]
    return rows.withColumns(
        {
            column.name: defaults.get(column.name, F.lit(None)).cast(column.dataType)
            for column in omitted
        }
    )


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """The rows with exactly the schema's columns, in its order and of its types."""
    if missing := set(schema.names) - set(rows.columns):
        raise ValueError(f"The rows lack the columns {sorted(missing)}")
    return rows.to(schema.toNullable())


def _overwrite_from_match(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Give rows the `columns` of their match in `other`. The added `_match` is null where there is none."""
    quoted = {name: f"`{name}`" for name in rows.columns}
    values = other.selectExpr(
        *[quoted[key] for key in keys],
        f"struct({', '.join(map(quoted.get, columns))}) AS _match",
    )
    taken = {
        name: f"if(_match IS NULL, {quoted[name]}, _match.{quoted[name]}) AS {quoted[name]}"
        for name in columns
    }
    return rows.join(values, list(keys), "left").selectExpr(
        *(quoted | taken).values(), "_match"
    )
