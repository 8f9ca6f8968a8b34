"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.arrays import iter_text_slices
from broadsheet.llm.memory import release_free_memory
from broadsheet.session import apply_defaults
from broadsheet.sources.scratch import (
    DataFrameWithMetrics,
    Scratch,
    materialize_with_metrics,
)

BROADCAST_SETTING = "spark.broadsheet.broadcastBytes"
BROADCAST_BYTES = 32 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> None:
    """Apply the library defaults and set a small Arrow batch size unless the user has configured one."""
    apply_defaults(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each write completes."""
    prepare_session(spark)
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


class Workspace(Scratch):
    """Intermediate tables in the shared checkpoint directory. They survive executor loss and are deleted on exit."""

    def measured(self, df: DataFrame, /, **aggregates: Column) -> DataFrameWithMetrics:
        """Materialize `df` with metrics, then release the shuffle files and working memory it no longer needs."""
        with freeing_shuffles(df.sparkSession):
            result = super().measured(df, **aggregates)
        release_free_memory(df.sparkSession)
        return result

    def lookup(self, df: DataFrame, payload_bytes: Column | int = 0) -> DataFrame:
        """Materialize a lookup table scoped to this workspace. See `materialize_lookup_table`."""
        return _broadcast_if_small(
            *self.measured(df, bytes=_total_bytes(df, payload_bytes))
        )


def materialize_lookup_table(
    df: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Materialize a lookup table and broadcast it if small, so joins avoid shuffling document text.

    The size estimate includes `payload_bytes` per row for strings and arrays. Tables up to
    `spark.broadsheet.broadcastBytes` (default 32 MB) are broadcast; larger ones use a shuffle join.
    """
    prepare_session(df.sparkSession)
    return _broadcast_if_small(
        *materialize_with_metrics(df, bytes=_total_bytes(df, payload_bytes))
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by `doc_id`, keeping the row with the lexicographically greatest text."""
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    df = valid_docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        df.groupBy("doc_id")
        .agg(F.max_by("row", F.struct("text", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def with_labels(
    workspace: Workspace, df: DataFrame, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a binary `label` on `doc_id`. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    valid_labels = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    return df.join(workspace.lookup(valid_labels), "doc_id", how)


def lot(*keys: Column | str) -> Column:
    """Hash the keys to a value between 0 and 1 for deterministic sampling."""
    return F.xxhash64(*keys) / 2.0**64 + 0.5


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to size-bounded slices of texts, treating nulls as empty strings."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    # Mark as nondeterministic so the optimizer never copies the UDF into a filter, which would evaluate it twice.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()


def struct_array(**fields: Any) -> pa.Array:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.record_batch(fields).to_struct_array()


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal config rows without running Python on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal as a single expression, regardless of its number of elements."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def _total_bytes(df: DataFrame, payload_bytes: Column | int) -> Column:
    return F.sum(F.lit(8 * len(df.columns) + 16).cast("bigint") + payload_bytes)


def _broadcast_if_small(df: DataFrame, metrics: dict[str, Any]) -> DataFrame:
    threshold_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return F.broadcast(df) if (metrics["bytes"] or 0) <= threshold_bytes else df
