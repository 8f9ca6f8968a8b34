"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from broadsheet.session import apply_defaults, is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]
DataFrameWithCount = tuple[DataFrame, int]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under `spark.checkpoint.dir`."""
    return (
        f"{_get_checkpoint_root(spark).rstrip('/')}/broadsheet/{prefix}-{uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage and gives the planner accurate size statistics for choosing a join strategy.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, /, **aggregates: Column
) -> DataFrameWithMetrics:
    """Materialize a DataFrame and return it with aggregate metrics collected in the same pass."""
    return _write_and_read(
        df, df.sparkSession, new_scratch_folder(df.sparkSession, "step"), aggregates
    )


@contextmanager
def temporary(
    df: DataFrame,
    spark: SparkSession | None = None,
    codec: str | None = None,
    /,
    **aggregates: Column,
) -> Iterator[DataFrameWithMetrics]:
    """Like `materialize_with_metrics`, but delete the scratch folder when the context exits.

    The data is read back with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or df.sparkSession
    path = new_scratch_folder(spark, "temporary")
    result = _write_and_read(df, spark, path, aggregates, codec)
    try:
        yield result
    finally:
        _delete_scratch_folder(spark, path)


class Scratch(ExitStack):
    """Manage multiple `temporary` DataFrames and clean them up on exit. `codec` overrides the session's codec."""

    def __init__(self, codec: str | None = None):
        super().__init__()
        self._codec = codec

    def measured(self, df: DataFrame, /, **aggregates: Column) -> DataFrameWithMetrics:
        """Materialize a DataFrame and return it with aggregate metrics collected during the write."""
        apply_defaults(df.sparkSession)
        return self.enter_context(temporary(df, None, self._codec, **aggregates))

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and return it."""
        return self.measured(df)[0]

    def split(self, df: DataFrame, flag_col: str) -> list[DataFrameWithCount]:
        """Materialize `df` and return (DataFrame, row count) pairs for `flag_col` true and false, in that order.

        A single write partitions the data by the flag, so reading one partition does not scan the other.
        """
        spark = df.sparkSession
        path = new_scratch_folder(df.sparkSession, "temporary")
        apply_defaults(spark)
        count_exprs = {
            "true": F.count_if(flag_col),
            "false": F.count_if(~F.col(flag_col)),
        }
        materialized_df, counts = _write_and_read(
            df, spark, path, count_exprs, self._codec, flag_col
        )
        self.callback(_delete_scratch_folder, spark, path)
        empty_df = materialized_df.drop(flag_col).limit(0)
        return [
            (
                (
                    spark.read.schema(empty_df.schema).parquet(
                        f"{path}/{flag_col}={value}"
                    )
                    if count
                    else empty_df
                ),
                count,
            )
            for value, count in counts.items()
        ]


def _write_and_read(
    df: DataFrame,
    spark: SparkSession,
    path: str,
    aggregates: dict[str, Column],
    codec: str | None = None,
    partition_by: str | None = None,
) -> DataFrameWithMetrics:
    metrics = dict.fromkeys(aggregates)
    if aggregates:
        # Serialize to JSON because an Observation returns arrays as JVM objects.
        metrics_json = F.to_json(
            F.struct(*[expr.alias(name) for name, expr in aggregates.items()])
        )
        observation = Observation()
        df.observe(observation, metrics_json.alias("json")).write.parquet(
            path, partitionBy=partition_by, compression=codec
        )
        metrics |= json.loads(observation.get["json"])
    else:
        df.write.parquet(path, partitionBy=partition_by, compression=codec)
    return spark.read.schema(df.schema).parquet(path), metrics


def _delete_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="broadsheet-"))
    return sc.getCheckpointDir()
