"""Corpus table readers and the train/holdout split of the labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.frames import prepare_session

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from `<data_dir>/<name>.parquet`."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row's `doc_id` is in the 20% of the corpus held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (aliased to `label`), excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .where(~held_out())
        .select("doc_id", F.col(label_column).alias("label"))
    )
