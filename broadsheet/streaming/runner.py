"""Stream files from a landing zone and pass each micro-batch to a load function."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from broadsheet.session import apply_defaults
from broadsheet.sources.scratch import new_scratch_folder, temporary

logger = logging.getLogger(__name__)

ReduceFn = Callable[[DataFrame], DataFrame]
LoadFn = Callable[[DataFrame, datetime], None]


@dataclass(frozen=True)
class Inbox:
    """A directory of incoming Parquet files and the settings for streaming from it.

    Attributes:
        checkpoint_dir: Checkpoint location. A restarted stream resumes from it.
        files_per_batch: Maximum number of files per micro-batch, processed oldest first.
        interval: Trigger interval, such as `5 minutes`. If unset, the stream processes all available
            files and then stops.
        repeats_keep_time: Whether the producer guarantees that all deliveries of a read have the same date
            and time. If so, streams of reads deduplicate within that date partition and are stateless.
    """

    spark: SparkSession
    folder: str
    checkpoint_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    repeats_keep_time: bool = False

    def read(self, schema: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            self.spark.readStream.schema(schema).options(**options).parquet(self.folder)
        )

    def start(
        self, stream_df: DataFrame, reduce_fn: ReduceFn, load_fn: LoadFn
    ) -> StreamingQuery:
        """Start a query that reduces each micro-batch to one row per key and loads it with the current time."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark runs a micro-batch in its own session, where adaptive query execution may be disabled.
            with temporary(reduce_fn(batch_df), self.spark) as (reduced_df, _):
                load_fn(reduced_df, datetime.now(UTC))
            logger.info("Loaded batch %d of %s", batch_id, self.folder)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint_dir)

    def start_on_reads(
        self, reads_df: DataFrame, reduce_fn: ReduceFn, load_fn: LoadFn
    ) -> StreamingQuery:
        """Like `start`, but run `reduce_fn` as a stateful aggregation across batches unless `repeats_keep_time` is set.

        Spark looks up earlier deliveries by key in its state store, so `load_fn` always receives a read
        with the date it is stored under and does not need to scan other date partitions.
        """
        if self.repeats_keep_time:
            return self.start(reads_df, reduce_fn, load_fn)
        apply_defaults(self.spark)
        return self.start(reduce_fn(reads_df), lambda batch_df: batch_df, load_fn)


def replay_log(
    log_df: DataFrame,
    arrival_order: Column,
    start_stream: Callable[[Inbox], StreamingQuery],
    num_chunks: int = 2,
) -> None:
    """Replay a stored log through a stream in chunks of similar size, split on the numeric `arrival_order`.

    The stream stops after each chunk and restarts from its checkpoint for the next.
    """
    spark = log_df.sparkSession
    inbox = Inbox(
        spark, new_scratch_folder(spark, "inbox"), new_scratch_folder(spark, "progress")
    )
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = log_df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, relativeError=0.01
    )
    chunk_index = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries),
        start=F.lit(0),
    )
    for i in range(len(boundaries) + 1):
        log_df.where(chunk_index == i).write.parquet(inbox.folder, mode="append")
        start_stream(inbox).awaitTermination()
