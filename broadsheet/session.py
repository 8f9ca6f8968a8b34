"""Spark session configuration and concurrent execution of independent job steps."""

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
PARQUET_CODEC_CONF = "spark.sql.parquet.compression.codec"
DIMENSION_BROADCAST_CONF = "spark.broadsheet.dimensionBroadcastBytes"
BROADCASTS_PER_HEAP = 16
MOST_BROADCAST_BYTES = 512 << 20
# Streaming state holds the ID of every read. RocksDB keeps it on disk and checkpoints only the changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    SKEW_JOIN_CONF: "true",
    # The default encoding has no min/max statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load builds many small query plans. These two settings reduce the planning overhead of each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "broadsheet", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the master and resources come from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share this machine's filesystem."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_defaults(spark: SparkSession) -> None:
    """Apply the performance settings that the jobs rely on, without overriding user configuration.

    By default, Spark does not split a skewed join key when the next step groups by that key, so every
    read of a viral article would go to one task. A task writing a partitioned table would also buffer
    and sort all its rows first, even when they all belong to one partition, as log rows do.
    """
    defaults = {
        SKEW_JOIN_CONF: "true",
        MAX_CONCURRENT_WRITERS_CONF: "16",
        **STATE_STORE_SETTINGS,
    }
    if is_local(spark):
        defaults[LISTING_PARALLELISM_CONF] = str(spark.sparkContext.defaultParallelism)
    for setting, value in defaults.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, value)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the memory limit in bytes for a broadcast dimension, or -1 if auto-broadcast is disabled.

    Unless configured, the limit is a capped fraction of the smaller of the driver and executor heaps.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not is_local(spark):
        heap_bytes = min(
            heap_bytes,
            spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20,
        )
    return int(
        spark.conf.get(
            DIMENSION_BROADCAST_CONF,
            str(min(heap_bytes // BROADCASTS_PER_HEAP, MOST_BROADCAST_BYTES)),
        )
    )


def get_table_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, or zstd if unset. Spark's default, Snappy, compresses random IDs poorly."""
    return spark.conf.get(PARQUET_CODEC_CONF, None) or "zstd"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that write to different tables concurrently and return their results in order.

    Waits for all steps before returning or raising, so a failed job leaves no writer running.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
