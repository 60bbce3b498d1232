"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults, applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Text processing is CPU-heavy for its size, so keep AQE from over-coalescing small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    # A Python worker needs several times the batch size in memory, and smaller batches are no slower.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    # Duplicate keys are valid JSON, but by default Spark would drop the whole value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state holds every article id seen so far, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of local disk even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# These can be set only before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Otherwise a long-running stream accumulates checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The codegen cache defaults to 100 classes. One warehouse load fills it, and a streaming load needs more.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of a column expression takes more JVM calls than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_STEPS = 32


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply default settings and set the time zone. All dates, hours and partition paths in this library use UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    defaults = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        # A stream opens one state store per shuffle partition, and 200 are far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. If any step fails, the others still finish and the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
