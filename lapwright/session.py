"""Helpers for configuring a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates a few hundred distinct classes. The default cache size of 100 would force repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Race files are small. The default open cost of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # The JIT is slow to optimise whole-stage codegen output for wide tables, which made scans ten times slower.
    "spark.sql.codegen.maxFields": "24",
    # Each task holds several off-heap copies of an Arrow batch. The default size is eight times this.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The live tables keep streaming state for every lap seen, so use RocksDB to let that state exceed the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The settings never affect results.

    Values set by the builder, the command line or the cluster take precedence over ``DEFAULT_SETTINGS``.
    """
    spark = (
        (builder or SparkSession.builder.appName("lapwright"))
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply each of the ``DEFAULT_SETTINGS`` that is not already set on the session.

    The table readers and the live tables call this, so their plans are safe to run in any session. The settings
    are not reverted, because the returned DataFrames are evaluated lazily.
    """
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small stages don't leave the cluster idle.

    Results are returned in input order. Each action inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
