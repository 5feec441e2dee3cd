"""Tune scan and shuffle partition counts based on a table's row count.

Spark sizes partitions by bytes on disk. A lap takes a few bytes in Parquet but hundreds in a sort or a hash table, so
a default-sized partition would hold millions of laps and repeatedly spill to disk.
"""

import math
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 400_000

_MIN_BYTES_PER_ROW = 2
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_settings_lock = Lock()


def tune_partitions_for(table: DataFrame) -> DataFrame:
    """Increase the session's partition counts to suit a Parquet table, and return the table unchanged.

    User-configured values are preserved. The new values are not reverted, because DataFrames are evaluated lazily.
    """
    spark = table.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_partitions = min(cores, get_shuffle_partitions(spark))
    if (
        table._jdf.queryExecution().analyzed().stats().sizeInBytes()
        <= min_partitions * ROWS_PER_TASK * _MIN_BYTES_PER_ROW
    ):
        return table
    if (needed := math.ceil(table.count() / ROWS_PER_TASK)) > min_partitions:
        with _settings_lock:
            _raise_session_setting(
                spark,
                _INITIAL_PARTITIONS_SETTING,
                get_shuffle_partitions(spark),
                needed,
            )
            _raise_session_setting(
                spark,
                _MIN_SCAN_PARTITIONS_SETTING,
                int(spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None) or cores),
                needed,
            )
            spark.conf.set(
                _ADVISORY_PARTITION_SIZE_SETTING,
                spark.conf.get(_ADVISORY_PARTITION_SIZE_SETTING, None) or "24m",
            )
    return table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def _raise_session_setting(
    spark: SparkSession, key: str, present: int, needed: int
) -> None:
    """Increase a setting unless the user configured it. A tracking key records the values set here."""
    tracking_key = f"spark.lapwright.chosen.{key}"
    if needed > present and spark.conf.get(key, None) in (
        None,
        spark.conf.get(tracking_key, None),
    ):
        spark.conf.set(key, needed)
        spark.conf.set(tracking_key, needed)
