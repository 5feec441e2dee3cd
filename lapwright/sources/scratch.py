"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, survives executor loss, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from lapwright.session import default_setting
from lapwright.sources.paths import resolve_hadoop_path

# With these options the Parquet file size reflects the data size, so Spark's broadcast size check is reliable.
UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint directory."""
    path = f"{_get_checkpoint_dir(spark)}/lapwright/{prefix}-{uuid.uuid4().hex}"
    scoped_paths = _scoped_scratch_paths.get()
    if scoped_paths is not None:
        scoped_paths.append(path)
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, so later passes benefit from column pruning."""
    return _write_and_read(rows, {})


def stage_lookup(rows: DataFrame) -> DataFrame:
    """Stage the small side of a join so that Spark can check its size before choosing a join strategy.

    The files are neither compressed nor dictionary-encoded, so their size reflects the data size. Spark
    broadcasts the table if it is within ``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling the
    large side. Above the threshold the join shuffles, and adaptive query execution splits skewed partitions.
    """
    return _write_and_read(rows, UNCOMPRESSED_PARQUET_OPTIONS)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute``, then clean up the scratch tables and shuffle files that it created."""
    return _compute_and_stage(spark, compute, scratch_path(spark, "stage"))


class IterationCheckpoint:
    """Checkpoint the ``rows`` of an iterative computation, storing at most two versions at a time."""

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._path = scratch_path(self._spark, "loop")
        self.rows = _compute_and_stage(self._spark, lambda: rows, self._path)

    def advance(self, step: Callable[[DataFrame], DataFrame]) -> None:
        """Replace ``rows`` with ``step(rows)``. The previous version is deleted once the new one is written."""
        path = scratch_path(self._spark, "loop")
        self.rows = _compute_and_stage(self._spark, lambda: step(self.rows), path)
        fs, previous_path = resolve_hadoop_path(self._spark, self._path)
        fs.delete(previous_path, True)
        self._path = path


def is_broadcast(lookup: DataFrame) -> bool:
    """Return whether a staged lookup table is within Spark's auto-broadcast threshold."""
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Materialize a cached RDD and truncate its lineage with a reliable checkpoint."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    rdd.checkpoint()
    rdd.count()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this context on exit. They must not be read afterwards."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _compute_and_stage(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    with scratch_scope(spark), default_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return _write_and_read(compute(), {}, path)


def _write_and_read(
    rows: DataFrame, options: dict[str, str], path: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    path = path or scratch_path(spark, "stage")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapwright-"))
    return sc.getCheckpointDir()
