"""Atomically replace an output without losing the last good version.

A job writes to a staging ("draft") folder next to the output path. Once the write completes, the previous output is
renamed to a backup and the staging folder is renamed into place. A failed job deletes only its own staging folder.
Backups are retained next to the output path, for rollback or for the storage owner to clean up. Staging and backup
folder names start with an underscore, so Spark's readers ignore them.

Renames are atomic on HDFS, POSIX file systems and object stores with a hierarchical namespace. Elsewhere they copy.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from lapwright.sources.paths import (
    escape_glob,
    exists,
    resolve_hadoop_path,
    glob_paths,
    move_if_absent,
    qualify_path,
)

_DRAFT, _EARLIER = "draft", "earlier"
_SUCCESS_MARKER = "_SUCCESS"
_MAX_SWAP_ATTEMPTS = 20


@contextmanager
def publish_atomically(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path, and promote it to ``path`` if the ``with`` block succeeds.

    The block may read the output that it replaces. If several jobs publish concurrently, the last writer wins.
    Raises ``FileExistsError`` if ``path`` contains anything other than a completed output.
    """
    _require_replaceable_output(spark, path)
    staging_path = _sibling_path_prefix(spark, path, _DRAFT) + uuid.uuid4().hex
    with create_folder_with_rollback(spark, staging_path):
        yield staging_path
        filesystem, marker_path = resolve_hadoop_path(
            spark, f"{staging_path}/{_SUCCESS_MARKER}"
        )
        filesystem.createNewFile(marker_path)
    _promote_staging_folder(spark, staging_path, path)


@contextmanager
def create_folder_with_rollback(spark: SparkSession, path: str) -> Iterator[None]:
    """Require that ``path`` does not exist yet, and delete anything written there if the ``with`` block fails."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"{path} exists already")
    try:
        yield
    except BaseException:
        filesystem.delete(hadoop_path, True)
        raise


def resolve_output_folder(spark: SparkSession, path: str) -> str:
    """Return the folder to read: ``path``, or the latest backup if a swap is in progress or was interrupted."""
    if not exists(spark, path):
        for backup_path in list_previous_outputs(spark, path)[-1:]:
            if exists(
                spark,
                _sibling_path_prefix(spark, path, _DRAFT)
                + backup_path.rpartition("-")[2],
            ):
                return backup_path
    return path


def list_previous_outputs(spark: SparkSession, path: str) -> list[str]:
    """Return the backup folders holding previous outputs of ``path``, oldest first."""
    return glob_paths(
        spark, escape_glob(_sibling_path_prefix(spark, path, _EARLIER)) + "*"
    )


def restore_previous_output(spark: SparkSession, path: str) -> None:
    """Roll back to the previous output. The current output is backed up, so a second call undoes the rollback."""
    backup_paths = list_previous_outputs(spark, path)
    if not backup_paths:
        raise FileNotFoundError(f"There is no earlier output of {path}")
    _require_replaceable_output(spark, path)
    staging_path = _sibling_path_prefix(spark, path, _DRAFT) + uuid.uuid4().hex
    if not move_if_absent(spark, backup_paths[-1], staging_path):
        raise OSError(f"{backup_paths[-1]} could not be renamed")
    _promote_staging_folder(spark, staging_path, path)


def _promote_staging_folder(spark: SparkSession, draft: str, path: str) -> None:
    """Rename ``draft`` to ``path``, moving any existing output to a backup named by timestamp and staging folder ID."""
    for _ in range(_MAX_SWAP_ATTEMPTS):
        if move_if_absent(spark, draft, path):
            return
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        move_if_absent(
            spark,
            path,
            f"{_sibling_path_prefix(spark, path, _EARLIER)}{timestamp}-{draft.rpartition('-')[2]}",
        )
    raise OSError(f"The finished output in {draft} could not be renamed to {path}")


def _sibling_path_prefix(spark: SparkSession, path: str, kind: str) -> str:
    return re.sub(r"([^/]+)/*$", rf"_\1.{kind}-", qualify_path(spark, path), count=1)


def _require_replaceable_output(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    marker_path = f"{path}/{_SUCCESS_MARKER}"
    contents_glob = resolve_hadoop_path(spark, f"{escape_glob(path)}/*")[1]
    # Check the marker twice, since a concurrent job may publish its output between the checks.
    if not exists(spark, marker_path) and (
        filesystem.isFile(hadoop_path) or filesystem.globStatus(contents_glob)
    ):
        if not exists(spark, marker_path):
            raise FileExistsError(
                f"Refusing to replace {path}, which holds files that no job wrote"
            )
