"""Path utilities backed by the same Hadoop file systems that Spark reads from."""

import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme Spark would resolve it with."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def find_latest_complete_folder(spark: SparkSession, pattern: str) -> str | None:
    """Return the last folder name, in sort order, that matches a glob pattern and has a ``_SUCCESS`` marker."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    folders = (
        status.getPath()
        for status in reversed(filesystem.globStatus(hadoop_path) or [])
    )
    return next(
        (
            folder.getName()
            for folder in folders
            if exists(spark, f"{folder.toString()}/_SUCCESS")
        ),
        None,
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder unless the target exists or the source is missing, and return whether it was renamed.

    When concurrent jobs race for the same target, exactly one succeeds. Source folders must be non-empty and have
    unique names that start with an underscore: Hadoop moves a losing job's folder inside the target, where the
    underscore hides it from readers until it is moved back.
    """
    filesystem, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    try:
        if filesystem.exists(target_path) or not filesystem.rename(
            source_path, target_path
        ):
            return False
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise
        return False
    nested_path = target_path.suffix(f"/{source_path.getName()}")
    if source_path.getName().startswith("_") and filesystem.exists(nested_path):
        filesystem.rename(nested_path, source_path)
        return False
    return True


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise a ``FileNotFoundError`` naming the input if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {description} was not found at {path}")


def require_no_input_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise a ``ValueError`` if overwriting the output path would remove one of the job's inputs."""
    output_prefix = qualify_path(spark, output_path).rstrip("/") + "/"
    for path in input_paths:
        if (qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ValueError(
                f"Writing to {output_path} would overwrite the input {path}"
            )
