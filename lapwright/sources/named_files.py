"""List, read and write files by exact name, which Spark's built-in readers and writers don't support.

Spark generates its own output file names, returns no rows for empty files, and skips names that
start with a dot or an underscore. These helpers use Arrow file systems inside Spark tasks instead.
"""

import io
import math
import os
import posixpath
import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.sources.paths import qualify_path

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PartWriter = Callable[[pa.NativeFile, Iterator[pa.RecordBatch]], None]

_ROWS_PER_BATCH = 10_000
_BATCHES_PER_ROW_GROUP = 16
_MAX_SPLIT_BYTES = 32 * 2**20
_SPLITS_PER_TASK = 1000


def list_folder(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``iter_files`` listing of a folder as a DataFrame, produced in batches by a single task."""
    list_batches = partial(_list_file_batches, qualify_path(spark, folder), suffix)
    return spark.range(0, 1, 1, 1).mapInArrow(
        list_batches, "file_name string, file_size long, is_scanned boolean"
    )


def iter_files(folder: str, suffix: str) -> Iterator[tuple[str, int, bool]]:
    """Yield the name and size of each file in ``folder`` that ends with ``suffix``, non-recursively.

    The folder path must be fully qualified. The third value indicates whether Spark's text scan is guaranteed
    to return at least one line for the file.
    """
    filesystem, root = resolve_arrow_path(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        matches = (entry for entry in os.scandir(root) if entry.name.endswith(suffix))
        file_sizes = (
            (entry.name, entry.stat().st_size) for entry in matches if entry.is_file()
        )
    else:
        matches = (
            entry
            for entry in filesystem.get_file_info(fs.FileSelector(root))
            if entry.base_name.endswith(suffix)
        )
        file_sizes = (
            (entry.base_name, entry.size) for entry in matches if entry.is_file
        )
    for name, size in file_sizes:
        yield name, size, size > len(BOM_UTF8) and not name.startswith(
            (".", "_")
        ) and ":" not in name


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``file_text`` verbatim as UTF-8 to its ``file_name`` within ``folder``.

    Each file is renamed into place once complete, so task retries and streaming readers are safe.
    """
    output_path = qualify_path(files_df.sparkSession, folder)
    filesystem, root = resolve_arrow_path(output_path)
    filesystem.create_dir(root)
    written_df = files_df.select("file_name", "file_text").mapInArrow(
        partial(_write_file_batches, output_path), "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def write_partitioned_files(
    df: DataFrame, folder: str, by: str, most_rows: int, suffix: str, write: PartWriter
) -> None:
    """Write one partition folder per value of ``by``, with at most ``most_rows`` rows per part file.

    The input must be sorted on ``by``. Part files are named by partition ID and sequence number and renamed into
    place once complete, so task retries are idempotent.
    """
    output_path = qualify_path(df.sparkSession, folder)
    filesystem, root = resolve_arrow_path(output_path)
    filesystem.create_dir(root)
    written_df = df.mapInArrow(
        partial(_write_part_batches, output_path, by, most_rows, suffix, write),
        "file_name string",
    )
    written_df.write.format("noop").mode("append").save()


def write_text_part(
    header: str, stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write a header, then one line per row of the single-column batches."""
    stream.write(f"{header}\n".encode())
    for batch in batches:
        lines = pa.ListArray.from_arrays([0, len(batch)], batch[0].cast(pa.binary()))
        stream.write(pc.binary_join(lines, b"\n")[0].as_buffer())
        stream.write(b"\n")


def write_parquet_part(
    stream: pa.NativeFile, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write record batches as a Parquet file."""
    row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))
    with pq.ParquetWriter(stream, row_group[0].schema, store_schema=False) as writer:
        while row_group:
            writer.write_table(pa.Table.from_batches(row_group))
            row_group = list(islice(batches, _BATCHES_PER_ROW_GROUP))


def read_lines(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read each ``line`` of the listed files, with its ``file_name``, ``split_start`` and ``line_id`` in that split.

    Files are split into byte ranges as in Spark's own scan, and a line belongs to the split in which it starts.
    """
    spark = listing_df.sparkSession
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        _MAX_SPLIT_BYTES,
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(split_bytes))
    ).alias("split_start")
    num_files, total_bytes = listing_df.select(F.count("*"), F.sum("file_size")).first()
    num_tasks = math.ceil(
        (total_bytes or 0) / split_bytes + num_files / _SPLITS_PER_TASK
    )
    splits_df = listing_df.filter("file_size > 0").select("file_name", split_starts)
    lines_df = splits_df.repartition(max(num_tasks, 1), *splits_df.columns).mapInArrow(
        partial(_read_line_batches, qualify_path(spark, folder), split_bytes),
        "file_name string, split_start long, line_id long, line binary",
    )
    return lines_df.withColumn("line", lines_df["line"].cast("string"))


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, location = path.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_file_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        for name, text in zip(batch["file_name"].to_pylist(), batch["file_text"]):
            path = posixpath.normpath(f"{root}/{name}")
            if not path.startswith(f"{root}/"):
                raise ValueError(f"The file name {name!r} points outside the folder")
            if "/" in name:
                filesystem.create_dir(posixpath.dirname(path))
            temp_path = f"{root}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(text.as_buffer())
            filesystem.move(temp_path, path)
        yield batch.select(["file_name"])


def _write_part_batches(
    folder: str,
    by: str,
    most_rows: int,
    suffix: str,
    write: PartWriter,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(folder)
    partition_id = TaskContext.get().partitionId()

    def write_parts() -> Iterator[tuple[str]]:
        for (value, part_number), keyed_batches in groupby(
            _split_batches_by_part(batches, by, most_rows), itemgetter(0)
        ):
            partition_dir = f"{root}/{by}={value}"
            filesystem.create_dir(partition_dir, recursive=False)
            temp_path = f"{partition_dir}/.{uuid.uuid4().hex}.tmp"
            path = f"{partition_dir}/part-{partition_id:05d}.c{part_number:03d}{suffix}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                write(stream, map(itemgetter(1), keyed_batches))
            filesystem.move(temp_path, path)
            yield (path,)

    return _to_record_batches(write_parts(), ["file_name"])


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch], by: str, most_rows: int
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at part file boundaries, yielding each slice keyed by its partition value and part number."""
    current_value, rows_emitted = None, 0
    for batch in batches:
        runs = pc.run_end_encode(batch[by])
        data_batch = batch.drop_columns([by])
        start = 0
        for value, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if value != current_value:
                current_value, rows_emitted = value, 0
            while size := min(stop - start, most_rows - rows_emitted % most_rows):
                yield (value, rows_emitted // most_rows), data_batch.slice(start, size)
                start = start + size
                rows_emitted = rows_emitted + size


def _list_file_batches(
    folder: str, suffix: str, _: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        iter_files(folder, suffix), ["file_name", "file_size", "is_scanned"]
    )


def _read_line_batches(
    folder: str, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(folder)

    def read_split(file_name: str, split_start: int) -> Iterator[tuple]:
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{file_name}"), 2**20
        ) as stream:
            offset = split_start and stream.seek(split_start - 1) + len(
                stream.readline(split_bytes + 1)
            )
            while offset < split_start + split_bytes and (line := stream.readline()):
                yield file_name, split_start, offset, (
                    line if offset else line.removeprefix(BOM_UTF8)
                ).removesuffix(b"\n")
                offset += len(line)

    rows = (
        row
        for batch in batches
        for split in batch.to_pylist()
        for row in read_split(**split)
    )
    return _to_record_batches(rows, ["file_name", "split_start", "line_id", "line"])


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), column_names)
