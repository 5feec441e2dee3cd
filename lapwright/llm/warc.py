"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles, indexed by record id.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each task attempt
writes uniquely named bundles, and Spark commits the index rows of only one attempt. Readers locate records through
the index, so orphaned files from failed or speculative tasks are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.llm.seekable import SeekableReader, build_seek_table
from lapwright.operators.joins import salted_join
from lapwright.sources.named_files import resolve_arrow_path
from lapwright.sources.paths import qualify_path
from lapwright.sources.scratch import stage_lookup

_INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = "header string, payload binary"
_END_OF_HEADER = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The (record id, serialized record) pairs in one frame.
_Frame = list[tuple[str, bytes]]


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that refer to it. A frame is closed once it holds
    ``frame_bytes`` of records, and a bundle once it reaches ``bundle_bytes``. A record never spans frames,
    regardless of its size. ``captured_at`` sets the record date and defaults to the current time.

    Null html becomes an empty payload, a null or empty url becomes ``about:blank``, and line breaks and spaces in
    a url are percent-encoded. Null ids sort lowest. Duplicate rows each get a record: rows tied for the largest id
    are all responses, and rows with the same id and payload share a record id. Other columns are ignored, and
    empty input produces an archive with no bundles. The write fails if ``archive_dir`` already contains an index.
    """
    spark = pages.sparkSession
    bundles_dir = f"{qualify_path(spark, archive_dir)}/bundles"
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _records(_with_revisit_targets(pages, min_revisit_bytes), warc_date)
    index = records.mapInArrow(
        lambda batches: _write_bundles(
            _batch_into_frames(batches, frame_bytes), bundles_dir, bundle_bytes
        ),
        _INDEX_SCHEMA,
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: ``record_id``, ``bundle``, ``frame``, and ``offset`` and ``length`` in the decompressed frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records in an archive. Frames are distributed across tasks, so a large bundle is read in parallel.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_digest`` (the stored hex SHA-1),
    ``refers_to`` (the record id that a revisit refers to) and ``payload`` (empty for a revisit).
    """
    return _read_records(
        read_index(spark, archive_dir).select("bundle", "frame").distinct(), archive_dir
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Look up records by ``record_id``, reading only their frames. The schema matches ``read_archive``."""
    locations = read_index(record_ids.sparkSession, archive_dir).join(
        record_ids, "record_id", "left_semi"
    )
    return _read_records(
        locations.groupBy("bundle", "frame").agg(
            F.collect_list("offset").alias("offsets")
        ),
        archive_dir,
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page that a revisit refers to. Only digests are shuffled to find duplicates."""
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    # Compare payloads by SHA-256, because SHA-1 collisions can be crafted.
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    duplicates_df = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisit_target = F.when(
        ~F.col("original").eqNullSafe(F.col("page_id")), F.col("original")
    )
    joined_df = salted_join(
        payloads, stage_lookup(duplicates_df), ["content"], ["page_id", "url"], "left"
    )
    return joined_df.withColumn("original", revisit_target)


def _records(pages: DataFrame, warc_date: str) -> DataFrame:
    def build_record_id(id_column: str) -> Column:
        id_hash = F.md5(F.concat_ws(" ", id_column, "digest"))
        return F.regexp_replace(
            id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    is_revisit = F.col("original").isNotNull()
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header = F.format_string(http_template, F.length("payload")).cast("binary")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    uri = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\r\n ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(body)).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines)
    record = F.concat(
        warc_header.cast("binary"),
        F.lit(_END_OF_HEADER),
        http_header,
        body,
        F.lit(_END_OF_HEADER),
    )
    return (
        pages.withColumn("digest", F.sha1("payload"))
        .select(build_record_id("page_id"), record)
        .toDF("id", "record")
    )


def _batch_into_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[_Frame]:
    frame, size = [], 0
    for batch in batches:
        for record_id, record in zip(batch["id"], batch["record"]):
            frame.append((record_id.as_py(), record.as_py()))
            size += len(frame[-1][1])
            if size >= frame_bytes:
                yield frame
                frame, size = [], 0
    if frame:
        yield frame


def _write_bundles(
    frames: Iterator[_Frame], bundles_dir: str, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(bundles_dir)
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        frame_sizes = []
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{bundle_name}", compression=None
        ) as bundle:
            for frame in chain([first_frame], frames):
                index_rows, offset = [], 0
                for record_id, record in frame:
                    index_rows.append(
                        (record_id, bundle_name, len(frame_sizes), offset, len(record))
                    )
                    offset += len(record)
                frame_sizes.append(
                    (
                        bundle.write(
                            compressor.compress(b"".join(record for _, record in frame))
                        ),
                        offset,
                    )
                )
                yield pa.record_batch(
                    list(zip(*index_rows)),
                    ["record_id", "bundle", "frame", "offset", "length"],
                )
                if bundle.tell() >= bundle_bytes:
                    break
            bundle.write(build_seek_table(frame_sizes))


def _read_records(frames: DataFrame, archive_dir: str) -> DataFrame:
    spark = frames.sparkSession
    bundles_dir = f"{qualify_path(spark, archive_dir)}/bundles"
    # Set the partition count explicitly: each row is tiny but refers to a large frame, so row size is misleading.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = frames.repartition(
        num_partitions, "bundle", F.shiftright("frame", 2)
    ).sortWithinPartitions("bundle", "frame")
    records = partitioned_df.mapInArrow(
        lambda batches: _read_frames(batches, bundles_dir), _RECORD_SCHEMA
    )

    def extract_field(name: str, prefix: str = "") -> Column:
        return F.nullif(
            F.regexp_extract("header", f"\r\n{name}: {prefix}([^\r]*)", 1), F.lit("")
        )

    return records.select(
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("Page-ID").cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Payload-Digest", "sha1:").alias("payload_digest"),
        extract_field("WARC-Refers-To").alias("refers_to"),
        "payload",
    )


def _read_frames(
    batches: Iterable[pa.RecordBatch], bundles_dir: str
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(bundles_dir)
    for bundle_name, frame_rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    ):
        with filesystem.open_input_file(f"{path}/{bundle_name}") as bundle:
            reader = SeekableReader(bundle)
            for row in frame_rows:
                frame = reader.frame(row["frame"])
                records = [
                    next(_parse_records(frame, offset))
                    for offset in row.get("offsets", [])
                ] or _parse_records(frame, 0)
                yield pa.record_batch(list(zip(*records)), ["header", "payload"])


def _parse_records(frame: bytes, offset: int) -> Iterator[tuple[str, bytes]]:
    """Yield the header and payload of each record in a frame, starting at ``offset``."""
    while offset < len(frame):
        header = frame[offset : frame.index(_END_OF_HEADER, offset)]
        start = offset + len(header) + len(_END_OF_HEADER)
        stop = start + int(_CONTENT_LENGTH.search(header)[1])
        yield header.decode(), frame[
            frame.index(_END_OF_HEADER, start) + len(_END_OF_HEADER) : stop
        ]
        offset = stop + len(_END_OF_HEADER)
