import hashlib
from collections import Counter

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from lapwright.llm import queries
from lapwright.llm.seekable import SeekableReader
from lapwright.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.llm.support import generate_prose, table

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a body that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *[
        (page_id, f"http://site.example/{page_id}", generate_prose(page_id % 20, 300))
        for page_id in range(40)
    ],
    *[
        (40, None, None),
        (41, "", ""),
        (42, "u", "é" * 500),
        (43, "u", "é" * 500),
        (None, "u", "é" * 500),
    ],
    *[
        (44, "u", "x" * 999),
        (45, "u", "x" * 999),
        (46, "u", "y" * 1000),
        (46, "u", "y" * 1000),
    ],
    (
        47,
        "http://site.example/a b\r\nContent-Length: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (48, "u", generate_prose(1, 300_000)),
]
ORIGINALS = {page_id: page_id + 20 for page_id in range(20)} | {42: 43, None: 43}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages_df = (
        table(spark, PAGES, PAGE_SCHEMA)
        .selectExpr("*", "1 AS payload", "2 AS original")
        .coalesce(2)
    )
    write_archive(pages_df, str(archive_dir), frame_bytes=5000, bundle_bytes=6000)
    (archive_dir / "bundles" / "left-by-a-lost-task.warc.zst").write_bytes(b"half")
    return archive_dir


def test_round_trip(spark, archive):
    records = read_archive(spark, str(archive)).collect()
    page_id_by_record_id = {row.record_id: row.page_id for row in records}
    payloads = [
        (page_id, b"" if page_id in ORIGINALS else (html or "").encode())
        for page_id, _, html in PAGES
    ]
    expected = [
        (page_id, ORIGINALS.get(page_id), payload) for page_id, payload in payloads
    ]
    assert Counter(
        (row.page_id, page_id_by_record_id.get(row.refers_to), row.payload)
        for row in records
    ) == Counter(expected)
    urls = {row.page_id: row.url for row in records}
    assert (
        urls[40] == urls[41] == "about:blank"
        and urls[47] == "http://site.example/a%20b%0D%0AContent-Length:%201"
    )


def test_bundles_are_valid_zstandard_and_index_locates_records_in_frames(
    spark, archive
):
    index = read_index(spark, str(archive)).orderBy("frame", "offset").collect()
    assert (
        len({row.bundle for row in index}) > 2
        and index[-1].frame > 0
        and any(row.offset for row in index)
    )
    for bundle_name in {row.bundle for row in index}:
        data = (archive / "bundles" / bundle_name).read_bytes()
        reader = SeekableReader(pa.BufferReader(data))
        records = [
            reader.frame(row.frame)[row.offset :][: row.length]
            for row in index
            if row.bundle == bundle_name
        ]
        assert all(
            record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            for record in records
        )
        assert (
            b"".join(records)
            == zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))


def test_records_are_fetched_by_id(spark, archive):
    expected_df = read_archive(spark, str(archive)).filter("page_id IN (3, 24, 25, 47)")
    assert sorted(
        fetch_records(expected_df.select("record_id"), str(archive)).collect()
    ) == sorted(expected_df.collect())


def test_query_reports_original_response_size_and_digest_for_revisits(spark, tmp_path):
    table(spark, PAGES, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    record_types = dict.fromkeys(ORIGINALS, "revisit")
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_types.get(page_id, "response"),
            ORIGINALS.get(page_id),
        )
        for page_id, payload in (
            (page_id, (html or "").encode()) for page_id, _, html in PAGES
        )
    ]
    assert Counter(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_empty_table_and_existing_archive(spark, tmp_path):
    assert write_archive(table(spark, [], PAGE_SCHEMA), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(table(spark, PAGES, PAGE_SCHEMA), str(tmp_path))
