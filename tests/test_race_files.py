"""Tests for reading, validating and cleaning race files, compared with a single-file reference implementation."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from lapwright.queries import sql
from lapwright.sources.named_files import read_lines, write_files
from lapwright.sources.race_folder import RaceFiles, list_race_files
from tests.odd_rows import make_race_file, make_csv_record
from tests.plain_files import ReferenceRaceFile, load_reference_files
from tests.support import assert_rows, column, collect_rows, table


@pytest.fixture(scope="module")
def files(odd_dir):
    return load_reference_files(odd_dir)


@pytest.fixture(scope="module")
def admitted(files):
    return [file for file in files if file.status == "admitted"]


def test_large_file_ignored_by_spark_scan_is_read_by_multiple_tasks(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    race_names = ["Trophée", '"two\r\nlines"', "long" * 3000, *["Cup"] * 97]
    text = (
        "\ufeff"
        + make_race_file(
            *(
                make_csv_record(lap=lap, name=name)
                for lap, name in enumerate(race_names * 5)
            )
        ).rstrip()
    )
    for name in ("x.csv", "_x.csv"):
        (tmp_path / name).write_bytes(text.encode())
    lines_df = read_lines(
        list_race_files(spark, str(tmp_path)).filter("NOT is_scanned"), str(tmp_path)
    )
    assert lines_df.select(F.spark_partition_id()).distinct().count() > 5
    assert "\n".join(column(lines_df, "line", "split_start", "line_id")) == text[1:]
    laps_df = RaceFiles.read(spark, str(tmp_path)).laps()
    scanned_df, ignored_df = (
        laps_df.filter(F.col("file_name") == name).drop("file_name")
        for name in ("x.csv", "_x.csv")
    )
    assert_rows(ignored_df, expected := collect_rows(scanned_df))
    assert len(expected) == 500


def test_each_line_is_read_once_regardless_of_split_boundaries(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 4})
    lines = ["abc", "", "de", "fghijklmnop", "", "é", "qrst", "u"]
    (tmp_path / ".x.csv").write_bytes("\n".join([*lines, ""]).encode())
    result_df = read_lines(list_race_files(spark, str(tmp_path)), str(tmp_path))
    assert [row.line for row in sorted(result_df.collect())] == lines


def test_file_listing_includes_empty_and_hidden_files(spark, tmp_path):
    for name, text in {
        "a.csv": "text",
        "zero.csv": "",
        ".h.csv": "text",
        "b:c.csv": "text",
        "notes.txt": "",
    }.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "folder.csv").mkdir()
    expected = [
        ("a.csv", 4, True),
        ("zero.csv", 0, False),
        (".h.csv", 4, False),
        ("b:c.csv", 4, False),
    ]
    assert_rows(list_race_files(spark, str(tmp_path)), expected)


def test_random_quoting_matches_csv_module_across_splits(spark, tmp_path, settings):
    # Fuzz the quote handling with randomly generated race names.
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "a", " "]

    def make_random_name():
        value = "".join(rng.choices(tokens, k=rng.randrange(5)))
        return value if rng.random() < 0.15 else '"' + value.replace('"', '""') + '"'

    file_contents = {
        f"{n}.csv": make_race_file(
            *(make_csv_record(lap=lap, name=make_random_name()) for lap in range(8))
        )
        for n in range(60)
    }
    for file_name, text in file_contents.items():
        (tmp_path / file_name).write_bytes(text.encode())
    reference_files = [
        ReferenceRaceFile.parse(*entry) for entry in file_contents.items()
    ]
    assert {file.status for file in reference_files} == {"admitted", "unreadable"}

    settings(
        {"spark.sql.files.maxPartitionBytes": 500, "spark.sql.files.maxPartitionNum": 8}
    )
    race_files = RaceFiles.read(spark, str(tmp_path))
    assert_rows(race_files.admission(), [file.admission() for file in reference_files])
    expected_laps = [
        (file.name, *file.lap(record))
        for file in reference_files
        if file.status == "admitted"
        for record in file.records
    ]
    assert_rows(race_files.laps(), expected_laps)


def test_distant_stray_quotes_form_one_field_without_restaging_other_files(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "256k"})
    enclosed_records = [make_csv_record(lap=lap) for lap in range(2, 20_000)]
    (tmp_path / "stray.csv").write_text(
        make_race_file(
            make_csv_record(name='"Cup'),
            *enclosed_records,
            make_csv_record(name='Cup"'),
            make_csv_record(lap=2),
        )
    )
    (tmp_path / "plain.csv").write_text(make_race_file(*enclosed_records[:5]))
    race_files = RaceFiles.read(spark, str(tmp_path))
    assert_rows(
        race_files.admission(),
        [("plain.csv", "admitted", 5, ""), ("stray.csv", "admitted", 2, "")],
    )
    assert (
        column(race_files.laps(), "race_name")[-1].split("\n")[1:-1] == enclosed_records
    )
    staged_df = spark.read.schema(race_files.lines.schema).parquet(
        *race_files.lines.inputFiles()
    )
    assert (
        staged_df.filter("file_name = 'plain.csv'").count()
        == 6
        < staged_df.count() - len(enclosed_records)
    )


def test_invalid_utf8_marks_file_unreadable(spark, tmp_path):
    # Deliberately written in the wrong encoding for the test.
    (tmp_path / "latin.csv").write_bytes(
        make_race_file(make_csv_record(name="Trophée")).encode("latin-1")
    )
    assert_rows(
        RaceFiles.read(spark, str(tmp_path)).admission(),
        [("latin.csv", "unreadable", None, None)],
    )


def test_missing_directory_raises_and_empty_directory_returns_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="folder of race files"):
        RaceFiles.read(spark, str(tmp_path / "nowhere"))
    assert RaceFiles.read(spark, str(tmp_path)).admission().isEmpty()


def test_write_files_rejects_path_traversal(spark, tmp_path):
    archive_df = table(
        spark, [("../outside.csv", "x")], "file_name string, file_text string"
    )
    with pytest.raises(Exception, match="points outside the folder"):
        write_files(archive_df, str(tmp_path / "inbox"))
    assert not (tmp_path / "outside.csv").exists()
