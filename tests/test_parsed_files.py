"""Tests that race files are parsed once and reused for validation and cleaning."""

from lapwright.schemas import CSV_HEADERS, RAW_LAPS
from lapwright.sources.race_folder import RaceFiles
from tests.support import assert_rows, get_physical_plan, collect_rows


def test_parsed_files_return_same_laps_without_reparsing_lines(spark, tmp_path):
    # Synthetic data: one file with every column, and one that can be validated but not cleaned.
    (tmp_path / "whole.csv").write_text(
        ",".join(CSV_HEADERS[name] for name in RAW_LAPS.names) + "\nA,2024\n"
    )
    (tmp_path / "narrow.csv").write_text("RaceID,Driver\nB,AAA\n")
    files = RaceFiles.read(spark, str(tmp_path))
    parsed = files.parsed()
    for get_laps, expected_count in [
        (RaceFiles.laps_to_clean, 1),
        (RaceFiles.laps_to_validate, 2),
    ]:
        assert_rows(get_laps(parsed), collect_rows(get_laps(files)))
        assert get_laps(
            parsed
        ).count() == expected_count and "split(" not in get_physical_plan(
            get_laps(parsed)
        )
