"""Tests for reading cleaned race files."""

from lapwright.sources.cleaned_files import read_cleaned_files
from tests.support import column


def test_part_files_are_identified_by_relative_path(spark, tmp_path):
    root = tmp_path / ("deep" * 30)
    for race in "AB":
        (root / f"race={race}").mkdir(parents=True)
        (root / f"race={race}" / "part-0.csv").write_text(f"RaceID\n{race}\n")
    files = read_cleaned_files(spark, str(root))
    assert column(files.manifest, "file_name") == [
        "/race=A/part-0.csv",
        "/race=B/part-0.csv",
    ]
    assert column(files.laps_to_merge(), "race_id") == ["A", "B"]
