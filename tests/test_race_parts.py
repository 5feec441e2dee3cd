"""Tests for the output files of tables partitioned by race."""

import pytest

from lapwright.schemas import RAW_LAPS
from lapwright.sources.lap_csv import read_lap_csv, write_lap_csv
from tests.support import lap, table

# Synthetic team names that cover every CSV quoting case.
TEAMS = [
    None,
    " spaced ",
    'say "go"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "back\\slash",
    "Équipe 疾",
]


def test_empty_export_reads_back_empty(spark, tmp_path):
    write_lap_csv(table(spark, []), str(tmp_path), RAW_LAPS, by="race_id")
    assert read_lap_csv(spark, str(tmp_path), RAW_LAPS).isEmpty()
