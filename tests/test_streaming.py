"""Tests for streaming tables under restarts, replayed micro-batches and late-arriving data."""

import re

import pytest

from lapwright.cli import main
from lapwright.schemas import schema
from lapwright.streaming import race_files
from lapwright.streaming.passed_over import stream_ignored_file_arrivals
from lapwright.streaming.race_files import LiveMaster
from tests.odd_rows import NOON, EDGE_CASE_FILES, SIX_LAP_FILE
from tests.plain_files import ReferenceRaceFile
from tests.support import assert_rows, column, lap, table


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "live")


@pytest.fixture
def twice(tmp_path):
    """Return a runner that processes all available data, then replays the last micro-batch.

    Simulates a crash between writing that batch and committing it to the checkpoint.
    """

    def run_with_replay(live_table, stream):
        live_table.catch_up(stream)
        commits_dir = tmp_path / "live" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        return live_table.catch_up(stream)

    return run_with_replay


def message(lap_number, seconds=90, **overrides):
    times = {
        "session_time_ms": lap_number * 90_000,
        "lap_time_ms": seconds and seconds * 1000,
        "received_at": NOON,
    }
    return {
        "session_id": 1,
        "driver": "AAA",
        "lap_number": lap_number,
        "tyre_life": lap_number,
        "stint": 1,
        **times,
        **overrides,
    }


def test_files_are_ingested_exactly_once_regardless_of_arrival_time(
    spark, folder, twice, tmp_path
):
    inbox = tmp_path / "inbox"
    live_master = LiveMaster(spark, folder, str(inbox))
    entries = list(EDGE_CASE_FILES.items())
    for new_files, run in [(entries[::2], LiveMaster.catch_up), (entries[1::2], twice)]:
        for name, text in new_files:
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_bytes(text.encode())
        run(live_master, live_master.arrivals())

    reference_files = [
        ReferenceRaceFile.parse(name, text)
        for name, text in entries
        if name.endswith(".csv") and "/" not in name
    ]
    admitted_files = [file for file in reference_files if file.status == "admitted"]
    assert_rows(
        live_master.read(),
        [(file.name, *row) for file in admitted_files for row, _ in file.cleaned()],
    )
    assert_rows(live_master.reports.read(), [file.report() for file in admitted_files])
    assert_rows(
        live_master.rejected(),
        [file.admission() for file in reference_files if file not in admitted_files],
    )


def test_file_ignored_by_spark_scan_triggers_its_own_batch(
    spark, folder, twice, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    live_master = LiveMaster(spark, folder, str(inbox))
    for name in ("a.csv", "b.csv"):
        (inbox / name).write_text(SIX_LAP_FILE)
    assert (
        live_master.catch_up(live_master.arrivals(files_per_batch=1)).count()
        == 12
        == 2 * live_master.master.after(0).count()
    )
    (inbox / "_x.csv").write_text(SIX_LAP_FILE)
    assert_rows(
        twice(live_master, live_master.arrivals()).groupBy("file_name").count(),
        [("_x.csv", 6), ("a.csv", 6), ("b.csv", 6)],
    )


def test_previously_seen_ignored_files_are_not_emitted_again(spark, tmp_path):
    inbox, input_row_counts = tmp_path / "inbox", []
    inbox.mkdir()
    for names in (["_a.csv", "_b.csv", ".c.csv"], ["_d.csv"], ["scanned.csv"]):
        for name in names:
            (inbox / name).write_text(SIX_LAP_FILE)
        writer = (
            stream_ignored_file_arrivals(spark, str(inbox))
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert input_row_counts == [1, 1, 0]


def test_backlog_batches_are_limited_by_bytes_instead_of_file_count(
    spark, tmp_path, monkeypatch
):
    for number in range(3000):
        (tmp_path / f"{number}.csv").write_text("RaceID\nA\n")
    monkeypatch.setattr(
        LiveMaster, "arrivals", lambda _, files_per_batch: files_per_batch
    )
    live_master = LiveMaster(spark, str(tmp_path / "live"), inbox=str(tmp_path))
    assert live_master.backlog(2) == 1500
    monkeypatch.setattr(race_files, "BACKLOG_BYTES_PER_BATCH", 900)
    assert live_master.backlog(2) == 100
