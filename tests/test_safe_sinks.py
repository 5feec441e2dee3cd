"""Tests that failed, interrupted or concurrent writes neither lose nor duplicate laps."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from lapwright.cli import main
from lapwright.schemas import RAW_LAPS
from lapwright.sources import publishing
from lapwright.sources.paths import move_if_absent
from lapwright.sources.publishing import (
    list_previous_outputs,
    publish_atomically,
    restore_previous_output,
)
from lapwright.sources.tables import read_table, write_table
from tests.support import column, lap, table

FAULT_MESSAGE = "a made-up fault"


def make_race_laps(spark, lap_time, *race_ids, schema=RAW_LAPS):
    laps = [
        lap(race_id=race_id, lap_number=number, lap_time_seconds=lap_time)
        for race_id in race_ids
        for number in (1, 2)
    ]
    return table(spark, laps, schema)


def inject_failure(laps_df, race_id):
    """Return the laps with an expression that fails the task processing the given race."""
    team_col = F.when(
        F.col("race_id") == race_id, F.raise_error(FAULT_MESSAGE)
    ).otherwise(F.col("team"))
    return laps_df.repartition(2, "race_id").withColumn("team", team_col)


def collect_lap_times(laps_df):
    return {
        race_id: lap_times
        for race_id, lap_times in laps_df.groupBy("race_id")
        .agg(F.collect_list("lap_time_seconds"))
        .collect()
    }


def run_concurrently(*actions):
    start_barrier = Barrier(len(actions))

    def run(action):
        start_barrier.wait()
        return action()

    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(run, actions))


def stop(*_):
    raise KeyboardInterrupt


@pytest.mark.parametrize("name", ["master", "master.csv"])
def test_failed_write_preserves_existing_table_and_retry_overwrites_it(
    spark, tmp_path, name
):
    path = str(tmp_path / name)
    write_table(make_race_laps(spark, 90.0, "A"), path)
    original_files = sorted((tmp_path / name).iterdir())
    with pytest.raises(Exception, match=FAULT_MESSAGE):
        write_table(
            inject_failure(make_race_laps(spark, 91.0, "A", "B", "C"), "C"), path
        )
    assert (
        sorted((tmp_path / name).iterdir()) == original_files
        and list_previous_outputs(spark, path) == []
    )
    assert collect_lap_times(read_table(spark, path, "table")) == {"A": [90.0] * 2}
    assert collect_lap_times(write_table(make_race_laps(spark, 91.0, "B"), path)) == {
        "B": [91.0] * 2
    }


def test_failed_publish_removes_staging_directory(spark, tmp_path):
    with pytest.raises(ValueError, match=FAULT_MESSAGE), publish_atomically(
        spark, str(tmp_path / "master")
    ) as staging_path:
        make_race_laps(spark, 90.0, "A").write.parquet(staging_path)
        raise ValueError(FAULT_MESSAGE)
    assert list(tmp_path.iterdir()) == []


def test_interrupt_between_renames_leaves_previous_table_readable(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "master")
    write_table(make_race_laps(spark, 90.0, "A"), path)

    def interrupt_after_table_is_moved(*args):
        return move_if_absent(*args) if Path(path).exists() else stop()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publishing, "move_if_absent", interrupt_after_table_is_moved)
        write_table(make_race_laps(spark, 91.0, "B"), path)
    assert not Path(path).exists() and collect_lap_times(
        read_table(spark, path, "table")
    ) == {"A": [90.0] * 2}
    assert collect_lap_times(write_table(make_race_laps(spark, 92.0, "C"), path)) == {
        "C": [92.0] * 2
    }


def test_table_can_be_overwritten_from_itself_and_restored(spark, tmp_path, capsys):
    path = str(tmp_path / "master")
    original_df = write_table(make_race_laps(spark, 90.0, "A"), path)
    with pytest.raises(FileNotFoundError, match="no earlier output"):
        restore_previous_output(spark, path)
    write_table(original_df.union(make_race_laps(spark, 91.0, "B")), path)
    for expected in (["A"] * 2, ["A", "A", "B", "B"]):
        main(["restore", path])
        assert column(spark.read.parquet(path), "race_id") == expected
    main(["list-superseded", path])
    (previous_path,) = capsys.readouterr().out.split()
    assert column(spark.read.parquet(previous_path), "race_id") == ["A"] * 2


def test_concurrent_publishes_leave_one_output_current_and_retain_the_other(
    spark, tmp_path
):
    def publish(path, name):
        with publish_atomically(spark, str(path)) as staging_path:
            directory = Path(staging_path.removeprefix("file:"))
            directory.mkdir()
            (directory / name).write_text(name)

    for path in (tmp_path / f"output{attempt}" for attempt in range(10)):
        run_concurrently(lambda: publish(path, "one"), lambda: publish(path, "other"))
        output_dirs = [
            path,
            *(
                Path(uri.removeprefix("file:"))
                for uri in list_previous_outputs(spark, str(path))
            ),
        ]
        assert sorted(
            [file.name for file in directory.rglob("o*")] for directory in output_dirs
        ) == [["one"], ["other"]]
