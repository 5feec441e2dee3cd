"""Tests for rejoin positions, pit duels and the backtest, with hand-computed expected results."""

import pytest

from lapwright.cli import main
from lapwright.features.gaps import get_line_crossings
from lapwright.features.race import compute_race_lengths
from lapwright.operators.cleaning import clean_laps
from lapwright.operators.ordering import TASK_ROWS_SETTING
from lapwright.queries import sql
from lapwright.strategy.backtest import backtest, summarize_completed_races
from lapwright.strategy.costs import select_dry_laps
from lapwright.strategy.traffic import (
    find_pit_duels,
    compute_rejoin_positions,
    compute_running_orders,
    get_session_pit_losses,
)
from tests.support import assert_rows, lap, collect_rows, track_shuffled_rows, table

MESSAGE_SCHEMA = "session_id long, driver string, lap_number double, session_time_ms long, pit_in_ms long"
CANDIDATE_SCHEMA = "race_id string, driver string, pit_lap long, next_compound string, race_time double"


def field(spark, messages):
    return compute_running_orders(
        get_line_crossings(table(spark, messages, MESSAGE_SCHEMA))
    )


def test_pit_losses_round_half_up_and_are_never_negative(spark):
    calendar_df = table(spark, list(enumerate("abcd")), "session_id long, venue string")
    losses_df = table(
        spark,
        [("a", 20.00049995), ("b", 20.000499), ("c", -3.0)],
        "circuit string, pit_loss double",
    )
    assert_rows(
        get_session_pit_losses(calendar_df, losses_df),
        [(0, 20_001), (1, 20_000), (2, 0)],
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_car_rejoins_behind_rival_on_tied_session_time(spark, settings, sliced):
    if sliced:
        settings(
            {"spark.lapwright.taskRows": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
        )
    session_times = {"A": 100, "B": 120, "C": 120, "D": 2**63 - 1}
    messages = [
        (1, driver, 1.0, time_ms, None) for driver, time_ms in session_times.items()
    ] + [(2, "A", 1.0, 5, None)] * 2
    result_df = compute_rejoin_positions(
        field(spark, messages),
        table(spark, [(1, 20)], "session_id long, pit_loss_ms long"),
    )
    assert_rows(
        result_df.drop("lap_number"),
        [
            (1, "A", 1, 20, 3, "C", 0, "D", 2**63 - 121),
            (1, "B", 2, 20, 3, "C", 20, "D", 2**63 - 141),
            (1, "C", 3, 20, 3, "B", 20, "D", 2**63 - 141),
            (1, "D", 4, 20, 4, "C", 2**63 - 101, None, None),
            (2, "A", 1, *[None] * 6),
        ],
    )


def test_pit_duel_requires_one_stop_each_and_is_evaluated_one_lap_after_second_stop(
    spark,
):
    # B starts behind A in every session. Each tuple is (A's pit laps, B's pit laps, first lap B is ahead, lap count).
    sessions = [([3], [2], 4, 5), ([2], [4], 9, 5), ([2], [3], 9, 3)]
    sessions += [([2], [2], 9, 5), ([3], [2, 4], 9, 5), ([], [2], 9, 5)]
    messages = [
        (
            session_id,
            driver,
            float(number),
            1000 * number + offset,
            1 if number in pit_laps else None,
        )
        for session_id, (pit_laps_a, pit_laps_b, overtake_lap, lap_count) in enumerate(
            sessions
        )
        for number in range(1, lap_count + 1)
        for driver, pit_laps, offset in [
            ("A", pit_laps_a, 0),
            ("B", pit_laps_b, 30 if number < overtake_lap else -10),
        ]
    ]
    assert_rows(
        find_pit_duels(field(spark, messages * 2)),
        [
            (0, "B", 2.0, "A", 3.0, "undercut", 30, -10, True),
            (1, "B", 2.0, "A", 4.0, "overcut", 30, 30, False),
            (2, "B", 2.0, "A", 3.0, "overcut", 30, None, None),
            (4, "B", 3.0, "A", 4.0, "overcut", 30, 30, False),
        ],
    )


def test_backtest_evaluates_only_completed_races(spark):
    def make_driver_laps(driver, lap_time, pit_laps, lap_numbers=(1, 2, 3)):
        compounds = {
            number: "HARD" if any(pit_lap < number for pit_lap in pit_laps) else "SOFT"
            for number in lap_numbers
        }
        common_fields = {"driver": driver, "lap_time_seconds": lap_time}
        return [
            lap(
                **common_fields,
                lap_number=n,
                compound=compounds[n],
                pit_in_ms=1 if n in pit_laps else None,
            )
            for n in lap_numbers
        ]

    laps = [
        *make_driver_laps("A", 91.0, [1, 3], (0, 1, 2, 3)),
        *make_driver_laps("B", 90.0, [1, 2]),
        *make_driver_laps("C", 80.0, [1], (1, 3)),
    ]
    master_df = clean_laps(table(spark, laps))
    recommendations = [
        ("T-ALP24", driver, 2, "HARD", race_time)
        for driver, race_time in [("A", 268.0), ("B", 269.0), ("C", 240.0)]
    ]
    candidates_df = table(
        spark, [*recommendations, ("T-ALP24", "A", 1, "HARD", 270.0)], CANDIDATE_SCHEMA
    )
    completed_df = summarize_completed_races(
        select_dry_laps(master_df), compute_race_lengths(master_df)
    )
    assert_rows(
        backtest(
            table(spark, recommendations, CANDIDATE_SCHEMA), candidates_df, completed_df
        ),
        [
            (*recommendations[0], True, 273.0, 1, 1, "HARD", 270.0, 3.0, 2.0, 2, 1),
            (*recommendations[1], True, 270.0, 2, *[None] * 5, 1, 2),
            (*recommendations[2], False, *[None] * 9),
        ],
    )


def test_rejoin_positions_shuffle_small_groups_once_and_match_sliced_result(
    spark, settings, tmp_path
):
    cars_per_session = {1: 60, 2: 8, 3: 30, 4: 2}
    messages = [
        (session_id, f"D{n}", 1.0, n * n % 47, None)
        for session_id, car_count in cars_per_session.items()
        for n in range(car_count)
    ]
    running_orders_df = field(spark, messages)
    losses_df = table(spark, [(1, 9), (2, 0)], "session_id long, pit_loss_ms long")
    with track_shuffled_rows(spark, tmp_path) as shuffled_rows:
        unsliced_rows = collect_rows(
            compute_rejoin_positions(running_orders_df, losses_df)
        )
    assert len(unsliced_rows) == 100 and sum(shuffled_rows.values()) < 120
    settings({TASK_ROWS_SETTING: 20})
    assert_rows(compute_rejoin_positions(running_orders_df, losses_df), unsliced_rows)
