"""Query tests on small inputs with hand-computed expected results."""

import pytest

from lapwright.operators.cleaning import clean_laps
from lapwright.queries import features, statistics, store, strategy, validation
from lapwright.schemas import SOURCE_TABLES
from lapwright.strategy.costs import select_dry_laps, estimate_pit_losses
from tests.support import assert_rows, lap, table


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            table(spark, rows, SOURCE_TABLES[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return query(spark, str(tmp_path))

    return run_query


def test_duplicate_keys_distinguish_exact_duplicates_from_conflicting_rows(run):
    laps = [lap(), lap(), lap(lap_time_seconds=91.0), lap(lap_number=2)]
    assert_rows(
        run(validation.duplicate_lap_keys, raw_laps=laps),
        [("T-ALP24", "AAA", 1, 3, 2, 1)],
    )


def test_violation_examples_are_first_three_by_driver_and_lap(run):
    times = [
        ("BBB", 1, 10.0),
        ("AAA", 9, 300.0),
        ("AAA", 2, 44.0),
        (None, 1, 20.0),
        ("AAA", 1, 45.0),
    ]
    laps = [
        lap(driver=driver, lap_number=number, lap_time_seconds=time)
        for driver, number, time in times
    ]
    result_df = run(validation.range_violation_examples, raw_laps=laps).drop(
        "race_id", "check_name"
    )
    assert_rows(
        result_df,
        [(1, "AAA", 2, 44.0, 4), (2, "AAA", 9, 300.0, 4), (3, "BBB", 1, 10.0, 4)],
    )


def test_sorted_laps_share_rank_on_ties_and_put_nulls_last(run):
    laps = [
        lap(driver=None),
        lap(lap_number=10),
        lap(lap_number=2),
        lap(lap_number=2, stint=2),
        lap(lap_number=10),
    ]
    result_df = run(store.sorted_master_laps, raw_laps=laps).select(
        "sort_rank", "driver", "lap_number"
    )
    assert_rows(result_df, [(1, "AAA", 2), (1, "AAA", 2), (3, "AAA", 10), (4, None, 1)])


def test_long_stint_flag_is_relative_to_mean_compound_life(run):
    laps = [
        lap(lap_number=n, tire_age=n + 3.0, lap_time_seconds=90 + n / 2)
        for n in (1, 2, 3)
    ]
    result_df = run(
        features.stint_summary, raw_laps=[*laps, lap(lap_number=4, stint=2)]
    ).drop("race_id", "driver")
    assert_rows(
        result_df,
        [
            (1, "SOFT", 3, 1, 3, 6.0, 91.0, 0.5, True),
            (2, "SOFT", 1, 4, 4, 1.0, 90.0, None, False),
        ],
    )


def test_crosstab_counts_valid_laps_and_fills_zeros(run):
    laps = [
        lap(),
        lap(lap_number=2),
        lap(circuit="Beta", compound="HARD"),
        lap(compound="WET", lap_time_seconds=9.0),
    ]
    expected = [
        ("Alpha", "SOFT", 2),
        ("Alpha", "HARD", 0),
        ("Beta", "SOFT", 0),
        ("Beta", "HARD", 1),
    ]
    assert_rows(run(statistics.compound_crosstab, raw_laps=laps), expected)


def test_label_codes_use_code_point_order_and_encode_null_as_nan_string(run):
    laps = [
        lap(driver=driver, lap_number=n)
        for n, driver in enumerate(["zed", "ZED", None, "nan", "ABE"])
    ]
    result_df = (
        run(statistics.label_codes, raw_laps=laps)
        .filter("column_name = 'driver'")
        .drop("column_name")
    )
    assert_rows(result_df, [("ABE", 0, 1), ("ZED", 1, 1), ("nan", 2, 2), ("zed", 3, 1)])


def test_lap_time_equal_to_iqr_fence_is_not_an_outlier(run):
    laps = [
        lap(lap_number=n, lap_time_seconds=time)
        for n, time in enumerate([87.0, 90.0, 91.0, 92.0, 95.5])
    ]
    result_df = run(statistics.lap_time_outliers, raw_laps=laps).select(
        "lap_time_seconds", "side", "fence"
    )
    assert_rows(result_df, [(95.5, "high", 95.0)])


def test_holdout_season_does_not_leak_into_features(run):
    laps = [
        lap(tire_age=10.0),
        lap(race_id="T-BET25", race_year=2025, circuit="Beta", tire_age=30.0),
    ]
    result_df = run(
        features.features_from_past_years,
        raw_laps=laps,
        circuits=[(1, "Alpha", 4.0), (2, "Beta", 6.0)],
    )
    features_df = result_df.select(
        "race_year", "avg_compound_life", "tire_life_percentage", "lap_length_factor"
    )
    assert_rows(features_df, [(2024, 10.0, 1.0, 1.0), (2025, 10.0, 3.0, 1.5)])


def test_missing_season_has_null_season_number(run):
    laps = [
        lap(race_year=2022),
        lap(),
        lap(),
        lap(race_id="T-BET24"),
        lap(race_year=None),
    ]
    calendar = [(1, "T", 2023, 1, "Cup", "Alpha"), (2, "T", 2024, 1, "Cup", "Alpha")]
    result_df = run(store.season_coverage, raw_laps=laps, race_calendar=calendar)
    assert_rows(
        result_df, [(2022, 1, 0, 1, 1), (2023, None, 1, 0, 0), (2024, 2, 1, 2, 2)]
    )
    assert run(store.master_summary).first().season_list == "2022,2024"


@pytest.mark.parametrize("task_rows", [1000, 2])
def test_gaps_are_computed_from_session_time(run, settings, task_rows):
    settings({"spark.lapwright.taskRows": task_rows})
    crossings = [
        ("A", 1, 100),
        ("B", 1, 103),
        ("B", 1, 999),
        ("C", 1, 103),
        ("B", 2, 200),
        ("A", 2, 201),
        ("C", 2, 209),
    ]
    crossings += [("A", 4, 400), ("D", 0, 1), (None, 1, 1), ("D", float("nan"), 1)]
    columns = ("driver", "lap_number", "session_time_ms")
    result_df = run(
        features.race_gap_features,
        session_laps=[
            {"session_id": 1, **dict(zip(columns, row))} for row in crossings
        ],
    )
    expected = [
        ("A", 1, 1, 0, None, 3, None, None),
        ("B", 1, 2, 3, 3, 0, None, None),
        ("C", 1, 3, 3, 0, None, None, None),
        ("B", 2, 1, 0, None, 1, 1, None),
        ("A", 2, 2, 1, 1, 8, -1, None),
        ("C", 2, 3, 9, 8, None, 0, 8),
        ("A", 4, 1, 0, None, None, None, None),
    ]
    assert_rows(result_df.drop("session_id", "session_time_ms"), expected)


def make_one_stop_race():
    """Build a one-stop race with a 90 s base pace and a 20 s pit loss.

    Soft tyres start 2 s faster and degrade by 1 s per lap; hard tyres hold the base pace.
    """
    times = {
        1: 95.0,
        2: 89.0,
        3: 90.0,
        4: 91.0,
        5: 95.0,
        6: 105.0,
        7: 90.0,
        8: 90.0,
        9: 90.0,
        10: 120.0,
    }
    return [
        lap(
            lap_number=n,
            lap_time_seconds=time,
            pit_in_ms=1 if n == 5 else None,
            pit_out_ms=2 if n == 6 else None,
        )
        | (
            {"tire_age": n - 1.0}
            if n <= 5
            else {"tire_age": n - 5.0, "compound": "HARD"}
        )
        for n, time in times.items()
    ]


def test_strategy_pits_when_worn_tire_is_no_longer_faster(run):
    holdout_laps = [
        lap(race_id="T-ALP25", race_year=2025, lap_number=n, lap_time_seconds=100.0)
        for n in (1, 6)
    ]
    wet_laps = [
        row | {"race_id": "T-WET24", "rainfall": row["lap_number"] == 1}
        for row in make_one_stop_race()
    ]
    assert_rows(
        run(
            strategy.pit_stop_loss,
            raw_laps=[*make_one_stop_race(), *holdout_laps, *wet_laps],
        ),
        [("Alpha", 1, 20.0)],
    )
    assert_rows(
        run(strategy.tire_wear_model),
        [("Alpha", "SOFT", 3, -2.0, 1.0, 0.0), ("Alpha", "HARD", 3, 0, 0, 0)],
    )
    assert_rows(
        run(strategy.one_stop_strategy),
        [("T-ALP25", "AAA", "Alpha", "SOFT", 1, "HARD", 20.0, 619.0, 1)],
    )


def test_pit_loss_when_race_exceeds_task_row_limit(spark, settings):
    settings({"spark.lapwright.taskRows": 4})
    assert_rows(
        estimate_pit_losses(
            select_dry_laps(clean_laps(table(spark, make_one_stop_race()))), 2025
        ),
        [("Alpha", 1, 20.0)],
    )
