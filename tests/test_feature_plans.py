"""Tests for the joins, shuffles and sorts in the physical plan of the feature table."""

import pytest

from lapwright.features.table import add_features
from lapwright.schemas import ENRICHED_LAPS
from lapwright.sources.scratch import stage
from tests.support import assert_rows, lap, get_physical_plan, collect_rows, table


@pytest.fixture(scope="module")
def enriched(spark):
    laps = [
        lap(driver=driver, lap_number=number)
        for driver in ("A", "B", None)
        for number in range(1, 6)
    ]
    return stage(
        table(
            spark,
            [{**row, "valid_lap": row["lap_number"] != 3} for row in laps],
            ENRICHED_LAPS,
        )
    )


def test_broadcast_lookups_are_joined_after_range_partitioning(enriched):
    after_shuffle, before_shuffle = get_physical_plan(add_features(enriched)).split(
        "Exchange rangepartitioning"
    )
    assert after_shuffle.count("Join") == 1 and "Join" not in before_shuffle


def test_high_cardinality_compounds_fall_back_to_join_with_same_features(
    enriched, monkeypatch
):
    expected = collect_rows(add_features(enriched))
    monkeypatch.setattr("lapwright.features.table._FEW_COMPOUNDS", 0)
    joined_df = add_features(enriched)
    assert get_physical_plan(joined_df).count("Join") == 2
    assert_rows(joined_df, expected)


def test_non_broadcast_race_lookup_adds_no_extra_sort(enriched, monkeypatch):
    broadcast_df = add_features(enriched)
    monkeypatch.setattr("lapwright.features.table.is_broadcast", lambda lookup: False)
    non_broadcast_df = add_features(enriched)
    assert get_physical_plan(non_broadcast_df).count("Sort [") == get_physical_plan(
        broadcast_df
    ).count("Sort [")
    assert_rows(non_broadcast_df, collect_rows(broadcast_df))
