"""Generate and rank one-stop race strategies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import round_half_even
from lapwright.limits import TIRE_AGE_LAPS
from lapwright.operators.ordering import with_ranks

_START_COLUMNS = ("race_id", "driver", "circuit", "start_compound")
_STRATEGY_COLUMNS = ("pit_lap", "next_compound", "pit_loss", "race_time")
_MAX_TIRE_AGE = TIRE_AGE_LAPS[1]


def generate_one_stop_candidates(
    dry_laps: DataFrame,
    race_lengths: DataFrame,
    pit_losses: DataFrame,
    wear_models: DataFrame,
) -> DataFrame:
    """Estimate each starter's ``race_time`` for every ``pit_lap`` and every other compound with a fitted wear model.

    Tyre age is capped at the maximum plausible value, so a starter has at most 160 candidates regardless of the
    reported race length.
    """
    wear_models = wear_models.dropna(subset="wear_per_lap").select(
        "circuit", "compound", F.struct("pace_offset", "wear_per_lap")
    )
    first_laps = dry_laps.filter(
        (F.col("lap_number") == 1) & F.col("tire_age").between(*TIRE_AGE_LAPS)
    ).dropna(subset="pace")
    total_laps = F.col("total_race_laps")
    pit_lap = F.col("pit_lap")
    return (
        first_laps.withColumnRenamed("compound", "start_compound")
        .join(race_lengths, "race_id")
        .join(pit_losses, "circuit")
        .join(
            wear_models.toDF("circuit", "start_compound", "start_line"),
            ["circuit", "start_compound"],
        )
        .join(wear_models.toDF("circuit", "next_compound", "next_line"), "circuit")
        .filter("next_compound != start_compound")
        .withColumn(
            "pit_lap",
            F.explode(
                F.sequence(F.lit(1), F.floor(_MAX_TIRE_AGE - F.col("tire_age")) + 1)
            ),
        )
        .filter((total_laps - pit_lap).between(1, _MAX_TIRE_AGE))
        .withColumn(
            "race_time",
            F.col("pit_loss")
            + _estimate_stint_time(F.col("start_line"), F.col("tire_age"), pit_lap)
            + _estimate_stint_time(F.col("next_line"), F.lit(1), total_laps - pit_lap),
        )
        .select(*_START_COLUMNS, *_STRATEGY_COLUMNS)
    )


def recommend_strategies(candidates: DataFrame) -> DataFrame:
    """Return each starter's fastest strategy and predicted position, breaking strategy ties by earliest pit lap."""
    rounded_time = round_half_even(F.col("race_time"), 6)
    fastest = F.min_by(
        F.struct(*_STRATEGY_COLUMNS), F.struct(rounded_time, "pit_lap", "next_compound")
    ).alias("choice")
    best_strategies = (
        candidates.groupBy(*_START_COLUMNS)
        .agg(fastest)
        .select(*_START_COLUMNS, "choice.*")
    )
    return with_ranks(
        best_strategies, ["race_id"], predicted_position=[rounded_time, "driver"]
    )


def _estimate_stint_time(
    wear_model: Column, start_age: Column, num_laps: Column
) -> Column:
    return num_laps * (
        F.col("pace")
        + wear_model["pace_offset"]
        + wear_model["wear_per_lap"] * (start_age + (num_laps - 1) / 2)
    )
