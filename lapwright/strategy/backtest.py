"""Backtest the recommended strategies against actual race results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import round_half_even
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_ranks
from lapwright.schemas import LAP_TIME

_DRIVER_RACE_KEYS = ["race_id", "driver"]
_RECOMMENDATION_COLUMNS = ("pit_lap", "next_compound", "race_time")
_ACTUAL_STOP_COLUMNS = ["actual_pit_lap", "actual_compound"]


def summarize_completed_races(
    dry_laps: DataFrame, race_lengths: DataFrame
) -> DataFrame:
    """Return the total time and stop count of each driver who has a dry lap for every lap of the race.

    The pit lap and the following compound are set only for one-stop races. A pit entry on the final lap does not
    count as a stop.
    """
    laps_with_length = salted_join(
        dry_laps, race_lengths, ["race_id"], ["driver", "lap_number"]
    )
    laps = laps_with_length.filter("lap_number BETWEEN 1 AND total_race_laps")
    is_out_lap = F.expr("lap_number > 1 AND lap_before.pit_in_ms IS NOT NULL")
    driver_races = laps.groupBy(*_DRIVER_RACE_KEYS, "total_race_laps").agg(
        F.count("*").alias("laps"),
        F.sum(LAP_TIME).alias("actual_time"),
        F.count_if(is_out_lap).alias("actual_stops"),
        F.max(F.when(is_out_lap, F.col("lap_number") - 1)).alias("actual_pit_lap"),
        F.max(F.when(is_out_lap, F.col("compound"))).alias("actual_compound"),
    )
    one_stop_columns = (
        F.when(F.col("actual_stops") == 1, F.col(name)).alias(name)
        for name in _ACTUAL_STOP_COLUMNS
    )
    return driver_races.filter("laps = total_race_laps").select(
        *_DRIVER_RACE_KEYS, "actual_time", "actual_stops", *one_stop_columns
    )


def backtest(
    recommended: DataFrame, candidates: DataFrame, completed_races: DataFrame
) -> DataFrame:
    """Compare each recommendation with the driver's actual race, where that race is ``complete``.

    ``modelled_time`` is the predicted time of the candidate strategy that the driver actually ran. ``model_error`` is
    the actual time minus ``modelled_time``, and ``predicted_gain`` is ``modelled_time`` minus the recommended
    strategy's time. Ranks are computed per race among the drivers who completed it.
    """
    recommendations = recommended.select(*_DRIVER_RACE_KEYS, *_RECOMMENDATION_COLUMNS)
    modelled_times = candidates.select(
        *_DRIVER_RACE_KEYS, *_RECOMMENDATION_COLUMNS
    ).toDF(*_DRIVER_RACE_KEYS, *_ACTUAL_STOP_COLUMNS, "modelled_time")
    finishers = recommendations.join(completed_races, _DRIVER_RACE_KEYS).join(
        modelled_times, [*_DRIVER_RACE_KEYS, *_ACTUAL_STOP_COLUMNS], "left"
    )
    actual_order, predicted_order = (
        [round_half_even(F.col(time_col), 6), "driver"]
        for time_col in ("actual_time", "race_time")
    )
    outcomes = with_ranks(
        finishers, ["race_id"], actual_rank=actual_order, predicted_rank=predicted_order
    ).selectExpr(
        *_DRIVER_RACE_KEYS,
        "true AS complete",
        *completed_races.columns[len(_DRIVER_RACE_KEYS) :],
        "modelled_time",
        "actual_time - modelled_time AS model_error",
        "modelled_time - race_time AS predicted_gain",
        "actual_rank",
        "predicted_rank",
    )
    return recommendations.join(outcomes, _DRIVER_RACE_KEYS, "left").fillna(
        {"complete": False}
    )
