"""Tire life and degradation features."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lapwright.features.pace import SEQUENCE_KEYS, get_sequence_order
from lapwright.functions.numeric import (
    null_to_false,
    round_to_integer,
    safe_ratio,
    round_half_even,
)
from lapwright.operators.sequences import LookBack, Sequences
from lapwright.schemas import LAP_TIME
from lapwright.sources.scratch import stage_lookup

STINT_KEYS = (*SEQUENCE_KEYS, "stint")

# Inclusive thresholds: the maximum age of a fresh tire and the minimum age of an old one.
FRESH_TIRE_AGE = 2
OLD_TIRE_AGE = 20

# Rolling window size for the degradation slope, and the minimum number of laps needed to fit it.
SLOPE_WINDOW_LAPS = 5
MIN_SLOPE_LAPS = 3


def compute_stint_lengths(laps: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each stint's maximum tire age as ``stint_length``. On used tires this exceeds the stint's lap count."""
    group_keys = [*STINT_KEYS, *extra_keys]
    return (
        laps.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(F.max("tire_age").alias("stint_length"))
    )


def compute_avg_compound_life(laps: DataFrame) -> DataFrame:
    """Compute each compound's stint count and mean stint length, rounded to 2 decimals."""
    return (
        compute_stint_lengths(laps, "compound")
        .groupBy("compound")
        .agg(
            F.count("stint_length").alias("stints"),
            round_half_even(F.avg("stint_length"), 2).alias("avg_compound_life"),
        )
    )


def add_tire_life_features(
    laps: DataFrame, lives: DataFrame | None = None
) -> DataFrame:
    """Add the average compound life, the fraction of it used, and flags for fresh tires, old tires and long stints.

    ``lives`` is an optional lookup of ``avg_compound_life`` per compound, for example from earlier seasons.
    """
    if lives is not None or "avg_compound_life" not in laps.columns:
        lives = (compute_avg_compound_life(laps) if lives is None else lives).select(
            "compound", "avg_compound_life"
        )
        laps = laps.drop("avg_compound_life")
        laps = laps.join(stage_lookup(lives), "compound", "left").select(
            *laps.columns, "avg_compound_life"
        )
    tire_age = F.col("tire_age")
    return laps.withColumns(
        {
            "tire_life_percentage": safe_ratio(tire_age, "avg_compound_life"),
            "is_fresh_tire": null_to_false(tire_age <= FRESH_TIRE_AGE),
            "is_old_tire": null_to_false(tire_age >= OLD_TIRE_AGE),
            "is_long_stint": null_to_false(tire_age > F.col("avg_compound_life")),
        }
    )


def wear_slope() -> Column:
    """Return an aggregate expression for the seconds lost per lap of tire age.

    The result is null if there are too few laps or the tire age is constant.
    """
    age_varies = F.min("tire_age") < F.max("tire_age")
    has_enough_laps = F.regr_count(LAP_TIME, "tire_age") >= MIN_SLOPE_LAPS
    return F.when(has_enough_laps & age_varies, F.regr_slope(LAP_TIME, "tire_age"))


def _rolling_slope(window: WindowSpec) -> dict[str, Column]:
    rolling_window = window.rowsBetween(1 - SLOPE_WINDOW_LAPS, 0)
    has_enough_laps = (
        F.regr_count(LAP_TIME, "tire_age").over(rolling_window) >= MIN_SLOPE_LAPS
    )
    return {
        "degradation_slope": F.when(
            has_enough_laps,
            F.regr_slope(LAP_TIME, "tire_age").over(rolling_window) + 0.0,
        )
    }


def _rounded_degradation_rate() -> dict[str, Column]:
    return {"degradation_rate": round_to_integer(F.col("degradation_slope"))}


DEGRADATION_LOOKBACK = LookBack(
    depth=SLOPE_WINDOW_LAPS - 1,
    measures=_rolling_slope,
    derived=_rounded_degradation_rate,
    within=("stint",),
)


def add_degradation(laps: DataFrame, sequences: Sequences | None = None) -> DataFrame:
    """Add the least-squares slope of lap time on tire age over a rolling five-lap window within each stint.

    ``degradation_slope`` is the raw slope, and ``degradation_rate`` is the slope rounded to whole seconds.
    """
    return (sequences or Sequences.measure(laps, SEQUENCE_KEYS)).look_back(
        laps, get_sequence_order(laps), DEGRADATION_LOOKBACK
    )


def summarize_stints(laps: DataFrame, lives: DataFrame) -> DataFrame:
    """Summarize each stint's lap range, most frequent compound, pace and wear.

    ``is_long_stint`` flags stints that exceed the compound's average life.
    """
    stints = (
        laps.dropna(subset=STINT_KEYS)
        .groupBy(*STINT_KEYS)
        .agg(
            F.mode("compound", deterministic=True).alias("compound"),
            F.count("*").alias("laps"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.max("tire_age").alias("stint_length"),
            F.avg(LAP_TIME).alias("mean_lap_time"),
            wear_slope().alias("wear_slope"),
        )
    )
    is_long_stint = null_to_false(F.expr("stint_length > avg_compound_life")).alias(
        "is_long_stint"
    )
    return stints.join(stage_lookup(lives), "compound", "left").select(
        *stints.columns, is_long_stint
    )
