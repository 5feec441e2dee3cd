"""Race length and race progress features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwright.functions.numeric import null_to_false, safe_ratio
from lapwright.sources.scratch import is_broadcast, stage_lookup

FINAL_LAPS = 10


def compute_race_lengths(laps: DataFrame) -> DataFrame:
    """Return the maximum lap number of each race as ``total_race_laps``."""
    return laps.groupBy("race_id").agg(F.max("lap_number").alias("total_race_laps"))


def join_race_lengths(laps: DataFrame, race_lengths: DataFrame) -> DataFrame:
    """Join the staged race lengths to the laps.

    If the lookup can't be broadcast, join on race and driver to spread each race across partitions.
    """
    if is_broadcast(race_lengths):
        return laps.join(race_lengths, "race_id", "left").select(
            *laps.columns, "total_race_laps"
        )
    join_key = F.struct("race_id", "driver").alias("_sequence")
    lengths_per_driver = get_race_lengths_per_driver(laps, race_lengths).select(
        join_key, "total_race_laps"
    )
    return (
        laps.select("*", join_key)
        .join(lengths_per_driver, "_sequence")
        .drop("_sequence")
    )


def get_race_lengths_per_driver(laps: DataFrame, race_lengths: DataFrame) -> DataFrame:
    """Return the race length for each distinct race and driver, including null drivers."""
    return stage_lookup(
        laps.select("race_id", "driver")
        .distinct()
        .join(race_lengths, "race_id", "left")
    )


def propagate_race_lengths(df: DataFrame) -> DataFrame:
    """Fill ``total_race_laps`` on each driver's laps from the unioned ``get_race_lengths_per_driver`` row."""
    return df.withColumn(
        "total_race_laps",
        F.max("total_race_laps").over(Window.partitionBy("race_id", "driver")),
    )


def add_race_features(laps: DataFrame) -> DataFrame:
    """Add the race length, race progress, remaining laps, final-laps flag and race half.

    The length is aggregated and joined back because a window would put an entire race in one task.
    """
    if "total_race_laps" not in laps.columns:
        laps = join_race_lengths(laps, stage_lookup(compute_race_lengths(laps)))
    progress = safe_ratio("lap_number", "total_race_laps")
    remaining_laps = F.try_subtract("total_race_laps", "lap_number")
    return laps.withColumns(
        {
            "race_progress": progress,
            "remaining_laps": remaining_laps,
            "is_final_10_laps": null_to_false(remaining_laps <= FINAL_LAPS),
            "race_half": F.when(progress < 0.5, "FirstHalf").otherwise("SecondHalf"),
        }
    )
