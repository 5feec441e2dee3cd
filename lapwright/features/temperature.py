"""Track and air temperature features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import null_to_false

# Thresholds in degrees Celsius: track and air are hot above HOT_*, and the track is cold below COLD_*.
HOT_TRACK_CELSIUS = 40
HOT_AIR_CELSIUS = 30
COLD_TRACK_CELSIUS = 25


def add_temperature_features(laps: DataFrame) -> DataFrame:
    """Add track minus air temperature, hot-track and hot-air flags, and a track temperature category.

    At exactly 40 degrees the category is Hot but ``is_hot_track`` is false.
    """
    track_temp = F.col("track_temp")
    air_temp = F.col("air_temp")
    category = (
        F.when(track_temp < COLD_TRACK_CELSIUS, "Cold")
        .when(track_temp < HOT_TRACK_CELSIUS, "Medium")
        .when(track_temp >= HOT_TRACK_CELSIUS, "Hot")
    )
    return laps.withColumns(
        {
            "temp_difference": track_temp - air_temp,
            "is_hot_track": null_to_false(track_temp > HOT_TRACK_CELSIUS),
            "is_hot_air": null_to_false(air_temp > HOT_AIR_CELSIUS),
            "temp_category": category,
        }
    )


def count_temperature_categories(laps: DataFrame) -> DataFrame:
    """Count the laps in each temperature category."""
    return (
        laps.dropna(subset="temp_category")
        .groupBy("temp_category")
        .agg(F.count("*").alias("laps"))
    )
