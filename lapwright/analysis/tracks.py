"""Analysis of circuits and track conditions based on valid laps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.operators.cleaning import filter_valid_laps
from lapwright.schemas import LAP_TIME
from lapwright.statistics.correlation import correlation_matrix
from lapwright.statistics.profiles import crosstab

_MEAN_ALIASES = {
    LAP_TIME: "mean_lap_time",
    "track_temp": "mean_track_temp",
    "air_temp": "mean_air_temp",
    "tire_age": "mean_tire_age",
    "track_position": "mean_position",
}


def build_circuit_profiles(master: DataFrame) -> DataFrame:
    """Compute each circuit's lap count and mean lap time, temperatures, tire age and position."""
    mean_exprs = [F.avg(column).alias(alias) for column, alias in _MEAN_ALIASES.items()]
    return (
        filter_valid_laps(master)
        .dropna(subset="circuit")
        .groupBy("circuit")
        .agg(F.count("*").alias("laps"), *mean_exprs)
    )


def count_compound_usage(master: DataFrame) -> DataFrame:
    """Count laps for every circuit and compound combination, including zero counts."""
    return crosstab(filter_valid_laps(master), "circuit", "compound")


def compute_condition_correlations(master: DataFrame) -> DataFrame:
    """Compute the correlation matrix of lap time, temperatures, tire age and position."""
    return correlation_matrix(filter_valid_laps(master), list(_MEAN_ALIASES))
