"""Driver and team comparisons based on valid laps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.analysis.overview import label_counts
from lapwright.functions.numeric import round_for_ranking
from lapwright.operators.cleaning import filter_valid_laps
from lapwright.operators.ordering import with_ranks
from lapwright.schemas import LAP_TIME
from lapwright.statistics.profiles import explode_by_dimension
from lapwright.statistics.quantiles import compute_box_stats

_COMPETITOR_COLUMNS = ("driver", "team")


def rank_pace_and_consistency(master: DataFrame) -> DataFrame:
    """Rank drivers and teams by the mean and standard deviation of their lap times."""
    competitor_stats = (
        explode_by_dimension(
            filter_valid_laps(master), _COMPETITOR_COLUMNS, LAP_TIME, "tire_age"
        )
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("laps"),
            F.avg(LAP_TIME).alias("mean_lap_time"),
            F.stddev_samp(LAP_TIME).alias("std_lap_time"),
            F.avg("tire_age").alias("mean_tire_age"),
        )
    )
    return with_ranks(
        competitor_stats,
        ["dimension"],
        pace_rank=[round_for_ranking("mean_lap_time").asc_nulls_last(), "label"],
        consistency_rank=[round_for_ranking("std_lap_time").asc_nulls_last(), "label"],
    )


def count_drivers_and_teams(master: DataFrame) -> DataFrame:
    """Count the distinct drivers and teams."""
    return label_counts(
        explode_by_dimension(filter_valid_laps(master), _COMPETITOR_COLUMNS).distinct()
    )


def compute_tire_age_box_plots(master: DataFrame) -> DataFrame:
    """Compute box plot statistics of tire age for each driver."""
    return compute_box_stats(filter_valid_laps(master), "tire_age", ["driver"])
