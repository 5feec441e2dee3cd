"""Lap time distributions and correlations. Unrealistic lap times are not filtered out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.analysis.overview import NUMERIC_COLUMNS
from lapwright.functions.numeric import round_for_ranking
from lapwright.operators.ordering import with_ranks
from lapwright.schemas import LAP_KEY, LAP_TIME
from lapwright.sources.scratch import stage
from lapwright.statistics.correlation import target_correlations
from lapwright.statistics.profiles import OVERALL, explode_by_dimension
from lapwright.statistics.quantiles import compute_box_stats, find_outliers


def rank_circuits_by_pace(master: DataFrame) -> DataFrame:
    """Rank circuits by mean lap time, fastest first."""
    circuit_stats = (
        master.dropna(subset="circuit")
        .groupBy("circuit")
        .agg(
            F.count(LAP_TIME).alias("timed_laps"),
            F.avg(LAP_TIME).alias("mean_lap_time"),
        )
    )
    return with_ranks(
        circuit_stats,
        [],
        pace_rank=[round_for_ranking("mean_lap_time").asc_nulls_last(), "circuit"],
    )


def compute_lap_time_box_plots(master: DataFrame) -> DataFrame:
    """Compute box plot statistics of lap time overall, per compound and per season."""
    lap_times = explode_by_dimension(
        master, [OVERALL, "compound", "race_year"], LAP_TIME
    )
    return compute_box_stats(lap_times, LAP_TIME, ["dimension", "label"])


def find_lap_time_outliers(master: DataFrame) -> DataFrame:
    """Return laps whose time falls outside the IQR fences for their compound."""
    timed_laps = master.dropna(subset=["compound", LAP_TIME]).select(
        *LAP_KEY, "compound", LAP_TIME
    )
    return find_outliers(stage(timed_laps), LAP_TIME, ["compound"])


def compute_lap_time_correlations(master: DataFrame) -> DataFrame:
    """Rank the numeric columns by their correlation with lap time."""
    return target_correlations(master, NUMERIC_COLUMNS, LAP_TIME)
