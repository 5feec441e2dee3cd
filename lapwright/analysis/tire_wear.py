"""Analysis of stint lengths and the effect of tire age on lap time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.features.tires import compute_stint_lengths
from lapwright.functions.numeric import round_for_ranking
from lapwright.operators.cleaning import filter_valid_laps
from lapwright.operators.ordering import with_ranks
from lapwright.schemas import LAP_TIME
from lapwright.statistics.profiles import explode_by_dimension
from lapwright.statistics.quantiles import describe, compute_quartiles, value_counts


def rank_by_mean_tire_age(master: DataFrame) -> DataFrame:
    """Rank compounds, circuits and teams by the mean tire age of their valid laps."""
    tire_age_stats = (
        explode_by_dimension(
            filter_valid_laps(master), ["compound", "circuit", "team"], "tire_age"
        )
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("laps"), F.avg("tire_age").alias("mean_tire_age"))
    )
    return with_ranks(
        tire_age_stats,
        ["dimension"],
        age_rank=[round_for_ranking("mean_tire_age").asc_nulls_last(), "label"],
    )


def compute_wear_curve(master: DataFrame) -> DataFrame:
    """Compute the mean lap time per tire age, both for all timed laps and for valid laps only."""
    valid_lap_time = F.when(F.col("valid_lap"), F.col(LAP_TIME))
    return (
        master.dropna(subset="tire_age")
        .groupBy("tire_age")
        .agg(
            F.count(LAP_TIME).alias("timed_laps"),
            F.avg(LAP_TIME).alias("mean_lap_time"),
            F.count(valid_lap_time).alias("valid_laps"),
            F.avg(valid_lap_time).alias("mean_valid_lap_time"),
        )
    )


def compute_compound_wear_curves(master: DataFrame) -> DataFrame:
    """Compute the mean valid lap time per compound and tire age."""
    return (
        filter_valid_laps(master)
        .dropna(subset=["compound", "tire_age"])
        .groupBy("compound", "tire_age")
        .agg(F.count("*").alias("laps"), F.avg(LAP_TIME).alias("mean_lap_time"))
    )


def summarize_stint_lengths(master: DataFrame) -> DataFrame:
    """Return one row of summary statistics for stint length, defined as the stint's maximum tire age."""
    return describe(
        compute_stint_lengths(filter_valid_laps(master)), ["stint_length"]
    ).drop("column_name")


def summarize_wear_by_conditions(laps: DataFrame) -> DataFrame:
    """Compute the mean and median degradation slope per compound, temperature category and surface abrasion.

    ``laps`` must already contain these feature columns.
    """
    group_keys = ["compound", "temp_category", "surface_abrasion"]
    slope_stats = compute_quartiles(
        value_counts(laps, "degradation_slope", group_keys), group_keys
    )
    return slope_stats.selectExpr(
        *group_keys, "n AS laps", "mean AS mean_slope", "median AS median_slope"
    )
