"""Queries that compute individual exploratory analysis tables directly from the lap store."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.analysis import (
    competitors,
    lap_times,
    overview,
    plots,
    selection,
    tire_wear,
    tracks,
)
from lapwright.features.temperature import add_temperature_features
from lapwright.features.tires import add_degradation
from lapwright.models import encoding
from lapwright.operators.circuits import with_circuit_attributes
from lapwright.queries.inputs import (
    load_master_laps,
    raw_laps,
    load_valid_master_laps,
    load_valid_sequences,
)
from lapwright.schemas import LAP_TIME
from lapwright.sources.tables import read_source
from lapwright.statistics.binning import compute_density_grids, compute_histograms
from lapwright.statistics.quantiles import approx_quartiles


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every numeric lap column."""
    return overview.numeric_summary(load_master_laps(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of races, drivers, teams, circuits and stints per season."""
    return overview.season_estimates(raw_laps(spark, data_dir))


def lap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of stint, tyre age, temperatures and lap time."""
    return compute_histograms(load_master_laps(spark, data_dir), plots.ALL_HISTOGRAMS)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of lap time, tyre age and temperature as a substitute for scatter plots."""
    return compute_density_grids(
        load_master_laps(spark, data_dir), plots.ALL_HISTOGRAMS_2D
    )


def lap_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap-time box plot statistics overall, per compound and per season."""
    return lap_times.compute_lap_time_box_plots(load_master_laps(spark, data_dir))


def lap_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps outside the whiskers of their compound's lap-time box plot."""
    return lap_times.find_lap_time_outliers(load_master_laps(spark, data_dir))


def lap_time_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all numeric lap columns by their correlation with lap time."""
    return lap_times.compute_lap_time_correlations(load_master_laps(spark, data_dir))


def approx_lap_time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap-time quartiles per circuit and season in a single pass."""
    return approx_quartiles(
        load_valid_master_laps(spark, data_dir), LAP_TIME, ["circuit", "race_year"]
    )


def tire_age_box_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tyre age box plot statistics per driver."""
    return competitors.compute_tire_age_box_plots(
        load_valid_master_laps(spark, data_dir)
    )


def degradation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lap time by tyre age, with and without invalid laps."""
    return tire_wear.compute_wear_curve(load_master_laps(spark, data_dir))


def degradation_by_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lap time by tyre age for each compound."""
    return tire_wear.compute_compound_wear_curves(
        load_valid_master_laps(spark, data_dir)
    )


def degradation_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tyre wear across compounds, track temperature and surface abrasion."""
    laps_df = add_temperature_features(
        add_degradation(*load_valid_sequences(spark, data_dir))
    )
    return tire_wear.summarize_wear_by_conditions(
        with_circuit_attributes(laps_df, read_source(spark, data_dir, "circuits"))
    )


def stint_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stint lengths, measured as the maximum tyre age in each stint."""
    return tire_wear.summarize_stint_lengths(load_valid_master_laps(spark, data_dir))


def compound_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid laps for every combination of circuit and tyre compound, including zero counts."""
    return tracks.count_compound_usage(load_valid_master_laps(spark, data_dir))


def track_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of lap time, temperatures, tyre age and position for valid laps."""
    return tracks.compute_condition_correlations(
        load_valid_master_laps(spark, data_dir)
    )


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build label encodings, in sorted order, for the compounds, drivers, teams and circuits of valid laps."""
    return encoding.build_label_codes(
        load_valid_master_laps(spark, data_dir), overview.LABEL_COLUMNS
    )


def encoded_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of eleven candidate features and lap time, label-encoding categorical columns."""
    return selection.candidate_correlations(load_valid_master_laps(spark, data_dir))


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eleven candidate features by their nearest-neighbour mutual information with lap time."""
    return selection.candidate_information(load_valid_master_laps(spark, data_dir))


def binned_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate feature's mutual information with lap time from binned counts."""
    return selection.binned_candidate_information(
        load_valid_master_laps(spark, data_dir)
    )
