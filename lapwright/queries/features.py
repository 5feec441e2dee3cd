"""Queries that compute individual feature groups or the full feature set from the lap store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright import schemas
from lapwright.features.circuit import add_circuit_features
from lapwright.features.gaps import compute_race_gaps
from lapwright.features.pace import add_pace_features
from lapwright.features.race import add_race_features
from lapwright.features.temperature import (
    add_temperature_features,
    count_temperature_categories,
)
from lapwright.features.tires import (
    add_degradation,
    add_tire_life_features,
    compute_avg_compound_life,
    summarize_stints,
)
from lapwright.limits import TEST_SEASON
from lapwright.operators.circuits import with_circuit_attributes
from lapwright.plans.features import build_features
from lapwright.queries.inputs import (
    load_featured_laps,
    write_enriched_table,
    load_valid_master_laps,
    load_valid_sequences,
)
from lapwright.schemas import LAP_KEY, LAP_TIME
from lapwright.sources.reports import write_csv_report
from lapwright.sources.scratch import scratch_path, stage
from lapwright.sources.tables import read_source
from lapwright.statistics.profiles import profile_nulls


def build_featured_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 25 features to the valid enriched laps and write the 50-column table."""
    return build_features(
        spark, write_enriched_table(spark, data_dir), scratch_path(spark, "featured")
    ).featured


def features_on_all_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the featured table with red-flag and untimed laps included in the feature computation."""
    enriched_path = write_enriched_table(spark, data_dir)
    return build_features(
        spark, enriched_path, scratch_path(spark, "featured"), valid_only=False
    ).featured


def features_from_past_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the featured table using average compound life and mean circuit length from before the test season."""
    enriched_path = write_enriched_table(spark, data_dir)
    return build_features(
        spark, enriched_path, scratch_path(spark, "featured"), learn_before=TEST_SEASON
    ).featured


def featured_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the featured table to show which ones cause rows to be dropped from modelling."""
    return profile_nulls(load_featured_laps(spark, data_dir, valid_only=False))


def race_progress_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute race progress features for each valid lap."""
    return add_race_features(load_valid_master_laps(spark, data_dir)).select(
        *LAP_KEY, *schemas.RACE_FEATURES.names
    )


def lap_pace_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver's recent pace features for each valid lap."""
    return add_pace_features(*load_valid_sequences(spark, data_dir)).select(
        *LAP_KEY, LAP_TIME, *schemas.PACE_FEATURES.names
    )


def race_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gaps to the leader and the cars ahead and behind, and their deltas, for each lap in the feed."""
    return compute_race_gaps(read_source(spark, data_dir, "session_laps"))


def compound_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average life of each tyre compound in laps."""
    return compute_avg_compound_life(load_valid_master_laps(spark, data_dir))


def tire_life_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid lap's tyre age relative to the average life of its compound."""
    laps_df = add_tire_life_features(load_valid_master_laps(spark, data_dir))
    return laps_df.select(
        *LAP_KEY, "compound", "tire_age", *schemas.TIRE_LIFE_FEATURES.names
    )


def tire_life_from_past_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tyre life features for the test season using average compound life from earlier seasons."""
    laps_df = load_valid_master_laps(spark, data_dir)
    race_year = F.col("race_year")
    test_df = add_tire_life_features(
        laps_df.filter(race_year == TEST_SEASON),
        compute_avg_compound_life(laps_df.filter(race_year < TEST_SEASON)),
    )
    return test_df.select(
        *LAP_KEY,
        "compound",
        "tire_age",
        "avg_compound_life",
        "tire_life_percentage",
        "is_long_stint"
    )


def degradation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slope of lap time against tyre age within the stint for each valid lap."""
    laps_df = add_degradation(*load_valid_sequences(spark, data_dir))
    return laps_df.select(
        *LAP_KEY, "stint", "tire_age", LAP_TIME, "degradation_slope", "degradation_rate"
    )


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stint's lap range, compound, pace and tyre wear."""
    laps_df, _ = load_valid_sequences(spark, data_dir)
    return summarize_stints(laps_df, compound_life(spark, data_dir))


def circuit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative circuit length, corner and DRS zone features for each valid lap."""
    laps_df = with_circuit_attributes(
        load_valid_master_laps(spark, data_dir),
        read_source(spark, data_dir, "circuits"),
    )
    return add_circuit_features(laps_df).select(
        *LAP_KEY, "circuit", *schemas.CIRCUIT_FEATURES.names
    )


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature features for each valid lap and write a report of lap counts per temperature category."""
    laps_df = add_temperature_features(load_valid_master_laps(spark, data_dir))
    temperature_df = stage(
        laps_df.select(
            *LAP_KEY, "air_temp", "track_temp", *schemas.TEMPERATURE_FEATURES.names
        )
    )
    write_csv_report(
        count_temperature_categories(temperature_df),
        scratch_path(spark, "temperature-categories"),
    )
    return temperature_df


def temperature_category_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid laps per track temperature category (cold, medium, hot)."""
    return count_temperature_categories(
        add_temperature_features(load_valid_master_laps(spark, data_dir))
    )
