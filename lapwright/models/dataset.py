"""Feature selection and train/test splitting for the lap-time models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.limits import TEST_SEASON
from lapwright.operators.cleaning import filter_valid_laps
from lapwright.schemas import FEATURED_LAPS, LAP_TIME

TRAIN, TEST = "train", "test"

# Excluded from the predictors: row metadata, and columns that leak the target lap time.
METADATA_COLUMNS = ("race_id", "race_name", "valid_lap", "exclusion_reason")
LEAKAGE_COLUMNS = ("lap_delta", "degradation_rate", "pit_in_ms", "pit_out_ms")

PREDICTORS = tuple(
    name
    for name in FEATURED_LAPS.names
    if name not in (LAP_TIME, *METADATA_COLUMNS, *LEAKAGE_COLUMNS)
)
CATEGORICAL = (
    "circuit",
    "driver",
    "team",
    "compound",
    "rainfall",
    "direction",
    "high_speed_circuit",
    "surface_abrasion",
    "race_half",
    "temp_category",
)
NUMERIC = tuple(name for name in PREDICTORS if name not in CATEGORICAL)

# The only columns that models read from the feature table.
MODEL_COLUMNS = ("race_id", "valid_lap", LAP_TIME, *PREDICTORS)


def filter_complete_laps(features_df: DataFrame) -> DataFrame:
    """Return valid laps with no missing numeric predictors. This always excludes a driver's first two laps."""
    output_columns = [
        name
        for name in FEATURED_LAPS.names
        if name in ("race_id", LAP_TIME, *PREDICTORS)
    ]
    return filter_valid_laps(features_df).dropna(subset=NUMERIC).select(*output_columns)


def split_by_season(
    features_df: DataFrame, test_season: int = TEST_SEASON
) -> DataFrame:
    """Return complete laps up to and including the test season, labeled as train or test in ``split``."""
    year = F.col("race_year")
    split = F.when(year < test_season, TRAIN).otherwise(TEST).alias("split")
    return (
        filter_complete_laps(features_df).filter(year <= test_season).select(split, "*")
    )


def filter_training_laps(
    features_df: DataFrame, test_season: int = TEST_SEASON
) -> DataFrame:
    """Return all valid laps before the test season, complete or not. These define a model's category vocabulary."""
    return filter_valid_laps(features_df).filter(F.col("race_year") < test_season)
