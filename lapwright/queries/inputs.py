"""Shared query inputs, built from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.features.pace import SEQUENCE_KEYS, repartition_by_sequence
from lapwright.features.table import add_features
from lapwright.operators.circuits import with_circuit_attributes
from lapwright.operators.cleaning import (
    clean_laps,
    clean_valid_laps,
    flag_laps,
    filter_realistic_laps,
    replace_nan_with_null,
)
from lapwright.operators.sequences import Sequences
from lapwright.plans.features import build_features
from lapwright.plans.modelling import train_boosted_model
from lapwright.sources.named_files import write_files
from lapwright.sources.scratch import scratch_path
from lapwright.sources.tables import read_source, write_table


def raw_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw laps from the lap store."""
    return read_source(spark, data_dir, "raw_laps")


def load_master_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw laps."""
    return clean_laps(raw_laps(spark, data_dir))


def load_valid_master_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw laps, keeping only valid ones."""
    return clean_valid_laps(raw_laps(spark, data_dir))


def load_valid_sequences(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Sequences]:
    """Return the valid cleaned laps and their sequences. Cleaning and later steps share one shuffle by race and driver."""
    raw_df = raw_laps(spark, data_dir)
    sequences = Sequences.measure(raw_df, SEQUENCE_KEYS)
    return clean_valid_laps(sequences.gather(raw_df)), sequences


def load_enriched_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned laps joined with their circuit attributes."""
    master_df = clean_laps(repartition_by_sequence(raw_laps(spark, data_dir)))
    return with_circuit_attributes(master_df, read_source(spark, data_dir, "circuits"))


def load_featured_laps(
    spark: SparkSession, data_dir: str, valid_only: bool
) -> DataFrame:
    """Return the cleaned laps (optionally only valid ones) with all features, using one shuffle and no intermediate table."""
    raw_df = raw_laps(spark, data_dir)
    flagged_df = flag_laps(
        replace_nan_with_null(filter_realistic_laps(raw_df) if valid_only else raw_df)
    ).drop("fault")
    return add_features(
        with_circuit_attributes(flagged_df, read_source(spark, data_dir, "circuits")),
        drop_repeats=True,
    )


def write_master_table(spark: SparkSession, data_dir: str) -> str:
    """Write the master table and return its path."""
    path = scratch_path(spark, "master")
    write_table(load_master_laps(spark, data_dir), path)
    return path


def write_enriched_table(spark: SparkSession, data_dir: str) -> str:
    """Write the enriched table and return its path."""
    path = scratch_path(spark, "enriched")
    write_table(load_enriched_laps(spark, data_dir), path)
    return path


def write_featured_table(spark: SparkSession, data_dir: str) -> str:
    """Write the featured table and return its path."""
    path = f"{scratch_path(spark, 'features')}/featured_dataset"
    build_features(spark, write_enriched_table(spark, data_dir), path)
    return path


def fit_and_save_boosted_model(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the featured table, fit and save a boosted model on it, and return both paths."""
    featured_path = write_featured_table(spark, data_dir)
    model_path = scratch_path(spark, "model")
    train_boosted_model(spark, featured_path, model_path)
    return featured_path, model_path


def unpack_race_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the archived race files, unmodified, into a scratch directory and return its path."""
    race_files_dir = scratch_path(spark, "race-files")
    write_files(read_source(spark, data_dir, "race_files"), race_files_dir)
    return race_files_dir
