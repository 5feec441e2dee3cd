"""Queries over an incoming batch of race CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.operators import cleaning
from lapwright.operators.seasons import check_season_consistency
from lapwright.plans.cleaning import (
    apply_delivery,
    clean_race_folder,
    merge_cleaned_files,
    merge_race_folder,
    publish_cleaning_reports,
)
from lapwright.plans.end_to_end import folder_to_features
from lapwright.queries.inputs import load_master_laps, unpack_race_files
from lapwright.schemas import FEATURED_LAPS, LAP_KEY, LAP_TIME
from lapwright.sources.race_folder import RaceFiles
from lapwright.sources.race_store import CleanRaceStore
from lapwright.sources.scratch import scratch_path
from lapwright.sources.tables import source_path


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file and report whether it is accepted for cleaning, with the reason for any rejection."""
    return _load_race_files(spark, data_dir).admission()


def read_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the accepted files, regardless of column order, into one typed DataFrame that includes the file name."""
    return _load_race_files(spark, data_dir).laps()


def season_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's season from its name, and count the laps with a missing or mismatched year."""
    return check_season_consistency(_load_race_files(spark, data_dir).laps())


def clean_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned CSV files and cleaning reports, and return the cleaned laps with their file names."""
    output_dir = scratch_path(spark, "cleaning")
    return clean_race_folder(
        spark,
        unpack_race_files(spark, data_dir),
        f"{output_dir}/cleaned",
        f"{output_dir}/reports",
    ).laps


def carry_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the files, preserving extra columns, and return each lap's extra headers and values."""
    output_dir = scratch_path(spark, "cleaning")
    clean_race_folder(
        spark,
        unpack_race_files(spark, data_dir),
        f"{output_dir}/cleaned",
        f"{output_dir}/reports",
    )
    master_df = merge_cleaned_files(
        spark, f"{output_dir}/cleaned", f"{output_dir}/master", extra_fields=True
    ).master
    return master_df.select(*LAP_KEY, LAP_TIME, "valid_lap", *_extra_field_arrays())


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, duplicate, flagged and retained rows per file, and write the reports as JSON."""
    counted_df = cleaning.clean_and_count(
        _load_race_files(spark, data_dir).laps_to_clean()
    )
    return publish_cleaning_reports(
        counted_df, "file_name", scratch_path(spark, "reports")
    )


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of files cleaned and the total input, retained and removed row counts."""
    counted_df = cleaning.clean_and_count(
        _load_race_files(spark, data_dir).laps_to_clean()
    )
    return cleaning.aggregate_cleaning_totals(
        cleaning.build_cleaning_reports(counted_df, "file_name")
    )


def merge_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all readable files into one sorted master table, aligning their columns by name."""
    return merge_race_folder(
        spark, unpack_race_files(spark, data_dir), scratch_path(spark, "master")
    ).master


def replace_redelivered_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's races into the cleaned store, and report which races were kept, replaced or added."""
    output_dir = scratch_path(spark, "delivery")
    store = CleanRaceStore(spark, f"{output_dir}/store")
    store.replace(load_master_laps(spark, data_dir))
    return apply_delivery(
        spark, unpack_race_files(spark, data_dir), store.root, f"{output_dir}/outcomes"
    )


def files_to_featured_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the featured table from the race files, writing all intermediate reports."""
    input_dir = unpack_race_files(spark, data_dir)
    return folder_to_features(
        spark,
        input_dir,
        source_path(data_dir, "circuits"),
        scratch_path(spark, "from-files"),
    )


def featured_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the featured table, preserving the files' extra columns as arrays of headers and values."""
    input_dir = unpack_race_files(spark, data_dir)
    circuits_path = source_path(data_dir, "circuits")
    featured_df = folder_to_features(
        spark,
        input_dir,
        circuits_path,
        scratch_path(spark, "from-files"),
        extra_fields=True,
    )
    return featured_df.select(*FEATURED_LAPS.names, *_extra_field_arrays())


def _extra_field_arrays() -> list[Column]:
    return [
        F.map_keys("extra_fields").alias("extra_headers"),
        F.map_values("extra_fields").alias("extra_values"),
    ]


def _load_race_files(spark: SparkSession, data_dir: str) -> RaceFiles:
    return RaceFiles.read(spark, unpack_race_files(spark, data_dir))
