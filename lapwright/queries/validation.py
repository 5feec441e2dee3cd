"""Queries that validate race files, the lap store and the featured table."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.operators import validation
from lapwright.operators.cleaning import find_duplicate_keys
from lapwright.operators.lap_gaps import lap_gaps
from lapwright.operators.ordering import with_ranks
from lapwright.operators.validation_report import report_lines, summarise_issues
from lapwright.plans.validation import (
    file_issues,
    validate_featured_table,
    validate_race_folder,
)
from lapwright.queries.inputs import raw_laps, write_featured_table, unpack_race_files
from lapwright.schemas import LAP_KEY
from lapwright.sources.race_folder import RaceFiles
from lapwright.sources.scratch import scratch_path


def validate_race_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every race file for structural errors, duplicates, gaps and invalid values."""
    return validate_race_folder(
        spark, unpack_race_files(spark, data_dir), scratch_path(spark, "reports")
    ).issues


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the race file validation as one overall status."""
    race_files = RaceFiles.read(spark, unpack_race_files(spark, data_dir))
    return summarise_issues(file_issues(race_files), "race_id", race_files.manifest)


def validation_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the human-readable validation report for the race files, and return its numbered lines."""
    result = validate_race_folder(
        spark, unpack_race_files(spark, data_dir), scratch_path(spark, "reports")
    )
    lines_df = report_lines(result.issues, result.items, "race_id", result.summary)
    return with_ranks(lines_df, [], line_no=lines_df.columns).select(
        "line_no", "race_id", "line"
    )


def validation_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the race file validation report, and return every column, compound and missing lap range it lists."""
    return validate_race_folder(
        spark, unpack_race_files(spark, data_dir), scratch_path(spark, "reports")
    ).items


def validate_stored_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all lap checks for every race in the store and return the failures."""
    return validation.validate_laps(raw_laps(spark, data_dir))


def validate_featured_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table-level validation on the stored featured table."""
    return validate_featured_table(
        spark, write_featured_table(spark, data_dir), scratch_path(spark, "reports")
    ).issues


def featured_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the validation of the stored featured table as one overall status."""
    return validate_featured_table(
        spark, write_featured_table(spark, data_dir), scratch_path(spark, "reports")
    ).summary


def duplicate_lap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lap keys, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_keys(raw_laps(spark, data_dir), LAP_KEY)


def lap_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing lap numbers for each race and driver."""
    return lap_gaps(raw_laps(spark, data_dir))


def range_violation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's first three out-of-range lap times and tyre ages."""
    return validation.range_examples(raw_laps(spark, data_dir))


def unknown_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each race's tyre compounds outside the allowed set."""
    return validation.unknown_compounds(raw_laps(spark, data_dir))
