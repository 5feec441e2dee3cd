"""Queries that clean, sort, enrich and export the lap store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.functions.sorting import asc_nulls_last
from lapwright.operators.circuits import find_unmatched_circuits
from lapwright.operators.ordering import SLICE, rank_slices
from lapwright.plans.features import enrich_master
from lapwright.queries.inputs import load_master_laps, raw_laps, write_master_table
from lapwright.schemas import LAP_KEY, LAP_TIME, RAW_LAPS
from lapwright.sources.lap_csv import read_lap_csv, write_lap_csv
from lapwright.sources.scratch import scratch_path
from lapwright.sources.tables import read_source, read_table, source_path, write_table
from lapwright.statistics.profiles import summarize_season_coverage, summarize_table


def clean_stored_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows and flag laps with a missing or unrealistic lap time."""
    return load_master_laps(spark, data_dir)


def master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table's row, column, race and season counts, and its list of seasons."""
    return summarize_table(load_master_laps(spark, data_dir))


def season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored master table's seasons in order, and report which calendar seasons are missing."""
    master_df = read_table(spark, write_master_table(spark, data_dir), "master table")
    return summarize_season_coverage(
        master_df, read_source(spark, data_dir, "race_calendar")
    )


def sorted_master_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table sorted by race, driver and lap, and return each lap's global sort rank."""
    master_df = write_table(
        load_master_laps(spark, data_dir), scratch_path(spark, "master"), LAP_KEY
    )
    # The numbered part files of a sorted table are already range-partitioned by the sort key.
    part_number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    sliced_df = master_df.select(*LAP_KEY, LAP_TIME, part_number.alias(SLICE))
    return rank_slices(sliced_df, [], asc_nulls_last(*LAP_KEY), "sort_rank").select(
        "sort_rank", *LAP_KEY, LAP_TIME
    )


def export_race_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored laps as per-race CSV in the standard format, and read them back."""
    path = scratch_path(spark, "export")
    write_lap_csv(raw_laps(spark, data_dir), path, RAW_LAPS, by="race_id")
    return read_lap_csv(spark, path, RAW_LAPS)


def enrich_master_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add circuit attributes to every lap of the stored master table."""
    output_dir = scratch_path(spark, "enrichment")
    master_path = write_master_table(spark, data_dir)
    circuits_path = source_path(data_dir, "circuits")
    return enrich_master(
        spark,
        master_path,
        circuits_path,
        f"{output_dir}/enriched",
        f"{output_dir}/reports",
    ).enriched


def missing_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the circuits that have laps but no match in the circuits table."""
    return find_unmatched_circuits(
        load_master_laps(spark, data_dir), read_source(spark, data_dir, "circuits")
    )
