"""Read and write lap tables in the standard CSV format, partitioned by race or by source file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from lapwright.functions.fields import format_field, parse_duration
from lapwright.schemas import CSV_HEADERS, DURATION_COLUMNS, TEXT
from lapwright.sources.partitions import (
    FOLDER,
    arrange_in_folders,
    load_csv_folders,
    write_csv_folders,
)
from lapwright.sources.publishing import publish_atomically

# Escape embedded quotes by doubling them and preserve surrounding whitespace, so that any string round-trips.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_columns(schema: StructType) -> list[Column]:
    """Return the schema's columns formatted as in race files and aliased to their CSV headers."""
    return [
        format_field(field).alias(CSV_HEADERS.get(field.name, field.name))
        for field in schema
    ]


def create_lap_csv(laps_df: DataFrame, path: str, schema: StructType, by: str) -> None:
    """Write the schema's columns to a new path as CSV, partitioned on ``by`` and sorted by driver and lap."""
    write_csv_folders(
        arrange_in_folders(laps_df, by).select(FOLDER, *csv_columns(schema)),
        path,
        CSV_OPTIONS,
    )


def write_lap_csv(laps_df: DataFrame, path: str, schema: StructType, by: str) -> None:
    """Atomically overwrite all datasets at ``path`` with the output of ``create_lap_csv``."""
    with publish_atomically(laps_df.sparkSession, path) as staging_path:
        create_lap_csv(laps_df, staging_path, schema, by)


def read_lap_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, *metadata: Column
) -> DataFrame:
    """Read the output of ``write_lap_csv``, plus any file ``metadata`` columns. Only empty fields are read as null."""
    csv_fields = [
        StructField(
            CSV_HEADERS[f.name], TEXT if f.name in DURATION_COLUMNS else f.dataType
        )
        for f in schema
    ]
    raw_df = load_csv_folders(
        spark, path, StructType(csv_fields), CSV_OPTIONS, *metadata
    )
    laps_df = raw_df.toDF(*schema.names, *raw_df.columns[len(schema) :])
    return laps_df.withColumns(
        {name: parse_duration(name) for name in DURATION_COLUMNS}
    )
