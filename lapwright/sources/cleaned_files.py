"""Read and write cleaned race files: one CSV dataset per source file, preserving its extra columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.functions.csv_lines import join_fields
from lapwright.functions.sorting import asc_nulls_last
from lapwright.schemas import CSV_HEADERS, MASTER_LAPS
from lapwright.sources.lap_csv import create_lap_csv, csv_columns
from lapwright.sources.literal import create_names_df
from lapwright.sources.named_files import write_files
from lapwright.sources.partitions import FOLDER, folder_name, listed_in_few_tasks
from lapwright.sources.paths import qualify_path
from lapwright.sources.publishing import publish_atomically
from lapwright.sources.race_folder import (
    ADMITTED,
    SCAN_OPTIONS,
    RaceFiles,
    with_line_position,
)

_LINES_PER_PART = 50_000


def write_cleaned_files(laps_df: DataFrame, race_files: RaceFiles, path: str) -> None:
    """Atomically overwrite the datasets at ``path`` with each file's cleaned laps, sorted by driver and lap."""
    with publish_atomically(laps_df.sparkSession, path) as staging_path:
        create_lap_csv(
            laps_df.filter(F.size("other_fields") == 0),
            staging_path,
            MASTER_LAPS,
            by="file_name",
        )
        extra_headers_df = race_files.manifest.filter(
            (F.col("status") == ADMITTED) & (F.size("other_headers") > 0)
        )
        if not extra_headers_df.isEmpty():
            _write_files_with_extra_columns(laps_df, extra_headers_df, staging_path)


def _write_files_with_extra_columns(
    laps_df: DataFrame, extra_headers_df: DataFrame, path: str
) -> None:
    """Write datasets with ``other_fields`` as text, since Spark's CSV writer uses one header for all partitions."""
    fields = F.concat(
        F.array(*(column.cast("string") for column in csv_columns(MASTER_LAPS))),
        "other_fields",
    )
    lines_df = laps_df.filter(F.size("other_fields") > 0).withColumn(
        "line", join_fields(fields)
    )
    sorted_df = lines_df.orderBy(
        *asc_nulls_last("file_name", "driver", "lap_number", "line")
    )
    parts_df = (
        sorted_df.select(
            "file_name", F.monotonically_increasing_id().alias("place"), "line"
        )
        .groupBy("file_name", F.expr(f"place DIV {_LINES_PER_PART} AS part"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "line")))["line"].alias(
                "lines"
            )
        )
    )
    header = join_fields(
        F.concat(
            F.lit([CSV_HEADERS[name] for name in MASTER_LAPS.names]), "other_headers"
        )
    )
    name = F.format_string(
        f"{FOLDER}=%s/part-%015d.csv", folder_name("file_name"), "part"
    )
    text = F.concat_ws("\n", header, "lines", F.lit(""))
    write_files(
        parts_df.join(extra_headers_df, "file_name").select(
            name.alias("file_name"), text.alias("file_text")
        ),
        path,
    )


def read_cleaned_files(spark: SparkSession, path: str) -> RaceFiles:
    """Read the part files of all datasets at ``path``, parsing each with its own header."""
    with listed_in_few_tasks(spark):
        raw_df = spark.read.options(**SCAN_OPTIONS).text(path)
    # The file name is a sort and join key for every line, so strip the common path prefix to keep it short.
    relative_path = F.substr(
        "_metadata.file_path", F.lit(len(qualify_path(spark, path)) + 1)
    )
    lines_df = raw_df.select(relative_path, "_metadata.file_block_start", "value")
    numbered_df = with_line_position(lines_df.toDF("file_name", "split_start", "line"))
    return RaceFiles.from_lines(numbered_df, create_names_df(spark, "file_name", []))
