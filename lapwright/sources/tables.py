"""Read source tables, and read and write the master, enriched and featured tables shared between jobs.

Tables are stored as Parquet, or as CSV with the standard headers if the path ends in ``.csv``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.functions.fields import parse_field
from lapwright.functions.sorting import asc_nulls_last
from lapwright.schemas import CSV_HEADERS, FEATURED_LAPS, SOURCE_TABLES
from lapwright.session import apply_defaults
from lapwright.sources.lap_csv import CSV_OPTIONS, csv_columns
from lapwright.sources.paths import require_path_exists
from lapwright.sources.publishing import resolve_output_folder, publish_atomically
from lapwright.sources.task_sizes import tune_partitions_for

_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def source_path(data_dir: str, name: str) -> str:
    """Return the path of a source table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    apply_defaults(spark)
    return tune_partitions_for(
        spark.read.schema(SOURCE_TABLES[name]).parquet(source_path(data_dir, name))
    )


@dataclass(frozen=True)
class Feed:
    """The timing provider's tables, plus the location codes needed to name its races."""

    calendar: DataFrame
    location_codes: DataFrame
    laps: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feed":
        """Read the four source tables from ``data_dir``."""
        table_names = (
            "race_calendar",
            "location_codes",
            "session_laps",
            "weather_samples",
        )
        return cls(*(read_source(spark, data_dir, name) for name in table_names))


def read_table(
    spark: SparkSession,
    path: str,
    description: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read a stored table. If it or a required column is missing, raise an error that includes ``description``."""
    apply_defaults(spark)
    folder = resolve_output_folder(spark, path)
    require_path_exists(spark, folder, description)
    df = (
        standardise_types(_read_csv_text(spark, folder))
        if _is_csv(path)
        else spark.read.parquet(folder)
    )
    _require_columns(df, required_columns, f"{description} at {path}")
    return df if _is_csv(path) else tune_partitions_for(df)


def read_circuits(spark: SparkSession, path: str) -> DataFrame:
    """Read the circuit list. For CSV input, ``line_no`` is derived from each row's position in the file."""
    if not _is_csv(path):
        return read_table(spark, path, "circuit list", ["circuit", "line_no"])
    require_path_exists(spark, path, "circuit list")
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    circuits = standardise_types(
        _read_csv_text(spark, path).withColumn("line_no", position)
    )
    _require_columns(circuits, ["circuit"], f"circuit list at {path}")
    return circuits


def write_table(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a table and return it as read back. With ``order_by``, rows are sorted across the part files.

    The existing table stays in place until the new one is complete, so a failed write loses no data. Parquet is
    compressed with Zstandard unless the session configures its own codec.
    """
    spark = df.sparkSession
    if order_by:
        df = df.orderBy(*asc_nulls_last(*order_by))
    with publish_atomically(spark, path) as staging_path:
        if _is_csv(path):
            df.select(*csv_columns(df.schema)).write.options(**CSV_OPTIONS).csv(
                staging_path
            )
        else:
            df.write.parquet(
                staging_path, compression=spark.conf.get(_CODEC_SETTING, None) or "zstd"
            )
    folder = resolve_output_folder(spark, path)
    if _is_csv(path):
        return standardise_types(_read_csv_text(spark, folder))
    return spark.read.schema(df.schema).parquet(folder)


def standardise_types(raw_df: DataFrame) -> DataFrame:
    """Rename and cast the known CSV string columns. Invalid values become null, and other columns are unchanged."""
    df = raw_df.withColumnsRenamed(
        {header: name for name, header in CSV_HEADERS.items()}
    )
    existing_columns = set(df.columns)
    df = df.withColumns(
        {f.name: parse_field(f) for f in FEATURED_LAPS if f.name in existing_columns}
    )
    return (
        df.fillna({"exclusion_reason": ""})
        if "exclusion_reason" in existing_columns
        else df
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def _read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )


def _require_columns(
    df: DataFrame, required_columns: Sequence[str], description: str
) -> None:
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The {description} lacks the column(s) {', '.join(missing_columns)}"
        )
