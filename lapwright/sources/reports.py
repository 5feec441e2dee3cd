"""Write human-readable CSV, text and JSON reports. Each write overwrites the last, so no stale results remain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.sources.lap_csv import CSV_OPTIONS
from lapwright.sources.named_files import write_files
from lapwright.sources.partitions import folder_name
from lapwright.sources.publishing import publish_atomically


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV. The header is written even if there are no rows."""
    with publish_atomically(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_OPTIONS).csv(staging_path)


def write_text_report(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, globally sorted by all columns across the part files."""
    with publish_atomically(lines.sparkSession, path) as staging_path:
        lines.orderBy(*lines.columns).select("line").write.text(staging_path)


def write_json_reports(reports: DataFrame, key_col: str, path: str) -> DataFrame:
    """Write all reports as JSON Lines, plus one file per report under ``each``, and return those files read back."""
    file_name = F.concat(F.lit("report_"), folder_name(key_col), F.lit(".json")).alias(
        "file_name"
    )
    with publish_atomically(reports.sparkSession, path) as staging_path:
        reports.write.json(staging_path)
        write_files(
            reports.select(file_name, F.to_json(F.struct("*")).alias("file_text")),
            f"{staging_path}/each",
        )
    return reports.sparkSession.read.schema(reports.schema).json(f"{path}/each")
