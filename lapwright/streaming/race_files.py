"""Incrementally clean race files and ingest them into the master table as they arrive in a directory."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwright.operators.cleaning import (
    CLEANING_REPORT,
    clean_and_count,
    build_cleaning_reports,
)
from lapwright.schemas import INTEGER, MASTER_LAPS, TEXT, schema
from lapwright.session import default_setting, run_concurrently
from lapwright.sources import race_folder
from lapwright.sources.literal import create_names_df
from lapwright.sources.partitions import listed_in_few_tasks
from lapwright.sources.race_folder import ADMITTED, RaceFiles
from lapwright.sources.scratch import stage, stage_lookup
from lapwright.streaming.batch_table import BatchTable
from lapwright.streaming.live_table import UpdatedTable
from lapwright.streaming.passed_over import stream_ignored_file_arrivals
from lapwright.streaming.sources import ANY_FILE_AGE

FILES_PER_BATCH = 1000
BACKLOG_BYTES_PER_BATCH = 512 * 2**20
_FILE_SCHEMA = schema(file_name=TEXT)


@dataclass(frozen=True)
class LiveMaster(UpdatedTable):
    """Live table of cleaned laps from all files in ``inbox``. Files must be placed there atomically."""

    inbox: str

    @property
    def master(self) -> BatchTable:
        return self.table("master", schema(_FILE_SCHEMA, MASTER_LAPS))

    @property
    def reports(self) -> BatchTable:
        return self.table("reports", schema(_FILE_SCHEMA, CLEANING_REPORT))

    @property
    def admissions(self) -> BatchTable:
        return self.table(
            "admissions",
            schema(_FILE_SCHEMA, status=TEXT, data_rows=INTEGER, missing_headers=TEXT),
        )

    def arrivals(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Return the input stream: the lines of each new inbox file, plus a signal row when Spark ignores a file."""
        reader = self.spark.readStream.options(
            **race_folder.SCAN_OPTIONS, **ANY_FILE_AGE
        )
        file_stream = reader.option("maxFilesPerTrigger", files_per_batch).text(
            self.inbox
        )
        lines = race_folder.extract_scanned_lines(file_stream, self.inbox)
        return lines.unionByName(
            stream_ignored_file_arrivals(self.spark, self.inbox),
            allowMissingColumns=True,
        )

    def backlog(self, target_batches: int) -> DataFrame:
        """Return ``arrivals`` with pending files split into ``target_batches`` micro-batches, or more if they are large.

        Each micro-batch runs about a dozen jobs regardless of file size, so a fixed number of files per batch would
        make a backlog slow to process.
        """
        pending_files = race_folder.list_race_files(self.spark, self.inbox)
        file_count, total_bytes = pending_files.selectExpr(
            "count(*)", "coalesce(sum(file_size), 0)"
        ).first()
        return self.arrivals(
            max(
                math.ceil(
                    file_count
                    / max(target_batches, total_bytes / BACKLOG_BYTES_PER_BATCH)
                ),
                1,
            )
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        # Without this setting, Spark reads all available data in one batch when the stream has a Python source.
        with default_setting(
            stream.sparkSession,
            "spark.sql.streaming.triggerAvailableNowWrapper.enabled",
            "true",
        ):
            with listed_in_few_tasks(stream.sparkSession):
                return super().catch_up(stream)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        files = self._files_of(batch, batch_id)
        cleaned_laps = stage(
            clean_and_count(files.laps_to_clean()).drop("other_fields")
        )
        run_concurrently(
            self.spark,
            lambda: self.master.write(cleaned_laps, batch_id),
            lambda: self.reports.write(
                build_cleaning_reports(cleaned_laps, "file_name"), batch_id
            ),
            lambda: self.admissions.write(files.admission(), batch_id),
        )

    def read(self) -> DataFrame:
        return self.master.read()

    def rejected(self) -> DataFrame:
        """Return the files that contributed no rows, with the rejection reason."""
        return self.admissions.read().filter(f"status != '{ADMITTED}'")

    def _files_of(self, batch: DataFrame, batch_id: int) -> RaceFiles:
        """Return the batch's files, plus any unprocessed files that Spark ignored if the batch has a signal row."""
        lines = race_folder.with_line_position(batch.filter("line IS NOT NULL"))
        if batch.filter("has_arrivals").isEmpty():
            return RaceFiles.from_lines(
                lines, create_names_df(self.spark, "file_name", [])
            )
        ignored_files = race_folder.list_race_files(self.spark, self.inbox).filter(
            "NOT is_scanned"
        )
        unprocessed_files = stage_lookup(
            ignored_files.join(self.admissions.after(batch_id - 1), "file_name", "anti")
        )
        lines = lines.unionByName(
            race_folder.read_unscanned_lines(unprocessed_files, self.inbox)
        )
        return RaceFiles.from_lines(lines, unprocessed_files.select("file_name"))
