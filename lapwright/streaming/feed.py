"""Clean and monitor the live lap feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.operators.cleaning import (
    FAULT_COUNTS,
    exclusion_count_exprs,
    flag_laps,
    lap_time_exclusion_reason,
    replace_nan_with_null,
)
from lapwright.schemas import INTEGER, NUMBER, TIMESTAMP, schema
from lapwright.streaming.batch_table import BatchTable
from lapwright.streaming.live_table import AppendedTable, UpdatedTable

MONITORING_PERIOD = "10 minutes"
_COUNTS_SCHEMA = schema(
    schema(session_id=INTEGER, period_start=TIMESTAMP, rows_read=INTEGER),
    FAULT_COUNTS,
    valid_laps=INTEGER,
    mean_lap_time=NUMBER,
)


def lap_seconds() -> Column:
    """Return a feed message's lap time in seconds."""
    return F.col("lap_time_ms") / 1000


class LiveCleanLaps(AppendedTable):
    """Deduplicated feed messages with validity flags. The state store detects duplicates however late they arrive."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = replace_nan_with_null(stream.drop("received_at")).dropDuplicates()
        return flag_laps(messages, lap_seconds()).drop("fault")


class LiveCleaningCounts(UpdatedTable):
    """Counts of received, untimed, too-short, too-long and valid messages per session and 10-minute arrival window."""

    @property
    def counts(self) -> BatchTable:
        return self.table("counts", _COUNTS_SCHEMA, "session_id", "period_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        exclusion_reason = lap_time_exclusion_reason(lap_seconds())
        valid_lap_time_ms = F.when(exclusion_reason.isNull(), F.col("lap_time_ms"))
        period_start = F.window("received_at", MONITORING_PERIOD)["start"].alias(
            "period_start"
        )
        return stream.groupBy("session_id", period_start).agg(
            F.count("*").alias("rows_read"),
            *exclusion_count_exprs(exclusion_reason),
            F.count(valid_lap_time_ms).alias("valid_laps"),
            (F.avg(valid_lap_time_ms) / 1000).alias("mean_lap_time"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()
