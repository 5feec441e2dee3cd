"""Match streaming laps to the nearest streaming weather sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.operators.cleaning import replace_nan_with_null
from lapwright.operators.weather import CLOCK, with_nearest_weather
from lapwright.schemas import (
    INTEGER,
    SESSION_LAPS,
    WEATHER,
    WEATHER_SAMPLES,
    schema,
    subset_schema,
)
from lapwright.session import run_concurrently
from lapwright.sources.scratch import stage
from lapwright.streaming.batch_table import BatchTable, Touched
from lapwright.streaming.live_table import UpdatedTable

_LAP_SCHEMA = subset_schema(SESSION_LAPS, "session_id", CLOCK, "driver", "lap_number")
_LAP_ID_SCHEMA = schema(arrival_batch=INTEGER, arrival_row=INTEGER)
_SAMPLE_SCHEMA = subset_schema(
    WEATHER_SAMPLES, "session_id", CLOCK, "sample_id", *WEATHER.names
)
_MATCH_SCHEMA = schema(
    _LAP_SCHEMA, _LAP_ID_SCHEMA, schema(sample_id=INTEGER, gap_ms=INTEGER), WEATHER
)


def union_laps_and_samples(laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the lap and weather streams into the single input stream for ``LiveWeatherMatches``."""
    return laps.select(*_LAP_SCHEMA.names).unionByName(
        samples.select(*_SAMPLE_SCHEMA.names), allowMissingColumns=True
    )


class LiveWeatherMatches(UpdatedTable):
    """Live table of laps, each matched to the nearest weather sample received so far.

    A stream-stream join can't retract a match. Instead, each micro-batch matches its new laps, rematches existing
    laps for which a new sample may be closer, and upserts the laps that are new or whose match changed.
    """

    @property
    def samples(self) -> BatchTable:
        return self.table("samples", _SAMPLE_SCHEMA)

    @property
    def matches(self) -> BatchTable:
        return self.table("matches", _MATCH_SCHEMA, *_LAP_ID_SCHEMA.names)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return replace_nan_with_null(stream)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        affected_sessions, _ = run_concurrently(
            self.spark,
            lambda: Touched.by(batch, "session_id"),
            lambda: self.samples.write(batch.filter("sample_id IS NOT NULL"), batch_id),
        )
        # Duplicate laps are kept, so each row gets a surrogate key. Staging materialises it before it is read.
        new_laps = batch.filter("sample_id IS NULL").selectExpr(
            *_LAP_SCHEMA.names,
            f"{batch_id}L AS arrival_batch",
            "monotonically_increasing_id() AS arrival_row",
            "sample_id",
        )
        laps_to_rematch = _find_laps_to_rematch(
            self.matches.after(batch_id - 1, affected_sessions),
            batch.filter("sample_id IS NOT NULL"),
        )
        laps = stage(
            new_laps.union(laps_to_rematch.select(*new_laps.columns))
        ).withColumnRenamed("sample_id", "earlier_sample")
        matched_laps = with_nearest_weather(
            laps, self.samples.after(batch_id, affected_sessions)
        )
        self.matches.write(
            matched_laps.filter(
                f"arrival_batch = {batch_id} OR NOT sample_id <=> earlier_sample"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.matches.read().drop(*_LAP_ID_SCHEMA.names)


def _find_laps_to_rematch(matches: DataFrame, new_samples: DataFrame) -> DataFrame:
    """Return the laps whose match could change because their session has new samples.

    These are unmatched laps, and laps at least as close to the new samples' time range as to their current match.
    """
    time_ranges = new_samples.groupBy("session_id").agg(
        F.min(CLOCK).alias("first"), F.max(CLOCK).alias("last")
    )
    distance = f"greatest(try_subtract(first, {CLOCK}), try_subtract({CLOCK}, last))"
    return matches.join(time_ranges, "session_id").filter(
        f"gap_ms IS NULL OR {distance} <= abs(gap_ms)"
    )
