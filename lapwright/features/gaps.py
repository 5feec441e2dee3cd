"""Running order and time gaps at the end of each lap, derived from timing feed timestamps."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lapwright.operators.ordering import with_ranks
from lapwright.operators.sequences import LookBack, Sequences
from lapwright.operators.weather import CLOCK
from lapwright.session import run_concurrently
from lapwright.sources.scratch import stage, stage_lookup

CROSSING_KEYS = ("session_id", "driver", "lap_number")
SESSION_LAP_KEYS = ("session_id", "lap_number")
_GAP_COLUMNS = (
    "running_order",
    "gap_to_leader_ms",
    "gap_ahead_ms",
    "gap_behind_ms",
    "places_gained",
    "gap_trend_ms",
)


def get_line_crossings(messages: DataFrame) -> DataFrame:
    """Return the earliest timestamp per session, driver and lap, with ``is_stop`` set if any message has a pit entry."""
    valid_messages = messages.dropna(subset=["driver", CLOCK]).filter(
        "lap_number >= 1 AND lap_number < double('inf')"
    )
    return valid_messages.groupBy(*CROSSING_KEYS).agg(
        F.min(CLOCK).alias(CLOCK), (F.count("pit_in_ms") > 0).alias("is_stop")
    )


def compute_race_gaps(messages: DataFrame) -> DataFrame:
    """Compute the running order, gaps to the leader and adjacent cars, and lap-over-lap changes per driver and lap.

    A lap ends at its earliest reported timestamp, with ties broken by driver. Changes are relative to
    ``lap_number - 1`` and are null if that lap is missing. A window partition too large for one task is processed
    in slices.
    """
    crossings = stage(get_line_crossings(messages).drop("is_stop"))
    lap_sequences, driver_sequences, leader_times = run_concurrently(
        messages.sparkSession,
        lambda: Sequences.measure(crossings, SESSION_LAP_KEYS),
        lambda: Sequences.measure(crossings, ("session_id", "driver")),
        lambda: stage_lookup(
            crossings.groupBy(*SESSION_LAP_KEYS).agg(F.min(CLOCK).alias("leader_clock"))
        ),
    )
    return (
        with_ranks(
            crossings.join(leader_times, list(SESSION_LAP_KEYS)),
            SESSION_LAP_KEYS,
            running_order=[CLOCK, "driver"],
        )
        .withColumns(
            {
                "gap_to_leader_ms": F.try_subtract(CLOCK, "leader_clock"),
                "from_back": -F.col("running_order"),
            }
        )
        .transform(lap_sequences.look_back, ["running_order"], LookBack(1, _gap_ahead))
        .transform(lap_sequences.look_back, ["from_back"], LookBack(1, _gap_behind))
        # Partition by the fractional part so that a malformed lap 2.5 doesn't sort between laps 2 and 3.
        .withColumn("fraction", F.col("lap_number") % 1)
        .transform(
            driver_sequences.look_back,
            ["lap_number"],
            LookBack(1, _lap_over_lap_changes, within=("fraction",)),
        )
        .select(*CROSSING_KEYS, CLOCK, *_GAP_COLUMNS)
    )


def _gap_ahead(front_to_back: WindowSpec) -> dict[str, Column]:
    return {"gap_ahead_ms": F.try_subtract(CLOCK, F.lag(CLOCK).over(front_to_back))}


def _gap_behind(back_to_front: WindowSpec) -> dict[str, Column]:
    return {"gap_behind_ms": F.try_subtract(F.lag(CLOCK).over(back_to_front), CLOCK)}


def _lap_over_lap_changes(by_lap: WindowSpec) -> dict[str, Column]:
    is_consecutive = F.lag("lap_number").over(by_lap) == F.col("lap_number") - 1
    return {
        "places_gained": F.when(
            is_consecutive, F.lag("running_order").over(by_lap) - F.col("running_order")
        ),
        "gap_trend_ms": F.when(
            is_consecutive,
            F.try_subtract("gap_ahead_ms", F.lag("gap_ahead_ms").over(by_lap)),
        ),
    }
