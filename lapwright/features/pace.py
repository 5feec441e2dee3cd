"""Lag and rolling pace features that look back only at a driver's earlier laps in the same race."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lapwright.operators.sequences import LookBack, Sequences
from lapwright.schemas import LAP_TIME, RAW_LAPS

SEQUENCE_KEYS = ("race_id", "driver")

# A lap number can appear twice with different values, so all remaining columns act as tie-breakers.
_PRIMARY_SORT_COLUMNS = ("lap_number", LAP_TIME, "tire_age")
_SEQUENCE_ORDER = (
    *_PRIMARY_SORT_COLUMNS,
    *(
        name
        for name in RAW_LAPS.names
        if name not in _PRIMARY_SORT_COLUMNS + SEQUENCE_KEYS
    ),
)


def get_sequence_order(laps: DataFrame) -> list[str]:
    """Return the columns of ``laps`` that define the sort order within each race and driver."""
    available_columns = set(laps.columns)
    return [name for name in _SEQUENCE_ORDER if name in available_columns]


def repartition_by_sequence(laps: DataFrame) -> DataFrame:
    """Repartition laps so that each driver's race is in one partition, unless a sequence is too large for one task.

    Deduplication then needs no extra shuffle, which would scatter the laps. Co-located laps compress better in
    downstream shuffles and files, and partial aggregation by driver or stint reduces the data to shuffle.
    """
    return Sequences.measure(laps, SEQUENCE_KEYS).gather(laps)


def _pace_window_features(window: WindowSpec) -> dict[str, Column]:
    return {
        "prev_lap_time": F.lag(LAP_TIME, 1).over(window),
        "prev_lap_time_2": F.lag(LAP_TIME, 2).over(window),
        "rolling_mean_3": F.avg(LAP_TIME).over(window.rowsBetween(-3, -1)),
        "rolling_mean_5": F.avg(LAP_TIME).over(window.rowsBetween(-5, -1)),
        "rolling_std_5": F.stddev_samp(LAP_TIME).over(window.rowsBetween(-5, -1)),
    }


def _derived_pace_features() -> dict[str, Column]:
    return {
        "lap_delta": F.col(LAP_TIME) - F.col("prev_lap_time"),
        "pace_trend": F.col("rolling_mean_3") - F.col("rolling_mean_5"),
    }


PACE_LOOKBACK = LookBack(
    depth=5, measures=_pace_window_features, derived=_derived_pace_features
)


def add_pace_features(laps: DataFrame, sequences: Sequences | None = None) -> DataFrame:
    """Add the previous two lap times, rolling means and standard deviation, lap delta and pace trend.

    Windows are row-based, so they skip missing laps and do not reset at pit stops. Laps with a null race or driver
    get null features. Pass precomputed ``sequences`` to avoid an extra scan.
    """
    return (sequences or Sequences.measure(laps, SEQUENCE_KEYS)).look_back(
        laps, get_sequence_order(laps), PACE_LOOKBACK
    )
