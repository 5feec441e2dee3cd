"""Analyse how pit stops affect track position: projected rejoin positions and undercut/overcut outcomes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwright.features.gaps import CROSSING_KEYS, SESSION_LAP_KEYS
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_preceding_marker_count, with_ranks
from lapwright.operators.sequences import Sequences
from lapwright.operators.weather import CLOCK
from lapwright.sources.scratch import stage, stage_lookup

# Round half up, with a tolerance so that values just below half a millisecond also round up.
_ROUNDING_OFFSET_MS = 0.5 + 1e-4
_REJOIN_INPUT_COLUMNS = (*CROSSING_KEYS, "running_order", "pit_loss_ms")
_DUEL_COLUMNS = (
    "session_id",
    "driver",
    "first_pit_lap",
    "rival",
    "second_pit_lap",
    "tactic",
    "gap_before_ms",
)


def compute_running_orders(crossings: DataFrame) -> DataFrame:
    """Add each crossing's ``running_order`` within its lap and stage the result. Ties are broken by driver."""
    return stage_lookup(
        with_ranks(crossings, SESSION_LAP_KEYS, running_order=[CLOCK, "driver"])
    )


def get_session_pit_losses(calendar: DataFrame, pit_losses: DataFrame) -> DataFrame:
    """Return ``pit_loss_ms`` as a non-negative integer for each session whose venue has a known pit loss."""
    pit_loss_ms = F.greatest(
        F.floor(F.col("pit_loss") * 1000 + _ROUNDING_OFFSET_MS), F.lit(0)
    ).alias("pit_loss_ms")
    venue_losses = pit_losses.dropna(subset="pit_loss").withColumnRenamed(
        "circuit", "venue"
    )
    return calendar.join(venue_losses, "venue").select("session_id", pit_loss_ms)


def compute_rejoin_positions(
    running_orders: DataFrame, session_losses: DataFrame
) -> DataFrame:
    """Compute where each car would rejoin if it pitted on this lap, and its gaps to the cars ahead and behind.

    A rival that crosses exactly at the rejoin time counts as ahead. Rejoin times are sorted together with the
    crossings and positioned by counting the preceding crossings, which avoids comparing every pair of cars.
    All added columns are null for sessions without a pit loss.
    """
    pit_losses = stage_lookup(session_losses)
    oversized_keys = Sequences.measure(running_orders, SESSION_LAP_KEYS).oversized
    if oversized_keys is None:
        return _compute_rejoins_within_partitions(running_orders, pit_losses)
    keyed_orders = running_orders.withColumn("_key", F.struct(*SESSION_LAP_KEYS))
    small_groups, large_groups = (
        keyed_orders.join(oversized_keys, "_key", how).drop("_key")
        for how in ("anti", "semi")
    )
    return _compute_rejoins_within_partitions(small_groups, pit_losses).unionByName(
        _compute_rejoins_across_partitions(large_groups, pit_losses)
    )


def find_pit_duels(running_orders: DataFrame) -> DataFrame:
    """Find every undercut and overcut attempt, with the gap before the first stop and one lap after the second.

    A duel starts when either a driver or the rival one position ahead, but not both, pits on the next lap. It ends
    with the other car's next stop, and is excluded if either car pits again before the final gap is measured.
    ``succeeded`` is true if the driver is ahead at that point, and null if either car has no record of that lap.
    """
    stops = _number_pit_stops(running_orders)
    cars_ahead = running_orders.select(
        *SESSION_LAP_KEYS, F.col("running_order") + 1, "driver", CLOCK
    )
    pairs = running_orders.join(
        cars_ahead.toDF(*SESSION_LAP_KEYS, "running_order", "rival", "rival_ms"),
        [*SESSION_LAP_KEYS, "running_order"],
    ).select(
        "session_id",
        "driver",
        "rival",
        (F.col("lap_number") + 1).alias("first_pit_lap"),
        F.try_subtract(CLOCK, "rival_ms").alias("gap_before_ms"),
        F.expr(
            "stack(2, 'undercut', driver, rival, 'overcut', rival, driver) AS (tactic, first, second)"
        ),
    )
    first_stops = stops.drop("earlier_stops").toDF(
        "session_id", "first", "first_pit_lap", "first_again"
    )
    candidates = stage(
        pairs.join(first_stops, ["session_id", "first", "first_pit_lap"])
    )

    stop_markers = stops.select(*CROSSING_KEYS).toDF(
        "session_id", "second", "first_pit_lap"
    )
    with_stop_counts = with_preceding_marker_count(
        candidates,
        stop_markers,
        ["session_id", "second"],
        "first_pit_lap",
        ["driver"],
        inclusive=False,
    )
    second_stops = stops.toDF(
        "session_id", "second", "second_pit_lap", "passed", "second_again"
    )
    duels = (
        salted_join(
            stage(with_stop_counts),
            second_stops,
            ["session_id", "second", "passed"],
            ["first_pit_lap"],
        )
        .withColumn("lap_number", F.col("second_pit_lap") + 1)
        .filter(
            "second_pit_lap > first_pit_lap AND (least(first_again, second_again) <= lap_number) IS NOT TRUE"
        )
    )
    for role in ("driver", "rival"):
        crossing_times = running_orders.select(*CROSSING_KEYS, CLOCK).toDF(
            "session_id", role, "lap_number", f"{role}_ms"
        )
        duels = salted_join(
            duels,
            crossing_times,
            ["session_id", role, "lap_number"],
            ["first_pit_lap"],
            "left",
        )
    gap = F.try_subtract("driver_ms", "rival_ms")
    return duels.select(
        *_DUEL_COLUMNS, gap.alias("gap_after_ms"), (gap < 0).alias("succeeded")
    )


def _join_pit_losses(running_orders: DataFrame, pit_losses: DataFrame) -> DataFrame:
    return salted_join(
        running_orders, pit_losses, ["session_id"], ["driver", "lap_number"], "left"
    )


def _compute_rejoins_within_partitions(
    running_orders: DataFrame, pit_losses: DataFrame
) -> DataFrame:
    """Compute rejoins in a single shuffle for session laps that fit in one task.

    Each crossing and its neighbouring cars are forward-filled to the rejoin events that follow it.
    """
    lap_window = Window.partitionBy(*SESSION_LAP_KEYS)
    car = F.struct("driver", CLOCK)
    position_window = lap_window.orderBy("running_order")
    neighbours = F.lag(car).over(position_window).alias("before"), F.lead(car).over(
        position_window
    ).alias("after")
    events = (
        _join_pit_losses(running_orders, pit_losses)
        .withColumn("cars", F.struct("running_order", car.alias("own"), *neighbours))
        .withColumn("rejoins", F.explode(F.lit([False, True])))
        .withColumn(
            "time",
            _widen_clock()
            + F.when(F.col("rejoins"), F.col("pit_loss_ms")).otherwise(0),
        )
        .withColumn("cars", F.when(~F.col("rejoins"), F.col("cars")))
    )
    # A rejoin with a null time sorts before all crossings, so it matches none of them.
    fill_window = lap_window.orderBy("time", "rejoins", "running_order").rowsBetween(
        Window.unboundedPreceding, 0
    )
    rejoins = events.withColumn(
        "last", F.last("cars", ignorenulls=True).over(fill_window)
    ).filter("rejoins")
    car_ahead = F.expr("IF(last.running_order = running_order, last.before, last.own)")
    for side, rival in (("ahead", car_ahead), ("behind", F.col("last.after"))):
        rejoins = rejoins.withColumns(
            {f"driver_{side}": rival["driver"], f"{side}_ms": rival[CLOCK]}
        )
    return _select_rejoin_columns(
        rejoins.withColumn("passed", F.col("last.running_order"))
    )


def _compute_rejoins_across_partitions(
    running_orders: DataFrame, pit_losses: DataFrame
) -> DataFrame:
    """Compute rejoins for session laps that are too large for one task.

    Preceding crossings are counted across partitions, then the cars ahead and behind are joined by position.
    """
    laps = stage(_join_pit_losses(running_orders, pit_losses))
    rejoin_times = laps.dropna(subset="pit_loss_ms").withColumn(
        "time", _widen_clock() + F.col("pit_loss_ms")
    )
    # The count includes the car's own crossing, so it equals the rejoin position.
    with_positions = with_preceding_marker_count(
        rejoin_times,
        running_orders.withColumn("time", _widen_clock()),
        SESSION_LAP_KEYS,
        "time",
        ["driver"],
    )
    own_crossing_is_last = (F.col("passed") == F.col("running_order")).cast("long")
    rejoins = stage(
        with_positions.withColumns(
            {
                "ahead": F.col("passed") - own_crossing_is_last,
                "behind": F.col("passed") + 1,
            }
        )
    )

    cars = running_orders.select(*SESSION_LAP_KEYS, "running_order", "driver", CLOCK)
    for side in ("ahead", "behind"):
        rivals = cars.toDF(*SESSION_LAP_KEYS, side, f"driver_{side}", f"{side}_ms")
        rejoins = salted_join(
            rejoins, rivals, [*SESSION_LAP_KEYS, side], ["driver"], "left"
        )
    return _select_rejoin_columns(rejoins).unionByName(
        laps.filter("pit_loss_ms IS NULL").select(*_REJOIN_INPUT_COLUMNS),
        allowMissingColumns=True,
    )


def _select_rejoin_columns(rejoins: DataFrame) -> DataFrame:
    rival_columns = []
    for side in ("ahead", "behind"):
        gap = F.abs(F.col("time") - F.col(f"{side}_ms")).try_cast("long")
        rival_columns += [f"driver_{side}", gap.alias(f"rejoin_gap_{side}_ms")]
    return rejoins.select(
        *_REJOIN_INPUT_COLUMNS, F.col("passed").alias("rejoin_position"), *rival_columns
    )


def _number_pit_stops(running_orders: DataFrame) -> DataFrame:
    """Return each pit stop with the driver's count of ``earlier_stops`` and the lap of their ``next_stop``."""
    driver_keys = ["session_id", "driver"]
    ranked_stops = with_ranks(
        running_orders.filter("is_stop").select(*CROSSING_KEYS),
        driver_keys,
        stop_no=["lap_number"],
    )
    next_stops = ranked_stops.selectExpr(
        *driver_keys, "stop_no - 1 AS stop_no", "lap_number AS next_stop"
    )
    stops = ranked_stops.join(next_stops, [*driver_keys, "stop_no"], "left")
    return stage_lookup(
        stops.selectExpr(*CROSSING_KEYS, "stop_no - 1 AS earlier_stops", "next_stop")
    )


def _widen_clock() -> Column:
    """Cast the session clock to decimal so that adding a pit loss cannot overflow."""
    return F.col(CLOCK).cast("decimal(20)")
