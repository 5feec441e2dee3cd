"""Estimate time lost to pit stops and tyre wear, relative to each driver's baseline pace in dry races."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwright.features.pace import SEQUENCE_KEYS
from lapwright.features.tires import MIN_SLOPE_LAPS
from lapwright.functions.numeric import TOLERANCE
from lapwright.limits import DRY_COMPOUNDS, TIRE_AGE_LAPS
from lapwright.operators.cleaning import filter_valid_laps
from lapwright.operators.sequences import LookBack, Sequences
from lapwright.schemas import LAP_KEY, LAP_TIME
from lapwright.sources.scratch import stage, stage_lookup
from lapwright.statistics.quantiles import compute_quartiles, value_counts

# Laps that exceed the driver's pace by more than this fraction are outliers, e.g. laps behind a safety car.
SLOW_LAP_THRESHOLD = 0.07

_LAP_VALUE_COLUMNS = (
    "race_year",
    "circuit",
    LAP_TIME,
    "compound",
    "tire_age",
    "pit_in_ms",
    "pit_out_ms",
)
DRY_LAP_INPUT_COLUMNS = (*LAP_KEY, *_LAP_VALUE_COLUMNS, "rainfall", "valid_lap")
_RACING_LAP_FILTER = "lap_number > 1 AND pit_in_ms IS NULL AND pit_out_ms IS NULL"


def select_dry_laps(master: DataFrame) -> DataFrame:
    """Return the valid laps of dry races, excluding any lap whose key appears more than once.

    Adds ``pace``, the driver's median lap time excluding the first lap and pit laps, and ``lap_before``,
    a struct describing the previous lap in the result.
    """
    valid_laps = filter_valid_laps(master)
    wet_races = stage_lookup(valid_laps.filter("rainfall").select("race_id").distinct())
    keyed_laps = valid_laps.dropna(subset=LAP_KEY).select(*LAP_KEY, *_LAP_VALUE_COLUMNS)
    sequences = Sequences.measure(keyed_laps, SEQUENCE_KEYS)
    laps = (
        sequences.gather(keyed_laps.join(wet_races, "race_id", "anti"))
        .groupBy(*LAP_KEY)
        .agg(
            F.count("*").alias("versions"),
            *(F.first(name).alias(name) for name in _LAP_VALUE_COLUMNS),
        )
        .filter("versions = 1")
        .drop("versions")
    )
    return sequences.look_back(
        _with_pace(laps, sequences), ["lap_number"], LookBack(1, _previous_lap_columns)
    )


def estimate_pit_losses(dry_laps: DataFrame, before_season: int) -> DataFrame:
    """Return the number of ``stops`` and the median ``pit_loss`` per circuit.

    The loss for a stop is the in-lap time plus the out-lap time, minus twice the driver's pace.
    """
    lap_pairs = dry_laps.filter(F.col("lap_before.race_year") < before_season).filter(
        "lap_before.lap_number + 1 = lap_number"
    )
    stops = lap_pairs.filter(
        "lap_before.pit_in_ms IS NOT NULL AND pit_out_ms IS NOT NULL"
    )
    losses = stops.selectExpr(
        "lap_before.circuit", f"lap_before.{LAP_TIME} + {LAP_TIME} - 2 * pace AS loss"
    )
    medians = compute_quartiles(value_counts(losses, "loss", ["circuit"]), ["circuit"])
    return medians.selectExpr("circuit", "n AS stops", "median AS pit_loss")


def fit_tire_wear(dry_laps: DataFrame, before_season: int) -> DataFrame:
    """Fit a linear regression of lap time minus pace on tyre age, per circuit and dry compound.

    ``pace_offset``, ``wear_per_lap`` and ``rmse`` are null if there are too few laps or tyre age is constant.
    """
    laps = (
        dry_laps.filter(_RACING_LAP_FILTER)
        .filter(F.col("circuit").isNotNull() & F.col("compound").isin(*DRY_COMPOUNDS))
        .filter(
            (F.col("race_year") < before_season)
            & F.col("tire_age").between(*TIRE_AGE_LAPS)
        )
        .withColumn("excess", F.col(LAP_TIME) - F.col("pace"))
        .filter(F.col("excess") <= SLOW_LAP_THRESHOLD * F.col("pace") + TOLERANCE)
    )
    residual_variance = (
        "var_pop(excess) - regr_slope(excess, tire_age) * covar_pop(excess, tire_age)"
    )
    regression_exprs = {
        "pace_offset": F.regr_intercept("excess", "tire_age"),
        "wear_per_lap": F.regr_slope("excess", "tire_age"),
        "rmse": F.expr(f"sqrt(greatest({residual_variance}, 0))"),
    }
    can_fit = (F.count("*") >= MIN_SLOPE_LAPS) & (F.min("tire_age") < F.max("tire_age"))
    agg_exprs = (
        F.when(can_fit, expr).alias(name) for name, expr in regression_exprs.items()
    )
    return laps.groupBy("circuit", "compound").agg(
        F.count("*").alias("laps"), *agg_exprs
    )


def _with_pace(laps: DataFrame, sequences: Sequences) -> DataFrame:
    if sequences.oversized is None:
        racing_lap_time = F.when(F.expr(_RACING_LAP_FILTER), F.col(LAP_TIME))
        return laps.withColumn(
            "pace", F.median(racing_lap_time).over(Window.partitionBy(*SEQUENCE_KEYS))
        )
    laps = stage(laps)
    medians = compute_quartiles(
        value_counts(laps.filter(_RACING_LAP_FILTER), LAP_TIME, SEQUENCE_KEYS),
        SEQUENCE_KEYS,
    )
    return laps.join(
        stage_lookup(medians.selectExpr(*SEQUENCE_KEYS, "median AS pace")),
        list(SEQUENCE_KEYS),
        "left",
    )


def _previous_lap_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        "lap_before": F.lag(
            F.struct("lap_number", "race_year", "circuit", LAP_TIME, "pit_in_ms")
        ).over(window)
    }
