"""Build the feature table with all 25 features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.features.circuit import add_circuit_features
from lapwright.features.pace import PACE_LOOKBACK, SEQUENCE_KEYS, get_sequence_order
from lapwright.features.race import (
    add_race_features,
    propagate_race_lengths,
    join_race_lengths,
    get_race_lengths_per_driver,
    compute_race_lengths,
)
from lapwright.features.temperature import add_temperature_features
from lapwright.features.tires import (
    DEGRADATION_LOOKBACK,
    add_tire_life_features,
    compute_avg_compound_life,
)
from lapwright.functions.sorting import asc_nulls_last
from lapwright.operators.cleaning import replace_nan_with_null
from lapwright.operators.sequences import Sequences
from lapwright.schemas import FEATURES
from lapwright.session import run_concurrently
from lapwright.sources.scratch import is_broadcast, stage_lookup

_FEW_COMPOUNDS = 32


def add_features(
    enriched_laps: DataFrame,
    valid_only: bool = True,
    fit_filter: Column | None = None,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add all features to enriched laps.

    With ``valid_only``, invalid laps get null features and don't affect other laps. If it is false or the
    ``valid_lap`` column is missing, all rows are included. ``fit_filter`` selects the laps used to compute average
    compound life and mean circuit length, so that a test season can be excluded to prevent leakage.

    The lookup tables come from a few column-pruned scans. The laps are shuffled once, range-partitioned by race and
    driver, which serves both windows and a downstream sort by race, driver and lap. With ``drop_repeats``, that
    shuffle uses hash partitioning and also deduplicates rows. The lookups are based on maxima, so they can be
    computed before deduplication. Race lengths too large to broadcast are unioned into the same shuffle as one
    extra row per race and driver.

    A join copies every wide row, and a join before range partitioning is re-executed to sample the range bounds.
    Broadcast race lengths are therefore joined after a range shuffle, and compound life uses a map lookup instead
    of a join when there are few compounds.
    """
    base_columns = [
        name for name in enriched_laps.columns if name not in FEATURES.names
    ]
    is_included = (
        F.col("valid_lap").eqNullSafe(True)
        if valid_only and "valid_lap" in base_columns
        else F.lit(True)
    )
    laps = replace_nan_with_null(enriched_laps.select(*base_columns)).withColumn(
        "_counted", is_included
    )
    is_fit_lap = (
        F.col("_counted") if fit_filter is None else F.col("_counted") & fit_filter
    )
    fit_laps = laps.filter(is_fit_lap)
    race_lengths, compound_life, sequences = run_concurrently(
        laps.sparkSession,
        lambda: stage_lookup(compute_race_lengths(laps.filter("_counted"))),
        lambda: stage_lookup(compute_avg_compound_life(fit_laps).drop("stints")),
        lambda: Sequences.measure(laps, SEQUENCE_KEYS),
    )
    use_map_lookup = compound_life.count() <= _FEW_COMPOUNDS
    join_after_shuffle = is_broadcast(race_lengths) and not drop_repeats
    df = laps if use_map_lookup else laps.join(compound_life, "compound", "left")
    should_union_lengths = sequences.oversized is None and not is_broadcast(
        race_lengths
    )
    if should_union_lengths:
        df = df.unionByName(
            get_race_lengths_per_driver(laps, race_lengths), allowMissingColumns=True
        )
    elif not join_after_shuffle:
        df = join_race_lengths(df, race_lengths)
    df = sequences.gather(df, in_key_order=not drop_repeats)
    if drop_repeats:
        df = df.distinct()
        # Mask instead of filtering: predicate pushdown would stop the mean length from reusing the shuffle.
        fit_laps = df.select(F.when(is_fit_lap, F.col("length_km")).alias("length_km"))
    if join_after_shuffle:
        df = join_race_lengths(df, race_lengths)
    if use_map_lookup:
        life_by_compound = compound_life.select(
            F.map_from_entries(
                F.collect_list(F.struct("compound", "avg_compound_life"))
            )
        )
        df = df.withColumn(
            "avg_compound_life",
            F.try_element_at(life_by_compound.scalar(), F.col("compound")),
        )

    sort_columns = get_sequence_order(laps)
    if "extra_fields" in base_columns:
        # Break remaining ties on the extra fields. Maps aren't orderable, so sort by their key and value arrays.
        tie_breakers = {
            "_headers": F.map_keys("extra_fields"),
            "_values": F.map_values("extra_fields"),
        }
        df = df.withColumns(tie_breakers)
        sort_columns = [*sort_columns, *tie_breakers]
    if should_union_lengths:
        # The pace window's sort order also satisfies the window that propagates race lengths, so one sort serves both.
        df = df.sortWithinPartitions(
            *SEQUENCE_KEYS, "_counted", *asc_nulls_last(*sort_columns)
        )
        df = propagate_race_lengths(df).filter("_counted IS NOT NULL")
    lookbacks = [
        lookback.also_within("_counted")
        for lookback in (PACE_LOOKBACK, DEGRADATION_LOOKBACK)
    ]
    features_df = (
        sequences.look_back(df, sort_columns, *lookbacks)
        .transform(add_race_features)
        .transform(add_tire_life_features)
        .transform(add_circuit_features, fit_laps)
        .transform(add_temperature_features)
    )
    return features_df.select(
        *base_columns,
        *(F.expr(f"IF(_counted, {name}, NULL) AS {name}") for name in FEATURES.names),
    )
