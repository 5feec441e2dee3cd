"""Incrementally update pace and tyre features from the live lap feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapwright.features.pace import PACE_LOOKBACK
from lapwright.features.tires import OLD_TIRE_AGE, SLOPE_WINDOW_LAPS, wear_slope
from lapwright.functions.numeric import null_to_false
from lapwright.limits import LAP_TIME_SECONDS
from lapwright.operators.cleaning import replace_nan_with_null
from lapwright.operators.sequences import Sequences
from lapwright.schemas import (
    INTEGER,
    LAP_TIME,
    NUMBER,
    PACE_FEATURES,
    SESSION_LAPS,
    schema,
    subset_schema,
)
from lapwright.sources.scratch import stage
from lapwright.streaming.batch_table import BatchTable, Touched
from lapwright.streaming.feed import lap_seconds
from lapwright.streaming.live_table import UpdatedTable

_SEQUENCE_KEYS = ("session_id", "driver")
_LAP_ORDER = ("lap_number", "lap_time_ms")
_LAP_KEYS = (*_SEQUENCE_KEYS, *_LAP_ORDER)
_STINT_KEYS = (*_SEQUENCE_KEYS, "stint")
_STINT_ORDER = (*_LAP_ORDER, "tire_age")
_STINT_STATE_SCHEMA = schema(
    subset_schema(SESSION_LAPS, *_STINT_KEYS),
    laps=INTEGER,
    last_lap=NUMBER,
    tire_age=NUMBER,
    degradation_slope=NUMBER,
    recent=ArrayType(schema(subset_schema(SESSION_LAPS, *_LAP_ORDER), tire_age=NUMBER)),
)


def _filter_valid_laps(stream: DataFrame) -> DataFrame:
    return (
        replace_nan_with_null(stream)
        .dropna(subset=_LAP_KEYS)
        .filter(lap_seconds().between(*LAP_TIME_SECONDS))
    )


class LivePaceFeatures(UpdatedTable):
    """Live table of valid laps with each driver's rolling pace features.

    Each micro-batch recomputes the affected lap sequences and upserts the rows that changed, so a late-arriving
    lap is inserted in order and the features of subsequent laps are corrected.
    """

    @property
    def features(self) -> BatchTable:
        return self.table(
            "features",
            schema(subset_schema(SESSION_LAPS, *_LAP_KEYS), PACE_FEATURES),
            *_LAP_KEYS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_valid_laps(stream).select(*_LAP_KEYS)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        existing_laps = self.features.after(
            batch_id - 1, Touched.by(batch, *_SEQUENCE_KEYS)
        ).withColumn("is_known", F.lit(True))
        laps = stage(existing_laps.unionByName(batch, allowMissingColumns=True))
        sequences = Sequences.measure(laps, _SEQUENCE_KEYS)
        stored_features = F.when(
            F.max("is_known"), F.array(*map(F.max, PACE_FEATURES.names))
        ).alias("stored")
        distinct_laps = (
            sequences.gather(laps)
            .groupBy(*_LAP_KEYS)
            .agg(stored_features)
            .withColumn(LAP_TIME, lap_seconds())
        )
        recomputed_laps = sequences.look_back(distinct_laps, _LAP_ORDER, PACE_LOOKBACK)
        self.features.write(
            recomputed_laps.filter(
                ~F.array(*PACE_FEATURES.names).eqNullSafe(F.col("stored"))
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.features.read()


class LiveStints(UpdatedTable):
    """Live table with one row per stint, holding its tyre age and latest degradation slope.

    Laps are deduplicated in the state store. Each row stores running aggregates and the stint's last five laps,
    which is enough to merge in a new or late lap, so the work per micro-batch doesn't grow with stint length.
    """

    @property
    def stints(self) -> BatchTable:
        return self.table("stints", _STINT_STATE_SCHEMA, *_STINT_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        laps = (
            _filter_valid_laps(stream)
            .dropna(subset="stint")
            .withColumnRenamed("tyre_life", "tire_age")
        )
        return laps.select(*_STINT_KEYS, *_STINT_ORDER).dropDuplicates()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        lap_struct = F.struct(*_STINT_ORDER)
        # Stage the batch so that the stateful deduplication is evaluated only once.
        new_laps = stage(batch).select(
            *_STINT_KEYS,
            F.lit(1).alias("laps"),
            "tire_age",
            F.array(lap_struct).alias("recent")
        )
        existing_stints = self.stints.after(
            batch_id - 1, Touched.by(new_laps, *_STINT_KEYS)
        )
        partial_aggregates = existing_stints.select(*new_laps.columns).union(new_laps)
        totals = partial_aggregates.groupBy(*_STINT_KEYS).agg(
            F.sum("laps").alias("laps"), F.max("tire_age").alias("tire_age")
        )
        latest_first_window = Window.partitionBy(*_STINT_KEYS).orderBy(
            *map(F.desc_nulls_first, _STINT_ORDER)
        )
        recent_stats = (
            partial_aggregates.select(*_STINT_KEYS, F.inline("recent"))
            .withColumns(
                {
                    "from_end": F.row_number().over(latest_first_window),
                    LAP_TIME: lap_seconds(),
                }
            )
            .filter(F.col("from_end") <= SLOPE_WINDOW_LAPS)
            .groupBy(*_STINT_KEYS)
            .agg(
                F.max("lap_number").alias("last_lap"),
                wear_slope().alias("degradation_slope"),
                F.collect_list(lap_struct).alias("recent"),
            )
        )
        self.stints.write(totals.join(recent_stats, list(_STINT_KEYS)), batch_id)

    def read(self) -> DataFrame:
        is_old_tire = null_to_false(F.col("tire_age") >= OLD_TIRE_AGE).alias(
            "is_old_tire"
        )
        return self.stints.read().select(
            *_STINT_KEYS,
            "laps",
            "last_lap",
            "tire_age",
            is_old_tire,
            "degradation_slope"
        )
