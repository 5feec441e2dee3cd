"""Skew-tolerant lookback windows over sequences of any length.

Nearly all sequences are one driver's race and fit a regular window. Sequences too large for one task are
range-partitioned into slices, each padded with overlap rows from preceding slices, so the results are identical.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwright.functions.sorting import asc_nulls_last
from lapwright.operators.ordering import (
    SLICE,
    assign_range_slices,
    repartition_by_slice,
    task_rows,
)
from lapwright.sources.scratch import stage_lookup
from lapwright.sources.task_sizes import get_shuffle_partitions

# Target rows per task. Every sort and hash table holds a copy of each row, totalling about 1.5 kB per featured lap.
GATHERED_ROWS = 160_000


@dataclass(frozen=True)
class LookBack:
    """Specification of the columns that ``measures`` computes over at most ``depth`` preceding rows.

    ``within`` lists additional window partition columns, such as the stint. ``derived`` computes further
    columns from the measures of the same row.
    """

    depth: int
    measures: Callable[[WindowSpec], dict[str, Column]]
    derived: Callable[[], dict[str, Column]] = dict
    within: tuple[str, ...] = ()

    def also_within(self, column: str) -> "LookBack":
        """Return a copy whose window is also partitioned by ``column``."""
        return replace(self, within=(column, *self.within))


@dataclass(frozen=True)
class Sequences:
    """The keys that group a table into sequences, and the sequences too large for a single task."""

    keys: tuple[str, ...]
    oversized: DataFrame | None = None
    oversized_rows: int = 0
    other_rows: int = 0

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Sequences":
        """Count rows per sequence, reading only the key columns. The result is valid for any subset of ``df``."""
        counts_df = df.groupBy(*keys).count()
        is_oversized = F.col("count") > task_rows(df)
        total_rows, oversized_rows = counts_df.agg(
            F.sum("count"), F.sum(F.when(is_oversized, F.col("count")))
        ).first()
        if not oversized_rows:
            return cls(tuple(keys), other_rows=total_rows or 0)
        oversized_keys_df = stage_lookup(
            counts_df.filter(is_oversized).select(F.struct(*keys).alias("_key"))
        )
        return cls(
            tuple(keys), oversized_keys_df, oversized_rows, total_rows - oversized_rows
        )

    def gather(self, df: DataFrame, in_key_order: bool = False) -> DataFrame:
        """Repartition by the sequence keys, unless any sequence is too large for one task.

        Downstream deduplication, windows and aggregations on these keys reuse this shuffle. With
        ``in_key_order``, so does a final sort that starts with the keys.
        """
        if self.oversized is not None:
            return df
        if in_key_order:
            return df.repartitionByRange(*self._tasks(df), *asc_nulls_last(*self.keys))
        return df.repartition(*self._tasks(df), *self.keys)

    def look_back(
        self, df: DataFrame, order_by: Sequence[str], *lookbacks: LookBack
    ) -> DataFrame:
        """Add the columns of each lookback. Rows with a null key belong to no sequence and get nulls."""
        if self.oversized is None:
            return self._windows(df, order_by, lookbacks)

        keyed_df = df.withColumn("_key", F.struct(*self.keys))
        regular_df, oversized_df = (
            keyed_df.join(self.oversized, "_key", how).drop("_key")
            for how in ("anti", "semi")
        )
        sliced = padded_df = assign_range_slices(
            oversized_df, asc_nulls_last(*self.keys, *order_by), self.oversized_rows
        )
        for index, lookback in enumerate(lookbacks):
            overlap_df = _build_overlap_rows(
                sliced, [*self.keys, *lookback.within], order_by, lookback.depth
            )
            padded_df = padded_df.unionByName(
                overlap_df.withColumn("_for_look", F.lit(index)),
                allowMissingColumns=True,
            )
        oversized_result_df = self._windows(
            repartition_by_slice(padded_df), order_by, lookbacks, sliced=True
        )
        regular_result_df = self._windows(
            regular_df.repartition(*self._tasks(regular_df), *self.keys),
            order_by,
            lookbacks,
        )
        return regular_result_df.unionByName(
            oversized_result_df.filter("_for_look IS NULL").drop(SLICE, "_for_look")
        )

    def _tasks(self, df: DataFrame) -> list[int]:
        """Return ``[num_partitions]`` for a large table, else ``[]``. By default, Spark coalesces by compressed size."""
        spark = df.sparkSession
        min_partitions = math.ceil(self.other_rows / GATHERED_ROWS)
        parallelism = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        return (
            [parallelism * math.ceil(min_partitions / parallelism)]
            if min_partitions > parallelism
            else []
        )

    def _windows(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        lookbacks: Sequence[LookBack],
        sliced: bool = False,
    ) -> DataFrame:
        for index, lookback in enumerate(lookbacks):
            keys = [*self.keys, *lookback.within]
            # Partition a slice's rows with this lookback's overlap rows, excluding those of other lookbacks.
            slice_keys = [SLICE, F.nullif("_for_look", F.lit(index))] if sliced else []
            window = Window.partitionBy(*slice_keys, *keys).orderBy(
                *asc_nulls_last(*order_by)
            )
            keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
            measures = {
                name: F.when(keys_not_null, value)
                for name, value in lookback.measures(window).items()
            }
            if index == 0:
                # Add a tiebreaker so that later lookbacks order identical rows the same way as the first.
                measures["_place"], order_by = F.row_number().over(window), [
                    *order_by,
                    "_place",
                ]
            df = df.withColumns(measures).withColumns(lookback.derived())
        return df.drop("_place")


def _build_overlap_rows(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], depth: int
) -> DataFrame:
    """Copy each slice's last ``depth`` rows to its sequence's next ``depth`` slices, as a slice may have only one row."""
    join_key = F.struct(*keys, SLICE).alias("_piece")
    reverse_window = Window.partitionBy(*keys, SLICE).orderBy(
        *map(F.desc_nulls_first, order_by)
    )
    tail_rows_df = sliced.withColumn(
        "_from_end", F.row_number().over(reverse_window)
    ).filter(F.col("_from_end") <= depth)
    next_slices_window = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(1, depth)
    slice_keys_df = sliced.select(*keys, SLICE).distinct()
    target_slices_df = slice_keys_df.select(
        join_key, F.collect_list(SLICE).over(next_slices_window).alias("_borrowers")
    )
    return (
        tail_rows_df.select("*", join_key)
        .join(target_slices_df, "_piece")
        .withColumn(SLICE, F.explode("_borrowers"))
        .select(*sliced.columns)
    )
