"""Distributed prefix sums in hash order, within groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwright.operators.ordering import task_rows
from lapwright.sources.scratch import stage_lookup


def add_prefix_sum(
    df: DataFrame, group_col: str, value: Column, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per ``group_col``, ordered by ``draw`` then ``tiebreakers``.

    ``df`` should be materialised, ``group_col`` must not contain nulls, and ``draw`` must be a 64-bit hash. Because the
    hash is uniform, its leading bits range-partition each group evenly without sampling. Each range is sorted and
    summed independently, and only one subtotal per range is propagated to later ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = math.ceil(
        math.log2(max(2, num_partitions, df.count() / task_rows(df)))
    )
    bucketed = df.withColumn("range", F.shiftright("draw", 64 - range_bits))
    subtotals = bucketed.groupBy(group_col, "range").agg(F.sum(value).alias("subtotal"))
    preceding_total = F.sum("subtotal").over(
        Window.partitionBy(group_col).orderBy("range")
    ) - F.col("subtotal")
    offsets = stage_lookup(
        subtotals.select(group_col, "range", preceding_total.alias("before"))
    )

    range_window = (
        Window.partitionBy(group_col, "range")
        .orderBy("draw", *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("before") + F.sum(value).over(range_window) - value
    return (
        bucketed.join(offsets, [group_col, "range"])
        .withColumn("before", prefix_sum)
        .drop("range")
    )
