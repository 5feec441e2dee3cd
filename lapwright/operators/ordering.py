"""Scalable ranks and running totals for groups of any size.

A window function processes each group in a single task. To avoid that, large tables are range-partitioned by
sort order into slices. Windows run within each slice, and results are offset using per-slice group subtotals.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwright.sources.scratch import stage, stage_lookup
from lapwright.sources.task_sizes import get_shuffle_partitions

SLICE = "_slice"
TASK_ROWS_SETTING = "spark.lapwright.taskRows"
DEFAULT_TASK_ROWS = 500_000


def task_rows(df: DataFrame) -> int:
    """Return the maximum number of rows from one ordered group to process in a single task."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Range-partition by the sort order and add the partition ID as ``_slice``. Tied rows share a slice.

    Range boundaries are sampled, so the result is staged to ensure that every consumer sees the same slices.
    """
    num_slices = math.ceil(2 * row_count / task_rows(df))
    partitioned_df = df.repartitionByRange(num_slices, *order_by).sortWithinPartitions(
        *order_by
    )
    return stage(partitioned_df.withColumn(SLICE, F.spark_partition_id()))


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Assign whole slices to partitions round-robin. Hash partitioning would distribute them unevenly."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), SLICE)


def with_ranks(
    df: DataFrame, keys: Sequence[str], **orderings: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based rank column for each named ordering, partitioned by ``keys``. Ties share a rank."""
    df = stage(df)
    row_count = df.count()
    for output_col, order_by in orderings.items():
        if row_count <= task_rows(df):
            rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
            df = df.withColumn(output_col, rank.cast("long"))
        else:
            df = rank_slices(
                assign_range_slices(df, [*keys, *order_by], row_count),
                keys,
                order_by,
                output_col,
            )
    return df


def rank_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Rank rows that are already range-partitioned into slices by the sort order."""
    ranked_df = _prefix_sum_across_slices(
        sliced, keys, order_by, F.lit(1), lambda window: F.rank().over(window)
    )
    return ranked_df.withColumnRenamed("before", output_col).drop("total")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the group's preceding rows, and ``total``, the group's sum.

    The input should be materialized because it is counted first. The sort order must have no ties.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )

    row_count = df.count()
    if row_count > task_rows(df):
        return _prefix_sum_across_slices(
            assign_range_slices(df, [*keys, *order_by], row_count),
            keys,
            order_by,
            weight,
            sum_preceding,
        )
    group_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "before": sum_preceding(group_window.orderBy(*order_by)),
            "total": F.sum(weight).over(group_window),
        }
    )


def with_preceding_marker_count(
    df: DataFrame,
    markers_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tiebreakers: Sequence[str],
    inclusive: bool = True,
) -> DataFrame:
    """Add ``passed``, the number of markers in a row's group that precede it by ``order_col``.

    With ``inclusive``, markers with an equal value also count. A running count over the union of both tables avoids
    the row pairs of a range join. ``tiebreakers`` must uniquely order rows with equal values within each table.
    """
    marker_cols = [
        name for name in (*keys, order_col, *tiebreakers) if name in markers_df.columns
    ]
    combined_df = df.withColumn("_mark", F.lit(0)).unionByName(
        markers_df.select(*marker_cols, F.lit(1).alias("_mark")), True
    )
    order_by = [
        order_col,
        F.desc("_mark") if inclusive else F.asc("_mark"),
        *tiebreakers,
    ]
    counted_df = with_running_total(combined_df, keys, order_by, F.col("_mark"))
    return counted_df.filter("_mark = 0").select(
        *df.columns, F.col("before").alias("passed")
    )


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 1-based row number. Use only on tables of bounded size, such as one row per column or model."""
    return df.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def top_n_rows(
    df: DataFrame, count: int, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows with a 1-based row number. Each task emits only its local top rows."""
    return with_row_number(df.orderBy(*order_by).limit(count), output_col, *order_by)


def _prefix_sum_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    local_prefix_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    # Use a struct as the join key to make the join null-safe.
    join_key = F.struct(*keys, SLICE).alias("_piece")
    group_window = Window.partitionBy(*keys)
    subtotals_df = sliced.groupBy(*keys, SLICE).agg(F.sum(weight).alias("subtotal"))
    offsets_df = subtotals_df.select(
        join_key,
        (F.sum("subtotal").over(group_window.orderBy(SLICE)) - F.col("subtotal")).alias(
            "before"
        ),
        F.sum("subtotal").over(group_window).alias("total"),
    )
    local_prefix = local_prefix_fn(Window.partitionBy(SLICE, *keys).orderBy(*order_by))
    return (
        sliced.select("*", join_key)
        .join(stage_lookup(offsets_df), "_piece")
        .transform(repartition_by_slice)
        .withColumn("before", F.col("before") + local_prefix)
        .drop("_piece", SLICE)
    )
