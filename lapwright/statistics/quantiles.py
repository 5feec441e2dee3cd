"""Exact quartiles, summary statistics and box plots for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module counts the values first,
then locates the ranks with a running total over the counts, which can be split across tasks for a large group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import TOLERANCE
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_running_total
from lapwright.sources.literal import create_names_df
from lapwright.sources.scratch import stage, stage_lookup

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5
_SUMMARY_COLUMNS = ["n", "mean", "std", "min_value", *QUARTILES, "max_value"]
_WITHIN_FENCES_SQL = (
    f"value BETWEEN fence_low - {TOLERANCE} AND fence_high + {TOLERANCE}"
)


def value_counts(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Return a staged table of each group's distinct values with their count as ``weight``, excluding nulls."""
    non_null_df = df.dropna(subset=[*keys, value_col])
    grouped = non_null_df.groupBy(*keys, F.col(value_col).cast("double").alias("value"))
    return stage(grouped.agg(F.count("*").alias("weight")))


def compute_quartiles(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size, mean and linearly interpolated quartiles from the output of ``value_counts``."""
    cumulative_counts = with_running_total(counts, keys, ["value"], F.col("weight"))
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        F.expr("sum(value * weight) / sum(weight) AS mean"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quartiles of each column, even if empty."""
    keys = ["column_name"]
    unpivoted_df = df.unpivot(
        [], [F.col(name).cast("double") for name in columns], *keys, "value"
    )
    counts = value_counts(unpivoted_df, "value", keys)
    stddev_sql = "sqrt(try_divide(sum(weight * pow(value - mean, 2)), n - 1)) AS std"
    summary = (
        counts.join(stage_lookup(compute_quartiles(counts, keys)), keys)
        .groupBy(*keys, "n", "mean", *QUARTILES)
        .agg(
            F.expr(stddev_sql),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    names_df = create_names_df(df.sparkSession, "column_name", columns)
    return (
        names_df.join(summary, keys, "left")
        .fillna({"n": 0})
        .select(*keys, *_SUMMARY_COLUMNS)
    )


def compute_box_stats(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers and outlier count. Whiskers never end inside the box."""
    counts = value_counts(df, value_col, keys)
    return (
        counts.join(_compute_fences(counts, keys), list(keys))
        .groupBy(*keys, "n", *QUARTILES)
        .agg(
            F.expr(
                f"least(q1, min(value) FILTER (WHERE {_WITHIN_FENCES_SQL})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(value) FILTER (WHERE {_WITHIN_FENCES_SQL})) AS whisker_high"
            ),
            F.expr(f"sum(IF({_WITHIN_FENCES_SQL}, 0, weight)) AS outliers"),
        )
    )


def find_outliers(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows outside their group's IQR fences, with the ``side`` and the ``fence`` they exceed."""
    with_fences = salted_join(
        df, _compute_fences(value_counts(df, value_col, keys), keys), keys, [value_col]
    )
    return (
        with_fences.withColumn("value", F.col(value_col))
        .filter(f"NOT {_WITHIN_FENCES_SQL}")
        .select(
            *df.columns,
            F.expr("IF(value < fence_low, 'low', 'high') AS side"),
            F.expr("IF(value < fence_low, fence_low, fence_high) AS fence"),
        )
    )


def approx_quartiles(
    df: DataFrame, value_col: str, keys: Sequence[str], accuracy: int = 4000
) -> DataFrame:
    """Estimate quartiles in one pass and bounded memory, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(value_col, list(QUARTILES.values()), accuracy)
    return (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.min(value_col).alias("min_value"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max(value_col).alias("max_value"),
        )
    )


def _interpolate_quantile(probability: float) -> Column:
    lower, upper = (
        f"max(value) FILTER (WHERE before <= {round_fn}((total - 1) * {probability}D))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"(max(total) - 1) * {probability}D % 1"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
    )


def _compute_fences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    margin = F.expr("q3 - q1") * IQR_MULTIPLIER
    fences = {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    return stage_lookup(compute_quartiles(counts, keys).withColumns(fences))
