"""Data profiling: null counts, category frequencies and cross-tabulations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.operators.ordering import with_row_number, with_ranks
from lapwright.sources.literal import create_names_df
from lapwright.sources.scratch import stage

OVERALL = "all"
_CROSSTAB_GROUPS = 32


def explode_by_dimension(
    df: DataFrame, dimensions: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot the dimensions into ``dimension`` and ``label`` columns, keeping ``id_cols`` and dropping null labels.

    Grouping the result profiles all dimensions in one pass. The "all" dimension includes every row.
    """
    labels = [
        (F.lit(name) if name == OVERALL else F.col(name).cast("string")).alias(name)
        for name in dimensions
    ]
    return df.unpivot(list(id_cols), labels, "dimension", "label").filter(
        F.col("label").isNotNull()
    )


def profile_nulls(laps: DataFrame) -> DataFrame:
    """Count each column's nulls across all laps and across valid laps, ranked by descending null count."""
    null_counts = laps.groupBy(F.col("valid_lap").alias("_valid")).agg(
        *(F.expr(f"count(*) - count(`{name}`) AS `{name}`") for name in laps.columns)
    )
    profile = (
        null_counts.unpivot("_valid", None, "column_name", "nulls")
        .unionByName(
            create_names_df(laps.sparkSession, "column_name", laps.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            F.expr("coalesce(sum(nulls), 0) AS null_rows"),
            F.expr("sum(IF(_valid, nulls, 0)) AS null_valid_rows"),
        )
    )
    return with_row_number(profile, "null_rank", F.desc("null_rows"), "column_name")


def summarize_table(laps: DataFrame) -> DataFrame:
    """Return a single row with a lap table's row, column, race and season counts, and the seasons it covers."""
    race_counts = laps.groupBy("race_id", "race_year").count()
    return race_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.lit(len(laps.columns)).cast("long").alias("column_count"),
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.concat_ws(
            ",", F.sort_array(F.collect_set("race_year")).cast("array<string>")
        ).alias("season_list"),
    )


def summarize_season_coverage(master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each year's scheduled races, stored races and laps. ``season_no`` numbers the years that have laps."""
    stored_races = master.groupBy("race_year", "race_id").agg(
        F.count("*").alias("laps")
    )
    coverage = (
        stored_races.unionByName(calendar.select("race_year"), allowMissingColumns=True)
        .dropna(subset="race_year")
        .groupBy("race_year")
        .agg(
            F.count_if(F.col("laps").isNull()).alias("scheduled_races"),
            F.count("race_id").alias("stored_races"),
            F.coalesce(F.sum("laps"), F.lit(0)).alias("laps"),
        )
    )
    ranked = with_ranks(coverage, [], place=[F.col("laps") == 0, "race_year"])
    return ranked.select(
        "race_year",
        F.when(F.col("laps") > 0, F.col("place")).alias("season_no"),
        *coverage.columns[1:],
    )


def crosstab(laps: DataFrame, row_dim: str, col_dim: str) -> DataFrame:
    """Count the ``laps`` for every combination of two columns' non-null values, including zero counts.

    The grid is built from the aggregated counts rather than the laps. The column labels are hashed into buckets
    and each row label is replicated to every bucket, so neither side has to fit in one task or be broadcast.
    """
    counts = stage(
        laps.dropna(subset=[row_dim, col_dim])
        .groupBy(row_dim, col_dim)
        .agg(F.count("*").alias("laps"))
    )
    buckets = F.sequence(F.lit(0), F.lit(_CROSSTAB_GROUPS - 1))
    row_labels = (
        counts.select(row_dim).distinct().withColumn("_group", F.explode(buckets))
    )
    col_labels = (
        counts.select(col_dim)
        .distinct()
        .withColumn("_group", F.pmod(F.hash(col_dim), _CROSSTAB_GROUPS))
    )
    zero_counts = row_labels.join(col_labels, "_group").select(
        row_dim, col_dim, F.lit(0).alias("laps")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy(row_dim, col_dim)
        .agg(F.sum("laps").alias("laps"))
    )


def approx_distinct(*columns: str) -> Column:
    """Estimate the number of distinct null-free combinations with a HyperLogLog aggregate (about 0.4% error)."""
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.when(F.expr(not_null_sql), F.xxhash64(*columns)), 16)
    )
