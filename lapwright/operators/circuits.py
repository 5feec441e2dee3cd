"""Join laps to the manually maintained circuit lookup table by exact name match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.operators.cleaning import replace_nan_with_null


def deduplicate_circuits(circuits: DataFrame) -> DataFrame:
    """Return one row per circuit name, keeping the entire row with the lowest ``line_no``, including its nulls."""
    attributes = [
        name for name in circuits.columns if name not in ("circuit", "line_no")
    ]
    first_entry = F.min_by(F.struct(*attributes), "line_no").alias("entry")
    return (
        replace_nan_with_null(circuits)
        .groupBy("circuit")
        .agg(first_entry)
        .select("circuit", "entry.*")
    )


def with_circuit_attributes(laps: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add circuit attributes to each lap with a null-safe left join. No laps are dropped or duplicated."""
    lookup_df = deduplicate_circuits(circuits).withColumnRenamed("circuit", "_listed")
    return laps.join(lookup_df, F.expr("circuit <=> _listed"), "left").drop("_listed")


def find_unmatched_circuits(laps: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return the circuits that have laps but are missing from the lookup table, with the number of laps affected."""
    counts = laps.groupBy("circuit").agg(F.count("*").alias("affected_rows"))
    return counts.filter(F.col("circuit").isNotNull()).join(
        circuits, "circuit", "left_anti"
    )
