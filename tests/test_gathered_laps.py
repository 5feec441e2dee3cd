"""Tests that the rows each task sorts for window functions stay bounded as the table grows."""

from pyspark.sql import functions as F

from lapwright.operators import sequences
from lapwright.operators.sequences import Sequences


def test_highly_compressible_laps_are_not_coalesced_into_large_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sequences, "GATHERED_ROWS", 1000, raising=False)
    for row_count, in_key_order in [(16_000, False), (48_000, False), (48_000, True)]:
        laps_df = spark.range(row_count).selectExpr("id div 10 AS race_id")
        partitioned_df = Sequences.measure(laps_df, ["race_id"]).gather(
            laps_df, in_key_order
        )
        partition_sizes = [
            row["count"]
            for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 2000
