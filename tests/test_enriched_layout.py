"""Tests that the enriched table is written with laps co-located by race and driver."""

from pyspark.sql import functions as F

from lapwright.queries import inputs


def test_deduplication_keeps_each_race_driver_pair_in_one_file(
    spark, odd_dir, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    enriched_df = spark.read.parquet(inputs.write_enriched_table(spark, odd_dir))
    file_counts_df = (
        enriched_df.select("race_id", "driver", "_metadata.file_name")
        .distinct()
        .groupBy("race_id", "driver")
        .count()
    )
    assert (
        len(enriched_df.inputFiles()) > 1
        and file_counts_df.agg(F.max("count")).first()[0] == 1
    )
