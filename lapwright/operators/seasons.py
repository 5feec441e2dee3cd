"""Infer the season from a race file's name, for files whose rows have no year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_season(df: DataFrame) -> DataFrame:
    """Add ``season`` from the two-digit year suffix of ``file_name`` (``22.csv`` gives 2022), or null if absent."""
    year_suffix = F.regexp_substr("file_name", F.lit(r"[0-9]{2}(?=\.csv\z)"))
    return df.withColumn("season", year_suffix.cast("long") + 2000)


def check_season_consistency(df: DataFrame) -> DataFrame:
    """Return each file's season, lap count, and counts of laps with a missing or mismatched year."""
    year_counts_df = with_season(
        df.groupBy("file_name", "race_year").agg(F.count("*").alias("laps"))
    )
    return year_counts_df.groupBy("file_name", "season").agg(
        F.sum("laps").alias("laps"),
        F.expr("sum(IF(race_year IS NULL, laps, 0)) AS laps_without_year"),
        F.expr("sum(IF(race_year != season, laps, 0)) AS laps_other_year"),
    )
