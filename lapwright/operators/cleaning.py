"""Clean lap data: remove duplicate rows and flag laps with invalid times without dropping them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.limits import LAP_TIME_SECONDS
from lapwright.schemas import INTEGER, LAP_TIME, NUMBER, schema

# Exclusion reasons, keyed by the report column that counts each one.
EXCLUSION_REASONS = {
    "missing_laptime": "Missing Lap Time",
    "short_laps": "Unrealistically Short Lap",
    "long_laps": "Red Flag / Extremely Long Lap",
}
FAULT_COUNTS = schema(**dict.fromkeys(EXCLUSION_REASONS, INTEGER))
CLEANING_REPORT = schema(
    schema(rows_read=INTEGER, duplicates=INTEGER),
    FAULT_COUNTS,
    rows_removed=INTEGER,
    rows_kept=INTEGER,
)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    double_columns = [field.name for field in df.schema if field.dataType == NUMBER]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def lap_time_exclusion_reason(seconds: Column) -> Column:
    """Return the exclusion reason for a lap time, or null if it is within the valid range."""
    min_seconds, max_seconds = LAP_TIME_SECONDS
    return (
        F.when(seconds.isNull(), EXCLUSION_REASONS["missing_laptime"])
        .when(seconds < min_seconds, EXCLUSION_REASONS["short_laps"])
        .when(seconds > max_seconds, EXCLUSION_REASONS["long_laps"])
    )


def exclusion_count_exprs(reason_col: Column) -> list[Column]:
    """Return aggregate expressions that count the rows for each exclusion reason."""
    return [
        F.count_if(reason_col == reason).alias(name)
        for name, reason in EXCLUSION_REASONS.items()
    ]


def flag_laps(laps: DataFrame, seconds: Column | None = None) -> DataFrame:
    """Set ``valid_lap`` and ``exclusion_reason``, and record any newly assigned reason in ``fault``.

    Laps default to valid if the flag columns are absent. A lap that is already excluded keeps its existing reason.
    """
    input_columns = laps.columns
    is_valid = F.col("valid_lap") if "valid_lap" in input_columns else F.lit(True)
    existing_reason = (
        F.col("exclusion_reason") if "exclusion_reason" in input_columns else F.lit("")
    )
    new_reason = F.when(
        is_valid,
        lap_time_exclusion_reason(F.col(LAP_TIME) if seconds is None else seconds),
    )
    return laps.withColumn("fault", new_reason).withColumns(
        {
            "valid_lap": is_valid & F.col("fault").isNull(),
            "exclusion_reason": F.coalesce("fault", existing_reason),
        }
    )


def clean_laps(laps: DataFrame) -> DataFrame:
    """Deduplicate and flag laps. Duplicates within a partition are removed before the shuffle."""
    return flag_laps(replace_nan_with_null(laps).distinct()).drop("fault")


def clean_valid_laps(laps: DataFrame) -> DataFrame:
    """Return the valid rows of ``clean_laps``, filtering on lap time first to allow predicate pushdown."""
    return filter_valid_laps(clean_laps(filter_realistic_laps(laps)))


def filter_realistic_laps(laps: DataFrame) -> DataFrame:
    """Return the raw laps whose lap time is within the valid range."""
    return laps.filter(F.col(LAP_TIME).between(*LAP_TIME_SECONDS))


def filter_valid_laps(cleaned_df: DataFrame) -> DataFrame:
    """Return the cleaned laps that are flagged as valid."""
    return cleaned_df.filter("valid_lap")


def clean_and_count(laps: DataFrame) -> DataFrame:
    """Clean laps like ``clean_laps``, keeping each row's occurrence count (``copies``) and ``fault`` for reporting."""
    return flag_laps(
        replace_nan_with_null(laps)
        .groupBy(*laps.columns)
        .agg(F.count("*").alias("copies"))
    )


def build_cleaning_reports(counted_df: DataFrame, group_column: str) -> DataFrame:
    """Aggregate cleaning metrics per file or race. Newly flagged rows count as removed, although they aren't dropped."""
    counts = counted_df.groupBy(group_column).agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("duplicates"),
        *exclusion_count_exprs(F.col("fault")),
    )
    rows_removed = F.expr(" + ".join(["duplicates", *EXCLUSION_REASONS]))
    return counts.withColumns(
        {"rows_removed": rows_removed, "rows_kept": F.col("rows_read") - rows_removed}
    )


def aggregate_cleaning_totals(reports: DataFrame) -> DataFrame:
    """Return a single row with the number of files cleaned and the total rows read, kept and removed."""
    sums = [
        F.coalesce(F.sum(n), F.lit(0)).alias(n)
        for n in ("rows_read", "rows_kept", "rows_removed")
    ]
    return reports.agg(F.count("*").alias("files"), *sums)


def find_duplicate_keys(laps: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, distinguishing exact duplicates from conflicting versions."""
    versions = replace_nan_with_null(laps).groupBy(*laps.columns).count()
    return (
        versions.groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("exact_copies", F.expr("row_count - versions"))
    )
