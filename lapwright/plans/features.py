"""Jobs that enrich the master table and build the featured table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.features.table import add_features
from lapwright.operators.circuits import (
    find_unmatched_circuits,
    with_circuit_attributes,
)
from lapwright.schemas import FEATURES, LAP_KEY, LAP_TIME
from lapwright.session import run_concurrently
from lapwright.sources.paths import require_no_input_overlap
from lapwright.sources.scratch import scratch_scope
from lapwright.sources.tables import read_circuits, read_table, write_table

log = logging.getLogger(__name__)

_LAP_INPUTS = (
    *LAP_KEY,
    LAP_TIME,
    "compound",
    "tire_age",
    "stint",
    "air_temp",
    "track_temp",
)
_CIRCUIT_INPUTS = ("length_km", "corners", "drs_zones")


@dataclass(frozen=True)
class EnrichmentResult:
    """The enriched table and a report of circuits missing from the lookup table, with affected row counts."""

    enriched: DataFrame
    missing_circuits: DataFrame


@dataclass(frozen=True)
class FeatureBuildResult:
    """The featured table, its valid and invalid row counts, and the names of the added columns."""

    featured: DataFrame
    valid_rows: int
    invalid_rows: int
    columns_added: list[str]


def enrich_master(
    spark: SparkSession,
    master_path: str,
    circuits_path: str,
    output_path: str,
    report_dir: str,
) -> EnrichmentResult:
    """Join circuit attributes to every lap in the master table."""
    require_no_input_overlap(spark, output_path, master_path, circuits_path, report_dir)
    master_df = read_table(spark, master_path, "master table", ["circuit"])
    circuits_df = read_circuits(spark, circuits_path)
    enriched_df, unmatched_df = run_concurrently(
        spark,
        lambda: write_table(
            with_circuit_attributes(master_df, circuits_df), output_path
        ),
        lambda: write_table(
            find_unmatched_circuits(master_df, circuits_df),
            f"{report_dir}/missing_circuits",
            ["circuit"],
        ),
    )
    if unmatched_count := unmatched_df.count():
        log.warning(
            "%d circuit(s) are not in the circuit list; see %s/missing_circuits",
            unmatched_count,
            report_dir,
        )
    return EnrichmentResult(enriched_df, unmatched_df)


def build_features(
    spark: SparkSession,
    enriched_path: str,
    output_path: str,
    valid_only: bool = True,
    learn_before: int | None = None,
) -> FeatureBuildResult:
    """Add the 25 features to the enriched table and write it sorted by race, driver and lap.

    If ``learn_before`` is set, average compound life and mean circuit length are computed from earlier seasons only.
    """
    require_no_input_overlap(spark, output_path, enriched_path)
    enriched_df = read_table(
        spark, enriched_path, "enriched table", _LAP_INPUTS + _CIRCUIT_INPUTS
    )
    training_filter = (
        None if learn_before is None else F.col("race_year") < learn_before
    )
    with scratch_scope(spark):
        featured_df = write_table(
            add_features(enriched_df, valid_only, training_filter), output_path, LAP_KEY
        )
    input_cols = enriched_df.columns
    row_count, valid_count = featured_df.agg(
        F.count("*"),
        F.count_if("valid_lap" if "valid_lap" in input_cols else F.lit(True)),
    ).first()
    added_cols = [name for name in FEATURES.names if name not in input_cols]
    log.info(
        "Featured table: %d valid and %d invalid rows; added %s",
        valid_count,
        row_count - valid_count,
        ", ".join(added_cols),
    )
    return FeatureBuildResult(
        featured_df, valid_count, row_count - valid_count, added_cols
    )
