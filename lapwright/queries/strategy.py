"""Queries on pit stops, tyre wear and race strategy."""

from pyspark.sql import DataFrame, SparkSession

from lapwright.features.gaps import get_line_crossings
from lapwright.limits import TEST_SEASON
from lapwright.plans.strategy import backtest_one_stop, plan_one_stop
from lapwright.queries.inputs import write_master_table, load_valid_master_laps
from lapwright.sources.scratch import scratch_path, stage
from lapwright.sources.tables import read_source
from lapwright.strategy.costs import (
    DRY_LAP_INPUT_COLUMNS,
    select_dry_laps,
    estimate_pit_losses,
    fit_tire_wear,
)
from lapwright.strategy.traffic import (
    find_pit_duels,
    compute_rejoin_positions,
    compute_running_orders,
    get_session_pit_losses,
)


def pit_stop_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pit stop time loss at each circuit, using dry races before the test season."""
    return estimate_pit_losses(_load_dry_laps(spark, data_dir), TEST_SEASON)


def tire_wear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lap time loss by tyre age for each circuit and dry compound, relative to the driver's own pace."""
    return fit_tire_wear(_load_dry_laps(spark, data_dir), TEST_SEASON)


def one_stop_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a pit lap and next compound for each starter in the test season, and predict their position."""
    return plan_one_stop(
        spark, write_master_table(spark, data_dir), scratch_path(spark, "strategy")
    )["recommendations"]


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recommended pit lap, compound, race time and finishing order with the actual results."""
    return backtest_one_stop(
        spark, write_master_table(spark, data_dir), scratch_path(spark, "strategy")
    )


def pit_rejoin_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejoin position and the cars ahead and behind for a pit stop on each lap of the feed."""
    pit_losses_df = get_session_pit_losses(
        read_source(spark, data_dir, "race_calendar"), pit_stop_loss(spark, data_dir)
    )
    return compute_rejoin_positions(
        _load_running_orders(spark, data_dir), pit_losses_df
    )


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every undercut and overcut in the feed, and flag whether it gained the position."""
    return find_pit_duels(_load_running_orders(spark, data_dir))


def _load_running_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_running_orders(
        get_line_crossings(read_source(spark, data_dir, "session_laps"))
    )


def _load_dry_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_dry_laps(
        stage(load_valid_master_laps(spark, data_dir).select(*DRY_LAP_INPUT_COLUMNS))
    )
