"""Jobs that recommend pit strategies from earlier seasons, backtest them, and analyse pit stops in traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.features.gaps import get_line_crossings
from lapwright.features.race import compute_race_lengths
from lapwright.limits import TEST_SEASON
from lapwright.operators.cleaning import filter_valid_laps
from lapwright.schemas import MASTER_LAPS
from lapwright.session import run_concurrently
from lapwright.sources.scratch import scratch_scope, stage, stage_lookup
from lapwright.sources.tables import read_source, read_table, write_table
from lapwright.strategy.backtest import backtest, summarize_completed_races
from lapwright.strategy.costs import select_dry_laps, estimate_pit_losses, fit_tire_wear
from lapwright.strategy.one_stop import (
    generate_one_stop_candidates,
    recommend_strategies,
)
from lapwright.strategy.traffic import (
    find_pit_duels,
    compute_rejoin_positions,
    compute_running_orders,
    get_session_pit_losses,
)


def plan_one_stop(
    spark: SparkSession,
    master_path: str,
    output_dir: str,
    test_season: int = TEST_SEASON,
) -> dict[str, DataFrame]:
    """Recommend a pit lap and next compound for every starter in the test season's dry races.

    Writes ``pit_losses`` and ``wear_lines`` (estimated from earlier seasons), ``candidates`` and ``recommendations``.
    """
    with scratch_scope(spark):
        return _build_strategy_tables(
            *_stage_dry_laps_and_race_lengths(spark, master_path),
            output_dir,
            test_season,
        )


def backtest_one_stop(
    spark: SparkSession,
    master_path: str,
    output_dir: str,
    test_season: int = TEST_SEASON,
) -> DataFrame:
    """Write the test season's strategy tables and a ``backtest`` table comparing recommendations with actual races."""
    with scratch_scope(spark):
        dry_laps_df, race_lengths_df = _stage_dry_laps_and_race_lengths(
            spark, master_path
        )
        tables = _build_strategy_tables(
            dry_laps_df, race_lengths_df, output_dir, test_season
        )
        backtest_df = backtest(
            tables["recommendations"],
            tables["candidates"],
            summarize_completed_races(dry_laps_df, race_lengths_df),
        )
        return write_table(backtest_df, f"{output_dir}/backtest")


def analyse_traffic(
    spark: SparkSession,
    feed_dir: str,
    master_path: str,
    output_dir: str,
    test_season: int = TEST_SEASON,
) -> dict[str, DataFrame]:
    """Write the projected rejoin position after a pit stop for each car in the feed, and all observed undercuts and overcuts.

    ``rejoins`` uses pit losses from master table races before ``test_season``. ``duels`` depends only on the feed.
    """
    master_df = read_table(spark, master_path, "master table", MASTER_LAPS.names)
    calendar_df, messages_df = (
        read_source(spark, feed_dir, name) for name in ("race_calendar", "session_laps")
    )
    with scratch_scope(spark):
        running_orders, pit_losses_df = run_concurrently(
            spark,
            lambda: compute_running_orders(get_line_crossings(messages_df)),
            lambda: get_session_pit_losses(
                calendar_df,
                estimate_pit_losses(select_dry_laps(master_df), test_season),
            ),
        )
        rejoins_df, duels_df = run_concurrently(
            spark,
            lambda: write_table(
                compute_rejoin_positions(running_orders, pit_losses_df),
                f"{output_dir}/rejoins",
            ),
            lambda: write_table(find_pit_duels(running_orders), f"{output_dir}/duels"),
        )
    return {"rejoins": rejoins_df, "duels": duels_df}


def _stage_dry_laps_and_race_lengths(
    spark: SparkSession, master_path: str
) -> list[DataFrame]:
    master_df = read_table(spark, master_path, "master table", MASTER_LAPS.names)
    return run_concurrently(
        spark,
        lambda: stage(select_dry_laps(master_df)),
        lambda: stage_lookup(compute_race_lengths(filter_valid_laps(master_df))),
    )


def _build_strategy_tables(
    dry_laps_df: DataFrame,
    race_lengths_df: DataFrame,
    output_dir: str,
    test_season: int,
) -> dict[str, DataFrame]:
    pit_losses_df, tire_wear_df = run_concurrently(
        dry_laps_df.sparkSession,
        lambda: write_table(
            estimate_pit_losses(dry_laps_df, test_season), f"{output_dir}/pit_losses"
        ),
        lambda: write_table(
            fit_tire_wear(dry_laps_df, test_season), f"{output_dir}/wear_lines"
        ),
    )
    test_laps_df = dry_laps_df.filter(F.col("race_year") == test_season)
    candidates_df = write_table(
        generate_one_stop_candidates(
            test_laps_df, race_lengths_df, pit_losses_df, tire_wear_df
        ),
        f"{output_dir}/candidates",
    )
    recommendations_df = write_table(
        recommend_strategies(candidates_df), f"{output_dir}/recommendations"
    )
    return {
        "pit_losses": pit_losses_df,
        "wear_lines": tire_wear_df,
        "candidates": candidates_df,
        "recommendations": recommendations_df,
    }
