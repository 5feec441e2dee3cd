"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lapwright.limits import SEASONS, TEST_SEASON
from lapwright.models.comparison import FOREST_DEPTH, TREES
from lapwright.models.forecast import FORECASTER, HORIZON
from lapwright.plans import (
    cleaning,
    end_to_end,
    extraction,
    features,
    modelling,
    reports,
    strategy,
    validation,
)
from lapwright.schemas import FEATURED_LAPS, RAW_LAPS, SESSION_LAPS, WEATHER_SAMPLES
from lapwright.session import start_session
from lapwright.sources.paths import glob_paths, require_no_input_overlap
from lapwright.sources.publishing import list_previous_outputs, restore_previous_output
from lapwright.sources.race_store import CleanRaceStore, RawRaceStore
from lapwright.sources.scratch import scratch_scope
from lapwright.sources.tables import Feed, read_table, write_table
from lapwright.streaming.batch_table import superseded_folders
from lapwright.streaming.features import LivePaceFeatures, LiveStints
from lapwright.streaming.feed import LiveCleaningCounts, LiveCleanLaps
from lapwright.streaming.live_table import LiveTable
from lapwright.streaming.race_files import LiveMaster
from lapwright.streaming.scoring import LiveScores
from lapwright.streaming.sources import landing_stream
from lapwright.streaming.validation import LiveIssues
from lapwright.streaming.weather import LiveWeatherMatches, union_laps_and_samples

_REPORTS = {
    "overview": reports.OVERVIEW,
    "lap-times": reports.LAP_TIMES,
    "tire-wear": reports.TIRE_WEAR,
    "competitors": reports.COMPETITORS,
    "tracks": reports.TRACKS,
    "feature-selection": reports.FEATURE_SELECTION,
}
_LIVE_TABLES = {
    "clean-laps": (LiveCleanLaps, SESSION_LAPS),
    "cleaning-counts": (LiveCleaningCounts, SESSION_LAPS),
    "pace": (LivePaceFeatures, SESSION_LAPS),
    "stints": (LiveStints, SESSION_LAPS),
    "issues": (LiveIssues, RAW_LAPS),
}
_STORES = {"raw": RawRaceStore, "cleaned": CleanRaceStore}

# Argument names match the job functions' parameter names. Arguments not listed here are plain paths.
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "report": {"choices": _REPORTS},
    "table": {"choices": _LIVE_TABLES},
    "store": {"choices": _STORES},
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": SEASONS,
        "help": "seasons to extract",
    },
    "--valid-only": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "leave invalid laps out",
    },
    "--learn-before": {
        "type": int,
        "help": "learn compound lives and mean length from before this season",
    },
    "--test-season": {
        "type": int,
        "default": TEST_SEASON,
        "help": "earlier seasons are for training",
    },
    "--season": {"type": int, "help": "score this season alone"},
    "--trees": {"type": int, "default": TREES, "help": "trees per ensemble"},
    "--forest-depth": {
        "type": int,
        "default": FOREST_DEPTH,
        "help": "depth limit of the forest, at most 30",
    },
    "--horizon": {"type": int, "default": HORIZON, "help": "laps to look ahead"},
    "--forecast-trees": {
        "type": int,
        "default": FORECASTER.trees,
        "help": "trees of the forecasting model",
    },
    "--depths": {
        "type": int,
        "nargs": "+",
        "default": modelling.TUNED_DEPTHS,
        "help": "tree depths to try",
    },
    "--rates": {
        "type": float,
        "nargs": "+",
        "default": modelling.TUNED_RATES,
        "help": "learning rates to try",
    },
    "--extra-fields": {
        "action": "store_true",
        "help": "keep the columns that files add, as one map column",
    },
}


def _extract(
    spark: SparkSession, feed_dir: str, store_dir: str, years: Sequence[int]
) -> None:
    """Incrementally load races that are not yet in the store from a directory of feed tables."""
    extraction.extract_seasons(Feed.read(spark, feed_dir), store_dir, years)


def _run_from_feed(
    spark: SparkSession,
    feed_dir: str,
    circuits_path: str,
    output_dir: str,
    years: Sequence[int],
) -> None:
    """Run the full data pipeline, from a directory of feed tables to the validated feature table."""
    end_to_end.feed_to_features(
        Feed.read(spark, feed_dir), circuits_path, output_dir, years
    )


def _run_from_store(
    spark: SparkSession, raw_path: str, circuits_path: str, output_dir: str
) -> None:
    """Rebuild the master, enriched and feature tables from a table of raw laps."""
    for table in ("reports", *end_to_end.STAGE_FOLDERS.values()):
        require_no_input_overlap(
            spark, f"{output_dir}/{table}", raw_path, circuits_path
        )
    end_to_end.laps_to_features(
        read_table(spark, raw_path, "table of raw laps"), circuits_path, output_dir
    )


def _count_laps_per_race(
    spark: SparkSession, output_dir: str, report_path: str
) -> None:
    """Count the laps per race in the stored master, enriched and feature tables."""
    write_table(
        end_to_end.stage_census(spark, output_dir), report_path, ["race_id", "stage"]
    )


def _validate_store(spark: SparkSession, raw_path: str, report_dir: str) -> None:
    """Validate every race in a table of raw laps."""
    validation.validate_races(
        read_table(spark, raw_path, "table of raw laps"), report_dir
    )


def _clean_store(
    spark: SparkSession, raw_path: str, master_path: str, report_dir: str
) -> None:
    """Clean a table of raw laps and write the master table."""
    require_no_input_overlap(spark, master_path, raw_path, report_dir)
    cleaning.clean_races(
        read_table(spark, raw_path, "table of raw laps"), master_path, report_dir
    )


def _write_quality_report(
    spark: SparkSession, raw_path: str, master_path: str, output_dir: str
) -> None:
    """Report the size and completeness of the master table built from the given raw laps."""
    raw_row_count = read_table(spark, raw_path, "table of raw laps").count()
    reports.publish_report(
        spark, reports.quality(raw_row_count), master_path, output_dir
    )


def _write_report(
    spark: SparkSession, report: str, master_path: str, output_dir: str
) -> None:
    """Write the tables of an exploratory report."""
    reports.publish_report(spark, _REPORTS[report], master_path, output_dir)


def _stream_live_table(
    spark: SparkSession, table: str, landing_dir: str, table_dir: str, once: bool
) -> None:
    """Stream Parquet files of laps from a landing directory into a live table."""
    table_cls, schema = _LIVE_TABLES[table]
    _run_stream(
        table_cls(spark, table_dir), landing_stream(spark, landing_dir, schema), once
    )


def _stream_weather(
    spark: SparkSession, laps_dir: str, samples_dir: str, table_dir: str, once: bool
) -> None:
    """Match streaming laps to streaming weather samples."""
    laps = landing_stream(spark, laps_dir, SESSION_LAPS)
    samples = landing_stream(spark, samples_dir, WEATHER_SAMPLES)
    _run_stream(
        LiveWeatherMatches(spark, table_dir),
        union_laps_and_samples(laps, samples),
        once,
    )


def _stream_race_files(
    spark: SparkSession, folder: str, table_dir: str, once: bool
) -> None:
    """Clean race files as they arrive in a directory and load them into a master table."""
    live_table = LiveMaster(spark, table_dir, folder)
    _run_stream(live_table, live_table.arrivals(), once)


def _stream_scores(
    spark: SparkSession, landing_dir: str, model_path: str, table_dir: str, once: bool
) -> None:
    """Score a stream of lap features with a saved model."""
    _run_stream(
        LiveScores(spark, table_dir, model_path),
        landing_stream(spark, landing_dir, FEATURED_LAPS),
        once,
    )


def _list_superseded(spark: SparkSession, table_dir: str) -> None:
    """Print the previous versions of an output, or the superseded directories of a live table."""
    for folder in list_previous_outputs(spark, table_dir):
        print(folder)
    for table_path in glob_paths(spark, f"{table_dir}/*"):
        for folder in superseded_folders(spark, table_path):
            print(folder)


def _list_superseded_races(
    spark: SparkSession, store: str, store_dir: str, report_path: str
) -> None:
    """Write a report of the race store directories whose races were superseded by another run."""
    require_no_input_overlap(spark, report_path, store_dir)
    write_table(_STORES[store](spark, store_dir).superseded_folders(), report_path)


def _run_stream(live_table: LiveTable, stream: DataFrame, once: bool) -> None:
    if once:
        live_table.catch_up(stream)
    else:
        live_table.start(stream).awaitTermination()


JOBS: dict[str, tuple[Callable[..., Any], str]] = {
    "extract": (_extract, "feed_dir store_dir --years"),
    "validate-store": (_validate_store, "raw_path report_dir"),
    "clean-store": (_clean_store, "raw_path master_path report_dir"),
    "validate-files": (validation.validate_race_folder, "folder report_dir"),
    "clean-files": (cleaning.clean_race_folder, "folder output_dir report_dir"),
    "merge-files": (cleaning.merge_race_folder, "folder master_path --extra-fields"),
    "merge-cleaned": (
        cleaning.merge_cleaned_files,
        "cleaned_dir master_path --extra-fields",
    ),
    "apply-delivery": (cleaning.apply_delivery, "folder store_dir report_path"),
    "enrich": (
        features.enrich_master,
        "master_path circuits_path output_path report_dir",
    ),
    "features": (
        features.build_features,
        "enriched_path output_path --valid-only --learn-before",
    ),
    "validate-features": (
        validation.validate_featured_table,
        "featured_path report_dir",
    ),
    "from-feed": (_run_from_feed, "feed_dir circuits_path output_dir --years"),
    "from-files": (
        end_to_end.folder_to_features,
        "folder circuits_path output_dir --extra-fields",
    ),
    "from-store": (_run_from_store, "raw_path circuits_path output_dir"),
    "census": (_count_laps_per_race, "output_dir report_path"),
    "quality": (_write_quality_report, "raw_path master_path output_dir"),
    "report": (_write_report, "report master_path output_dir"),
    "train": (
        modelling.train_baselines,
        "featured_path output_dir --test-season --trees --forest-depth",
    ),
    "train-boosted": (
        modelling.train_boosted_model,
        "featured_path model_path --test-season --trees",
    ),
    "tune": (
        modelling.tune_boosting,
        "featured_path output_dir --test-season --trees --depths --rates",
    ),
    "ablate": (
        modelling.run_ablation,
        "featured_path output_dir --test-season --trees",
    ),
    "analyse": (
        modelling.analyse_model,
        "featured_path model_path output_dir --test-season",
    ),
    "score": (
        modelling.score_featured_table,
        "featured_path model_path output_path --season",
    ),
    "forecast": (
        modelling.forecast_next_laps,
        "featured_path output_dir --test-season --horizon --forecast-trees",
    ),
    "strategy": (strategy.plan_one_stop, "master_path output_dir --test-season"),
    "backtest": (strategy.backtest_one_stop, "master_path output_dir --test-season"),
    "traffic": (
        strategy.analyse_traffic,
        "feed_dir master_path output_dir --test-season",
    ),
    "follow": (_stream_live_table, "table landing_dir table_dir --once"),
    "follow-weather": (_stream_weather, "laps_dir samples_dir table_dir --once"),
    "follow-files": (_stream_race_files, "folder table_dir --once"),
    "follow-scores": (_stream_scores, "landing_dir model_path table_dir --once"),
    "restore": (restore_previous_output, "path"),
    "list-superseded": (_list_superseded, "table_dir"),
    "list-superseded-races": (_list_superseded_races, "store store_dir report_path"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lapwright", description="Lap-timing analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS.get(arg_name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapwright").setLevel(logging.INFO)
    spark = start_session()
    with scratch_scope(spark):
        args.pop("job")(spark, **args)
