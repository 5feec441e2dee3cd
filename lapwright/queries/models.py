"""Queries that prepare the modelling dataset from the lap store, then train and evaluate lap-time models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.limits import TEST_SEASON
from lapwright.models import comparison, evaluation
from lapwright.models.dataset import (
    MODEL_COLUMNS,
    TEST,
    filter_complete_laps,
    split_by_season,
    filter_training_laps,
)
from lapwright.models.encoding import build_one_hot_slots, with_one_hot_slots
from lapwright.models.lap_time_model import LapTimeModel, ModelData, Regressor
from lapwright.models.linear import LeastSquares
from lapwright.models.trees.boosting import GradientBoosting
from lapwright.models.trees.forest import RandomForest
from lapwright.plans import modelling
from lapwright.queries.extraction import sessions_to_featured_laps
from lapwright.queries.inputs import (
    load_featured_laps,
    fit_and_save_boosted_model,
    write_featured_table,
)
from lapwright.schemas import LAP_KEY, LAP_TIME
from lapwright.session import run_concurrently
from lapwright.sources.scratch import scratch_path, stage

_MODEL_OUTPUT_COLUMNS = ("split", *LAP_KEY, LAP_TIME)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split valid, complete laps into train and test sets by season, excluding columns that leak the target."""
    return split_by_season(load_featured_laps(spark, data_dir, valid_only=True))


def one_hot_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the train and test laps using categories from the training seasons only."""
    featured_df = _load_model_laps(spark, data_dir)
    encoded_df = with_one_hot_slots(
        split_by_season(featured_df),
        build_one_hot_slots(filter_training_laps(featured_df)),
    )
    return encoded_df.select(*_MODEL_OUTPUT_COLUMNS, "slot_count", "hot_slots")


def rolling_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three-lap rolling mean as a baseline forecast on the test season."""
    test_df = temporal_split(spark, data_dir).filter(F.col("split") == TEST)
    return evaluation.errors_by_slice(evaluation.predict_by(test_df, "rolling_mean_3"))


def linear_lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict train and test lap times with a linear model fitted on the training seasons."""
    return _predict_all(spark, data_dir, LeastSquares())


def forest_lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict train and test lap times with a random forest fitted on the training seasons."""
    return _predict_all(spark, data_dir, RandomForest())


def boosted_lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict train and test lap times with gradient-boosted trees fitted on the training seasons."""
    return _predict_all(spark, data_dir, GradientBoosting())


def train_baseline_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear, forest and boosted models, and rank them by their errors on the test season."""
    return modelling.train_baselines(
        spark, write_featured_table(spark, data_dir), scratch_path(spark, "baselines")
    )["errors"]


def tune_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four boosting hyperparameter sets on the last training season, then refit and test the best one."""
    return modelling.tune_boosting(
        spark, write_featured_table(spark, data_dir), scratch_path(spark, "tuning")
    )


def ablation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the boosted model depends on pace history and on race and circuit length."""
    return modelling.run_ablation(
        spark, write_featured_table(spark, data_dir), scratch_path(spark, "ablation")
    )["errors"]


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most important features of the random forest and of the two ablated boosted models."""
    model_data = _prepare_model_data(spark, data_dir)
    ablated_candidates = {
        name: candidate
        for name, candidate in comparison.ablation_candidates().items()
        if candidate.without
    }
    candidates = {"forest": comparison.Candidate(RandomForest()), **ablated_candidates}
    return comparison.compare_inputs(comparison.fit_all(model_data, candidates))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the boosted model, and add its prediction and residual to every test lap."""
    featured_path, model_path = fit_and_save_boosted_model(spark, data_dir)
    return modelling.score_featured_table(
        spark, featured_path, model_path, scratch_path(spark, "scored"), TEST_SEASON
    )


def analyse_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved model's test-season errors by tyre compound and circuit."""
    featured_path, model_path = fit_and_save_boosted_model(spark, data_dir)
    return modelling.analyse_model(
        spark, featured_path, model_path, scratch_path(spark, "analysis")
    )["errors"]


def score_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed's races, compute their features, and score them with a model trained on the lap store."""
    (_, model_path), new_laps_df = run_concurrently(
        spark,
        lambda: fit_and_save_boosted_model(spark, data_dir),
        lambda: sessions_to_featured_laps(spark, data_dir),
    )
    scored_df = LapTimeModel.load(spark, model_path).score(
        filter_complete_laps(new_laps_df)
    )
    return scored_df.select(*LAP_KEY, LAP_TIME, "prediction", "residual")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the boosted model's residuals on the test season."""
    return evaluation.residual_bins(stage(_score_boosted_test_set(spark, data_dir)))


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of predicted vs. actual lap time and of residual vs. prediction."""
    return evaluation.prediction_grids(stage(_score_boosted_test_set(spark, data_dir)))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 test laps on which the boosted model has the largest absolute error."""
    return evaluation.worst_misses(_score_boosted_test_set(spark, data_dir))


def future_lap_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test lap, forecast the next five lap times on the same tyres and the drop-off in pace."""
    featured_path = write_featured_table(spark, data_dir)
    return modelling.forecast_next_laps(
        spark, featured_path, scratch_path(spark, "forecast")
    )["forecasts"]


def _load_model_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        load_featured_laps(spark, data_dir, valid_only=True).select(*MODEL_COLUMNS)
    )


def _prepare_model_data(spark: SparkSession, data_dir: str) -> ModelData:
    return ModelData.prepare(_load_model_laps(spark, data_dir))


def _predict_all(spark: SparkSession, data_dir: str, regressor: Regressor) -> DataFrame:
    model_data = _prepare_model_data(spark, data_dir)
    return (
        model_data.fit(regressor)
        .score(model_data.rows)
        .select(*_MODEL_OUTPUT_COLUMNS, "prediction")
    )


def _score_boosted_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    model_data = _prepare_model_data(spark, data_dir)
    model = model_data.fit(GradientBoosting())
    return model.score(model_data.test).select(*evaluation.SCORED_COLUMNS)
