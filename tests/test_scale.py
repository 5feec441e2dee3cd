"""Tests for the query plan properties that determine scalability on a large cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lapwright.features.table import add_features
from lapwright.functions.sorting import asc_nulls_last
from lapwright.models.encoding import with_label_codes
from lapwright.plans.features import build_features
from lapwright.queries import features, inputs, models, validation
from lapwright.schemas import LAP_KEY, RAW_LAPS
from lapwright.session import run_concurrently
from lapwright.sources.lap_csv import write_lap_csv
from lapwright.sources.scratch import (
    IterationCheckpoint,
    is_broadcast,
    scratch_path,
    scratch_scope,
    stage,
    stage_lookup,
    stage_result,
)
from tests.support import DEFAULT_LAP, get_physical_plan, track_shuffled_rows


def test_sorted_feature_table_shuffles_once_without_python_udfs(spark, odd_dir):
    enriched_df = spark.read.parquet(inputs.write_enriched_table(spark, odd_dir))
    plan = get_physical_plan(
        add_features(enriched_df).orderBy(*asc_nulls_last(*LAP_KEY))
    )
    assert plan.count("Exchange rangepartitioning") == 1
    assert not any(
        operator in plan
        for operator in ("hashpartitioning", "Python", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("lengths_are_broadcast", [True, False])
def test_feature_build_shuffles_laps_once_across_all_jobs(
    spark, data_root, tmp_path_factory, monkeypatch, lengths_are_broadcast
):
    monkeypatch.setattr(
        "lapwright.features.table.is_broadcast", lambda lookup: lengths_are_broadcast
    )
    data_dir = str(data_root / "sf0.001")
    enriched_path = inputs.write_enriched_table(spark, data_dir)
    lap_count = inputs.raw_laps(spark, data_dir).count()
    builds = [
        lambda: stage(models.temporal_split(spark, data_dir)),
        lambda: build_features(spark, enriched_path, scratch_path(spark, "featured")),
    ]
    for build in builds:
        with track_shuffled_rows(
            spark, tmp_path_factory.mktemp("log")
        ) as shuffled_rows:
            build()
        assert (
            sum(count > lap_count / 2 for count in shuffled_rows.values()) == 1
        ), shuffled_rows


def test_temperature_features_and_report_share_one_deduplication(
    spark, odd_dir, tmp_path
):
    with track_shuffled_rows(spark, tmp_path) as shuffled_rows:
        lap_count = len(features.temperature_features(spark, odd_dir).collect())
    assert lap_count <= sum(shuffled_rows.values()) < 1.2 * lap_count


def test_large_driver_lookup_does_not_prevent_broadcasting_other_label_codes(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    laps_df = stage(
        spark.range(30_000).selectExpr(
            "md5(string(id)) AS driver", "'a' AS team", "'b' AS compound"
        )
    )
    plan = get_physical_plan(with_label_codes(laps_df, ["compound", "driver", "team"]))
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 1)


def test_cleaning_and_pace_share_one_shuffle_and_push_down_lap_time_filter(
    spark, odd_dir
):
    plan = get_physical_plan(features.lap_pace_features(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(lap_time_seconds,45.0)" in plan


def test_max_aggregation_skips_deduplication_and_prunes_columns(spark, odd_dir):
    assert "race_name" not in get_physical_plan(features.compound_life(spark, odd_dir))


@pytest.mark.parametrize("query", [validation.validate_stored_laps])
def test_plan_requires_no_broadcast_cross_join_or_single_partition(
    spark, odd_dir, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    plan = get_physical_plan(query(spark, odd_dir))
    assert not any(
        operator in plan
        for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python")
    )


def test_lookup_is_broadcast_only_when_uncompressed_size_is_below_threshold(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    for row_count, expect_broadcast in [(10, True), (1000, False)]:
        lookup_df = stage_lookup(
            spark.range(0, row_count, 1, 1).selectExpr("id", "repeat('x', 500) AS text")
        )
        plan = get_physical_plan(spark.range(10**9).join(lookup_df, "id"))
        assert ("Broadcast" in plan) == is_broadcast(lookup_df) == expect_broadcast


def test_export_distributes_duplicate_laps_across_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    literal_cols = [
        F.lit(DEFAULT_LAP[field.name]).cast(field.dataType).alias(field.name)
        for field in RAW_LAPS
    ]
    write_lap_csv(
        stage(spark.range(0, 800, 1, 8).select(*literal_cols)),
        str(tmp_path),
        RAW_LAPS,
        by="race_id",
    )
    rows_per_file = [
        len(path.read_text().splitlines()) - 1 for path in tmp_path.rglob("part-*")
    ]
    assert sum(rows_per_file) == 800 and max(rows_per_file) <= 400


def is_stored(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_stage_result_keeps_result_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(stage(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    with scratch_scope(spark):
        result_df = stage_result(spark, compute)
        assert result_df.count() == 2 and not is_stored(intermediate_dfs[0])
    assert not is_stored(result_df)


def test_iteration_checkpoint_keeps_only_last_successful_version(spark):
    checkpoint = IterationCheckpoint(spark.range(3))
    initial_df = checkpoint.rows
    checkpoint.advance(lambda df: df.selectExpr("id * 2 AS id"))
    with pytest.raises(Exception, match="step failed"):
        checkpoint.advance(
            lambda df: df.selectExpr("if(id = 4, raise_error('step failed'), id) AS id")
        )
    assert sorted(row.id for row in checkpoint.rows.collect()) == [
        0,
        2,
        4,
    ] and not is_stored(initial_df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = stage(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(spark.range(1)))
        assert is_stored(scoped_df)
    assert is_stored(unscoped_df) and not is_stored(scoped_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_never_falls_back_to_local_directory_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_path(configured_session, "stage").startswith(
        "hdfs:///shared/lapwright/stage-"
    )
