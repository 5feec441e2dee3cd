"""Tests that the number of rows per task stays bounded as a table grows."""

import pytest
from pyspark.sql import functions as F

from lapwright.sources import task_sizes
from lapwright.sources.tables import read_table

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def session(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "ROWS_PER_TASK", 1000)
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", 2)
    isolated_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    isolated_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", 1
    )
    yield isolated_session
    type(spark)(spark.sparkContext, spark._jsparkSession)


def make_stored_table(session, base_dir, row_count):
    session.range(row_count).write.parquet(str(base_dir / str(row_count)))
    return read_table(session, str(base_dir / str(row_count)), "table")


def test_shuffle_partition_count_scales_with_table_size(session, tmp_path):
    for row_count in (6000, 24_000):
        partition_sizes = (
            make_stored_table(session, tmp_path, row_count)
            .distinct()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert (
            sum(row["count"] for row in partition_sizes) == row_count
            and max(row["count"] for row in partition_sizes) < 1200
        )


def test_user_configured_partition_count_is_preserved(session, tmp_path):
    make_stored_table(session, tmp_path, 6000)
    session.conf.set(INITIAL_PARTITIONS_KEY, 3)
    make_stored_table(session, tmp_path, 24_000)
    assert session.conf.get(INITIAL_PARTITIONS_KEY) == "3"
