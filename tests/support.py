"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapwright.schemas import RAW_LAPS, SOURCE_TABLES
from lapwright.sources.scratch import stage

DEFAULT_LAP = {
    "race_id": "T-ALP24",
    "race_year": 2024,
    "race_name": "Alpha Cup",
    "circuit": "Alpha",
    "driver": "AAA",
    "team": "Works",
    "lap_number": 1,
    "track_position": 1,
    "lap_time_seconds": 90.0,
    "compound": "SOFT",
    "tire_age": 1.0,
    "stint": 1,
    "pit_out_ms": None,
    "pit_in_ms": None,
    "air_temp": 20.0,
    "track_temp": 30.0,
    "rainfall": False,
}


def lap(**overrides):
    """Build a raw lap record from valid defaults, applying the given overrides."""
    return {**DEFAULT_LAP, **overrides}


def table(spark, rows, schema=RAW_LAPS):
    """Create a DataFrame from dicts or tuples, preserving NaN values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def column(df, name, *order_by):
    """Collect a column's values, sorted by the given columns or by the column itself if none are given."""
    return [row[name] for row in df.orderBy(*(order_by or [name])).collect()]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each source table in the data directory."""
    conn = duckdb.connect()
    for name in SOURCE_TABLES:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return conn


def run_queries_concurrently(spark, data_dir, queries):
    """Run queries in a thread pool, since planning dominates on small inputs. Return a completed future per query."""
    with ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(lambda query_fn: stage(query_fn(spark, data_dir)), query)
            for query in queries
        }


def get_physical_plan(df):
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def track_shuffled_rows(spark, folder):
    """Yield a Counter of shuffle records written per stage, populated on exit from an event log in `folder`."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    rows_by_stage = Counter()
    conf = jvm.org.apache.spark.SparkConf(False)
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield rows_by_stage
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().split("\n")[:-1]):
        if "Task Metrics" in event:
            rows_by_stage[event["Stage ID"]] += event["Task Metrics"][
                "Shuffle Write Metrics"
            ]["Shuffle Records Written"]


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return list(zip(*(values.to_pylist() for values in df.toArrow().columns)))


def assert_matches_sql(df, relation):
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB relation."""
    duckdb_to_spark_types = {
        "varchar": "string",
        "integer": "int",
        "bigint[]": "array<bigint>",
    }
    expected_types = [
        duckdb_to_spark_types.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, expected_types)
    ), f"{df.dtypes} is not {relation.columns}, {expected_types}"
    assert_rows(df, relation.fetchall())


def assert_rows(df, expected):
    """Assert that a DataFrame has the expected rows in any order, comparing doubles with a tolerance."""
    actual_rows = sorted(map(_normalize_row, collect_rows(df)), key=_sort_key)
    expected_rows = sorted(map(_normalize_row, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _rows_match(a, b)
    ]
    # Floating-point error can reorder adjacent rows, so compare each mismatch against all unmatched expected rows.
    unmatched_rows = [b for _, b in mismatches]
    for actual_row, expected_row in mismatches:
        matched_row = next(
            (
                candidate
                for candidate in unmatched_rows
                if _rows_match(actual_row, candidate)
            ),
            None,
        )
        assert (
            matched_row is not None
        ), f"found    {actual_row}\nexpected {expected_row}"
        unmatched_rows.remove(matched_row)


def _normalize_row(row):
    return tuple(
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row):
    return [
        (0, 0) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _rows_match(actual, expected):
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
