import duckdb
import pytest

from lapwright.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "tables", "statement"),
    [
        (queries.minhash_dedup, ["documents"], queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.warc_round_trip, ["pages"], queries.ARCHIVED_PAGES_SQL),
        (
            queries.filter_interactions,
            ["documents", "labels"],
            queries.FILTER_STEPS_SQL,
        ),
    ],
    ids=["near duplicates", "archive", "filter audit"],
)
def test_corpus_query_matches_reference_sql(spark, data_root, query, tables, statement):
    data_dir = data_root / "sf0.001"
    conn = duckdb.connect()
    for table in tables:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    assert_matches_sql(query(spark, str(data_dir)), conn.sql(statement))
