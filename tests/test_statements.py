"""Tests that compare query results with reference SQL on tables containing edge-case rows."""

import pytest
from lapwright.queries import (
    features,
    sql,
    statistics,
    validation,
)
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (validation.validate_featured_laps, "featured_issue_counts"),
    ],
)
def test_issues_match_reference_sql_and_detail_starts_with_count(
    spark, odd_dir, duck, query, statement
):
    issues_df = query(spark, odd_dir)
    assert_matches_sql(
        issues_df.drop("detail"), duck.sql(sql.render_statement(statement))
    )
    assert all(
        row.detail.startswith(f"{row.issue_count} ") for row in issues_df.collect()
    )


def test_approx_distinct_counts_are_within_five_percent(spark, odd_dir, duck):
    exact_rows = duck.sql(
        """SELECT race_year, count(*), count(DISTINCT race_id), count(DISTINCT driver), count(DISTINCT team),
            count(DISTINCT circuit),
            count(DISTINCT (race_id, driver, stint)) FILTER (driver IS NOT NULL AND stint IS NOT NULL)
        FROM raw_laps WHERE race_year IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    for estimate, exact in zip(
        sorted(statistics.approx_distinct_counts(spark, odd_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)
