"""Tests for ranks, running totals and look-back windows on skewed groups that are split into slices."""

import random

from pyspark.sql import functions as F

from lapwright.operators.ordering import with_ranks, with_running_total
from lapwright.operators.sequences import LookBack, Sequences
from tests.support import assert_rows, table

SCHEMA = "team string, at long, weight long"
_rng = random.Random(11)
ROWS = [
    (_rng.choice(["hot"] * 6 + ["cold", None]), at, _rng.randrange(6))
    for at in range(70)
] + [("lone", 0, 1)]


def test_ranks_continue_across_slices_and_ties_share_rank(spark, tiny_tasks):
    ranked_df = with_ranks(
        table(spark, ROWS, SCHEMA),
        ["team"],
        heaviest=[F.desc("weight")],
        earliest=["at"],
    )

    def get_expected_ranks(team, at, weight):
        group = [row for row in ROWS if row[0] == team]
        return 1 + sum(row[2] > weight for row in group), 1 + sum(
            row[1] < at for row in group
        )

    assert_rows(ranked_df, [(*row, *get_expected_ranks(*row)) for row in ROWS])


def test_running_totals_continue_across_slices(spark, tiny_tasks):
    totals_df = with_running_total(
        table(spark, ROWS, SCHEMA), ["team"], ["at"], F.col("weight")
    )

    def sum_weight_before(team, at):
        return sum(row[2] for row in ROWS if row[0] == team and row[1] < at)

    assert_rows(
        totals_df,
        [
            (*row, sum_weight_before(*row[:2]), sum_weight_before(row[0], 999))
            for row in ROWS
        ],
    )


def test_look_back_windows_span_multiple_short_slices(spark, tiny_tasks):
    def make_look_back(name, *within):
        return LookBack(
            4,
            lambda window: {
                name: F.collect_list("at").over(window.rowsBetween(-4, -1))
            },
            within=within,
        )

    def get_preceding_values(team, at, weights):
        return (
            team
            and [
                row[1]
                for row in ROWS
                if row[0] == team and row[1] < at and row[2] in weights
            ][-4:]
        )

    df = table(spark, ROWS, SCHEMA)
    sequences = Sequences.measure(df, ["team"])
    assert sequences.oversized is not None
    result_df = sequences.look_back(
        df, ["at"], make_look_back("of_team"), make_look_back("of_weight", "weight")
    )
    assert_rows(
        result_df,
        [
            (
                *row,
                get_preceding_values(*row[:2], range(6)),
                get_preceding_values(*row[:2], row[2:]),
            )
            for row in ROWS
        ],
    )
