"""Tests for quantiles, binning and correlations on worked examples and degenerate columns."""

import numpy as np

from lapwright.statistics.binning import (
    PlotSpec,
    compute_density_grids,
    compute_histograms,
)
from lapwright.statistics.quantiles import compute_box_stats, describe
from tests.support import assert_rows, column, table

SCHEMA = "x double, y double, constant double, absent double, team string"
ROWS = [
    (x, y, 0.1, None, "A")
    for x, y in [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (10.0, None), (None, 9.0)]
]


def test_box_stats_interpolate_quartiles_and_clamp_whiskers_to_box_edges(spark):
    assert_rows(
        compute_box_stats(table(spark, ROWS, SCHEMA), "x", ["team"]),
        [("A", 4, 1.75, 2.5, 4.75, 1.0, 4.75, 1)],
    )


def test_describe_across_slices_matches_numpy_and_keeps_all_null_column(
    spark, tiny_tasks
):
    values = np.random.default_rng(1).integers(0, 40, 102) / 7 + 1e6
    summary_df = describe(
        table(spark, [(value,) for value in values], SCHEMA), ["x", "absent"]
    )
    expected_stats = (
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_rows(
        summary_df,
        [("x", 102, *map(float, expected_stats)), ("absent", 0, *[None] * 7)],
    )


def test_histograms_keep_empty_bins_and_widen_range_of_constant_column(spark):
    plots = [
        PlotSpec((name,), bins, labels={"name": name})
        for name, bins in [("x", 3), ("constant", 2), ("absent", 2)]
    ]
    assert_rows(
        compute_histograms(table(spark, ROWS, SCHEMA), plots),
        [
            ("x", 0, 1.0, 4.0, 3),
            ("x", 1, 4.0, 7.0, 0),
            ("x", 2, 7.0, 10.0, 1),
            ("constant", 0, -0.4, 0.1, 0),
            ("constant", 1, 0.1, 0.6, 5),
        ],
    )


def test_value_on_bin_edge_goes_to_upper_bin_despite_rounding(spark):
    tenths_df = table(spark, [(step / 10,) for step in range(11)], SCHEMA)
    assert column(
        compute_histograms(tenths_df, [PlotSpec(("x",), 10)]), "laps", "bin_no"
    ) == [1] * 9 + [2]


def test_density_grid_range_excludes_rows_with_null_coordinates(spark):
    grid_df = compute_density_grids(
        table(spark, ROWS, SCHEMA), [PlotSpec(("x", "y"), 2)]
    )
    assert_rows(grid_df, [(0, 0, 1.0, 2.0, 1), (1, 1, 2.0, 4.0, 2)])
