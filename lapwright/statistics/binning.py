"""Histograms, and 2D density grids as a scalable alternative to scatter plots.

Any number of plots are computed in two passes over the data: one for the min/max bounds and one for the counts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import TOLERANCE
from lapwright.sources.literal import create_literal_df


@dataclass(frozen=True)
class Axis:
    """Equal-width bins over a column. The last bin includes its upper edge."""

    column: str
    low: float
    high: float
    bins: int

    @classmethod
    def spanning(cls, column: str, low: float, high: float, bins: int) -> "Axis":
        """Create an axis from a column's min and max. A constant column is padded by 0.5 on each side."""
        margin = 0.5 if low == high else 0.0
        return cls(column, low - margin, high + margin, bins)

    def bin_sql(self, tolerance: float = TOLERANCE) -> str:
        """Return SQL for a non-null value's bin index. Values within ``tolerance`` of an edge go to the upper bin."""
        width = (self.high - self.low) / self.bins
        offset_sql = f"try_divide({self.column} - double('{self.low!r}') + {tolerance!r}D, double('{width!r}'))"
        return f"least(floor({offset_sql}), {self.bins - 1})"


@dataclass(frozen=True)
class PlotSpec:
    """A one-column histogram or two-column grid over the rows that match ``where`` and have no null in ``columns``.

    ``labels`` become output columns that identify each plot in the result.
    """

    columns: tuple[str, ...]
    bins: int = 50
    where: str = "true"
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """The SQL predicate that selects the plot's rows."""
        return " AND ".join(
            [f"({self.where})", *(f"{name} IS NOT NULL" for name in self.columns)]
        )


def compute_axes(df: DataFrame, plots: Sequence[PlotSpec]) -> list[list[Axis]]:
    """Compute the axes of each plot. A plot with no rows gets an empty list."""
    value_exprs = [
        f"IF({plot.condition}, double({name}), NULL)"
        for plot in plots
        for name in plot.columns
    ]
    bounds = iter(
        df.selectExpr(
            *(f"array(min({value}), max({value}))" for value in value_exprs)
        ).first()
    )
    bounds_by_plot = [
        [(name, *next(bounds)) for name in plot.columns] for plot in plots
    ]
    return [
        [
            Axis.spanning(name, low, high, plot.bins)
            for name, low, high in column_bounds
            if low is not None
        ]
        for plot, column_bounds in zip(plots, bounds_by_plot)
    ]


def compute_histograms(
    df: DataFrame, plots: Sequence[PlotSpec], tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the edges and ``laps`` count of every bin of each one-column plot, including empty bins."""
    return _count_cells(df, plots, tolerance, keep_empty=True).selectExpr(
        *plots[0].labels,
        "cell AS bin_no",
        f"{_bin_edge_sql(0, 'cell')} AS bin_low",
        f"{_bin_edge_sql(0, 'cell + 1')} AS bin_high",
        "laps",
    )


def compute_density_grids(
    df: DataFrame,
    plots: Sequence[PlotSpec],
    tolerance: float = TOLERANCE,
    keep_empty: bool = False,
) -> DataFrame:
    """Return the lower edges and ``laps`` count of the cells of each two-column plot."""
    return _count_cells(df, plots, tolerance, keep_empty).selectExpr(
        *plots[0].labels,
        "cell DIV bins AS x_bin",
        "cell % bins AS y_bin",
        f"{_bin_edge_sql(0, 'cell DIV bins')} AS x_low",
        f"{_bin_edge_sql(1, 'cell % bins')} AS y_low",
        "laps",
    )


def _count_cells(
    df: DataFrame, plots: Sequence[PlotSpec], tolerance: float, keep_empty: bool
) -> DataFrame:
    """Count the rows per plot and cell, and join each plot's labels and axes. Cells are indexed in row-major order."""
    cell_exprs, metadata_rows = [], []
    for plot_no, (plot, axes) in enumerate(zip(plots, compute_axes(df, plots))):
        cell_sql = (
            f" * {plot.bins} + ".join(axis.bin_sql(tolerance) for axis in axes)
            or "NULL"
        )
        cell_exprs.append(f"bigint(IF({plot.condition}, {cell_sql}, NULL))")
        bounds = {
            "lows": [axis.low for axis in axes],
            "highs": [axis.high for axis in axes],
        }
        num_cells = plot.bins ** len(axes) if axes else 0
        metadata_rows.append(
            {
                "plot_no": plot_no,
                "bins": plot.bins,
                "size": num_cells,
                **bounds,
                **plot.labels,
            }
        )

    schema_fields = [
        "plot_no int, bins long, size int, lows array<double>, highs array<double>"
    ]
    schema_fields += [f"{name} string" for name in plots[0].labels]
    metadata_df = create_literal_df(
        df.sparkSession, metadata_rows, ", ".join(schema_fields)
    )
    binned_df = df.selectExpr(
        f"posexplode(array({', '.join(cell_exprs)})) AS (plot_no, cell)", "1L AS laps"
    )
    binned_df = binned_df.filter("cell IS NOT NULL")
    if keep_empty:
        binned_df = binned_df.union(
            metadata_df.selectExpr("plot_no", "posexplode(array_repeat(0L, size))")
        )
    return (
        binned_df.groupBy("plot_no", "cell")
        .agg(F.sum("laps").alias("laps"))
        .join(metadata_df, "plot_no")
    )


def _bin_edge_sql(axis: int, index_sql: str) -> str:
    low, high = f"lows[{axis}]", f"highs[{axis}]"
    return f"IF({index_sql} = bins, {high}, {low} + ({index_sql}) * (({high} - {low}) / bins))"
