"""1D and 2D histogram specs for the exploratory reports, covering either all laps or valid laps only."""

from lapwright.schemas import LAP_TIME
from lapwright.statistics.binning import PlotSpec

_POPULATION_FILTERS = {"all": "true", "valid": "valid_lap"}


def _histogram(population: str, column: str, bins: int) -> PlotSpec:
    return PlotSpec(
        (column,),
        bins,
        _POPULATION_FILTERS[population],
        {"population": population, "column_name": column},
    )


def _histogram_2d(population: str, x: str, y: str) -> PlotSpec:
    return PlotSpec(
        (x, y),
        50,
        _POPULATION_FILTERS[population],
        {"population": population, "x_column": x, "y_column": y},
    )


OVERVIEW_HISTOGRAMS = (
    _histogram("all", "stint", 10),
    _histogram("all", "tire_age", 30),
    _histogram("all", "air_temp", 10),
    _histogram("all", "track_temp", 10),
)
TIRE_HISTOGRAMS = (_histogram("valid", "tire_age", 40),)
LAP_TIME_HISTOGRAMS = (_histogram("valid", LAP_TIME, 50),)
ALL_HISTOGRAMS = OVERVIEW_HISTOGRAMS + TIRE_HISTOGRAMS + LAP_TIME_HISTOGRAMS

LAP_TIME_HISTOGRAMS_2D = (
    _histogram_2d("all", "tire_age", LAP_TIME),
    _histogram_2d("all", "track_temp", LAP_TIME),
)
TIRE_HISTOGRAMS_2D = (
    _histogram_2d("valid", "track_temp", "tire_age"),
    _histogram_2d("valid", "air_temp", LAP_TIME),
)
TRACK_HISTOGRAMS_2D = (_histogram_2d("valid", "track_temp", LAP_TIME),)
ALL_HISTOGRAMS_2D = LAP_TIME_HISTOGRAMS_2D + TIRE_HISTOGRAMS_2D + TRACK_HISTOGRAMS_2D
