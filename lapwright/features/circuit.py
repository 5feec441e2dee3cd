"""Features derived from circuit attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.functions.numeric import safe_ratio


def add_circuit_features(laps: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Add the circuit's relative length, corners per kilometre and DRS zones per kilometre.

    Length is normalized by the mean length over the laps in ``basis`` (``laps`` by default), so each circuit
    is weighted by its lap count.
    """
    mean_length = (laps if basis is None else basis).agg(F.avg("length_km")).scalar()
    return laps.withColumns(
        {
            "lap_length_factor": safe_ratio("length_km", mean_length),
            "corner_density": safe_ratio("corners", "length_km"),
            "drs_per_km": safe_ratio("drs_zones", "length_km"),
        }
    )
