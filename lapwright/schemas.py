"""Schemas for the source tables and each stage of the lap pipeline."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = LongType()
NUMBER = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the base schemas, then append the given columns as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset_schema(source_schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([source_schema[name] for name in names])


RACE_CALENDAR = schema(
    session_id=INTEGER,
    series=TEXT,
    race_year=INTEGER,
    round_number=INTEGER,
    event_name=TEXT,
    venue=TEXT,
)
LOCATION_CODES = schema(venue=TEXT, race_code=TEXT)
RACE_FILES = schema(file_name=TEXT, file_text=TEXT)
SESSION_LAPS = schema(
    session_id=INTEGER,
    session_time_ms=INTEGER,
    driver=TEXT,
    team=TEXT,
    lap_number=NUMBER,
    track_position=NUMBER,
    lap_time_ms=INTEGER,
    compound=TEXT,
    tyre_life=NUMBER,
    stint=NUMBER,
    pit_out_ms=INTEGER,
    pit_in_ms=INTEGER,
    received_at=TIMESTAMP,
)
WEATHER = schema(air_temp=NUMBER, track_temp=NUMBER, rainfall=BOOLEAN)
WEATHER_SAMPLES = schema(
    schema(sample_id=INTEGER, session_id=INTEGER, session_time_ms=INTEGER),
    WEATHER,
    received_at=TIMESTAMP,
)
CIRCUIT_ATTRIBUTES = schema(
    length_km=NUMBER,
    corners=INTEGER,
    drs_zones=INTEGER,
    direction=TEXT,
    high_speed_circuit=TEXT,
    surface_abrasion=TEXT,
)
CIRCUITS = schema(schema(line_no=INTEGER, circuit=TEXT), CIRCUIT_ATTRIBUTES)

RAW_LAPS = schema(
    schema(
        race_id=TEXT,
        race_year=INTEGER,
        race_name=TEXT,
        circuit=TEXT,
        driver=TEXT,
        team=TEXT,
        lap_number=INTEGER,
        track_position=INTEGER,
        lap_time_seconds=NUMBER,
        compound=TEXT,
        tire_age=NUMBER,
        stint=INTEGER,
        pit_out_ms=INTEGER,
        pit_in_ms=INTEGER,
    ),
    WEATHER,
)
LAP_FLAGS = schema(valid_lap=BOOLEAN, exclusion_reason=TEXT)
MASTER_LAPS = schema(RAW_LAPS, LAP_FLAGS)
ENRICHED_LAPS = schema(MASTER_LAPS, CIRCUIT_ATTRIBUTES)

RACE_FEATURES = schema(
    total_race_laps=INTEGER,
    race_progress=NUMBER,
    remaining_laps=INTEGER,
    is_final_10_laps=BOOLEAN,
    race_half=TEXT,
)
PACE_FEATURES = schema(
    prev_lap_time=NUMBER,
    prev_lap_time_2=NUMBER,
    rolling_mean_3=NUMBER,
    rolling_mean_5=NUMBER,
    rolling_std_5=NUMBER,
    lap_delta=NUMBER,
    pace_trend=NUMBER,
)
TIRE_LIFE_FEATURES = schema(
    avg_compound_life=NUMBER,
    tire_life_percentage=NUMBER,
    is_fresh_tire=BOOLEAN,
    is_old_tire=BOOLEAN,
    is_long_stint=BOOLEAN,
)
TIRE_WEAR_FEATURES = schema(degradation_rate=NUMBER)
CIRCUIT_FEATURES = schema(
    lap_length_factor=NUMBER, corner_density=NUMBER, drs_per_km=NUMBER
)
TEMPERATURE_FEATURES = schema(
    temp_difference=NUMBER, is_hot_track=BOOLEAN, is_hot_air=BOOLEAN, temp_category=TEXT
)
FEATURES = schema(
    RACE_FEATURES,
    PACE_FEATURES,
    TIRE_LIFE_FEATURES,
    TIRE_WEAR_FEATURES,
    CIRCUIT_FEATURES,
    TEMPERATURE_FEATURES,
)
FEATURED_LAPS = schema(ENRICHED_LAPS, FEATURES)

SOURCE_TABLES = {
    "raw_laps": RAW_LAPS,
    "race_files": RACE_FILES,
    "session_laps": SESSION_LAPS,
    "weather_samples": WEATHER_SAMPLES,
    "race_calendar": RACE_CALENDAR,
    "location_codes": LOCATION_CODES,
    "circuits": CIRCUITS,
}

LAP_TIME = "lap_time_seconds"
LAP_KEY = ("race_id", "driver", "lap_number")
DURATION_COLUMNS = ("pit_out_ms", "pit_in_ms")

# Maps each column name to its CSV header.
CSV_HEADERS = {
    "race_id": "RaceID",
    "race_year": "Year",
    "race_name": "RaceName",
    "circuit": "Circuit",
    "driver": "Driver",
    "team": "Team",
    "lap_number": "LapNumber",
    "track_position": "Position",
    "lap_time_seconds": "LapTime_Seconds",
    "compound": "Compound",
    "tire_age": "TireAge",
    "stint": "Stint",
    "pit_out_ms": "PitOutTime",
    "pit_in_ms": "PitInTime",
    "air_temp": "AirTemp",
    "track_temp": "TrackTemp",
    "rainfall": "Rainfall",
    "valid_lap": "ValidLap",
    "exclusion_reason": "ExclusionReason",
    "length_km": "Length_km",
    "corners": "Corners",
    "drs_zones": "DRS_Zones",
    "direction": "Direction",
    "high_speed_circuit": "HighSpeedCircuit",
    "surface_abrasion": "SurfaceAbrasion",
    "total_race_laps": "TotalRaceLaps",
    "race_progress": "RaceProgress",
    "remaining_laps": "RemainingLaps",
    "is_final_10_laps": "IsFinal10Laps",
    "race_half": "RaceHalf",
    "prev_lap_time": "PrevLapTime",
    "prev_lap_time_2": "PrevLapTime2",
    "rolling_mean_3": "RollingMean3",
    "rolling_mean_5": "RollingMean5",
    "rolling_std_5": "RollingStd5",
    "lap_delta": "LapDelta",
    "pace_trend": "PaceTrend",
    "avg_compound_life": "AvgCompoundLife",
    "tire_life_percentage": "TireLifePercentage",
    "is_fresh_tire": "IsFreshTire",
    "is_old_tire": "IsOldTire",
    "is_long_stint": "IsLongStint",
    "degradation_rate": "DegradationRate",
    "lap_length_factor": "LapLengthFactor",
    "corner_density": "CornerDensity",
    "drs_per_km": "DRS_per_km",
    "temp_difference": "TempDifference",
    "is_hot_track": "IsHotTrack",
    "is_hot_air": "IsHotAir",
    "temp_category": "TempCategory",
}
