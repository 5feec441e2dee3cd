"""Validation limits for lap data and the default seasons that jobs process."""

# Plausible value ranges, with inclusive bounds.
LAP_TIME_SECONDS = (45, 250)
AIR_TEMP_CELSIUS = (-10, 55)
TRACK_TEMP_CELSIUS = (-10, 75)
TRACK_POSITION = (1, 24)
TIRE_AGE_LAPS = (0, 80)

# Valid tire compounds in timing data.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
COMPOUNDS = (*DRY_COMPOUNDS, "INTERMEDIATE", "WET", "UNKNOWN", "TEST_UNKNOWN")

SEASONS = (2022, 2023, 2024, 2025)
TEST_SEASON = 2025
