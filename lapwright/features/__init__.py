"""The 25 race, pace, tire, circuit and temperature features.

Each ``add_`` function takes a DataFrame of laps and appends columns, so it can be chained with
``DataFrame.transform``. If it depends on another feature, it reuses that column when present and computes it otherwise.
"""
