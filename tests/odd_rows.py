"""Edge-case rows for the source tables. All data, including the malformed files, is synthetic."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from lapwright.schemas import CSV_HEADERS, RAW_LAPS, SOURCE_TABLES

NAN = float("nan")
HEADER = ",".join(CSV_HEADERS[name] for name in RAW_LAPS.names)
NOON = datetime(2024, 5, 5, 12, tzinfo=timezone.utc)

LAP_VALUES = {
    "race_id": ["X-ÅLP24", "x-ålp24", "X/1=a%41 *", "007"],
    "race_year": [2023, 2024, 2025, 2025, 2026, None],
    "race_name": [
        'Cup, "the" big',
        " padded ",
        "two\nlines\r\nmore\r",
        "",
        "nan",
        "back\\",
        None,
    ],
    "circuit": [
        "Velmorath",
        "Velmorath",
        "Kardunel",
        "velmorath ",
        "Murravesk",
        "Pellastrine",
        "",
        None,
    ],
    "driver": ["AAA", "AAA", "BBB", "\U0001f3ce", "￮", "", None],
    "team": ["Works", "nan", None],
    "lap_number": [*range(-1, 14), 62, 63, 64, 66, 130, -70, None],
    "track_position": [1, 2, 3, 24, 25, 0, None],
    "lap_time_seconds": [
        45.0,
        250.0,
        44.999,
        250.001,
        None,
        NAN,
        *(88 + step / 4 for step in range(24)),
    ],
    "compound": ["SOFT", "SOFT", "HARD", "soft", "", "nan", None],
    "tire_age": [1.0, 2.0, 3.0, 3.0, 4.5, 20.0, 80.0, 81.0, 0.0, -1.0, None, NAN],
    "stint": [1, 1, 1, 2, 0, None],
    "pit_out_ms": [None, None, 0, 3_723_456, 90_000_001, -1],
    "pit_in_ms": [None, 1_000, -86_400_000],
    "air_temp": [20.0, 21.0, 30.0, 30.1, -10.0, 55.1, None, NAN],
    "track_temp": [24.9, 25.0, 40.0, 40.1, 75.0, -10.1, None, NAN],
    "rainfall": [True, False, None],
}
MESSAGE_VALUES = {
    "session_id": [2, 3, 4, 5, 6, 99],
    "session_time_ms": [
        None,
        -90_000,
        -1,
        0,
        59_999,
        60_000,
        90_000,
        90_001,
        120_000,
        150_000,
        900_000,
        10**12,
    ],
    "driver": ["AAA", "AAA", "", None],
    "team": ["Works", " NA", None],
    "lap_number": [1.0, 2.0, 2.5, 3.0, 4.0, 5.0, 7.0, 1e30, None, NAN],
    "track_position": [1.0, 1.5, None, NAN],
    "lap_time_ms": [
        None,
        44_999,
        45_000,
        250_000,
        250_001,
        *range(88_000, 92_000, 500),
    ],
    "compound": ["SOFT", "", None],
    "tyre_life": [1.0, 2.0, 3.0, 20.0, None, NAN],
    "stint": [1.0, 1.0, 1.0, 1.5, None, NAN],
    "pit_out_ms": [None, 5],
    "pit_in_ms": [None],
    "received_at": [
        NOON + timedelta(seconds=offset) for offset in (-0.000001, 0, 599, 600, 300_000)
    ],
}
SAMPLE_VALUES = {
    "session_id": [2, 4, 6, 77],
    "session_time_ms": [None, -60_001, 60_000, 120_000, 180_000, 180_001, 2_000_000],
    "air_temp": [18.0, 19.0, 20.0, None, NAN],
    "track_temp": [30.0, 41.0, None, NAN],
    "rainfall": [True, False, None],
    "received_at": [NOON],
}
CALENDAR = [
    (1, "X", 2024, 1, "Called off", "Ÿx"),
    (2, "X", 2024, 2, 'First, "real"', "Ÿx"),
    (3, "X", 2024, 2, "Same id", "ÿx"),
    (4, "X", 2025, 1, "", "Velmorath"),
    (5, "X", 2023, 1, None, " a/b"),
    (6, "X", 2021, 1, "Too early", "Velmorath"),
    (7, "X", 2025, 2, "After the race", "Velmorath"),
]


def make_csv_record(
    race="F-ALP24",
    driver="AAA",
    lap="1",
    time="90.0",
    name="Cup",
    pit="",
    rain="False",
    year="2024",
):
    """Build one race CSV record matching the standard header."""
    return f"{race},{year},{name},Velmorath,{driver},Works,{lap},1.0,{time},SOFT,{lap},1,{pit},,20,30,{rain}"


def make_race_file(*lines, header=HEADER, end="\n"):
    """Build the contents of a race CSV file from a header and data lines."""
    return end.join([header, *lines]) + end


SIX_LAP_FILE = make_race_file(
    *(make_csv_record(lap=n, time=90 + n * n) for n in range(1, 7))
)
EDGE_CASE_FILES = {
    "F-ALP24.csv": SIX_LAP_FILE,
    "F-ALP24 copy+%41.csv": SIX_LAP_FILE,
    "_hidden23.csv": "﻿"
    + make_race_file(
        make_csv_record(race="F-HID23"),
        make_csv_record(race="F-HID23", lap="4"),
        end="\r\n",
    ),
    "at 12:30.csv": make_race_file(make_csv_record(race="")),
    "é[1]*.csv": make_race_file(
        make_csv_record(race="X-ÅLP24"),
        HEADER,
        " ",
        make_csv_record(race="X-ÅLP24", lap="2")[:40],
    ),
    "zero.csv": "",
    "mark.csv": "﻿",
    "blank.csv": "\n\r\n",
    "header.csv": "\n\n" + HEADER,
    "note.csv": "No export today\nSorry",
    "wide.csv": make_race_file(make_csv_record() + ","),
    "cut.csv": make_race_file(make_csv_record()) + 'F-CUT24,2024,"Cu',
    "open.csv": make_race_file(
        make_csv_record(name='"Cup'), make_csv_record(name='a""b'), make_csv_record()
    ),
    "breaks.csv": make_race_file(
        make_csv_record(race="F-BRK24", name='"one\n\ntwo, ""2""\r\nthree"'),
        make_csv_record(race="F-BRK24", lap="2", name='5" wheels'),
        make_csv_record(race="F-BRK24", lap="3", name='"a"b"c', driver='"\n"'),
        end="\r\n",
    ),
    "types.csv": make_race_file(
        *(
            make_csv_record(race="F-TYP24", time=time)
            for time in ("90", " 9e1 ", "+90.", ".5", "1e999", "inf", "90d", "1:32.4")
        ),
        *(
            make_csv_record(race="F-TYP24", lap=lap)
            for lap in ("7", "7.0", "3.5", "#N/A", '"nan"', "1e1")
        ),
        *(
            make_csv_record(race="F-TYP24", pit=pit)
            for pit in ("0 days 01:02:03.4569", "2 days 00:00:01", "01:02:03", "NaT")
        ),
        *(
            make_csv_record(race="F-TYP24", rain=rain)
            for rain in ("TRUE", "1.0", "0", "yes", "2", "None")
        ),
        make_csv_record(race="F-TYP24", year=""),
    ),
    "flags22.csv": make_race_file(
        make_csv_record(race="F-FLG22") + ",True,,x,9",
        make_csv_record(race="F-FLG22") + ",true,nan,x,9",
        make_csv_record(race="F-FLG22") + ",True,,x,9.0",
        make_csv_record(race="F-FLG22", lap="2") + ",False,Struck",
        make_csv_record(race="F-FLG22", lap="3", time="") + ",,",
        make_csv_record(race="F-FLG22", lap="4", time="") + ",1,Noted",
        header=HEADER + ",ValidLap,ExclusionReason,Exporter,Stint",
    ),
    "extras.csv": make_race_file(
        make_csv_record(race="F-EXT24") + ', 007 ,"a,""b""\nc",x,later,',
        make_csv_record(race="F-EXT24") + ",7,NA,,later,y",
        make_csv_record(race="F-EXT24") + ",7,NA,,other,y",
        make_csv_record(race="F-EXT24", lap="2"),
        header=HEADER + ',note,Note,"odd, ""name""",note,',
    ),
    "lists.csv": make_race_file(
        *(
            make_csv_record(race="F-LST24", lap=2 * n + 1).replace(
                "SOFT", f"MIX{n % 12}"
            )
            for n in range(15)
        ),
        *(
            make_csv_record(race="F-LST24", driver="BBB", lap=n)
            for n in (1, 2_000_000_002)
        ),
    ),
    "few.csv": "LapNumber,RaceID\n1,F-FEW24\n1,F-FEW24\n0,F-FEW24\n",
    "UPPER.CSV": SIX_LAP_FILE,
    "year=2020/F-OLD20.csv": SIX_LAP_FILE,
    "folder.csv/inner.csv": SIX_LAP_FILE,
}


def make_random_rows(values_by_column, count, seed=7):
    """Generate random rows from each column's candidate values, duplicating every tenth row."""
    choose = random.Random(seed).choice
    rows = [
        {name: choose(candidates) for name, candidates in values_by_column.items()}
        for _ in range(count)
    ]
    return rows + rows[::10]


def make_random_samples(count):
    """Generate weather samples with many duplicate and null session times."""
    return [
        {"sample_id": -i - 1, **row}
        for i, row in enumerate(make_random_rows(SAMPLE_VALUES, count))
    ]


def write_tables_with_edge_cases(source_dir, target_dir):
    """Copy the source tables to the target directory, adding edge-case rows and randomizing row order."""
    edge_case_rows = {
        "raw_laps": make_random_rows(LAP_VALUES, 900),
        "session_laps": make_random_rows(MESSAGE_VALUES, 600),
        "weather_samples": make_random_samples(36),
        "race_calendar": [
            dict(zip(SOURCE_TABLES["race_calendar"].names, row)) for row in CALENDAR
        ],
        "race_files": [
            {"file_name": name, "file_text": text}
            for name, text in EDGE_CASE_FILES.items()
        ],
    }
    for name in SOURCE_TABLES:
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), source_table.schema
        )
        combined = pa.concat_tables([source_table, edge_case_table])
        shuffled = combined.take(
            random.Random(1).sample(range(len(combined)), len(combined))
        )
        pq.write_table(shuffled, target_dir / f"{name}.parquet")
