"""Reference implementation for testing the Spark reader: parses race files one at a time with Python's csv module."""

import csv
import io
import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow.parquet as pq

from lapwright.schemas import (
    BOOLEAN,
    CSV_HEADERS,
    DURATION_COLUMNS,
    INTEGER,
    NUMBER,
    RAW_LAPS,
)

NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
}
BOOLEANS = {
    "true": True,
    "1": True,
    "1.0": True,
    "false": False,
    "0": False,
    "0.0": False,
}
STANDARD_HEADERS = [CSV_HEADERS[name] for name in RAW_LAPS.names]
KNOWN_COMPOUNDS = {
    "SOFT",
    "MEDIUM",
    "HARD",
    "INTERMEDIATE",
    "WET",
    "UNKNOWN",
    "TEST_UNKNOWN",
    None,
}
RANGE_CHECKS = {
    "laptime_range": ("lap_time_seconds", 45, 250),
    "tireage_negative": ("tire_age", 0, math.inf),
    "tireage_implausible": ("tire_age", -math.inf, 80),
    "airtemp_range": ("air_temp", -10, 55),
    "tracktemp_range": ("track_temp", -10, 75),
    "position_range": ("track_position", 1, 24),
    "lapnumber_invalid": ("lap_number", 1, math.inf),
    "stint_invalid": ("stint", 1, math.inf),
}
INVALID_LAP_REASONS = (
    "Missing Lap Time",
    "Unrealistically Short Lap",
    "Red Flag / Extremely Long Lap",
)


def typed(text, field):
    if text is None:
        return None
    if field.name in DURATION_COLUMNS:
        parts = re.fullmatch(r"(\d+) days (\d\d):(\d\d):(\d\d)(?:\.(\d+))?", text)
        seconds = parts and sum(
            int(n) * unit for n, unit in zip(parts.groups(), (86400, 3600, 60, 1))
        )
        return parts and seconds * 1000 + int((parts[5] or "").ljust(3, "0")[:3])
    if field.dataType in (NUMBER, INTEGER):
        if not re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text
        ) or math.isinf(float(text)):
            return None
        value = float(text)
        return (
            value
            if field.dataType == NUMBER
            else int(value) if value.is_integer() else None
        )
    return BOOLEANS.get(text.lower()) if field.dataType == BOOLEAN else text


@dataclass
class ReferenceRaceFile:
    name: str
    header: list | None
    records: list

    @classmethod
    def parse(cls, name, text):
        # Append an END sentinel to detect unclosed quotes, which absorb it into the quoted field.
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(text.removeprefix("﻿") + "\nEND", newline=""))
        )
        if last_row != ["END"] or not rows or max(map(len, rows)) > len(rows[0]):
            return cls(name, None, [])
        padded_rows = [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]
        return cls(
            name,
            rows[0],
            [
                [None if text in NULL_MARKERS else text for text in row]
                for row in padded_rows
            ],
        )

    @property
    def missing(self):
        return [name for name in STANDARD_HEADERS if name not in self.header]

    @property
    def status(self):
        if self.header is None:
            return "unreadable"
        return (
            "empty"
            if not self.records
            else "missing_columns" if set(self.missing) - {"Year"} else "admitted"
        )

    def admission(self):
        stats = (
            (None, None)
            if self.header is None
            else (len(self.records), ",".join(self.missing))
        )
        return self.name, self.status, *stats

    def field(self, record, header):
        return record[self.header.index(header)] if header in self.header else None

    def lap(self, record):
        return tuple(
            typed(self.field(record, header), field)
            for header, field in zip(STANDARD_HEADERS, RAW_LAPS)
        )

    def flags(self, record):
        return typed(self.field(record, "ValidLap"), RAW_LAPS["rainfall"]), self.field(
            record, "ExclusionReason"
        )

    def others(self, record, known_headers):
        known_indices = {
            self.header.index(header)
            for header in known_headers
            if header in self.header
        }
        return tuple(
            text for index, text in enumerate(record) if index not in known_indices
        )

    def extras(self, record):
        """Return the headers and values of the record's non-null extra columns."""
        extra_headers = set(self.header) - {
            *STANDARD_HEADERS,
            "ValidLap",
            "ExclusionReason",
        }
        headers = sorted(
            header for header in extra_headers if self.field(record, header) is not None
        )
        return tuple(headers), tuple(self.field(record, header) for header in headers)

    def cleaned(self, with_extras=False):
        """Yield each deduplicated, cleaned row with the exclusion reason assigned during cleaning, or None."""
        distinct_rows = set()
        for record in self.records:
            is_valid, reason = self.flags(record)
            other_values = self.others(
                record, [*STANDARD_HEADERS, "ValidLap", "ExclusionReason"]
            )
            lap = self.lap(record) + (self.extras(record) if with_extras else ())
            distinct_rows.add(
                (
                    lap,
                    is_valid if "ValidLap" in self.header else True,
                    reason or "",
                    other_values,
                )
            )
        for lap, is_valid, reason, _ in distinct_rows:
            lap_time = lap[RAW_LAPS.names.index("lap_time_seconds")]
            new_reason = (
                INVALID_LAP_REASONS[0]
                if lap_time is None
                else (
                    INVALID_LAP_REASONS[1]
                    if lap_time < 45
                    else INVALID_LAP_REASONS[2] if lap_time > 250 else None
                )
            )
            yield (
                ((*lap, False, new_reason), new_reason)
                if is_valid and new_reason
                else ((*lap, is_valid, reason), None)
            )

    def report(self):
        reason_counts = Counter(reason for _, reason in self.cleaned())
        rows_read = len(self.records)
        return (
            self.name,
            rows_read,
            rows_read - reason_counts.total(),
            *(reason_counts[r] for r in INVALID_LAP_REASONS),
            rows_read - reason_counts[None],
            reason_counts[None],
        )

    def issues(self):
        counts = {
            ("file_readable", ""): self.header is None,
            ("has_data", ""): self.status == "empty",
        }
        if self.records:
            counts.update(self._lap_issues())
        warning_checks = ("laptime_missing", "consecutive_laps")
        return [
            (
                self.name.removesuffix(".csv"),
                check,
                driver,
                "WARNING" if check in warning_checks else "ERROR",
                int(count),
            )
            for (check, driver), count in counts.items()
            if count
        ]

    def items(self):
        laps = [dict(zip(RAW_LAPS.names, self.lap(record))) for record in self.records]
        invalid_compounds = {lap["compound"] for lap in laps} - KNOWN_COMPOUNDS
        issue_items = [
            ("columns_exist", header, None, None, 1)
            for header in (self.missing if laps else [])
        ]
        issue_items += [
            ("compound_valid", compound, None, None, 1)
            for compound in invalid_compounds
        ]
        for driver in {lap["driver"] for lap in laps} - {None}:
            lap_numbers = sorted(
                {lap["lap_number"] for lap in laps if lap["driver"] == driver} - {None}
            )
            issue_items += [
                ("consecutive_laps", driver, a + 1, b - 1, b - a - 1)
                for a, b in pairwise(lap_numbers)
                if b - a > 1
            ]
        return [(self.name.removesuffix(".csv"), *item) for item in issue_items]

    def _lap_issues(self):
        laps = [dict(zip(RAW_LAPS.names, self.lap(record))) for record in self.records]
        lap_keys = {(lap["driver"], lap["lap_number"]) for lap in laps}
        rainfall_values = [self.field(record, "Rainfall") for record in self.records]
        counts = {
            "columns_exist": len(self.missing),
            "duplicate_rows": len(laps)
            - len(
                {(self.lap(r), self.others(r, STANDARD_HEADERS)) for r in self.records}
            ),
            "duplicate_driver_lap": {"Driver", "LapNumber"} <= set(self.header)
            and len(laps) - len(lap_keys),
            "laptime_missing": "LapTime_Seconds" in self.header
            and [x["lap_time_seconds"] for x in laps].count(None),
            "compound_valid": len({lap["compound"] for lap in laps} - KNOWN_COMPOUNDS),
            "rainfall_invalid": sum(
                text is not None and text.lower() not in BOOLEANS
                for text in rainfall_values
            ),
        }
        for check, (name, low, high) in RANGE_CHECKS.items():
            counts[check] = sum(
                lap[name] is not None and not low <= lap[name] <= high for lap in laps
            )
        yield from (((check, ""), count) for check, count in counts.items())
        for driver in {
            driver
            for driver, lap_number in lap_keys
            if driver is not None and lap_number is not None
        }:
            lap_numbers = [
                lap_number
                for lap_driver, lap_number in lap_keys
                if lap_driver == driver and lap_number is not None
            ]
            yield ("consecutive_laps", driver), max(lap_numbers) - min(
                lap_numbers
            ) + 1 - len(lap_numbers)


def load_reference_files(data_dir):
    """Parse the top-level .csv files stored in a data directory's race_files table."""
    file_rows = pq.read_table(f"{data_dir}/race_files.parquet").to_pylist()
    csv_files = [
        row
        for row in file_rows
        if row["file_name"].endswith(".csv") and "/" not in row["file_name"]
    ]
    return [
        ReferenceRaceFile.parse(row["file_name"], row["file_text"]) for row in csv_files
    ]
