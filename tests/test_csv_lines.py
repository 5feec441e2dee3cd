"""Tests for counting the fields in CSV records."""

from pyspark.sql import functions as F

from lapwright.functions.csv_lines import count_fields, split_fields
from tests.support import assert_rows, table

# Synthetic records covering every quoting style.
EXPECTED_FIELD_COUNTS = {
    None: None,
    "a": 1,
    ",": 2,
    "é,疾,": 3,
    '"a,b",c': 2,
    '"a"",b"': 1,
    'a"b,c': 2,
    '"a"b,"",': 3,
    '"a\nb",c': 2,
}


def test_count_fields_matches_split_fields(spark):
    records_df = table(
        spark, [(text,) for text in EXPECTED_FIELD_COUNTS], "record string"
    )
    record_col = F.col("record")
    counts_df = records_df.select(
        record_col, count_fields(record_col), F.array_size(split_fields(record_col))
    )
    assert_rows(
        counts_df,
        [(text, count, count) for text, count in EXPECTED_FIELD_COUNTS.items()],
    )
