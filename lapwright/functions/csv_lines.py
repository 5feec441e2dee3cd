"""Column expressions for splitting and joining CSV lines whose schema isn't known in advance.

Spark's CSV reader maps all files to a single header by position and silently repairs unclosed quotes.
Each input file has its own header and must be rejected if malformed, so lines are parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote only opens a quoted field at the start of the field. Inside it, a doubled quote is an escaped quote.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields ``split_fields`` would return, without unquoting. Records with no quotes just count commas."""
    regex_field_count = F.regexp_count(
        F.concat(record, F.lit(",")), F.lit(f"{_FIELD},")
    )
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), regex_field_count).otherwise(comma_count + 1)


def join_fields(fields: Column) -> Column:
    """Join an array of fields into a CSV record, quoting where needed. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        field
    )
