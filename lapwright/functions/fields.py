"""Parse and format the string fields of race files. Malformed values become null instead of raising an error.

Strings are validated with a regex before casting, because a failing ``try_cast`` throws and catches
an exception for every invalid value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lapwright.functions.numeric import try_cast_integer
from lapwright.schemas import BOOLEAN, DURATION_COLUMNS, INTEGER, NUMBER, TEXT

# String representations of null, true and false in exported files.
NULL_MARKERS = (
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
)
TRUE_VALUES = ("true", "1", "1.0")
FALSE_VALUES = ("false", "0", "0.0")

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_DURATION_PATTERN = r"\A(?:\d{1,12} days |-\d{1,12} days \+)\d\d:\d\d:\d\d(?:\.\d+)?\z"
_MS_PER_DAY = 86_400_000


def is_one_of(name: str, values: tuple[str, ...]) -> str:
    """Build a SQL ``IN`` predicate for a string column. The values must not need SQL escaping."""
    return f"{name} IN ({', '.join(map(repr, values))})"


def parse_text(name: str) -> Column:
    """Replace null markers with null and leave other strings unchanged."""
    return F.expr(f"IF({is_one_of(name, NULL_MARKERS)}, NULL, {name})")


def parse_boolean(name: str) -> Column:
    """Parse a boolean, ignoring case."""
    is_true, is_false = (
        is_one_of(f"lower({name})", values) for values in (TRUE_VALUES, FALSE_VALUES)
    )
    return F.expr(f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END")


def parse_number(name: str) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    text = F.col(name)
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(name: str) -> Column:
    """Parse a number with no fractional part: 3.0 becomes 3, and 3.5 becomes null."""
    text = F.col(name)
    exceeds_double_precision = (F.octet_length(text) > 15) & text.rlike(r"\A-?\d+\z")
    return F.when(exceeds_double_precision, text.try_cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), try_cast_integer(text.try_cast("double"))
    )


def parse_duration(name: str) -> Column:
    """Parse a duration such as ``0 days 01:02:03.456000`` into milliseconds, rounding down."""
    total_ms_sql = f"""CAST(part[0] AS DECIMAL(12)) * {_MS_PER_DAY} + int(part[1]) * 3600000 + int(part[2]) * 60000
        + int(part[3]) * 1000 + int(rpad(part[4], 3, '0'))"""
    # Bind the parts in a lambda to split only once and keep the generated code for a full row small enough to JIT.
    duration_sql = f"transform(array(split({name} || '.', ' days |:|[.]')), part -> try_cast({total_ms_sql} AS BIGINT))[0]"
    return F.when(F.col(name).rlike(_DURATION_PATTERN), F.expr(duration_sql))


def format_duration(name: str) -> Column:
    """Format milliseconds as ``0 days 01:02:03.456000``. Negative durations use negative days plus a positive time."""
    ms_of_day = f"pmod({name}, {_MS_PER_DAY})"
    return F.expr(
        f"""IF({name} IS NULL, NULL, format_string(
            '%d days %s%02d:%02d:%02d.%03d000',
            {name} DIV {_MS_PER_DAY} - IF({name} % {_MS_PER_DAY} < 0, 1, 0), IF({name} < 0, '+', ''),
            {ms_of_day} DIV 3600000, {ms_of_day} DIV 60000 % 60, {ms_of_day} DIV 1000 % 60, {ms_of_day} % 1000))"""
    )


_PARSERS = {
    TEXT: parse_text,
    BOOLEAN: parse_boolean,
    NUMBER: parse_number,
    INTEGER: parse_integer,
}


def parse_field(field: StructField) -> Column:
    """Parse the string column named by ``field`` into the field's data type."""
    parser = (
        parse_duration if field.name in DURATION_COLUMNS else _PARSERS[field.dataType]
    )
    return parser(field.name)


def format_field(field: StructField) -> Column:
    """Format a column for a race file. NaN and empty strings become null, which is written as an empty field."""
    if field.name in DURATION_COLUMNS:
        return format_duration(field.name)
    sql_templates = {
        BOOLEAN: "CASE `{}` WHEN true THEN 'True' WHEN false THEN 'False' END",
        NUMBER: "nanvl(`{}`, NULL)",
        TEXT: "nullif(`{}`, '')",
    }
    return F.expr(sql_templates.get(field.dataType, "`{}`").format(field.name))
