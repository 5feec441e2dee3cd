"""Sort keys for stored tables and lap sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last. Strings are compared by code point."""
    return [F.asc_nulls_last(name) for name in names]


def asc_with_salted_ties(*names: str) -> list[Column]:
    """Return ``asc_nulls_last`` sort keys plus a salt, so that rows with equal keys can be spread across tasks.

    The salt is the input partition ID, which, unlike a random salt, is stable across task retries.
    """
    return [*asc_nulls_last(*names), F.spark_partition_id()]
