"""Create small DataFrames from Python values. The data is sent via Arrow, so reading it starts no Python workers."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows, with the schema given as a ``StructType`` or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema))


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with a single string column."""
    return spark.createDataFrame(pa.table({column: pa.array(list(names), pa.string())}))
