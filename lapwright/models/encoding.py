"""Categorical encoding: label codes for statistics, and one-hot slots for the models.

Both mappings are lookup tables built by Spark and applied with joins, so they scale to high-cardinality columns.
Low-cardinality predictors use an inline map instead, since each join allocates a hash table of at least one memory page.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.models.dataset import CATEGORICAL
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_ranks
from lapwright.session import run_concurrently
from lapwright.sources.literal import create_literal_df
from lapwright.sources.scratch import (
    UNCOMPRESSED_PARQUET_OPTIONS,
    is_broadcast,
    scratch_path,
    stage,
    stage_lookup,
)

NULL_LABEL = "nan"
NUMERIC_FEATURES_COLUMN = "_numbers"
_MAX_INLINE_SLOTS = 16


@dataclass(frozen=True)
class Encoding:
    """A model's feature encoding: ``numeric`` columns plus the slot table from ``build_one_hot_slots``.

    The table is stored in ``folder``, partitioned by predictor. The driver holds only each partition's row count.
    A narrowed encoding outputs a subset of the full encoding's input ``columns`` and does not join the partitions
    of ``skipped`` predictors.
    """

    spark: SparkSession
    folder: str
    numeric: tuple[str, ...]
    slot_counts: Mapping[str, int]
    columns: tuple[int, ...] = ()
    skipped: frozenset[str] = frozenset()

    @classmethod
    def learn(
        cls,
        laps: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str] = CATEGORICAL,
    ) -> "Encoding":
        """Fit an encoding by assigning a one-hot slot to each category in ``laps``."""
        spark = laps.sparkSession
        path = scratch_path(spark, "slots")
        _write_slots(build_one_hot_slots(laps, categorical), path)
        counts = dict(_read_slots(spark, path).groupBy("column_name").count().collect())
        return cls(
            spark,
            path,
            tuple(numeric),
            {name: counts[name] for name in categorical if name in counts},
        )

    def save(self, path: str) -> None:
        """Copy the slot table to a new directory."""
        _write_slots(_read_slots(self.spark, self.folder), path)

    def narrowed_to(self, column_indices: Sequence[int]) -> "Encoding":
        """Return an encoding whose ``inputs`` are restricted to ``column_indices``, which must be ascending."""
        unused = {
            name
            for index, name in enumerate([*self.numeric, *self.slot_counts])
            if index not in column_indices
        }
        numeric = tuple(name for name in self.numeric if name not in unused)
        return replace(
            self,
            numeric=numeric,
            columns=tuple(column_indices),
            skipped=frozenset(unused),
        )

    def encode(self, laps: DataFrame) -> DataFrame:
        """Add the ``code_names`` columns, each holding the slot index within its predictor.

        Null and unseen values map to the predictor's slot count. Each high-cardinality predictor is joined
        separately, and its lookup is broadcast only if it is within Spark's broadcast threshold. Otherwise the laps
        are staged first, because hot key detection scans them again. Numeric inputs pass through the joins as a
        single array, ``NUMERIC_FEATURES_COLUMN``, which is cheaper to copy than many columns.
        """
        laps = laps.withColumn(NUMERIC_FEATURES_COLUMN, F.array(*self.numeric_inputs()))
        code_exprs = {}
        offsets = accumulate(self.slot_counts.values(), initial=0)
        predictors = [
            (*item, offset)
            for item, offset in zip(self.slot_counts.items(), offsets)
            if item[0] not in self.skipped
        ]
        inline_exprs = _build_inline_code_exprs(
            _read_slots(self.spark, self.folder),
            {name: count for name, count, _ in predictors},
        )
        for (name, count, offset), code_name in zip(predictors, self.code_names()):
            if name not in inline_exprs:
                lookup_df = self.spark.read.schema("label string, code long").parquet(
                    f"{self.folder}/column_name={name}"
                )
                input_df = (
                    laps if laps.isStreaming or is_broadcast(lookup_df) else stage(laps)
                )
                keyed_df = input_df.withColumn("_label", F.col(name).cast("string"))
                laps = salted_join(
                    keyed_df,
                    lookup_df.toDF("_label", code_name),
                    ["_label"],
                    [NUMERIC_FEATURES_COLUMN],
                    "left",
                ).drop("_label")
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            slot = inline_exprs.get(name, F.col(code_name))
            code_exprs[code_name] = F.coalesce(slot - offset, F.lit(count)).alias(
                code_name, metadata=nominal_metadata
            )
        return laps.select(
            *(name for name in laps.columns if name not in code_exprs),
            *code_exprs.values(),
        )

    def code_names(self) -> list[str]:
        """Return the names of the code columns added by ``encode``."""
        return [f"_{name}" for name in self.slot_counts if name not in self.skipped]

    def numeric_inputs(self) -> list[Column]:
        """Return the numeric columns cast to double. Booleans become 0 or 1."""
        return [F.col(name).cast("double") for name in self.numeric]

    def inputs(self) -> Column:
        """Return the feature array of an encoded lap: numeric inputs followed by category codes."""
        return F.concat(
            NUMERIC_FEATURES_COLUMN, F.array(*self.code_names()).cast("array<double>")
        ).alias("inputs")

    def input_names(self) -> DataFrame:
        """Return the ``feature`` name of each numeric input and slot, keyed by input ``column`` and ``slot`` index."""
        numeric_rows = [
            {"column": index, "slot": 0, "feature": name}
            for index, name in enumerate(self.numeric)
        ]
        predictor_index = (
            F.array_position(
                F.lit([*self.slot_counts]).cast("array<string>"), F.col("column_name")
            )
            - 1
        )
        offset = F.lit([*accumulate(self.slot_counts.values(), initial=0)])[
            predictor_index.cast("int")
        ]
        feature_name = F.concat_ws("=", "column_name", "label")
        slots = _read_slots(self.spark, self.folder).select(
            predictor_index + len(numeric_rows), F.col("code") - offset, feature_name
        )
        return create_literal_df(
            self.spark, numeric_rows, "column long, slot long, feature string"
        ).union(slots)


@dataclass(frozen=True)
class TrainingSet:
    """Materialized training rows with no missing numeric inputs, their encoding, and the target column name."""

    rows: DataFrame
    encoding: Encoding
    target: str


def build_label_codes(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's labels zero-based codes in code point order, with lap counts. Null is labeled "nan"."""
    labels = (
        laps.select(*columns)
        .fillna(NULL_LABEL)
        .unpivot([], None, "column_name", "label")
    )
    counts = labels.groupBy("column_name", "label").agg(F.count("*").alias("laps"))
    ranked_df = with_ranks(counts, ["column_name"], place=["label"])
    return ranked_df.selectExpr("column_name", "label", "place - 1 AS code", "laps")


def with_label_codes(laps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace string columns with their codes from ``build_label_codes``."""
    codes = stage(build_label_codes(laps.select(*columns).distinct(), columns))
    laps = _join_codes(
        laps, codes, {name: F.coalesce(name, F.lit(NULL_LABEL)) for name in columns}
    )
    return laps.withColumns({name: F.col(f"_{name}") for name in columns}).drop(
        *(f"_{n}" for n in columns)
    )


def build_one_hot_slots(
    laps: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Return one slot per column and non-null value, with a zero-based ``code`` ordered by column, then value."""
    exploded_values = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in columns))
    )
    labels = (
        laps.select(*columns)
        .distinct()
        .select(exploded_values.alias("column_no", "label"))
        .dropna()
        .distinct()
    )
    return with_ranks(labels, [], place=["column_no", "label"]).select(
        F.lit(list(columns))[F.col("column_no")].alias("column_name"),
        "label",
        (F.col("place") - 1).alias("code"),
    )


def with_one_hot_slots(
    laps: DataFrame, slots: DataFrame, columns: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Add ``slot_count`` and ``hot_slots``, each lap's ascending one-hot indices. Null and unseen values set no slot."""
    slots = stage(slots)
    counts = dict(slots.groupBy("column_name").count().collect())
    inline_exprs = _build_inline_code_exprs(slots, counts)
    join_keys = {
        name: F.col(name).cast("string") for name in columns if name not in inline_exprs
    }
    return (_join_codes(laps, slots, join_keys) if join_keys else laps).select(
        *laps.columns,
        F.lit(sum(counts.values())).cast("long").alias("slot_count"),
        F.array_compact(
            F.array(*(inline_exprs.get(name, f"_{name}") for name in columns))
        ).alias("hot_slots"),
    )


def _build_inline_code_exprs(
    slots: DataFrame, counts: Mapping[str, int]
) -> dict[str, Column]:
    """Build a value-to-code map lookup for each low-cardinality predictor. Unmapped values evaluate to null."""
    map_entries = {
        name: [] for name, count in counts.items() if count <= _MAX_INLINE_SLOTS
    }
    inline_slots = slots.filter(F.col("column_name").isin(list(map_entries)))
    # Collect labels as binary so that they round-trip unchanged even if they aren't valid UTF-8.
    for name, label, code in inline_slots.select(
        "column_name", F.col("label").cast("binary"), "code"
    ).collect():
        map_entries[name] += [F.lit(label).cast("string"), F.lit(code).cast("long")]
    return {
        name: F.try_element_at(F.create_map(*entries), F.col(name).cast("string"))
        for name, entries in map_entries.items()
    }


def _write_slots(slots: DataFrame, path: str) -> None:
    slots.write.options(**UNCOMPRESSED_PARQUET_OPTIONS).partitionBy(
        "column_name"
    ).parquet(path)


def _read_slots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("label string, code long, column_name string").parquet(
        path
    )


def _join_codes(
    laps: DataFrame, codes: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Join a separate lookup per column, so that one too large to broadcast doesn't force a shuffle for the others."""
    codes_per_column = (
        codes.filter(F.col("column_name") == name).select("label", "code")
        for name in join_keys
    )
    lookups = run_concurrently(
        laps.sparkSession,
        *(partial(stage_lookup, column_codes) for column_codes in codes_per_column),
    )
    for (name, join_key), lookup_df in zip(join_keys.items(), lookups):
        laps = laps.join(
            lookup_df.toDF("_label", f"_{name}"), join_key == F.col("_label"), "left"
        ).drop("_label")
    return laps
