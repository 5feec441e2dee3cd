"""Measure what each filter in a chain removes, and how the filters overlap, for every possible filter order."""

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapwright.llm.decision_diagram import DecisionDiagram

# Eight filters have 40,320 permutations, which gives about a third of a million output rows per part.
MAX_FILTERS = 8
_STEP_FIELDS = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32()}


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column | str],
    part: Column,
    loss_conditions: Mapping[str, Column | str] | None = None,
    separator: str = "",
) -> DataFrame:
    """Compute per-step document counts for every permutation of the filters, for each ``part`` of a corpus.

    ``fail_conditions`` maps each filter's name to the condition under which a document fails it. Returns one row per
    ``part``, ``filter_order`` (the names joined by ``separator``) and ``step`` (1-based), with the step's ``filter``
    and these document counts:

    - ``kept``: remaining after the step
    - ``removed``: removed by the step
    - ``redundant``: fail this filter, but were removed by an earlier step
    - ``unique_fails``: fail this filter and no other
    - one column per name in ``loss_conditions``: removed by the step and matching that condition
    - ``shapley``: removed by this filter, summed over all permutations

    The documents are scanned once and aggregated to counts per failure bitmask before the shuffle, so a part of any
    size reduces to a few rows. Each part's counts are loaded into a decision diagram, which is then reordered for
    every permutation.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows are counted separately.
    Other columns are ignored regardless of their names. Empty input gives empty output.
    """
    filter_names = list(fail_conditions)
    loss_conditions = loss_conditions or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit of all orders takes 1 to {MAX_FILTERS} filters")
    metrics = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *loss_conditions,
        "shapley",
    ]
    schema = pa.schema(
        [
            *_STEP_FIELDS.items(),
            *((name, pa.int64()) for name in metrics),
            ("filter", pa.string()),
        ]
    )
    if len({name.lower() for name in schema.names}) < len(schema):
        raise ValueError("A loss has the name of another column of the audit")

    bits = (
        F.equal_null(condition, F.lit(True)).cast("int")
        for condition in fail_conditions.values()
    )
    mask = sum(F.shiftleft(bit, position) for position, bit in enumerate(bits))
    grouped = docs.groupBy(
        F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")
    )
    counts = grouped.agg(
        F.array(F.count("*"), *map(F.count_if, loss_conditions.values())).alias(
            "counts"
        )
    )
    return counts.groupBy("part").applyInArrow(
        lambda mask_counts: _audit_part(mask_counts, filter_names, separator, schema),
        from_arrow_schema(schema),
    )


def _audit_part(
    mask_counts: pa.Table, filter_names: list[str], separator: str, schema: pa.Schema
) -> pa.Table:
    counts = dict(
        zip(
            mask_counts["mask"].to_pylist(),
            map(tuple, mask_counts["counts"].to_pylist()),
        )
    )
    diagram = DecisionDiagram(counts, len(filter_names))
    paths = {order: list(diagram.all_pass_path()) for order in diagram.every_order()}

    # A filter removes every document that fails it when run first, and only its unique failures when run last.
    removed_at, shapley = {}, Counter()
    for path in paths.values():
        for step, (filter_idx, _, (removed, *_)) in enumerate(path, 1):
            removed_at[filter_idx, step] = removed
            shapley[filter_idx] += removed

    part, rows = mask_counts["part"][0].as_py(), []
    for order, path in paths.items():
        filter_order = separator.join(filter_names[filter_idx] for filter_idx in order)
        for step, (filter_idx, (kept, *_), (removed, *loss_counts)) in enumerate(
            path, 1
        ):
            overlap = (
                removed_at[filter_idx, 1] - removed,
                removed_at[filter_idx, len(filter_names)],
            )
            rows.append(
                (
                    part,
                    filter_order,
                    step,
                    kept,
                    removed,
                    *overlap,
                    *loss_counts,
                    shapley[filter_idx],
                    filter_names[filter_idx],
                )
            )
    return pa.table(list(zip(*rows)), schema=schema)
