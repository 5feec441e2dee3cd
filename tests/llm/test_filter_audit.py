from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapwright.llm.decision_diagram import DecisionDiagram
from lapwright.llm.filter_audit import audit_filters
from lapwright.llm.text_filters import (
    FILTER_FLAGS,
    compute_filter_flags,
    with_manual_labels,
)
from tests.llm.support import table

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_audit(docs, filter_names):
    """Yield expected audit rows by applying every filter order to each group's (failed filters, is good) pairs."""
    for group in {group for group, *_ in docs}:
        group_docs, steps = [
            (failed, good) for doc_group, failed, good in docs if doc_group == group
        ], []
        for order in permutations(filter_names):
            kept = group_docs
            for step, name in enumerate(order, 1):
                removed, kept = [doc for doc in kept if name in doc[0]], [
                    doc for doc in kept if name not in doc[0]
                ]
                overlap = sum(name in failed for failed, _ in group_docs) - len(
                    removed
                ), sum(failed == name for failed, _ in group_docs)
                steps.append(
                    (
                        "".join(order),
                        step,
                        len(kept),
                        len(removed),
                        *overlap,
                        sum(g for _, g in removed),
                        name,
                    )
                )
        for *counts, name in steps:
            yield group, *counts, sum(
                other[3] for other in steps if other[-1] == name
            ), name


@settings(deadline=None, database=None, max_examples=30)
@given(st.integers(1, 5), st.data())
def test_swaps_visit_each_permutation_once_and_preserve_counts(num_filters, data):
    masks = st.integers(0, 2**num_filters - 1)
    count_pairs = st.tuples(st.integers(1, 3) | st.just(10**15), st.integers(0, 1))
    counts = data.draw(st.dictionaries(masks, count_pairs, min_size=1))
    diagram = DecisionDiagram(counts, num_filters)
    orders = []
    for order in diagram.every_order():
        orders.append(order)
        passing = list(counts)
        for expected_filter, (filter_index, kept, removed) in zip(
            order, diagram.all_pass_path(), strict=True
        ):
            failing, passing = [mask for mask in passing if mask >> filter_index & 1], [
                m for m in passing if not m >> filter_index & 1
            ]
            sums = [
                tuple(sum(counts[mask][i] for mask in subset) for i in (0, 1))
                for subset in (passing, failing)
            ]
            assert [filter_index, kept, removed] == [expected_filter, *sums]
    assert sorted(orders) == list(permutations(range(num_filters)))


def test_equal_subdiagrams_are_shared_and_swap_changes_only_two_levels():
    diagram = DecisionDiagram({mask: (1 + mask % 2,) for mask in range(32)}, 5)
    original_levels = list(diagram.levels)
    assert [len(level) - 1 for level in original_levels] == [1, 2, 2, 2, 2]
    diagram.swap(0)
    assert [len(level) - 1 for level in diagram.levels] == [1, 1, 2, 2, 2]
    assert all(
        current is original
        for current, original in zip(diagram.levels[2:], original_levels[2:])
    )


def test_audit_matches_brute_force(spark):
    groups = ["hot", "hot", None, "", "é"] * 18
    rows = [
        (group, n % 2 == 0, n % 3 == 0 or None, n % 7, n % 4 == 0)
        for n, group in enumerate(groups)
    ]
    rows += [("spotless", False, None, None, None)] * 2
    docs_df = table(
        spark, rows, "mask string, part boolean, kept boolean, counts int, good boolean"
    )
    failure_conditions = {"x": "part", "y": F.col("kept"), "z": F.col("counts") > 4}
    audit_df = audit_filters(
        docs_df, failure_conditions, F.col("mask"), {"good_lost": "good"}
    )
    reference_docs = [
        (group or "", "x" * x + "y" * bool(y) + "z" * ((z or 0) > 4), bool(good))
        for group, x, y, z, good in rows
    ]
    assert sorted(map(tuple, audit_df.collect())) == sorted(
        reference_audit(reference_docs, "xyz")
    )


def test_filter_flags_at_and_beyond_each_threshold(spark, settings, tiny_tasks):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})

    def make_text(num_distinct, num_words):
        return " ".join(f"w{min(n, num_distinct - 1):02d}" for n in range(num_words))

    cases = [
        *[
            (make_text(50, 50), ""),
            (make_text(49, 49), "A"),
            (make_text(65, 100), ""),
            (make_text(64, 100), "B"),
        ],
        *[
            (make_text(50, 50).replace("w", "W", 10) + "😀", ""),
            (make_text(50, 50).replace("w", "W", 10), "C"),
        ],
        *[
            ("\x0b" + make_text(50, 50).replace(" ", "\r\n"), ""),
            (make_text(50, 50).replace(" ", "\xa0", 1), "A"),
        ],
        *[
            (make_text(150_000, 150_000) + "|", "D"),
            ("a A", "AC"),
            ("É", "A"),
            (None, "A"),
            ("", "AE"),
            (" ", "A"),
        ],
        *[(make_text(50, 50), "E")] * 40,
    ]
    rows = [(doc_id, None, text) for doc_id, (text, _) in enumerate(cases)] + [
        (None, "s", ""),
        (0, "s", make_text(50, 50)),
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS words", "2 AS content", "3 AS is_copy"
    )
    labels_df = table(
        spark,
        [(0, 1, 0), (0, 0, None), (1, None, 1), (1, 0, 1), (None, 1, 1), (99, 1, 1)],
        LABEL_SCHEMA,
    )
    actual = (
        with_manual_labels(compute_filter_flags(docs_df), labels_df)
        .orderBy("source", "doc_id")
        .collect()
    )
    failed_filters = [
        "".join(letter for letter, name in zip("ABCDE", FILTER_FLAGS) if row[name])
        for row in actual
    ]
    assert failed_filters == [*(letters for _, letters in cases), "A", ""]
    assert [row[-2:] for row in (*actual[:3], actual[-2])] == [
        (True, False),
        (False, True),
        (None, None),
        (None, None),
    ]


def test_audit_handles_empty_tables_and_rejects_invalid_arguments(spark):
    flags_df = with_manual_labels(
        compute_filter_flags(table(spark, [], DOCUMENT_SCHEMA)),
        table(spark, [], LABEL_SCHEMA),
    )
    assert (
        audit_filters(
            flags_df, dict(zip("ABCDE", FILTER_FLAGS)), F.col("source")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(flags_df, dict.fromkeys("ABCDEFGHI", "is_copy"), F.col("source"))
    with pytest.raises(ValueError, match="name of another column"):
        audit_filters(flags_df, {"E": "is_copy"}, F.col("source"), {"Kept": "is_good"})
