from collections import Counter, defaultdict

import pytest

from lapwright.llm import queries
from lapwright.llm.mixing import assign_cyclic_weights, mix_sources, build_mixed_corpus
from tests.llm.support import WORD_PATTERN, generate_prose, table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= capped


def assert_exact_mix(input_rows, mixed_rows):
    word_counts = [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, source in input_rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in mixed_rows) == Counter(
        word_counts
    )
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_query_meets_every_target(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_exact_mix(rows, queries.source_mixing(spark, data_dir).collect())


def test_mix_is_independent_of_partitioning_with_skew_and_edge_case_rows(
    spark, settings
):
    rows = [
        (doc_id, generate_prose(doc_id, 5 + doc_id % 30), "hot" if doc_id % 3 else "Z")
        for doc_id in range(300)
    ]
    rows += [
        (300, None, "blank"),
        (301, " \t", "blank"),
        (302, "", None),
        (303, generate_prose(1, 900), None),
    ]
    rows += [
        (None, "a\xa0b c", "￮"),
        (305, generate_prose(2, 5000), "😀"),
        rows[1],
        rows[1],
    ]
    docs_df = table(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS size", "'y' AS draw"
    )

    def run_mix(num_partitions):
        weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
        return mix_sources(
            docs_df.repartition(num_partitions),
            weights_df,
            1.5,
            2,
            carry=["source", "size", "draw"],
        ).collect()

    baseline = run_mix(1)
    assert_exact_mix(rows, baseline)
    settings({"spark.lapwright.taskRows": "4"})
    assert Counter(run_mix(7)) == Counter(baseline)


def test_mixed_corpus_repeats_epochs_and_truncates_last_copy(spark):
    rows = [
        (1, " one\ttwo\n\nthree four ", "a", "x"),
        (2, "five six", "unweighted", "y"),
        (3, None, "a", "z"),
    ]
    docs_df = table(spark, rows, f"{DOCUMENT_SCHEMA}, document string")
    mixed_df = build_mixed_corpus(
        docs_df, table(spark, [("a", 1.0)], "source string, weight double"), 11 / 6, 3
    )
    assert mixed_df.columns == docs_df.columns
    assert sorted(map(tuple, mixed_df.collect())) == [
        (1, " one\ttwo\n\nthree", "a", "x"),
        rows[0],
        rows[0],
    ]


def test_empty_table(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    assert (
        mix_sources(
            docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), 1.5, 2
        ).collect()
        == []
    )
