import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from lapwright.llm import queries
from lapwright.llm.anchors import CONTEXT_BITS
from lapwright.llm.arrays import flatten_values
from lapwright.llm.suffix_dedup import (
    SuffixSortConfig,
    _emit_anchor_fingerprints,
    _find_duplicate_grams,
    remove_duplicate_spans,
    deduplicate_passages,
)
from lapwright.llm.suffix_runs import Run, merge_runs, suffix_record_dtype
from tests.llm.support import (
    make_documents,
    mutate_text,
    generate_prose,
    remove_spans,
    find_duplicate_spans,
    table,
)


def make_edge_case_texts():
    rng = random.Random(1)
    base_text = generate_prose(1, 300)
    shared_line = generate_prose(2, 12)
    random_text = "".join(rng.choices("abcdefgh", k=200))
    return [
        *[
            base_text,
            base_text,
            mutate_text(base_text, 1, 3),
            mutate_text(base_text, 2, 12),
            base_text[500:] + base_text[:700],
        ],
        *[
            None,
            "",
            "short",
            "short",
            "\x00" * 150,
            "\x00" * 99,
            "a" * 3000,
            "ab" * 400,
            "é" * 300,
        ],
        *[
            random_text,
            f"<{random_text[:99]}>",
            f"<{random_text[:100]}>",
            random_text[100:] + random_text[:100],
            random_text[:60],
            random_text[60:150],
        ],
        *[
            f"{generate_prose(seed, 20)} {shared_line} {generate_prose(seed % 7, 20)}"
            for seed in range(10, 70)
        ],
        *["".join(rng.choices("ab", weights=[30, 1], k=600)) for _ in range(5)],
        generate_prose(3, 30_000) + base_text,
    ]


@pytest.mark.parametrize(
    ("window", "sort"),
    [
        (100, SuffixSortConfig()),
        (100, SuffixSortConfig(block_bytes=9000, fan_in=3, crowd=2)),
        (17, SuffixSortConfig(crowd=5)),
    ],
    ids=["one level", "three levels and crowded grams", "short window"],
)
def test_span_removal_matches_brute_force(spark, window, sort):
    texts = make_edge_case_texts()
    actual = (
        remove_duplicate_spans(make_documents(spark, texts), window, sort)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, spans in zip(
        actual, texts, find_duplicate_spans(texts, window), strict=True
    ):
        assert [tuple(span) for span in row.spans] == spans
        assert (row.n_bytes, row.kept) == (
            len((text or "").encode()),
            remove_spans(text, spans),
        )


def test_query_matches_brute_force_when_a_block_spans_many_arrow_batches(
    spark, data_root, settings
):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "20k"})
    data_dir = str(data_root / "sf0.01")
    texts = [
        row.text
        for row in queries.read_corpus_table(spark, data_dir, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    expected = [
        (
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(remove_spans(text, spans)).hexdigest(),
        )
        for text, spans in zip(texts, find_duplicate_spans(texts, 100))
    ]
    actual = queries.suffix_array_dedup(spark, data_dir).orderBy("doc_id").collect()
    assert [(row.n_removed, row.n_spans, row.kept_sha256) for row in actual] == expected


def test_boilerplate_line_emits_few_fingerprints_but_is_flagged_as_hot_key():
    shared_line = generate_prose(2, 22)
    texts = [
        f"{generate_prose(seed, 20)} {shared_line} {generate_prose(-seed, 21)}"
        for seed in range(4000)
    ]
    doc_indices = np.arange(len(texts))
    fingerprints = _emit_anchor_fingerprints(
        pa.table(
            {
                "block": 0 * doc_indices,
                "doc": doc_indices,
                "draw": doc_indices,
                "text": texts,
            }
        ),
        100,
        1,
    )
    grams = flatten_values(fingerprints["marks"])[0].view(np.uint64) >> CONTEXT_BITS
    assert np.unique_counts(grams).counts.max() == 32

    def has_hot_gram(threshold):
        return (
            flatten_values(_find_duplicate_grams(fingerprints, threshold)["grams"])[0]
            % 2
        ).any()

    assert has_hot_gram(1000) and not has_hot_gram(12_000)


def make_sorted_run(strings):
    suffixes = np.array(
        [list(string.encode().ljust(16, b"\0")) for string in strings], np.uint8
    )
    return Run.sort(np.zeros(len(strings), suffix_record_dtype(16)), suffixes)


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=16), min_size=1, max_size=8),
        min_size=1,
        max_size=9,
    )
)
def test_loser_tree_merge_returns_front_coded_sorted_union(partitions):
    merged = merge_runs(
        [Run.unpack(make_sorted_run(partition).pack(), 16) for partition in partitions]
    )
    strings = sorted(
        string.encode().ljust(16, b"\0")
        for partition in partitions
        for string in partition
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *strings], strings)
    ]
    assert merged.records["shared"].tolist() == lcp_lengths
    assert merged.tails == b"".join(
        string[lcp_length:] for string, lcp_length in zip(strings, lcp_lengths)
    )


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_prose(5, 60)
    other_text = generate_prose(6, 60)
    rows = [
        (None, other_text, "x", 1, 1),
        (4, text, "x", 2, 1),
        (4, text, "x", 2, 1),
        (-9, other_text, None, 3, 1),
    ]
    docs_df = table(
        spark, rows, "doc_id long, text string, kept string, block long, `a.b` long"
    )
    result_df = remove_duplicate_spans(docs_df)
    assert result_df.columns == ["doc_id", "block", "a.b", "n_bytes", "spans", "kept"]
    expected = [(1, b""), (2, b""), (2, text.encode()), (3, other_text.encode())]
    assert sorted((row.block, row.kept) for row in result_df.collect()) == expected


def test_empty_table(spark):
    assert remove_duplicate_spans(make_documents(spark, [])).collect() == []


def test_passage_dedup_keeps_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_prose(7, 40)
    texts = [f"one è{passage}à", f"two Ĩ{passage}á end", passage, None, ""]
    docs_df = make_documents(spark, texts).selectExpr("'x' AS spans", "*")
    expected = [("x", 0, texts[0]), ("x", 1, "two  end"), ("x", 3, None), ("x", 4, "")]
    assert [
        tuple(row) for row in deduplicate_passages(docs_df).orderBy("doc_id").collect()
    ] == expected


def test_texts_are_shuffled_once(spark, data_root):
    result_df = queries.suffix_array_dedup(spark, str(data_root / "sf0.001"))
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2
