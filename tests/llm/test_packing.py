import math
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapwright.llm import queries
from lapwright.llm.packing import pack_pieces, build_training_sequences
from lapwright.llm.packing_plan import group_lengths_linearly, plan_layouts
from lapwright.llm.tokens import (
    TOKEN_DTYPE,
    _CachedWordEncoder,
    tokenize_and_chunk,
    tokenizer_path,
)
from tests.llm.support import make_documents, generate_prose, table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))


def reference_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def assemble_gapless_sequences(rows, capacity):
    sorted_rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(chunks)
        for sequence_id, chunks in groupby(sorted_rows, lambda row: row.sequence_id)
    }
    for chunks in sequences.values():
        end_offsets = np.cumsum([chunk.length for chunk in chunks]).tolist()
        assert [chunk.offset for chunk in chunks] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
    return sequences


def test_packing_query_preserves_tokens_with_minimal_padding(
    spark, data_root, tokenizer
):
    data_dir = str(data_root / "sf0.01")
    doc_rows = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.best_fit_packing(spark, data_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(tokenizer, doc_rows, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len(assemble_gapless_sequences(actual, 2048))
        <= 1.01 * sum(row.length for row in actual) / 2048
    )


@pytest.mark.parametrize("by_word", [False, True])
def test_edge_case_rows_are_packed_into_gapless_sequences(spark, tokenizer, by_word):
    texts = [
        None,
        "",
        " \n",
        "a " * 31,
        "a " * 32,
        "It's é ́<|endoftext|>\xa0ΟΔΟΣ\x1c12",
        generate_prose(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "again"), (9, "again")]
    docs_df = table(spark, rows, "doc_id long, text string").selectExpr(
        "*", "'x' AS length"
    )
    chunks_df = tokenize_and_chunk(
        docs_df, tokenizer_path(queries.TOKENIZER), 32, 0, by_word
    )
    packed_df = pack_pieces(
        chunks_df.selectExpr("*", "'x' AS offset", "'y' AS draw"), 32
    )
    actual = packed_df.collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (*chunk, "y") for chunk in reference_chunks(tokenizer, rows, 32)
    )
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in assemble_gapless_sequences(actual, 32).items()
    }
    assert {
        row.sequence_id: row.ids
        for row in build_training_sequences(packed_df).collect()
    } == expected


def test_full_word_cache_does_not_change_token_ids(tokenizer):
    encoder = _CachedWordEncoder(tokenizer.to_str(), slots=64)
    for text in (generate_prose(seed % 5, seed * 4) for seed in range(30)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def test_word_cache_handles_similar_words_and_hash_collisions(tokenizer):
    # Synthetic words that differ only in length, after the first 16 bytes, or in bits that a weak hash discards.
    words = [
        "a0!0aa9",
        "mc\u05bawbxb",
        "x",
        "x\0",
        "\0" * 16,
        "k" * 8,
        "k" * 16,
        "k" * 16 + "a",
        "k" * 16 + "b",
    ]
    encoder = _CachedWordEncoder(tokenizer.to_str(), slots=1024)
    for text in [*words, *words, " ".join(words)]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 9) | st.integers(1, 10**12)),
    st.integers(1, 20),
)
def test_every_chunk_is_assigned_exactly_once(histogram, num_groups):
    assigned_counts = Counter()
    for num_sequences, contents in plan_layouts(histogram, 64, 0.2, num_groups):
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in contents) <= 64
        )
        for length, count in contents:
            assigned_counts[length] += num_sequences * count
    assert assigned_counts == histogram


def test_groups_have_equal_cardinality_and_are_rounded_up():
    assert group_lengths_linearly({10: 1, 11: 4, 12: 1, 15: 2}, 3) == {
        11: {10: 1, 11: 2},
        12: {11: 2, 12: 1},
        15: {15: 2},
    }


def test_configurations_are_optimal_on_best_fit_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    sequence_counts = [
        sum(layout.sequences for layout in plan_layouts(histogram, 100, fraction, 50))
        for fraction in (0.2, 1.0)
    ]
    assert sequence_counts == [
        math.ceil(sum(length * count for length, count in histogram.items()) / 100),
        1100,
    ]


def test_empty_table_and_invalid_lengths(spark):
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []
    assert queries.build_packed_sequences(make_documents(spark, [])).collect() == []
    duplicates_df = table(
        spark,
        [(0, 0, b"b"), (0, 0, b"a"), (0, 0, b"a")],
        "sequence_id long, offset long, ids binary",
    )
    assert list(map(tuple, build_training_sequences(duplicates_df).collect())) == [
        (0, b"aab", [0, 0, 0])
    ]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, None), (2, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
