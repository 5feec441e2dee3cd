import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapwright.llm import queries
from lapwright.llm.arrays import flatten_bytes
from lapwright.llm.attention import GatedAttention
from lapwright.llm.passages import split_passages, extract_passage_features
from lapwright.llm.quality import (
    _sample_labelled_documents,
    fit_quality_model,
    filter_accepted_documents,
    score_quality,
)
from tests.llm.support import make_documents, generate_prose, table

LABEL_SCHEMA = "doc_id long, quality int"


def make_text_with_junk(seed, words_before, words_after):
    """Return clean prose with one synthetic junk passage inserted."""
    return f"{generate_prose(seed, words_before)} {generate_prose(seed, 60).upper().replace(' ', '!! ')} {generate_prose(-seed, words_after)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (
            generate_prose(seed, 100 + 5 * seed)
            if seed % 2
            else make_text_with_junk(seed, 4 * seed, 200)
        )
        for seed in range(200)
    ]
    labels = [(seed, seed % 2) for seed in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents(spark, texts), table(spark, labels, LABEL_SCHEMA), steps=300
    )


def test_junk_passage_gets_highest_attention_weight(model):
    text = make_text_with_junk(1000, 3000, 1000)
    data, doc_offsets = flatten_bytes(pa.array([text]))
    passage_offsets, bag_offsets = split_passages(doc_offsets)
    top_index = model.attend(
        model.encode(extract_passage_features(data, passage_offsets)), bag_offsets
    ).argmax()
    assert (
        b"!!"
        in data[passage_offsets[top_index] : passage_offsets[top_index + 1]].tobytes()
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    clean_text = generate_prose(500, 300)
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (3, clean_text),
        (None, clean_text),
        (4, generate_prose(1, 120_000)),
        (5, make_text_with_junk(1, 4000, 0)),
    ]
    docs_df = table(spark, rows, "doc_id long, text string").selectExpr(
        "*", "'x' AS score", "'y' AS row"
    )
    actual = score_quality(docs_df, model).collect()
    assert (
        actual[0].score == pytest.approx(actual[1].score) and 0 <= actual[0].score <= 1
    )
    assert actual[2].score == pytest.approx(actual[3].score) and actual[
        2
    ].score == pytest.approx(actual[4].score)
    assert [row.predicted for row in actual[2:]] == [1, 1, 1, 1, 0]
    expected_accepted = [
        (*row, "x", "y")
        for row, scored_row in zip(rows, actual)
        if scored_row.predicted
    ]
    assert (
        list(map(tuple, filter_accepted_documents(docs_df, model).collect()))
        == expected_accepted
    )


def test_holdout_accuracy_and_no_label_leakage(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_df = queries.read_corpus_table(spark, str(data_dir), "labels")
    scored_df = queries.quality_scores(spark, str(data_dir))
    scored_rows = (
        scored_df.join(labels_df, "doc_id", "left").orderBy("doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in scored_rows
                if row.held_out and row.quality is not None
            ]
        )
        > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    flipped_label = (
        F.when(F.col("held_out"), 1 - F.col("quality"))
        .otherwise(F.col("quality"))
        .alias("quality")
    )
    labels_df.join(scored_df, "doc_id").select("doc_id", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    rescored_rows = (
        queries.quality_scores(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [row.score for row in rescored_rows] == [row.score for row in scored_rows]


def test_training_sample_respects_row_and_size_limits(spark):
    docs_df = make_documents(spark, ["x" * 100] * 50 + ["x" * 5000])
    labels_df = table(spark, [(doc_id, 1) for doc_id in range(51)], LABEL_SCHEMA)
    assert _sample_labelled_documents(docs_df, labels_df, 7, 10_000, 0).count() == 7
    assert _sample_labelled_documents(docs_df, labels_df, 51, 1250, 0).count() == 12


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    bag_offsets = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.fit(
        features, bag_offsets, labels, steps=5, seed=0, width=3
    )

    def compute_loss():
        scores = network.score(network.encode(features), bag_offsets)
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for name, gradient in network.gradients(features, bag_offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-6
            assert (compute_loss() - baseline_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-6
            )
            network.weights[name][index] -= 1e-6


def test_empty_tables(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_documents(spark, ["any text"]), untrained_model)
        .first()
        .score
        == 0.5
    )
