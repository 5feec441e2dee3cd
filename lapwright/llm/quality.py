"""Document quality classifier that pools all passages of a document with attention learned from document labels."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwright.llm import arrays
from lapwright.llm.attention import GatedAttention
from lapwright.llm.passages import (
    NUM_FEATURES,
    split_passages,
    extract_passage_features,
)
from lapwright.sources.scratch import stage

_CHUNK_PASSAGES = 1024
_CHUNK_BYTES = 2 << 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 1000,
    seed: int = 0,
) -> GatedAttention:
    """Train a classifier on ``labels`` (``doc_id``, ``quality`` of 0 or 1), using only the documents' ``text``.

    The model is fitted on full texts from a hash-based sample of the labelled documents, capped at
    ``max_documents`` and ``max_bytes``. Null labels and labels with no matching document are ignored, and multiple
    labels for a document are averaged. If there are no labels, the model scores every document 0.5.
    """
    bags = _build_training_bags(
        _sample_labelled_documents(docs, labels, max_documents, max_bytes, seed)
        .toArrow()
        .sort_by("draw")
    )
    pa.default_memory_pool().release_unused()
    return GatedAttention.fit(*bags, steps, seed)


def score_quality(
    docs: DataFrame, model: GatedAttention, keep_text: bool = True
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Texts are never truncated, and null texts are scored as empty strings. Rows are scored independently without a
    shuffle, so duplicates are preserved and empty input returns an empty result. Other columns are preserved, but
    existing ``score`` and ``predicted`` columns are replaced.
    """
    input_df = docs.drop("score", "predicted")
    passthrough_schema = input_df.schema if keep_text else input_df.drop("text").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
            data, text_offsets = arrays.flatten_bytes(batch["text"])
            passage_offsets, bag_offsets = split_passages(text_offsets)
            encoded = np.concatenate(
                [
                    model.encode(features)
                    for features in _iter_passage_features(data, passage_offsets)
                ]
            )
            yield batch.select(passthrough_schema.names).append_column(
                "score", pa.array(model.score(encoded, bag_offsets))
            )

    scored = input_df.mapInArrow(
        score_batches, StructType(list(passthrough_schema)).add("score", "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_accepted_documents(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Return the documents with a predicted label of 1, keeping exactly the input columns."""
    nested_docs = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    accepted = score_quality(nested_docs, model).filter("predicted = 1")
    return accepted.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample up to ``max_documents`` ids before joining their texts, so that only the sampled texts are shuffled."""
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sampled_labels = docs.sparkSession.createDataFrame(sampled_labels.toArrow())
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = stage(
        texts.groupBy("draw", "label").agg(
            F.min(F.coalesce("text", F.lit(""))).alias("text")
        )
    )

    text_sizes = texts.select("draw", F.octet_length("text").alias("size")).filter(
        F.col("size") <= max_bytes
    )
    within_budget = text_sizes.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("draw"))
    ).filter(F.col("bytes") <= max_bytes)
    return texts.join(F.broadcast(within_budget), "draw", "left_semi")


def _build_training_bags(sample: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, text_offsets = arrays.flatten_bytes(sample["text"])
    passage_offsets, bag_offsets = split_passages(text_offsets)
    features = np.fromiter(
        chain.from_iterable(_iter_passage_features(data, passage_offsets)),
        (np.float32, NUM_FEATURES),
        bag_offsets[-1],
    )
    return features, bag_offsets, np.array(sample["label"])


def _iter_passage_features(
    data: np.ndarray, passage_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    for start in range(0, len(passage_offsets) - 1, _CHUNK_PASSAGES):
        yield extract_passage_features(
            data, passage_offsets[start : start + _CHUNK_PASSAGES + 1]
        )
