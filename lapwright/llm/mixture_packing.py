"""Pack a corpus into full training sequences, each containing the sources in their target proportions."""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm import arrays
from lapwright.llm.round_robin import RoundRobin
from lapwright.llm.tokens import TOKEN_DTYPE, SharedTokenizer
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_running_total
from lapwright.sources.literal import create_literal_df
from lapwright.sources.scratch import stage, stage_lookup

_QUEUED_DOC_SCHEMA = (
    "doc_id long, source string, ahead long, doc_tokens long, ids binary"
)
_PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_OWN_QUEUE, _SHARED_QUEUE, _LAST_QUEUE = range(3)
_CHUNK_BYTES = 1 << 21


def pack_mixture(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int,
    weights: DataFrame | None = None,
    window_sequences: int = 1,
    least_share: float = 1 / 256,
) -> DataFrame:
    """Split documents (``doc_id``, ``source``, ``text``) into pieces that fill sequences of ``capacity`` tokens.

    Each source is a queue of documents in table order. Deficit round-robin fills each window of ``window_sequences``
    sequences from all queues, in proportion to the ``weight`` of each ``source``. Larger windows produce longer
    pieces. Weights default to the sources' token counts, so no queue is exhausted early. With custom weights, an
    exhausted queue's share is redistributed, and sources without a positive, finite weight are packed after all
    others. Every token is packed exactly once, and only the last sequence can be underfilled.

    Sources with less than ``least_share`` of the total weight go into one shared queue, ordered by partition, which
    receives at least that share. This limits the number of queues to ``1 / least_share + 2``, and only their sizes are
    collected to the driver. Tokens are split within their partition, using their queue's token count in earlier
    partitions as an offset.

    Returns one row per piece: ``doc_id``, ``source``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id`` (0-based), ``offset`` (contiguous from 0) and ``ids`` (little-endian uint32).
    Null or empty texts produce only the end token, and long texts are not truncated. Null sources and ids are treated
    as ordinary values. Duplicate rows are packed separately, and multiple weights for a source are summed. Queues are
    scheduled in name order, including when weights tie. Other columns are ignored, and empty input returns an empty
    result.
    """
    if capacity < 1 or window_sequences < 1 or not 0 < least_share <= 1:
        raise ValueError(
            "capacity and window_sequences must be positive, and least_share must lie in (0, 1]"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_enqueue, tokenizer), _QUEUED_DOC_SCHEMA
    )
    queued_docs = stage(
        tokenized.withColumn(
            "stretch", F.struct(F.spark_partition_id().alias("part"), "source")
        )
    )
    segments = stage(
        queued_docs.groupBy("stretch").agg(F.sum("doc_tokens").alias("tokens"))
    )
    segments = segments.withColumn("origin", F.struct("stretch.source"))

    sources = _assign_queues(
        segments.groupBy("origin").agg(F.sum("tokens").alias("tokens")),
        weights,
        least_share,
    )
    queues = (
        sources.groupBy("queue")
        .agg(F.sum("tokens"), F.sum("weight"))
        .orderBy("queue")
        .collect()
    )
    if not queues:
        return create_literal_df(docs.sparkSession, [], _PIECE_SCHEMA)
    queue_keys, queue_sizes, queue_weights = zip(*queues)
    window_tokens = capacity * window_sequences
    scheduler = RoundRobin.over(
        queue_sizes,
        queue_weights,
        window_tokens,
        max(1, int(window_tokens * least_share)),
    )

    queue_ids = [
        {"queue": key.asDict(), "number": queue_id}
        for queue_id, key in enumerate(queue_keys)
    ]
    queue_ids = create_literal_df(
        docs.sparkSession,
        queue_ids,
        "queue struct<kind: int, source: string>, number int",
    )
    source_queues = stage_lookup(
        sources.join(F.broadcast(queue_ids), "queue").select(
            "origin", F.col("number").alias("queue")
        )
    )
    queued_segments = stage(
        salted_join(segments, source_queues, ["origin"], ["stretch"])
    )
    segment_offsets = with_running_total(
        queued_segments, ["queue"], ["stretch"], F.col("tokens")
    ).select("stretch", "queue", "before")
    docs_with_offsets = salted_join(
        queued_docs, stage_lookup(segment_offsets), ["stretch"], ["ahead"]
    ).drop("stretch")
    return docs_with_offsets.mapInArrow(
        partial(_schedule_pieces, scheduler, capacity, tokenizer.id_type), _PIECE_SCHEMA
    )


def _assign_queues(
    sources: DataFrame, weights: DataFrame | None, least_share: float
) -> DataFrame:
    """Add a ``weight`` and a ``queue`` key to each source (``origin``, ``tokens``)."""
    weight = F.col("weight")
    if weights is None:
        weighted = sources.withColumn("weight", F.col("tokens").cast("double"))
    else:
        source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
            "origin"
        )
        source_weights = weights.groupBy(source_key).agg(
            F.sum(weight).cast("double").alias("weight")
        )
        valid_weights = source_weights.filter((weight > 0) & (weight < float("inf")))
        weighted = sources.join(valid_weights, "origin", "left").fillna({"weight": 0.0})
    min_weight = least_share * weighted.select(F.sum(weight)).scalar()
    queue_kind = (
        F.when(weight == 0, _LAST_QUEUE)
        .when(weight < min_weight, _SHARED_QUEUE)
        .otherwise(_OWN_QUEUE)
    )
    queue_key = F.struct(
        "kind",
        F.when(F.col("kind") == _OWN_QUEUE, F.col("origin.source")).alias("source"),
    )
    return stage(weighted.withColumn("kind", queue_kind).withColumn("queue", queue_key))


def _tokenize_and_enqueue(
    tokenizer: SharedTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition and add ``ahead``, each document's token offset within its source and partition."""
    tokens_by_source = Counter()
    for batch, token_ids, token_counts in tokenizer.encode(batches):
        doc_offsets = []
        for source, token_count in zip(
            batch["source"].to_pylist(), token_counts.tolist()
        ):
            doc_offsets.append(tokens_by_source[source])
            tokens_by_source[source] += token_count
        compact_ids = token_ids.astype(tokenizer.id_type)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "ahead": doc_offsets,
                "doc_tokens": token_counts,
                "ids": arrays.to_binary_array(
                    compact_ids.view(np.uint8),
                    arrays.sizes_to_offsets(token_counts) * compact_ids.itemsize,
                ),
            }
        )


def _schedule_pieces(
    rounds: RoundRobin,
    capacity: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "ids", _CHUNK_BYTES):
        token_counts = batch["doc_tokens"].to_numpy()
        queue_offsets = batch["before"].to_numpy() + batch["ahead"].to_numpy()
        spans = rounds.turns(
            batch["queue"].to_numpy(), queue_offsets, queue_offsets + token_counts
        )
        doc_indices, lengths, positions = _split_at_sequence_boundaries(
            *_merge_adjacent(*spans), capacity
        )
        piece_offsets = arrays.sizes_to_offsets(lengths)
        token_ids = (
            arrays.flatten_bytes(batch["ids"])[0].view(id_type).astype(TOKEN_DTYPE)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "source": batch["source"].take(doc_indices),
                "start": piece_offsets[:-1]
                - arrays.sizes_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": positions // capacity,
                "offset": positions % capacity,
                "ids": arrays.to_binary_array(
                    token_ids.view(np.uint8), piece_offsets * TOKEN_DTYPE.itemsize
                ),
            }
        )


def _merge_adjacent(
    doc_indices: np.ndarray, lengths: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge contiguous spans of the same document, which occur when only one queue remains."""
    run_starts = np.flatnonzero(
        np.append(
            True,
            (doc_indices[1:] != doc_indices[:-1])
            | (positions[1:] != (positions + lengths)[:-1]),
        )
    )
    return (
        doc_indices[run_starts],
        np.add.reduceat(lengths, run_starts),
        positions[run_starts],
    )


def _split_at_sequence_boundaries(
    doc_indices: np.ndarray, lengths: np.ndarray, positions: np.ndarray, capacity: int
) -> tuple[np.ndarray, ...]:
    piece_counts = (positions + lengths - 1) // capacity - positions // capacity + 1
    span_indices = arrays.offsets_to_group_ids(arrays.sizes_to_offsets(piece_counts))
    sequence_starts = (
        arrays.concat_ranges(positions // capacity, piece_counts) * capacity
    )
    piece_starts = np.maximum(positions[span_indices], sequence_starts)
    return (
        doc_indices[span_indices],
        np.minimum((positions + lengths)[span_indices], sequence_starts + capacity)
        - piece_starts,
        piece_starts,
    )
