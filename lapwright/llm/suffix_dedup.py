"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

A single shuffle partitions the documents into blocks, and three passes reuse its output:

1. Each block fingerprints its anchors. An anchor whose n-gram is unique in the corpus has no duplicates and is skipped.
2. Each block sorts the suffixes at its remaining anchors into front-coded runs. The runs are shuffled and merged
   over enough levels to bound the fan-in of each merge. Every merge reports the duplicates that it finds and
   forwards only first occurrences, so even a passage in a third of all documents does not become a hot key.
3. Each block removes the byte ranges that were reported for it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwright.llm import arrays
from lapwright.llm.anchors import CONTEXT_BITS, find_anchors
from lapwright.llm.suffix_runs import (
    Run,
    find_duplicate_spans,
    merge_runs,
    suffix_record_dtype,
)

_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
)
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"target": pa.int32(), "run": pa.binary(), "spans": pa.list_(pa.int64())}
)
_MESSAGE_SCHEMA = "target int, run binary, spans array<long>"
_SUFFIXES_PER_RUN = 1 << 16
_SKETCH_SIZE = 16


@dataclass(frozen=True)
class SuffixSortConfig:
    """Partitioning settings for the suffix sort. They never affect the results.

    A block holds about ``block_bytes`` of text and gets its own task, up to ``max_tasks`` tasks. A merge receives
    runs from at most ``fan_in`` senders. An n-gram with more than ``crowd`` distinct contexts is a hot key that would
    overload one merge, so its windows are sorted individually and partitioned by a hash of all their bytes.
    """

    block_bytes: int = 8 << 20
    fan_in: int = 256
    crowd: int = 20_000
    max_tasks: int = 100_000


@dataclass(frozen=True)
class _ButterflyNetwork:
    """A butterfly network of ``fan ** levels`` nodes. Each level routes a suffix by one digit of its ``route``."""

    fan: int
    levels: int
    max_tasks: int

    @property
    def nodes(self) -> int:
        return self.fan**self.levels

    def deliver(self, df: DataFrame, node_col: str) -> GroupedData:
        """Group rows by node, assigning nodes to tasks round-robin. Hash partitioning would load tasks unevenly."""
        return df.repartitionById(min(self.nodes, self.max_tasks), node_col).groupBy(
            node_col
        )

    def next_nodes(self, node: int, level: int, routes: np.ndarray) -> np.ndarray:
        stride = self.fan**level
        return (
            node
            + (routes.astype(np.int64) // stride % self.fan - node // stride % self.fan)
            * stride
        )


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = 100,
    config: SuffixSortConfig = SuffixSortConfig(),
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one. Texts are processed
    as UTF-8 without truncation, matches never cross documents, and duplicates are detected on the original input.

    Returns one row per input row, with ``text`` replaced by ``n_bytes``, ``spans`` (the maximal removed byte
    ranges) and ``kept`` (the remaining bytes). Other columns are preserved, unless they have one of those names.
    With ``whole_characters``, spans are extended to UTF-8 character boundaries.

    Null text is treated as empty, and empty input gives empty output. Null ids sort last. Rows with the same
    id are ordered by a hash of their text, so among exact duplicate rows one keeps its text.
    """
    if not 16 <= window <= 1024:
        raise ValueError("The window must be from 16 to 1024 bytes")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    network = _plan_network(docs, config)
    row_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    keyed_docs = docs.select(
        F.shiftright(F.shiftright(row_hash, 32) * network.nodes, 31)
        .cast("int")
        .alias("block"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        row_hash.alias("draw"),
        "text",
        F.struct("*").dropFields("text").alias("row"),
    )
    blocks = network.deliver(keyed_docs, "block")

    fingerprints = blocks.applyInArrow(
        lambda block: _emit_anchor_fingerprints(block, window, network.nodes),
        "bucket int, sender int, marks array<long>",
    )
    duplicate_grams = network.deliver(fingerprints, "bucket").applyInArrow(
        lambda bucket: _find_duplicate_grams(bucket, config.crowd),
        "target int, grams array<long>",
    )
    messages = blocks.cogroup(network.deliver(duplicate_grams, "target")).applyInArrow(
        lambda block, grams: _sort_block(block, grams, window, network), _MESSAGE_SCHEMA
    )
    for level in range(network.levels):
        messages = _merge_level(messages, window, network, level + 1)
    blocks_with_spans = blocks.cogroup(network.deliver(messages, "target"))
    deduplicated = blocks_with_spans.applyInArrow(
        lambda block, incoming: _remove_block_spans(block, incoming, whole_characters),
        StructType([keyed_docs.schema["row"], *result_schema]),
    )
    return deduplicated.select("row.*", *result_schema.names)


def deduplicate_passages(
    docs: DataFrame, window: int = 100, config: SuffixSortConfig = SuffixSortConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all other columns.

    A character that is partly covered by a span is removed entirely. Documents left with no text are dropped,
    while those that were already null or empty are returned unchanged.
    """
    nested_docs = docs.select(
        "doc_id",
        "text",
        F.struct("*").withField("text", F.left("text", F.lit(0))).alias("rest"),
    )
    deduplicated = remove_duplicate_spans(
        nested_docs, window, config, whole_characters=True
    ).filter("length(kept) > 0 OR n_bytes = 0")
    text = F.concat("rest.text", F.col("kept").cast("string"))
    return deduplicated.select(
        F.col("rest").withField("text", text).alias("row")
    ).select("row.*")


def _plan_network(docs: DataFrame, config: SuffixSortConfig) -> _ButterflyNetwork:
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 64
    total_bytes = docs.select(F.sum(row_bytes)).first()[0] or 0
    num_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / config.block_bytes),
    )
    levels = max(1, math.ceil(math.log(num_blocks, config.fan_in)))
    return _ButterflyNetwork(
        math.ceil(num_blocks ** (1 / levels)), levels, config.max_tasks
    )


def _sort_by_corpus_order(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc", "ascending"), ("draw", "ascending")])


def _emit_anchor_fingerprints(
    block: pa.Table, window: int, num_buckets: int
) -> pa.Table:
    """Bucket the block's anchor fingerprints by n-gram, emitting a bounded number per n-gram.

    Two copies of a fingerprint are enough to detect a duplicate, and an n-gram's smallest fingerprints form a
    k-minimum-values (KMV) sketch of its distinct contexts.
    """
    anchor_batches = find_anchors(
        *arrays.flatten_bytes(_sort_by_corpus_order(block)["text"]), window
    )
    fingerprints = np.sort(
        np.concatenate(
            [
                np.zeros(0, np.uint64),
                *(batch["mark"].copy() for batch in anchor_batches),
            ]
        )
    )
    fingerprints = _take_first_per_key(fingerprints, fingerprints, 2)
    fingerprints = _take_first_per_key(
        fingerprints, fingerprints >> CONTEXT_BITS, 2 * _SKETCH_SIZE
    )
    bucket_ids = (
        (fingerprints >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).astype(np.int32)
    offsets = arrays.find_run_offsets(bucket_ids)
    sender = pa.repeat(block["block"][0], len(offsets) - 1)
    fingerprint_lists = arrays.to_list_array(fingerprints.view(np.int64), offsets)
    return pa.table(
        {
            "bucket": bucket_ids[offsets[:-1]],
            "sender": sender,
            "marks": fingerprint_lists,
        }
    )


def _take_first_per_key(
    values: np.ndarray, sorted_keys: np.ndarray, count: int
) -> np.ndarray:
    return np.concatenate(
        [values[:count], values[count:][sorted_keys[count:] != sorted_keys[:-count]]]
    )


def _estimate_distinct_contexts(fingerprints: np.ndarray) -> np.ndarray:
    """Count distinct contexts per n-gram from sorted fingerprints: exact below the sketch size, else a KMV estimate."""
    distinct = fingerprints[arrays.find_run_offsets(fingerprints)[:-1]]
    offsets = arrays.find_run_offsets(distinct >> CONTEXT_BITS)
    counts = np.diff(offsets)
    hash_range = 1 << int(CONTEXT_BITS)
    kth_smallest = distinct.take(
        offsets[:-1] + _SKETCH_SIZE - 1, mode="clip"
    ) % np.uint64(hash_range)
    return np.where(
        counts < _SKETCH_SIZE,
        counts,
        (_SKETCH_SIZE - 1) * hash_range / np.maximum(kth_smallest, 1),
    )


def _find_duplicate_grams(bucket: pa.Table, hot_key_threshold: int) -> pa.Table:
    """Return each sender's n-grams that occur more than once. The lowest bit of each value flags a hot key."""
    fingerprints, offsets = arrays.flatten_values(bucket["marks"])
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order].view(np.uint64)
    senders = bucket["sender"].to_numpy()[arrays.offsets_to_group_ids(offsets)][order]
    grams = (fingerprints >> CONTEXT_BITS).astype(np.int64)
    gram_counts = np.diff(arrays.find_run_offsets(grams))
    flagged_grams = 2 * grams + np.repeat(
        _estimate_distinct_contexts(fingerprints) > hot_key_threshold, gram_counts
    )

    duplicate_rows = np.flatnonzero(np.repeat(gram_counts > 1, gram_counts))
    duplicate_rows = duplicate_rows[np.argsort(senders[duplicate_rows])]
    offsets = arrays.find_run_offsets(senders[duplicate_rows])
    return pa.table(
        {
            "target": senders[duplicate_rows][offsets[:-1]],
            "grams": arrays.to_list_array(flagged_grams[duplicate_rows], offsets),
        }
    )


def _sort_block(
    block: pa.Table, grams: pa.Table, window: int, network: _ButterflyNetwork
) -> pa.Table:
    node = block["block"][0].as_py()
    messages = [_MESSAGE_ARROW_SCHEMA.empty_table()]
    buffer = []

    def flush() -> None:
        run = Run.sort(*(np.concatenate(part) for part in zip(*buffer)))
        buffer.clear()
        messages.append(_route_run(run, node, network, 0))

    if len(grams):
        for batch in _extract_suffixes(
            _sort_by_corpus_order(block),
            np.sort(arrays.flatten_values(grams["grams"])[0]),
            window,
        ):
            buffer.append(batch)
            if sum(len(records) for records, _ in buffer) >= _SUFFIXES_PER_RUN:
                flush()
    if buffer:
        flush()
    return pa.concat_tables(messages)


def _extract_suffixes(
    block: pa.Table, flagged_grams: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the records and bytes of suffixes at duplicate anchors. Bytes outside a suffix's windows are zeroed."""
    data, doc_offsets = arrays.flatten_bytes(block["text"])
    record_dtype = suffix_record_dtype(window)
    doc_ids = block["doc"].to_numpy()
    lookback = record_dtype["before"].shape[0]
    context_view = sliding_window_view(
        np.pad(data, (lookback, window)), lookback + window
    )
    hash_weights = arrays.splitmix64(np.arange(window))
    for anchors in find_anchors(data, doc_offsets, window):
        grams = (anchors["mark"] >> CONTEXT_BITS).astype(np.int64)
        gram_flags = (
            flagged_grams.take(np.searchsorted(flagged_grams, 2 * grams), mode="clip")
            - 2 * grams
        )
        regular_anchors = anchors[gram_flags == 0]
        hot_anchors = anchors[gram_flags == 1]
        hot_window_starts = arrays.concat_ranges(
            hot_anchors["position"] - hot_anchors["most"],
            hot_anchors["most"] - hot_anchors["least"] + 1,
        )
        positions = np.concatenate([regular_anchors["position"], hot_window_starts])

        records = np.zeros(len(positions), record_dtype)
        records["doc"] = doc_ids[np.searchsorted(doc_offsets, positions, "right") - 1]
        records["block"], records["position"] = block["block"][0].as_py(), positions
        (
            records["least"][: len(regular_anchors)],
            records["most"][: len(regular_anchors)],
        ) = (regular_anchors["least"], regular_anchors["most"])
        contexts = context_view[positions]
        records["before"] = contexts[:, lookback - 1 :: -1] * (
            np.arange(lookback, dtype="u2") < records["most"][:, None]
        )
        suffixes = contexts[:, lookback:] * (
            np.arange(window, dtype="u2") < window - records["least"][:, None]
        )
        routing_keys = np.concatenate(
            [
                regular_anchors["mark"] >> CONTEXT_BITS,
                suffixes[len(regular_anchors) :] @ hash_weights,
            ]
        )
        records["route"] = arrays.splitmix64(routing_keys) >> np.uint64(32)
        yield records, suffixes


def _merge_level(
    messages: DataFrame, window: int, network: _ButterflyNetwork, level: int
) -> DataFrame:
    def merge(incoming: pa.Table) -> pa.Table:
        span_messages = incoming.filter(pc.is_null(incoming["run"])).cast(
            _MESSAGE_ARROW_SCHEMA
        )
        runs = [
            Run.unpack(packed.as_py(), window) for packed in incoming["run"].drop_null()
        ]
        if not runs:
            return span_messages
        return pa.concat_tables(
            [
                span_messages,
                _route_run(
                    merge_runs(runs), incoming["target"][0].as_py(), network, level
                ),
            ]
        )

    return network.deliver(messages, "target").applyInArrow(merge, _MESSAGE_SCHEMA)


def _route_run(run: Run, node: int, network: _ButterflyNetwork, level: int) -> pa.Table:
    """Route a run's duplicate spans to their source blocks, and its unresolved suffixes to the next merge level."""
    duplicates = find_duplicate_spans(run)
    endpoints = _merge_overlapping_ranges(
        (duplicates.blocks << 32) + duplicates.starts,
        (duplicates.blocks << 32) + duplicates.stops,
    )
    offsets = arrays.find_run_offsets(endpoints >> 32)
    spans = arrays.to_list_array(endpoints & 0xFFFFFFFF, offsets)
    span_messages = pa.table(
        [endpoints[offsets[:-1]] >> 32, pa.nulls(len(spans)), spans],
        schema=_MESSAGE_ARROW_SCHEMA,
    )
    if level == network.levels:
        return span_messages

    rows = np.flatnonzero(duplicates.undecided)
    targets = network.next_nodes(node, level, run.records["route"][rows])
    order = np.argsort(targets, kind="stable")
    offsets = arrays.find_run_offsets(targets[order])
    packed = [
        part.pack()
        for part in run.subsets(
            [rows[order[start:stop]] for start, stop in pairwise(offsets)]
        )
    ]
    run_messages = pa.table(
        [targets[order][offsets[:-1]], packed, pa.nulls(len(packed))],
        schema=_MESSAGE_ARROW_SCHEMA,
    )
    return pa.concat_tables([span_messages, run_messages])


def _merge_overlapping_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Merge overlapping ranges and return their interleaved starts and stops. Adjacent ranges are not merged."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    return np.column_stack([starts[is_boundary[:-1]], stops[is_boundary[1:]]]).ravel()


def _remove_block_spans(
    block: pa.Table, messages: pa.Table, whole_characters: bool
) -> pa.Table:
    block = _sort_by_corpus_order(block)
    data, doc_offsets = arrays.flatten_bytes(block["text"])
    ranges = arrays.flatten_values(messages["spans"])[0].reshape(-1, 2)
    while (
        whole_characters
        and (splits_character := _is_utf8_continuation(data, ranges)).any()
    ):
        ranges = ranges + splits_character * [-1, 1]
    endpoints = _merge_overlapping_ranges(*ranges.T)
    adjacent_stops = np.flatnonzero(
        (endpoints[:-1] == endpoints[1:]) & ~np.isin(endpoints[1:], doc_offsets)
    )
    endpoints = np.delete(
        endpoints, np.concatenate([adjacent_stops, adjacent_stops + 1])
    )
    starts, stops = endpoints.reshape(-1, 2).T

    span_offsets = np.searchsorted(starts, doc_offsets)
    doc_starts = doc_offsets[arrays.offsets_to_group_ids(span_offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, stops - doc_starts], ["start", "stop"]
    )
    keep_mask = np.repeat(
        np.arange(len(endpoints) + 1) % 2 == 0,
        np.diff(endpoints, prepend=0, append=len(data)),
    )
    kept_bytes = arrays.to_binary_array(
        data[keep_mask],
        doc_offsets - arrays.sizes_to_offsets(stops - starts)[span_offsets],
    )
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(doc_offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": kept_bytes,
        }
    )


def _is_utf8_continuation(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (positions < len(data)) & (data.take(positions, mode="clip") & 0xC0 == 0x80)
