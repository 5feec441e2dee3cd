"""Messages that shards exchange while building a neighbour graph, packed into one row per source and destination.

A shard requests the members of its neighbourhoods from the shards that own them (``home``), and each request is
answered with one message. The candidates found by comparing the members are sent back to the owners as messages too.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lapwright.llm import arrays

MESSAGE_SCHEMA = "shard long, content binary"
REQUEST_SCHEMA = f"home long, {MESSAGE_SCHEMA}"

_MESSAGE_ARROW_SCHEMA = pa.schema({"shard": pa.int64(), "content": pa.binary()})
# Sentinel shard id for the row that holds a shard's own nodes, so that it sorts before the requests for them.
_LOCAL_NODES_MARKER = -1


def pack_nodes_and_requests(
    circles: pa.Table, vectors: pa.Table, width: int, scale: float, shard_rows: int
) -> pa.Table:
    """Serialise a shard's own nodes, plus one request per owning shard for the rows it needs.

    Vectors are divided by ``scale`` to fit in float32.
    """
    circles, local_nodes = circles.sort_by("place"), np.empty(
        len(circles), _member_dtype(width)
    )
    local_nodes["place"], local_nodes["bar"] = (
        circles["place"].to_numpy(),
        circles["bar"].to_numpy(),
    )
    local_nodes["vector"] = (
        arrays.to_matrix(vectors.sort_by("place")["embedding"], width) / scale
    )
    owner_shards, row_idx = np.divmod(
        np.unique(arrays.flatten_values(circles["circle"])[0]), shard_rows
    )
    local_shard = int(local_nodes["place"][0]) // shard_rows
    offsets = arrays.find_run_offsets(owner_shards)
    requests = [
        request.tobytes()
        for request in np.split(row_idx.astype(np.int32), offsets[1:-1])
    ]
    columns = (
        np.append(local_shard, owner_shards[offsets[:-1]]),
        [_LOCAL_NODES_MARKER] + [local_shard] * len(requests),
        [local_nodes.tobytes(), *requests],
    )
    return pa.table(list(columns), ["home", *_MESSAGE_ARROW_SCHEMA.names])


def serve_vector_requests(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Answer requests, which must be sorted by ``home`` and ``shard``.

    A task holds only one shard's nodes and one response in memory at a time.
    """
    for batch in batches:
        for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
            if shard == _LOCAL_NODES_MARKER:
                local_nodes = np.frombuffer(content.as_py(), _member_dtype(width))
            else:
                members = local_nodes.take(np.frombuffer(content.as_py(), np.int32))
                yield pa.record_batch(
                    [[shard], [members.tobytes()]], schema=_MESSAGE_ARROW_SCHEMA
                )


def unpack_members(messages: pa.Table, width: int) -> np.ndarray:
    """Deserialise a shard's messages into node records (``place``, ``bar``, ``vector``), sorted by ``place``."""
    chunks = [
        np.frombuffer(content.as_buffer(), _member_dtype(width))
        for content in messages["content"]
    ]
    return np.concatenate(sorted(chunks, key=lambda members: members["place"][0]))


def pack_candidates(candidates: pa.Table, shard_rows: int) -> pa.Table:
    """Serialise candidates, which must be sorted by ``place``, into one message per destination shard."""
    owner_shards = candidates["place"].to_numpy() // shard_rows
    offsets = arrays.find_run_offsets(owner_shards)
    payloads = []
    for start, stop in pairwise(offsets):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, candidates.schema) as writer:
            writer.write_table(candidates.slice(start, stop - start))
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        [owner_shards[offsets[:-1]], payloads], schema=_MESSAGE_ARROW_SCHEMA
    )


def unpack_candidates(messages: pa.Table) -> pa.Table:
    """Deserialise a shard's messages into a table of candidates."""
    if not len(messages):
        return pa.table({})
    return pa.concat_tables(
        pa.ipc.open_stream(content.as_py()).read_all()
        for content in messages["content"]
    )


def _member_dtype(width: int) -> np.dtype:
    return np.dtype(
        [("place", np.int64), ("bar", np.float32), ("vector", np.float32, (width,))]
    )
