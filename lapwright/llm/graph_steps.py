"""Per-task kernels for building and searching a neighbour graph.

Nodes are identified by a 0-based index (``place``), and nearer means a larger inner product. A top-k list is a row with
its owner's ``place``, the ``nearest`` node indices, best first, and their ``scores``. Candidates have the same schema.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapwright.llm import arrays

CANDIDATE_SCHEMA = "place long, nearest array<long>, scores array<double>"

_NODE_INDEX_BITS = 40
_VALUES_PER_CHUNK = 1 << 18
_INITIAL_CANDIDATES = 2


def generate_neighbour_candidates(
    circles: pa.Table, members: np.ndarray, degree: int
) -> pa.Table:
    """For each member of a neighbourhood, return the other members that score above its threshold (``bar``).

    Each member gets at most ``degree`` candidates across all neighbourhoods. A member without a threshold takes its
    best two from each neighbourhood. ``members`` must be sorted by ``place``.
    """
    node_ids = members["place"].copy()
    padding_idx = len(members)
    vectors = np.pad(members["vector"], ((0, 1), (0, 0)))
    thresholds = np.append(members["bar"], np.float32(np.inf))
    member_ids, offsets = arrays.flatten_values(circles["circle"])
    slots = np.full((len(circles), 2 * degree + 1), padding_idx)
    slots[np.arange(slots.shape[1]) < np.diff(offsets)[:, None]] = np.searchsorted(
        node_ids, member_ids
    )

    chunk_size = max(
        1, _VALUES_PER_CHUNK // (slots.shape[1] * max(vectors.shape[1], slots.shape[1]))
    )
    pairs = [
        _find_pairs_above_thresholds(
            vectors, slots[start : start + chunk_size], thresholds
        )
        for start in range(0, len(slots), chunk_size)
    ]
    src, dst, scores = map(np.concatenate, zip(*pairs))
    top_idx = _top_k_indices_per_group(src, dst, scores, degree)
    return _build_candidate_table(
        node_ids, src[top_idx], node_ids[dst[top_idx]], scores[top_idx]
    )


def merge_top_k(top_k_lists: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Merge candidates into lists of at most ``k`` distinct nodes. Ties are broken by the smaller node index."""
    edges = []
    for table in filter(len, (candidates, top_k_lists)):
        nearest, offsets = arrays.flatten_values(table["nearest"])
        row_idx = (
            pc.index_in(table["place"], top_k_lists["place"].combine_chunks())
            .to_numpy()
            .astype(np.int64)
        )
        edges.append(
            (
                row_idx[arrays.offsets_to_group_ids(offsets)],
                nearest,
                arrays.flatten_values(table["scores"])[0],
            )
        )
    src, dst, scores = map(np.concatenate, zip(*edges))
    top_idx = _top_k_indices_per_group(src, dst, scores, k)
    offsets = arrays.sizes_to_offsets(
        np.bincount(src[top_idx], minlength=len(top_k_lists))
    )
    merged = {
        "nearest": arrays.to_list_array(dst[top_idx], offsets),
        "scores": arrays.to_list_array(scores[top_idx], offsets),
    }
    return pa.table(dict(zip(top_k_lists.column_names, top_k_lists.columns)) | merged)


def build_shard_requests(
    walks: pa.Table, circles: pa.Table, beam: int, nodes: int, shard_rows: int
) -> pa.Table:
    """Build one request per walk and shard. ``wanted`` holds the frontier's neighbours not already in the walk's list.

    A walk with an empty frontier ran out of edges before filling its beam, so it requests evenly spaced nodes instead.
    """
    frontier, offsets = arrays.flatten_values(walks["frontier"])
    stalled_idx = np.flatnonzero(np.diff(offsets) == 0)[:, None]
    keys = _encode_pairs(
        stalled_idx,
        (walks["place"].to_numpy()[stalled_idx] + np.arange(beam) * (nodes // beam))
        % nodes,
    ).ravel()
    if len(frontier):
        row_idx = pc.index_in(frontier, circles["via"].combine_chunks())
        neighbours, neighbour_offsets = arrays.flatten_values(
            circles["circle"].take(row_idx)
        )
        keys = np.append(
            keys,
            _encode_pairs(
                np.repeat(
                    arrays.offsets_to_group_ids(offsets), np.diff(neighbour_offsets)
                ),
                neighbours,
            ),
        )
    keys.sort()
    nearest, nearest_offsets = arrays.flatten_values(walks["nearest"])
    keys = np.setdiff1d(
        keys[arrays.find_run_offsets(keys)[:-1]],
        _encode_pairs(arrays.offsets_to_group_ids(nearest_offsets), nearest),
        True,
    )

    walk_idx, (shard_ids, requested_rows) = keys >> _NODE_INDEX_BITS, np.divmod(
        keys & (1 << _NODE_INDEX_BITS) - 1, shard_rows
    )
    request_offsets = arrays.find_run_offsets(_encode_pairs(walk_idx, shard_ids))
    requests = walks.select(["place", "embedding", "bar"]).take(
        walk_idx[request_offsets[:-1]]
    )
    requests = requests.append_column(
        "shard", pa.array(shard_ids[request_offsets[:-1]])
    )
    return requests.append_column(
        "wanted", arrays.to_list_array(requested_rows.astype(np.int32), request_offsets)
    )


def score_shard_requests(requests: pa.Table, shard: pa.Table, width: int) -> pa.Table:
    """Score a shard's requested rows in double precision, and return those that meet the walk's threshold (``bar``)."""
    if not len(requests):
        return pa.table({})
    shard = shard.sort_by("place")
    requested_rows, offsets = arrays.flatten_values(requests["wanted"])
    request_idx = arrays.offsets_to_group_ids(offsets)
    queries, vectors = (
        arrays.to_matrix(table["embedding"], width).astype(float)
        for table in (requests, shard)
    )
    scores = _inner_products(queries, request_idx, vectors, requested_rows)
    is_candidate = ~(scores < requests["bar"].to_numpy()[request_idx])
    return _build_candidate_table(
        requests["place"].to_numpy(),
        request_idx[is_candidate],
        shard["place"].to_numpy()[requested_rows[is_candidate]],
        scores[is_candidate],
    )


def select_entry_candidates(
    walks: pa.Table, cell: pa.Table, width: int, count: int
) -> pa.Table:
    """For each walk, return the best ``count`` nodes of a cell that meet the walk's threshold (``bar``)."""
    if not len(walks) or not len(cell):
        return pa.table({})
    queries, vectors = (
        arrays.to_matrix(table["embedding"], width).astype(float)
        for table in (walks, cell)
    )
    thresholds = walks["bar"].to_numpy()
    chunk_size = max(1, _VALUES_PER_CHUNK // len(cell))
    flat_indices = []
    for start in range(0, len(walks), chunk_size):
        scores = queries[start : start + chunk_size] @ vectors.T
        is_candidate = scores >= thresholds[start : start + chunk_size, None]
        if (over_limit := np.count_nonzero(is_candidate, axis=1) > count).any():
            is_candidate[over_limit] = (
                scores[over_limit]
                >= np.partition(scores[over_limit], -count, axis=1)[:, [-count]]
            )
        flat_indices.append(np.flatnonzero(is_candidate) + start * len(cell))
    walk_idx, node_idx = np.divmod(np.concatenate(flat_indices), len(cell))
    scores = _inner_products(queries, walk_idx, vectors, node_idx)
    return _build_candidate_table(
        walks["place"].to_numpy(), walk_idx, cell["place"].to_numpy()[node_idx], scores
    )


def compute_exact_top_scores(
    batches: Iterator[pa.RecordBatch], trial: pa.Table, width: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each trial query's ``count`` highest scores in each batch of vectors, using brute-force search."""
    queries = arrays.to_matrix(trial["embedding"], width).astype(float)
    for batch in filter(len, batches):
        vectors = arrays.to_matrix(batch["embedding"], width).astype(float)
        k = min(count, len(batch))
        top_idx = np.argpartition(queries @ vectors.T, -k, axis=1)[:, -k:]
        query_idx = np.repeat(np.arange(len(queries)), k)
        scores = _inner_products(queries, query_idx, vectors, top_idx.ravel())
        yield pa.record_batch(
            {"place": trial["place"].to_numpy()[query_idx], "score": scores}
        )


def _find_pairs_above_thresholds(
    vectors: np.ndarray, slots: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``(src, dst, score)`` arrays for the pairs in each neighbourhood that score above the source's threshold.

    The last row of ``vectors`` is padding for empty slots.
    """
    slot_vectors = vectors.take(slots, axis=0)
    diagonal = np.arange(slots.shape[1])
    scores = slot_vectors @ np.ascontiguousarray(slot_vectors.swapaxes(1, 2))
    np.copyto(scores, -np.inf, where=(slots == len(vectors) - 1)[:, None, :])
    scores[:, diagonal, diagonal] = -np.inf
    thresholds = thresholds[slots]
    is_unset = np.isneginf(thresholds)
    thresholds[is_unset] = np.sort(scores[is_unset], axis=1)[
        :, -_INITIAL_CANDIDATES - 1
    ]
    row_idx, src_slot, dst_slot = np.unravel_index(
        np.flatnonzero(scores > thresholds[:, :, None]), scores.shape
    )
    return (
        slots[row_idx, src_slot],
        slots[row_idx, dst_slot],
        scores[row_idx, src_slot, dst_slot],
    )


def _top_k_indices_per_group(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the best ``k`` distinct ``dst`` values per ``src``, ordered by ``src`` and rank.

    Duplicate pairs keep their first occurrence.
    """
    unique_idx = np.unique(_encode_pairs(src, dst), return_index=True)[1]
    ranked_idx = unique_idx[np.lexsort((-scores[unique_idx], src[unique_idx]))]
    return ranked_idx[
        arrays.concat_ranges(0, np.diff(arrays.find_run_offsets(src[ranked_idx]))) < k
    ]


def _build_candidate_table(
    node_ids: np.ndarray, src: np.ndarray, nearest: np.ndarray, scores: np.ndarray
) -> pa.Table:
    offsets = arrays.find_run_offsets(src)
    list_columns = {
        "nearest": arrays.to_list_array(nearest, offsets),
        "scores": arrays.to_list_array(scores.astype(float), offsets),
    }
    return pa.table({"place": node_ids[src[offsets[:-1]]], **list_columns})


def _encode_pairs(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    return src << _NODE_INDEX_BITS | dst


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner products of row pairs, gathering the rows in cache-sized chunks."""
    products = np.empty(len(left_rows))
    chunk_size = max(1, _VALUES_PER_CHUNK // 8 // left.shape[1])
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return products
