"""Find near-duplicate embeddings with product quantisation, verifying every match by exact cosine similarity."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm import arrays
from lapwright.llm.components import find_connected_components, union_pairs
from lapwright.llm.quantizer import SUBSPACE_WIDTH, Quantizer
from lapwright.llm.tiles import compare_in_tiles
from lapwright.llm.vectors import Vectors
from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup, stage_result

_TILE_VALUES = 1 << 18
_VECTORS_PER_BATCH = 256
_SAMPLE_ROWS_PER_CENTROID = 8
_LEAST_WAVE_VALUES = 1 << 22
_ROUNDING_TOLERANCE = 1e-4


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    sample_rows: int = 32_768,
    probe_sigmas: float = 2.5,
    list_rows: int = 4096,
    wave_copies: float = 1.5,
) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other vectors it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id). Other
    input columns are ignored.

    Vectors that are null, empty, zero or contain a null or non-finite value match nothing, and neither do rows with
    a null id. Shorter vectors are zero-padded. Rows that share an id are treated as one vector, the valid one that
    sorts first. Empty input gives empty output.

    The quantizer is fitted on at most ``sample_rows`` vectors, which also bounds its size: each of its two levels
    has at most an eighth as many centroids. Subject to that limit, inverted lists hold at most ``list_rows`` vectors
    on average. Every vector is indexed, and probes every list whose boundaries are within ``probe_sigmas`` standard
    deviations of a duplicate's offset along one direction, with no cap on the number of probes. A pair is missed
    only if neither vector probes the other's list. Distance table lookups prune only the pairs that the triangle
    inequality rules out.

    The lists are processed in sequential waves. Each wave shuffles about ``wave_copies`` copies of the vectors and
    releases them before the next one starts. Matches are counted in the task that finds them, and are never emitted
    as pairs.
    """
    vectors = Vectors.prepare(df)
    width = SUBSPACE_WIDTH * math.ceil(vectors.dimensions / SUBSPACE_WIDTH)
    quantizer = _fit_quantizer(vectors, width, sample_rows, list_rows)
    margin = math.sqrt(2 - 2 * threshold) * min(
        0.5, probe_sigmas / math.sqrt(quantizer.used_dimensions)
    )
    quantizer_bc = df.sparkSession.sparkContext.broadcast(vars(quantizer))

    index_types = {
        "home": "long",
        "code": "binary",
        "error": "double",
        "probes": "array<long>",
    }
    schema = vectors.nodes.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in index_types.items()}
    ).schema
    index = stage(
        vectors.nodes.mapInArrow(
            lambda batches: _index_vectors(
                batches, Quantizer(**quantizer_bc.value), margin
            ),
            schema,
        )
    )
    num_probes = index.select(F.sum(F.size("probes"))).first()[0] or 1
    num_waves = math.ceil(
        num_probes / max(wave_copies * vectors.count, _LEAST_WAVE_VALUES / width)
    )
    wave_jobs = (
        partial(_find_wave_edges, index, wave, num_waves, quantizer_bc, threshold)
        for wave in range(num_waves)
    )
    edges = reduce(
        DataFrame.union, [stage_result(df.sparkSession, job) for job in wave_jobs]
    )

    exact_duplicate_counts = vectors.nodes.filter("copies > 1").select(
        "node", F.col("copies") - 1
    )
    link_counts = (
        edges.select("node", "links")
        .union(exact_duplicate_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    components = link_counts.join(
        find_connected_components(edges.select("node", "root").toDF("one", "other")),
        "node",
        "left",
    )
    assignments = salted_join(
        vectors.usable.select("vec_id", "node"),
        stage_lookup(components),
        ["node"],
        ["vec_id"],
    )
    component_id = F.coalesce("component", "node", "vec_id")
    return (
        df.select(F.col("vec_id").cast("long"))
        .join(assignments, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def choose_index_layout(
    count: int, sample_size: int, list_rows: int
) -> tuple[int, int]:
    """Return the number of cells and of lists per cell for ``count`` vectors, capped by what the sample can fit."""
    max_centroids = math.ceil(sample_size / _SAMPLE_ROWS_PER_CENTROID)
    num_cells = min(math.isqrt(count), max_centroids)
    return num_cells, min(math.ceil(count / (num_cells * list_rows)), max_centroids)


def _fit_quantizer(
    vectors: Vectors, width: int, sample_rows: int, list_rows: int
) -> Quantizer:
    if not vectors.count:
        return Quantizer.fit(np.zeros((1, width)), 1)
    sample_key = F.pmod(F.xxhash64("node"), F.lit(vectors.count))
    sample = (
        vectors.nodes.filter(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "node")
        .limit(sample_rows)
        .toArrow()
    )
    return Quantizer.fit(
        _normalize_embeddings(sample["embedding"], width),
        *choose_index_layout(vectors.count, len(sample), list_rows),
    )


def _normalize_embeddings(embeddings: arrays.ArrowColumn, width: int) -> np.ndarray:
    matrix = arrays.to_matrix(embeddings, width).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _index_vectors(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer, margin: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            chunk = batch.slice(start, _VECTORS_PER_BATCH)
            unit_vectors = _normalize_embeddings(
                chunk["embedding"], quantizer.centroids.shape[1]
            )
            list_ids, codes, errors = quantizer.encode(unit_vectors)
            row_idx, probed_lists = quantizer.lists_within(unit_vectors, margin)
            index_columns = {
                "home": list_ids,
                "code": arrays.to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                ),
                "error": errors,
                "probes": arrays.to_list_array(
                    probed_lists, arrays.find_run_offsets(row_idx)
                ),
            }
            yield pa.record_batch(
                dict(zip(chunk.column_names, chunk.columns)) | index_columns
            )


def _find_wave_edges(
    index: DataFrame, wave: int, waves: int, shared: Broadcast, threshold: float
) -> DataFrame:
    """Match the members of one wave's inverted lists against the vectors that probe those lists.

    A vector's code, error and probes are only needed in its own list, so they are nulled elsewhere.
    """
    is_own_list = F.col("group") == F.col("home")
    member_columns = {
        name: F.when(is_own_list, F.col(name)) for name in ("code", "error", "probes")
    }
    wave_probes = F.filter("probes", lambda probe: F.pmod(F.hash(probe), waves) == wave)
    probe_rows = index.withColumn("group", F.explode(wave_probes))
    return compare_in_tiles(
        probe_rows.withColumns(
            {"visits": F.lit(True), "hosts": is_own_list, **member_columns}
        ),
        lambda queries, hosts: _find_tile_edges(
            queries, hosts, Quantizer(**shared.value), threshold
        ),
        "node long, links long, root long",
        F.lit(shared.value["centroids"].shape[1] / _TILE_VALUES),
    )


def _find_tile_edges(
    queries: pa.Table, hosts: pa.Table, quantizer: Quantizer, threshold: float
) -> pa.Table:
    """Return each matched vector's number of matching rows and its component root within one tile.

    ``hosts`` are members of an inverted list, and ``queries`` are vectors that probe that list.
    """
    combined = pa.concat_tables([hosts, queries])
    nodes, copies, list_ids = (
        combined[name].to_numpy() for name in ("node", "copies", "home")
    )
    unit_vectors = _normalize_embeddings(
        combined["embedding"], quantizer.centroids.shape[1]
    )
    codes = arrays.flatten_bytes(hosts["code"])[0].reshape(
        len(hosts), len(quantizer.codebooks)
    )
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + hosts["error"].to_numpy()[:, None]
    ) ** 2 + _ROUNDING_TOLERANCE
    probes, offsets = arrays.flatten_values(hosts["probes"])
    host_probe_keys = arrays.offsets_to_group_ids(offsets) << 32 | probes

    link_counts = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    for start in range(len(hosts), len(combined), _VECTORS_PER_BATCH):
        query_batch = unit_vectors[start : start + _VECTORS_PER_BATCH]
        is_candidate = (
            quantizer.asymmetric_distances(
                query_batch, combined["group"][0].as_py(), codes
            )
            <= max_sq_distances
        )
        candidate_hosts = np.flatnonzero(is_candidate.any(axis=1))
        candidate_queries = np.flatnonzero(is_candidate.any(axis=0))
        cosines = unit_vectors[candidate_hosts] @ query_batch[candidate_queries].T
        host_idx, query_idx = np.nonzero(
            is_candidate[np.ix_(candidate_hosts, candidate_queries)]
            & (cosines >= threshold)
        )
        host_idx = candidate_hosts[host_idx]
        query_idx = candidate_queries[query_idx] + start

        # Vectors that probe each other's lists are compared twice. Count the pair only when the query has the smaller id.
        reverse_keys = host_idx << 32 | list_ids[query_idx]
        is_mutual = (
            host_probe_keys.take(
                np.searchsorted(host_probe_keys, reverse_keys), mode="clip"
            )
            == reverse_keys
        )
        should_count = ~is_mutual | (nodes[query_idx] < nodes[host_idx])
        host_idx = host_idx[should_count]
        query_idx = query_idx[should_count]
        np.add.at(link_counts, host_idx, copies[query_idx])
        np.add.at(link_counts, query_idx, copies[host_idx])
        union_pairs(roots, host_idx, query_idx)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )
