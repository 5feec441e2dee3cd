"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verifying every match on full shingle sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwright.llm import arrays, meetings
from lapwright.llm.components import find_connected_components, union_pairs
from lapwright.llm.tiles import compare_in_tiles
from lapwright.llm.words import hash_words, build_shingle_sets
from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup, stage_result

_CHUNK_BYTES = 1 << 19
_TILE_ROWS = 2048
_TILE_SHINGLES = 1 << 20
# Comparing full sets costs far more than comparing signatures, so each set counts as this many tile rows.
_MAX_ROWS_PER_SET = 4
_PROBES_PER_BATCH = 16
_LEADERS_TRIED = 2
_PAIRS_PER_SET_THRESHOLD = 4
_BUCKET_MEMBERS_PER_TASK = 16_384
_EDGE_SCHEMA = "one long, other long"


@dataclass(frozen=True)
class MinHash:
    """Parameters for MinHash sketching, LSH banding and similarity checks.

    With the defaults, a pair exactly at the threshold has about a one in a million chance of sharing no band, and
    a similar chance of being underestimated by more than ``sigmas`` standard deviations.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    hashes: int = 256
    band_rows: int = 5
    bits: int = 2
    sigmas: float = 5.0

    def __post_init__(self) -> None:
        if self.hashes % 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "hashes must be a multiple of 64, and the threshold must lie in (0, 1]"
            )

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under every hash function, rehashed so that its low bits are uniform."""
        multipliers = arrays.splitmix64(np.arange(self.hashes)).astype(
            np.uint32
        ) | np.uint32(1)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        starts = bounds[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.hashes, len(bounds) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.splitmix64(
            min_hashes.T + (np.arange(self.hashes, dtype=np.uint64) << np.uint64(32))
        )

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per band. Sets that share a key are candidate pairs."""
        num_bands = self.hashes // self.band_rows
        return (
            minima[:, : num_bands * self.band_rows]
            .reshape(-1, num_bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the minima into 64-bit words, ordered by bit plane."""
        planes = np.hstack(
            [(minima >> np.uint64(bit)) & np.uint64(1) for bit in range(self.bits)]
        )
        return np.ascontiguousarray(np.packbits(planes.astype(bool), axis=1)).view(
            np.int64
        )

    def estimate(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Estimate Jaccard similarity from the number of minima whose low bits differ, correcting for collisions."""
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def plausible(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Check whether the estimated similarity is high enough to justify comparing the full sets."""
        mismatch_prob = (1 - self.threshold) * (1 - 0.5**self.bits)
        stddev = math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes) / (
            1 - 0.5**self.bits
        )
        return self.estimate(mismatches) >= self.threshold - self.sigmas * stddev

    def similar(
        self, shared: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether the Jaccard similarity of two sets reaches the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return shared * ratio.denominator >= (size_sum - shared) * ratio.numerator


def find_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity at or above the threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that is its own id). Other columns are ignored, and empty input gives empty output.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated. Rows with the same id
    are treated as one document with the matches of all their texts. A row with a null id matches nothing, has no
    component and is kept.

    Identical sets are deduplicated before LSH banding. Each document is then compared with the leaders of its
    buckets, which resolves a cluster of near duplicates in linear time. Pairs in a bucket that remain unconnected are
    pruned by an exact overlap bound or compared in tiles, so no bucket is capped and no candidate is missed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, content binary, signature array<long>, bands array<long>"
    sketches = stage(texts.mapInArrow(partial(_compute_signatures, method), schema))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    exact_duplicates = _find_exact_duplicates(valid_sketches)
    unique_sketches = valid_sketches.join(
        exact_duplicates, ["doc_id", "content"], "left_anti"
    )
    members = stage_result(
        docs.sparkSession, partial(_get_bucket_members, unique_sketches)
    )
    schema = "node long, signature array<long>, shingles array<long>"
    shingle_sets = _get_candidate_texts(texts, members).mapInArrow(
        partial(_compute_shingle_sets, method), schema
    )
    shingle_sets = stage(
        shingle_sets.withColumn("size", F.size("shingles").cast("long")).filter(
            "size > 0"
        )
    )

    leader_components = find_connected_components(
        _find_leader_edges(members, shingle_sets, method)
    )
    edges = (
        _find_remaining_edges(members, shingle_sets, leader_components, method)
        .union(leader_components)
        .union(exact_duplicates.select("doc_id", "first"))
    )
    component = F.coalesce("component", "doc_id")
    return sketches.join(
        find_connected_components(edges).toDF("doc_id", "component"), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, method).filter(~F.col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("row.text"))
    )
    first_per_id = (
        rows.filter("doc_id IS NOT NULL")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
    return (
        first_per_id.join(duplicate_ids, "doc_id", "left_anti")
        .union(rows.filter("doc_id IS NULL"))
        .select("row.*")
    )


def count_differing_minima(one: Column, other: Column, method: MinHash) -> Column:
    """Count the minima that differ in at least one bit between two packed signatures."""
    words_per_plane = method.hashes // 64
    differences = F.zip_with(one, other, lambda left, right: left.bitwiseXOR(right))
    planes = (
        [differences[bit * words_per_plane + word] for bit in range(method.bits)]
        for word in range(words_per_plane)
    )
    return sum(
        F.bit_count(reduce(lambda left, right: left.bitwiseOR(right), word))
        for word in planes
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return rows with the same shingle set as a document with a smaller id. ``first`` holds the smallest such id."""
    duplicate_groups = sketches.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_groups = stage_lookup(
        duplicate_groups.filter(F.col("first") < F.col("last")).drop("last")
    )
    matched = salted_join(
        sketches.select("doc_id", "content"), duplicate_groups, ["content"], ["doc_id"]
    )
    return stage(matched.filter("doc_id > first"))


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` of every LSH bucket (``group``) with multiple members, and the smallest as ``leader``."""
    entries = sketches.select(
        F.col("doc_id").alias("node"), F.explode("bands").alias("group")
    )
    buckets = entries.groupBy("group").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = stage_lookup(
        buckets.filter(F.col("leader") < F.col("last")).drop("last")
    )
    return salted_join(entries, shared_buckets, ["group"], ["node"])


def _get_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct texts of each ``node`` that belongs to a bucket.

    Ids are packed into a bitmap, 64 per row. As long as it is small enough to broadcast, no other texts are shuffled.
    """
    word_index = F.shiftright("node", 6)
    bit_mask = F.expr("shiftleft(1L, int(node & 63))")
    bitmap = stage_lookup(
        members.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    )
    is_set = (word_index == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return texts.toDF("node", "text").join(bitmap, is_set, "left_semi").distinct()


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, method: MinHash
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = shingle_sets.select("node", column)
        leader_values = values.toDF("leader", "theirs")
        with_leader_values = salted_join(
            stage(pairs),
            leader_values,
            ["leader"],
            ["node"],
            part_rows=_BUCKET_MEMBERS_PER_TASK,
        )
        return with_leader_values.join(values.toDF("node", "own"), "node")

    mismatches = count_differing_minima(F.col("own"), F.col("theirs"), method)
    candidates = (
        members.filter(F.col("node") != F.col("leader"))
        .select("node", "leader")
        .distinct()
    )
    top_candidates = (
        join_pair_values(candidates, "signature")
        .filter(method.plausible(mismatches))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("node").orderBy(mismatches, "leader")
            ),
        )
        .filter(F.col("place") <= _LEADERS_TRIED)
        .select("node", "leader")
    )
    intersection_size = F.size(F.array_intersect("own", "theirs")).cast("long")
    verified = join_pair_values(top_candidates, "shingles").filter(
        method.similar(intersection_size, F.size("own") + F.size("theirs"))
    )
    return verified.select(F.col("node").alias("one"), F.col("leader").alias("other"))


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    leader_components: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Find verified edges between the components from the leader pass that share a bucket.

    Components are first grouped into candidate clusters using only signatures. Each full shingle set is then
    shuffled only to its cluster rather than to each of its buckets.
    """
    labelled = shingle_sets.join(leader_components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    bucket_rows = members.join(labelled, "node").select(
        "group", "node", "component", "size", "signature"
    )
    bucket_rows = meetings.flag_minority_components(stage(bucket_rows))
    bounds = meetings.compute_overlap_bounds(bucket_rows, labelled)
    with_roles = meetings.assign_bucket_join_roles(bucket_rows, bounds, method.similar)
    candidate_edges = compare_in_tiles(
        with_roles,
        partial(_find_tile_edges, method, False),
        _EDGE_SCHEMA,
        F.lit(1 / _TILE_ROWS),
    )

    clusters = find_connected_components(candidate_edges).toDF("component", "group")
    cluster_rows = meetings.flag_minority_components(
        stage(salted_join(labelled, clusters, ["component"], ["node"]))
    )
    with_roles = meetings.assign_join_roles(cluster_rows, bounds, method.similar)
    row_cost = _MAX_ROWS_PER_SET / _TILE_ROWS + F.size("shingles") / _TILE_SHINGLES
    return compare_in_tiles(
        with_roles, partial(_find_tile_edges, method, True), _EDGE_SCHEMA, row_cost
    )


def _find_tile_edges(
    method: MinHash, confirm: bool, visitors: pa.Table, hosts: pa.Table
) -> pa.Table:
    """Return a spanning forest of a tile's candidate pairs or, if ``confirm`` is set, of its verified pairs.

    ``visitors`` is the probe side of the tile and ``hosts`` is the build side.
    """
    labels = np.concatenate(
        [side["component"].to_numpy() for side in (visitors, hosts)]
    )
    labels, label_indices = np.unique(labels, return_inverse=True)
    probe_label_indices = label_indices[: len(visitors)]
    build_label_indices = label_indices[len(visitors) :]
    roots = np.arange(len(labels))

    is_candidate = _find_candidate_pairs(method, visitors, hosts)
    if confirm:
        build_sets = arrays.flatten_values(hosts["shingles"])
        sizes, max_overlap = _compute_tile_overlap_bounds(
            visitors, hosts, label_indices, np.count_nonzero(is_candidate)
        )
        build_sizes = sizes[len(visitors) :]
        build_max_overlap = max_overlap[len(visitors) :]
        for row, label_index in enumerate(probe_label_indices):
            could_match = method.similar(
                np.minimum(max_overlap[row], build_max_overlap),
                sizes[row] + build_sizes,
            )
            matches = np.flatnonzero(
                is_candidate[row]
                & could_match
                & (roots[build_label_indices] != roots[label_index])
            )
            matches = matches[
                _similar_sets(
                    method,
                    visitors["shingles"][row].values.to_numpy(),
                    *build_sets,
                    matches,
                )
            ]
            union_pairs(
                roots, np.full(len(matches), label_index), build_label_indices[matches]
            )
    else:
        probe_rows, build_rows = is_candidate.nonzero()
        union_pairs(
            roots, probe_label_indices[probe_rows], build_label_indices[build_rows]
        )
    is_merged = roots != np.arange(len(labels))
    return pa.table({"one": labels[is_merged], "other": labels[roots[is_merged]]})


def _compute_tile_overlap_bounds(
    visitors: pa.Table, hosts: pa.Table, label_indices: np.ndarray, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each set in a tile and an upper bound on its overlap with any set in another component.

    Pages generated from one template have similar signatures, but each also has unique shingles. Counting those once
    prunes all their pairs without false negatives. The sort isn't worth its cost when ``num_pairs`` is small.
    """
    shingles, offsets = arrays.flatten_values(
        pa.concat_tables([visitors, hosts])["shingles"]
    )
    sizes = np.diff(offsets)
    if num_pairs <= _PAIRS_PER_SET_THRESHOLD * len(sizes):
        return sizes, sizes
    order = np.argsort(shingles)
    rows = arrays.offsets_to_group_ids(offsets)[order]
    run_offsets = arrays.find_run_offsets(shingles[order])
    is_shared = np.minimum.reduceat(
        label_indices[rows], run_offsets[:-1]
    ) < np.maximum.reduceat(label_indices[rows], run_offsets[:-1])
    return sizes, np.bincount(
        rows[np.repeat(is_shared, np.diff(run_offsets))], minlength=len(sizes)
    )


def _find_candidate_pairs(
    method: MinHash, visitors: pa.Table, hosts: pa.Table
) -> np.ndarray:
    probe_signatures, build_signatures = (
        arrays.flatten_values(side["signature"])[0]
        .view(np.uint64)
        .reshape(len(side), method.bits, -1)
        .T.copy()
        for side in (visitors, hosts)
    )
    candidate_masks = []
    for start in range(0, len(visitors), _PROBES_PER_BATCH):
        differences = (
            probe_signatures[:, :, start : start + _PROBES_PER_BATCH, None]
            ^ build_signatures[:, :, None]
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(differences, axis=1)).sum(
            axis=0, dtype=np.int32
        )
        candidate_masks.append(method.plausible(mismatches))
    return np.concatenate(candidate_masks)


def _similar_sets(
    method: MinHash,
    own: np.ndarray,
    shingles: np.ndarray,
    bounds: np.ndarray,
    chosen: np.ndarray,
) -> np.ndarray:
    sizes = bounds[chosen + 1] - bounds[chosen]
    candidate_shingles = shingles[arrays.concat_ranges(bounds[chosen], sizes)]
    is_shared = (
        own.take(np.searchsorted(own, candidate_shingles), mode="clip")
        == candidate_shingles
    )
    return method.similar(
        np.add.reduceat(is_shared, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64),
        sizes + len(own),
    )


def _compute_signatures(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        shingles, offsets = build_shingle_sets(
            hash_words(*arrays.flatten_bytes(batch["text"])), method.shingle_words
        )
        minima = method.minima(shingles, offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "content": [
                    xxhash.xxh3_128_digest(shingle_set)
                    for shingle_set in np.split(shingles, offsets[1:-1])
                ],
                "signature": arrays.matrix_to_list_array(method.signatures(minima)),
                "bands": arrays.matrix_to_list_array(method.band_keys(minima)),
            }
        )


def _compute_shingle_sets(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _CHUNK_BYTES):
        shingles, offsets = build_shingle_sets(
            hash_words(*arrays.flatten_bytes(batch["text"])), method.shingle_words
        )
        signatures = arrays.matrix_to_list_array(
            method.signatures(method.minima(shingles, offsets))
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "signature": signatures,
                "shingles": arrays.to_list_array(shingles, offsets),
            }
        )
