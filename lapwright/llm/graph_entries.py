"""Additional entry points for graph searches that are stuck in a local optimum.

Nodes are clustered into cells by direction. A search resumes from the best nodes of the cells closest to its query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm import arrays
from lapwright.llm.graph_descent import ShardedNodes
from lapwright.llm.graph_steps import CANDIDATE_SCHEMA, select_entry_candidates
from lapwright.sources.scratch import stage

# Centroids are fitted on a sample of at most this many scalar values. Every node is then assigned to a cell.
MAX_SAMPLE_VALUES = 1 << 22

_MAX_CELLS = 4096
_SAMPLE_ROWS_PER_CELL = 64
_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class EntryCells:
    """The cell centroids, and every node's cell assignment as ``members`` (``place``, ``embedding``, ``cell``)."""

    centres: np.ndarray
    members: DataFrame
    task_rows: int

    @classmethod
    def build(cls, nodes: ShardedNodes) -> "EntryCells":
        """Cluster the nodes into about ``sqrt(nodes.count)`` cells with spherical k-means."""
        num_cells = min(math.ceil(math.sqrt(nodes.count)), _MAX_CELLS)
        sample_size = max(
            1, min(num_cells * _SAMPLE_ROWS_PER_CELL, MAX_SAMPLE_VALUES // nodes.width)
        )
        df = nodes.rows.select("place", "embedding")
        sample_key = F.pmod(F.xxhash64("place"), F.lit(nodes.count))
        sample = (
            df.filter((sample_key < sample_size) | (F.col("place") == 0))
            .orderBy(sample_key, "place")
            .limit(sample_size)
            .toArrow()
        )
        centres = _fit_centroids(
            _normalize_embeddings(sample["embedding"], nodes.width), num_cells
        )
        return cls(
            centres, stage(_assign_cells(df, centres, slice(1))), nodes.shard_rows
        )

    def offers(self, queries: DataFrame, ranks: slice, count: int) -> DataFrame:
        """Return entry candidates for ``queries`` (``place``, ``embedding``, ``bar``).

        Each query probes the cells whose similarity rank is in ``ranks`` for their best ``count`` nodes. To bound task
        size, both a large cell's members (``piece``) and a popular cell's queries (``lane``) are salted.
        """
        width = self.centres.shape[1]
        keys = ["cell", "piece", "lane"]
        probes = _assign_cells(queries, self.centres, ranks)
        num_buckets = F.ceil(F.count("*") / self.task_rows)
        member_buckets = self.members.groupBy("cell").agg(num_buckets.alias("piece"))
        bucket_counts = F.broadcast(
            stage(
                probes.groupBy("cell")
                .agg(num_buckets.alias("lane"))
                .join(member_buckets, "cell")
            )
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = df.join(bucket_counts, "cell").withColumn(
                salt_col, F.pmod(F.xxhash64("place"), F.col(salt_col))
            )
            return salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )

        cogrouped = (
            salt_and_replicate(probes, "lane", "piece")
            .groupBy(*keys)
            .cogroup(salt_and_replicate(self.members, "piece", "lane").groupBy(*keys))
        )
        return cogrouped.applyInArrow(
            lambda cell_queries, members: select_entry_candidates(
                cell_queries, members, width, count
            ),
            CANDIDATE_SCHEMA,
        )


def _assign_cells(df: DataFrame, centres: np.ndarray, ranks: slice) -> DataFrame:
    """Rank the cells by similarity to each row's embedding, and return one row per ``cell`` within ``ranks``."""
    schema = df.withColumn("cell", F.lit(None).cast("array<int>")).schema
    return df.mapInArrow(partial(_rank_cells, centres, ranks), schema).withColumn(
        "cell", F.explode("cell")
    )


def _rank_cells(
    centres: np.ndarray, ranks: slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            similarities = (
                _normalize_embeddings(chunk["embedding"], centres.shape[1]) @ centres.T
            )
            cells = (
                similarities.argmax(axis=1)[:, None]
                if ranks.stop == 1
                else np.argsort(-similarities, axis=1)[:, ranks]
            )
            yield chunk.append_column(
                "cell", arrays.matrix_to_list_array(cells.astype(np.int32))
            )


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    centres = sample[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centres)
        for chunk in np.split(
            sample, range(_ROWS_PER_BATCH, len(sample), _ROWS_PER_BATCH)
        ):
            np.add.at(sums, (chunk @ centres.T).argmax(axis=1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
    return centres


def _normalize_embeddings(embeddings: arrays.ArrowColumn, width: int) -> np.ndarray:
    vectors = arrays.to_matrix(embeddings, width)
    vectors = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
