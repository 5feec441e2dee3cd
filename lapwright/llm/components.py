"""Distributed connected components using randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import task_rows
from lapwright.sources.scratch import stage, stage_result


def find_connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` in an edge list (``one``, ``other``) with its ``component``, the smallest reachable node ID.

    Each iteration merges every node into a neighbor chosen by hash, which removes a constant fraction of the
    nodes regardless of graph topology. Iterations use aggregations and salted joins, so high-degree nodes
    don't cause skew. Contraction stops once the remaining edges fit in a single task.
    """
    return stage_result(links.sparkSession, lambda: _contract_graph(links, 0))


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union index pairs in place. ``roots`` maps each index to the smallest index known to be connected to it."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_graph(links: DataFrame, depth: int) -> DataFrame:
    links = stage(links.select("one", "other").filter(F.col("one") != F.col("other")))
    if links.count() <= task_rows(links):
        return links.coalesce(1).mapInArrow(
            _label_small_graph, "node long, component long"
        )

    endpoints = F.array("one", "other")
    hashed_endpoints = [
        F.struct(F.xxhash64(name, F.lit(depth)).alias("draw"), F.col(name).alias("end"))
        for name in links.columns
    ]
    representatives_df = stage(
        links.select(
            F.explode(endpoints).alias("node"),
            F.least(*hashed_endpoints).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min("choice")["end"].alias("merged"))
    )
    src_mapped_df = stage(
        salted_join(
            links, representatives_df.toDF("one", "merged_one"), ["one"], ["other"]
        )
    )
    contracted_df = (
        salted_join(
            src_mapped_df,
            representatives_df.toDF("other", "merged_other"),
            ["other"],
            ["one"],
        )
        .select(
            F.least("merged_one", "merged_other"),
            F.greatest("merged_one", "merged_other"),
        )
        .toDF("one", "other")
        .distinct()
    )
    coarse_labels_df = _contract_graph(contracted_df, depth + 1).toDF("merged", "label")
    labels_df = stage(
        representatives_df.join(coarse_labels_df, "merged", "left").select(
            "node", F.coalesce("label", "merged").alias("label")
        )
    )
    component_ids_df = labels_df.groupBy("label").agg(F.min("node").alias("component"))
    return salted_join(labels_df, stage(component_ids_df), ["label"], ["node"]).select(
        "node", "component"
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indices = np.unique(
            np.hstack(edge_arrays).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
