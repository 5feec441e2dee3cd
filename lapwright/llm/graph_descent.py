"""Build a single k-nearest-neighbour graph over a table with NN-descent (Dong, Charikar and Li, 2011).

A node's neighbourhood (the ``circle`` column) contains the node itself, its nearest neighbours and its reverse
neighbours. Any two members of a neighbourhood are at most two hops apart, so they are likely to be near each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwright.llm import graph_parcels
from lapwright.llm.graph_steps import generate_neighbour_candidates, merge_top_k
from lapwright.sources.scratch import IterationCheckpoint, stage


@dataclass(frozen=True)
class ShardedNodes:
    """The ``rows`` (``place``, ``node``, ``embedding``) of ``count`` nodes. ``place`` is a 0-based index in id order.

    A shard is a range of ``shard_rows`` consecutive indices. It only bounds task size: edges can cross shards.
    """

    rows: DataFrame
    count: int
    width: int
    shard_rows: int

    @property
    def shard(self) -> Column:
        """The shard id, derived from a row's ``place``."""
        return F.expr(f"place div {self.shard_rows}")


def run_nn_descent(
    nodes: ShardedNodes, degree: int, tolerance: float, max_steps: int
) -> DataFrame:
    """Run NN-descent and return each node's index (``place``) and neighbourhood (``circle``).

    Stops after ``max_steps``, or once the fraction of neighbours replaced in a step falls below ``tolerance``.
    """
    scale = nodes.rows.select(
        F.max(F.array_max(F.transform("embedding", lambda value: F.abs(value))))
    ).first()[0]
    random_neighbours = F.array(
        *(
            F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(max(nodes.count, 1)))
            for seed in range(degree)
        )
    )
    initial_lists = nodes.rows.select(
        "place", F.array_except(random_neighbours, F.array("place")).alias("nearest")
    ).withColumns(
        {
            "scores": F.array_repeat(F.lit(float("-inf")), F.size("nearest")),
            "changed": F.lit(degree),
        }
    )
    graph = IterationCheckpoint(_with_circles(initial_lists, degree))
    for _ in range(max_steps):
        graph.advance(
            partial(_run_descent_step, nodes=nodes, scale=scale, degree=degree)
        )
        if (graph.rows.select(F.avg("changed")).first()[0] or 0) < tolerance * degree:
            break
    return graph.rows.select("place", "circle")


def bar(length: int) -> Column:
    """Return the score threshold for entering a top-k list, or -inf if it has fewer than ``length`` entries."""
    return (
        F.when(F.size("scores") >= length, F.element_at("scores", -1))
        .otherwise(float("-inf"))
        .alias("bar")
    )


def merge_candidates(
    top_k_lists: DataFrame, candidates: DataFrame, part: Column, length: int
) -> DataFrame:
    """Merge the best candidates into the top-k lists, with one task per value of the partition key ``part``."""
    cogrouped = (
        top_k_lists.withColumn("part", part)
        .groupBy("part")
        .cogroup(candidates.withColumn("part", part).groupBy("part"))
    )
    return cogrouped.applyInArrow(
        lambda current, incoming: merge_top_k(
            current.drop_columns("part"), incoming, length
        ),
        top_k_lists.schema,
    )


def top_n_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key with their ``rank``.

    Spark also applies the limit before the shuffle, so hot keys don't cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def _run_descent_step(
    graph: DataFrame, nodes: ShardedNodes, scale: float, degree: int
) -> DataFrame:
    """Compare the members of each neighbourhood pairwise, and merge the resulting candidates into their top-k lists."""
    width = nodes.width
    shard_rows = nodes.shard_rows
    shard = nodes.shard.alias("shard")

    def generate_candidates(neighbourhoods: pa.Table, messages: pa.Table) -> pa.Table:
        candidates = generate_neighbour_candidates(
            neighbourhoods, graph_parcels.unpack_members(messages, width), degree
        )
        return graph_parcels.pack_candidates(candidates, shard_rows)

    def merge_shard(shard_lists: pa.Table, messages: pa.Table) -> pa.Table:
        return merge_top_k(
            shard_lists.drop_columns("shard"),
            graph_parcels.unpack_candidates(messages),
            degree,
        )

    members = _fetch_neighbourhood_members(graph, nodes, scale, degree).groupBy("shard")
    neighbourhoods = graph.select(shard, "circle").groupBy("shard")
    candidates = neighbourhoods.cogroup(members).applyInArrow(
        generate_candidates, graph_parcels.MESSAGE_SCHEMA
    )
    top_k_lists = graph.select(
        shard, "place", "nearest", "scores", F.col("nearest").alias("before")
    )
    merged = (
        top_k_lists.groupBy("shard")
        .cogroup(candidates.groupBy("shard"))
        .applyInArrow(merge_shard, top_k_lists.drop("shard").schema)
    )
    num_changed = F.size(F.array_except("nearest", "before"))
    return _with_circles(
        stage(merged.withColumn("changed", num_changed).drop("before")), degree
    )


def _fetch_neighbourhood_members(
    graph: DataFrame, nodes: ShardedNodes, scale: float, degree: int
) -> DataFrame:
    """Return messages containing the members of each shard's neighbourhoods.

    A vector is sent to a shard once, however many of its neighbourhoods contain it, so hub nodes don't become hot
    keys. A shard receives at most one vector per neighbourhood slot, regardless of the size of the table.
    """
    width = nodes.width
    shard_rows = nodes.shard_rows
    shard = nodes.shard.alias("shard")

    def build_requests(neighbourhoods: pa.Table, vectors: pa.Table) -> pa.Table:
        return graph_parcels.pack_nodes_and_requests(
            neighbourhoods, vectors, width, scale, shard_rows
        )

    neighbourhoods = graph.select(shard, "place", "circle", bar(degree)).groupBy(
        "shard"
    )
    cogrouped = neighbourhoods.cogroup(
        nodes.rows.select(shard, "place", "embedding").groupBy("shard")
    )
    requests = (
        cogrouped.applyInArrow(build_requests, graph_parcels.REQUEST_SCHEMA)
        .repartition("home")
        .sortWithinPartitions("home", "shard")
    )
    return requests.mapInArrow(
        partial(graph_parcels.serve_vector_requests, width),
        graph_parcels.MESSAGE_SCHEMA,
    )


def _with_circles(top_k_lists: DataFrame, degree: int) -> DataFrame:
    """Add each node's neighbourhood, filled up to ``2 * degree`` neighbours with its nearest reverse neighbours."""
    edges = top_k_lists.select(
        "place", F.inline(F.arrays_zip("nearest", "scores"))
    ).toDF("chooser", "place", "score")
    reverse_neighbours = (
        top_n_per_key(edges, "place", [F.desc("score"), "chooser"], 2 * degree)
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "chooser")))["chooser"].alias(
                "choosers"
            )
        )
    )
    neighbours = F.slice(
        F.coalesce(F.array_union("nearest", "choosers"), "nearest"), 1, 2 * degree
    )
    neighbourhood = F.array_append(neighbours, F.col("place")).alias("circle")
    return top_k_lists.join(reverse_neighbours, "place", "left").select(
        *top_k_lists.columns, neighbourhood
    )
