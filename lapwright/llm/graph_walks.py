"""Greedy beam search over a distributed neighbour graph, with all queries advancing in synchronous rounds.

A walk is one query's search state: a row with a top-k list of the best nodes seen so far. Its frontier is the nodes
among the first ``beam`` that haven't been expanded yet. Each round joins the frontiers to the adjacency lists, sends
each query only to the shards that hold the nodes reached, and merges the resulting scores into the lists.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.llm.graph_descent import (
    ShardedNodes,
    bar,
    top_n_per_key,
    merge_candidates,
)
from lapwright.llm.graph_entries import EntryCells
from lapwright.llm.graph_steps import (
    CANDIDATE_SCHEMA,
    score_shard_requests,
    build_shard_requests,
    compute_exact_top_scores,
)
from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import IterationCheckpoint, stage, stage_lookup

MAX_TRIAL_QUERIES = 128

_TASK_VALUES = 1 << 22
_SLOW_FRONTIER_THRESHOLD = 0.1
_INITIAL_CELLS = 16


def run_beam_search(
    query_nodes: DataFrame,
    nodes: ShardedNodes,
    circles: DataFrame,
    degree: int,
    count: int,
    beam: int,
    target_recall: float,
) -> DataFrame:
    """Search from each of ``query_nodes``, a subset of ``nodes``, until every frontier is empty.

    The ``explored`` column lists the nodes that were expanded.

    Whenever the search stalls while the trial queries are below ``target_recall`` for their ``count`` nearest
    neighbours, all walks resume from new entry points, doubling the number of cells probed. Probing every cell finds
    all true neighbours, so the target is always met. The beam width stays fixed, which bounds the size of a walk's
    list and frontier.
    """
    num_queries = query_nodes.count()
    k = min(count + 1, nodes.count)
    empty_array = F.array().cast("array<long>")
    initial_walks = query_nodes.withColumns(
        {
            "nearest": empty_array,
            "scores": empty_array.cast("array<double>"),
            "explored": empty_array,
        }
    )
    if not num_queries:
        return initial_walks
    walks = IterationCheckpoint(
        initial_walks.join(
            F.broadcast(_compute_trial_targets(query_nodes, nodes, k)), "place", "left"
        )
    )
    hits = F.size(
        F.filter(F.slice("scores", 1, k), lambda score: score >= F.col("target"))
    )
    miss_rate_col = F.avg(F.when(F.col("target").isNotNull(), (k - hits) / count))
    beam = min(max(beam, k), nodes.count)
    hops = num_queries
    run_round = partial(
        _run_search_round,
        nodes=nodes,
        circles=circles,
        links=2 * degree + 1,
        queries=num_queries,
    )
    cells, num_probed_cells, entries = None, 0, None
    while True:
        walks.advance(partial(run_round, beam=beam, hops=hops, entries=entries))
        hops, miss_rate = walks.rows.select(
            F.sum(_pending_hops(beam)), miss_rate_col
        ).first()
        is_stalled = (
            miss_rate > 1 - target_recall
            and hops <= _SLOW_FRONTIER_THRESHOLD * num_queries * beam
        )
        if is_stalled and (cells is None or num_probed_cells < len(cells.centres)):
            cells = cells or EntryCells.build(nodes)
            ranks = slice(num_probed_cells, max(2 * num_probed_cells, _INITIAL_CELLS))
            entries = cells.offers(
                walks.rows.select("place", "embedding", bar(beam)), ranks, k
            )
            num_probed_cells = ranks.stop
        elif hops:
            entries = None
        else:
            return walks.rows.drop("target")


def _compute_trial_targets(
    query_nodes: DataFrame, nodes: ShardedNodes, k: int
) -> DataFrame:
    """Return the exact ``k``-th best score as ``target`` for a sample of at most ``MAX_TRIAL_QUERIES`` queries."""
    trial = (
        query_nodes.select("place", "embedding")
        .orderBy(F.xxhash64("place"), "place")
        .limit(MAX_TRIAL_QUERIES)
        .toArrow()
    )
    exact_search = partial(
        compute_exact_top_scores, trial=trial, width=nodes.width, count=k
    )
    exact_scores = nodes.rows.select("embedding").mapInArrow(
        exact_search, "place long, score double"
    )
    return (
        top_n_per_key(exact_scores, "place", [F.desc("score")], k)
        .groupBy("place")
        .agg(F.min("score").alias("target"))
    )


def _frontier(beam: int) -> Column:
    return F.array_except(
        F.array_prepend(F.slice("nearest", 1, beam), F.col("place")), "explored"
    )


def _pending_hops(beam: int) -> Column:
    """Return a walk's frontier size, or its unused beam capacity if the frontier is empty. 0 means it has finished."""
    return F.coalesce(
        F.nullifzero(F.size(_frontier(beam))),
        F.greatest(beam - F.size("nearest"), F.lit(0)),
    )


def _run_search_round(
    walks: DataFrame,
    nodes: ShardedNodes,
    circles: DataFrame,
    links: int,
    queries: int,
    beam: int,
    hops: int,
    entries: DataFrame | None,
) -> DataFrame:
    """Expand all frontiers, and merge the nodes reached and any entry candidates (``entries``) into the top-k lists."""
    num_nodes = nodes.count
    shard_rows = nodes.shard_rows
    max_fanout = beam * links
    max_values = queries * (
        max_fanout + nodes.width * min(max_fanout, math.ceil(num_nodes / shard_rows))
    )
    block = F.pmod(F.xxhash64("place"), F.lit(math.ceil(max_values / _TASK_VALUES)))

    active_walks = walks.filter(_pending_hops(beam) > 0)
    frontier = _frontier(beam)
    walk_states = active_walks.select(
        block.alias("block"),
        "place",
        "embedding",
        bar(beam),
        "nearest",
        frontier.alias("frontier"),
    )
    frontier_nodes = active_walks.select(
        block.alias("block"), F.explode(frontier).alias("via")
    ).distinct()
    cogrouped = walk_states.groupBy("block").cogroup(
        frontier_nodes.join(circles.toDF("via", "circle"), "via").groupBy("block")
    )
    schema = f"place long, embedding {dict(walks.dtypes)['embedding']}, bar double, shard long, wanted array<int>"
    requests = cogrouped.applyInArrow(
        lambda states, adjacency: build_shard_requests(
            states, adjacency, beam, num_nodes, shard_rows
        ),
        schema,
    )

    updated_walks = walks.withColumn("explored", F.concat("explored", frontier))
    max_values_per_shard = hops * links + min(hops, queries) * nodes.width
    candidates = _dispatch_shard_requests(requests, nodes, max_values_per_shard)
    return merge_candidates(
        updated_walks,
        candidates if entries is None else candidates.union(entries),
        block,
        beam,
    )


def _dispatch_shard_requests(
    requests: DataFrame, nodes: ShardedNodes, max_values_per_shard: int
) -> DataFrame:
    """Score the requests against their shards.

    A shard with too many requests for one task is replicated across salt buckets (``lane``) that split its requests.
    """
    width = nodes.width
    shards = nodes.rows.select(nodes.shard.alias("shard"), "place", "embedding")
    keys = ["shard"]
    if max_values_per_shard > _TASK_VALUES:
        requests = stage(requests)
        keys = ["shard", "lane"]
        num_buckets = F.ceil(F.sum(F.size("wanted") + width) / _TASK_VALUES)
        bucket_counts = stage_lookup(
            requests.groupBy("shard").agg(num_buckets.alias("lanes"))
        )
        requests = salted_join(requests, bucket_counts, ["shard"], ["place"])
        requests = requests.withColumn(
            "lane", F.pmod(F.xxhash64("place", "shard"), F.col("lanes"))
        )
        shards = shards.join(bucket_counts, "shard").withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        )
    cogrouped = (
        requests.drop("lanes")
        .groupBy(*keys)
        .cogroup(shards.drop("lanes").groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda shard_requests, shard: score_shard_requests(
            shard_requests, shard, width
        ),
        CANDIDATE_SCHEMA,
    )
