"""Approximate nearest neighbour search by inner product, using beam search on a global k-NN graph built by NN-descent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm.graph_descent import ShardedNodes, run_nn_descent, top_n_per_key
from lapwright.llm.graph_walks import run_beam_search
from lapwright.llm.vectors import Vectors
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_ranks
from lapwright.sources.scratch import stage, stage_lookup

_MAX_GATHERED_VALUES = 1 << 24


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph index. ``circles`` maps each node index (``place``) in ``nodes`` to its adjacency list (``circle``)."""

    vectors: Vectors
    nodes: ShardedNodes
    circles: DataFrame
    degree: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        degree: int = 20,
        shard_rows: int = 8192,
        convergence_threshold: float = 0.1,
        max_steps: int = 20,
    ) -> "NeighbourGraph":
        """Index all valid vectors in ``df`` (``vec_id``, ``embedding``). Other columns are ignored.

        Each node is initialised with random neighbours from the whole table. Each iteration joins the graph with
        itself and the vectors to generate two-hop candidates, and keeps the ``degree`` nearest per node. Iteration
        stops when the fraction of neighbours replaced falls below ``convergence_threshold``, or after ``max_steps``.
        A less converged graph requires a wider search but does not reduce recall. Each task processes at most
        ``shard_rows`` nodes, or fewer for high-dimensional vectors.

        Rows are skipped if the id is null or the vector is null, empty, zero or has a null or non-finite component.
        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the valid vector that sorts first.
        Identical vectors share a node. Empty input produces a graph that returns no results.
        """
        vectors = Vectors.prepare(df)
        ranked = with_ranks(vectors.nodes.select("node"), [], rank=["node"])
        indexed_nodes = vectors.nodes.join(ranked, "node").select(
            (F.col("rank") - 1).alias("place"), "node", "embedding"
        )
        shard_rows = max(
            1,
            min(
                shard_rows,
                _MAX_GATHERED_VALUES // ((2 * degree + 1) * vectors.dimensions),
            ),
        )
        nodes = ShardedNodes(
            stage_lookup(indexed_nodes), vectors.count, vectors.dimensions, shard_rows
        )
        return cls(
            vectors,
            nodes,
            stage_lookup(
                run_nn_descent(nodes, degree, convergence_threshold, max_steps)
            ),
            degree,
        )

    def search(
        self,
        query_ids: DataFrame,
        count: int,
        beam: int = 128,
        target_recall: float = 0.93,
    ) -> DataFrame:
        """Find up to ``count`` nearest neighbours of each indexed ``vec_id`` in ``query_ids``, excluding itself.

        Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``, the
        double-precision inner product of the original vectors. Each search starts at the query's own node, and a wider
        ``beam`` improves recall. Entry points are added until a sample of 128 queries reaches ``target_recall`` against
        an exact search of all rows. The exact search is only used to measure recall and never contributes results.
        """
        queries = stage(
            self.vectors.usable.join(query_ids.select("vec_id"), "vec_id", "left_semi")
        )
        top_neighbours = F.slice(F.arrays_zip("nearest", "scores"), 1, count + 1).alias(
            "best"
        )
        node_results = stage_lookup(
            self.walks(queries, count, beam, target_recall).select(
                "node", top_neighbours
            )
        )
        query_results = salted_join(queries, node_results, ["node"], ["vec_id"])
        neighbour_nodes = stage(
            query_results.select("vec_id", F.inline("best")).toDF(
                "query_id", "place", "score"
            )
        )

        vectors_per_node = top_n_per_key(
            self.vectors.usable, "node", ["vec_id"], count + 1
        )
        vec_id_lookup = stage_lookup(
            vectors_per_node.join(self.nodes.rows, "node").select("place", "vec_id")
        )
        candidates = salted_join(
            neighbour_nodes, vec_id_lookup, ["place"], ["query_id"]
        ).filter("vec_id != query_id")
        ranked = top_n_per_key(
            candidates, "query_id", [F.desc("score"), "vec_id"], count
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def walks(
        self, queries: DataFrame, count: int, beam: int, target_recall: float
    ) -> DataFrame:
        """Return the final beam search state for each distinct query ``node``, including the ``explored`` node indices."""
        start_nodes = stage(
            self.nodes.rows.join(queries.select("node").distinct(), "node", "left_semi")
        )
        return run_beam_search(
            start_nodes,
            self.nodes,
            self.circles,
            self.degree,
            count,
            beam,
            target_recall,
        )
