"""Validate and deduplicate a table of embeddings (``vec_id``, ``embedding``) for indexing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup, stage_result


@dataclass(frozen=True)
class Vectors:
    """Valid embeddings, with exact duplicates collapsed into a single node.

    ``usable`` maps each ``vec_id`` to its ``node``, the smallest id with the same embedding.
    ``nodes`` has one row per ``node``, with its ``embedding`` and occurrence count (``copies``).
    """

    usable: DataFrame
    nodes: DataFrame
    count: int
    dimensions: int

    @classmethod
    def prepare(cls, df: DataFrame) -> "Vectors":
        """Drop rows with a null id, and vectors that are null, all zero, or have a null or non-finite component.

        Rows are deduplicated by id, keeping the valid vector that sorts first.
        """
        deduplicated_df = stage_result(
            df.sparkSession, lambda: _deduplicate_embeddings(df)
        )
        nodes = deduplicated_df.filter("vec_id = node").select(
            "embedding", "node", "copies"
        )
        count, dimensions = nodes.select(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        return cls(
            deduplicated_df.select("vec_id", "node"), nodes, count, dimensions or 1
        )


def _deduplicate_embeddings(df: DataFrame) -> DataFrame:
    """Return one row per valid id with its ``node``. The embedding is null except where ``vec_id`` equals ``node``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    grouped_by_id = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    unique_ids_df = stage(grouped_by_id.agg(F.min("embedding").alias("embedding")))
    nodes_df = unique_ids_df.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    joined_df = salted_join(
        unique_ids_df,
        stage_lookup(nodes_df.filter("copies > 1")),
        ["embedding"],
        ["vec_id"],
        "left",
    )
    node = F.coalesce("node", "vec_id")
    return joined_df.select(
        "vec_id",
        node.alias("node"),
        F.when(node == F.col("vec_id"), F.col("embedding")).alias("embedding"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )
