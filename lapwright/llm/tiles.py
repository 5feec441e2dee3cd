"""Tiled pairwise comparison within groups of any size, without materializing pairs or sending a large group to one task."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage_lookup


def compare_in_tiles(
    rows: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    load: Column,
) -> DataFrame:
    """Compare every probe row (``visits``) with every build row (``hosts``) in the same ``group``.

    Each such pair is covered by exactly one call of ``compare``. Both sides of a group are hash-partitioned by
    ``node`` into chunks whose ``load`` sums to about 1. Each combination of a probe chunk and a build chunk forms
    one tile, and tiles are distributed across the cluster.
    """
    chunk_count_aggs = {
        side: F.ceil(F.sum(F.when(F.col(side), load))).alias(f"{side}_chunks")
        for side in ("visits", "hosts")
    }
    chunk_counts = stage_lookup(
        rows.groupBy("group").agg(*chunk_count_aggs.values()).dropna()
    )

    def assign_tiles(side: str, other_side: str) -> Column:
        own_chunk = F.pmod(F.xxhash64("node", "group"), F.col(f"{side}_chunks"))

        def build_assignment(other_chunk: Column) -> Column:
            chunk_ids = {side: own_chunk, other_side: other_chunk}
            tile_id = chunk_ids["visits"] * F.col("hosts_chunks") + chunk_ids["hosts"]
            return F.struct(
                tile_id.alias("tile"), F.lit(side == "visits").alias("visiting")
            )

        return F.transform(
            F.when(
                F.col(side), F.sequence(F.lit(0), F.col(f"{other_side}_chunks") - 1)
            ),
            build_assignment,
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        probe_rows = tile.filter(tile["visiting"])
        build_rows = tile.filter(pc.invert(tile["visiting"]))
        return (
            compare(probe_rows, build_rows)
            if len(probe_rows) and len(build_rows)
            else pa.table({})
        )

    assignments = F.flatten(
        F.array_compact(
            F.array(assign_tiles("visits", "hosts"), assign_tiles("hosts", "visits"))
        )
    )
    with_chunk_counts = salted_join(rows, chunk_counts, ["group"], ["node"])
    tiled_rows = with_chunk_counts.select(
        *rows.drop("visits", "hosts").columns, F.inline(assignments)
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing by size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled_rows.repartition(num_partitions, "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(compare_tile, schema)
    )
