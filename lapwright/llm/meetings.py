"""Prune the pairs of shingle sets to compare within a group, given the edges already found.

Rows have a ``group``, a ``node``, its current ``component`` and its set ``size``. Pages generated from one template
hash to the same buckets without being near duplicates, so comparing all pairs would be quadratic. Counting each page's
unique shingles once gives an upper bound on its overlap with any other page, so pruning causes no false negatives.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup

# Whether two sets are similar, given their intersection size and the sum of their sizes.
SimilarityPredicate = Callable[[Column, Column], Column]

_FEW_STRAYS = 64


def flag_minority_components(df: DataFrame) -> DataFrame:
    """Keep groups with multiple components, and flag rows outside the group's largest component as ``stray``.

    Pairs within the largest component are already connected. Each row also gets ``smallest``, the minimum set size in
    its group, and ``crowded``, whether the group has more than ``_FEW_STRAYS`` minority rows.
    """
    component_stats = df.groupBy("group", "component").agg(
        F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
        F.min("smallest").alias("smallest"),
    )
    multi_component_rows = salted_join(
        df, stage_lookup(group_stats.filter("strays > 0")), ["group"], ["node"]
    )
    flags = {
        "stray": F.col("component") != F.col("largest"),
        "crowded": F.col("strays") > _FEW_STRAYS,
    }
    return stage(multi_component_rows.withColumns(flags).drop("largest", "strays"))


def compute_overlap_bounds(
    flagged: DataFrame, shingle_sets: DataFrame
) -> DataFrame | None:
    """Count the shingles that also occur in another component (``shareable``) for each ``node`` and ``size``.

    Only sets in ``crowded`` groups are counted, so the bound is valid between any two of them but for no other pair.
    Returns None if there is no such group.
    """
    crowded_rows = flagged.filter("crowded")
    if crowded_rows.isEmpty():
        return None
    crowded_sets = stage(
        shingle_sets.join(
            stage_lookup(crowded_rows.select("node").distinct()), "node", "left_semi"
        ).drop("signature")
    )
    occurrences = crowded_sets.select(
        "node", "size", "component", F.explode("shingles").alias("shingle")
    )
    shared = (
        occurrences.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("shared"))
        .filter("shared")
    )
    matched = salted_join(
        occurrences, stage_lookup(shared), ["shingle"], ["node"], "left"
    )
    return stage_lookup(
        matched.groupBy("node", "size").agg(F.count("shared").alias("shareable"))
    )


def assign_bucket_join_roles(
    flagged: DataFrame, bounds: DataFrame | None, is_similar: SimilarityPredicate
) -> DataFrame:
    """Assign roles as ``assign_join_roles`` does, for the groups that ``bounds`` was computed from.

    A set is pruned from a ``crowded`` group if it cannot reach the threshold even with the group's smallest set.
    """
    if bounds is None:
        return _add_role_columns(flagged, F.col("stray"))
    could_match = is_similar(F.col("shareable"), F.col("size") + F.col("smallest"))
    return _choose_join_roles(
        flagged.join(bounds, ["node", "size"], "left").filter(
            ~F.col("crowded") | could_match
        ),
        is_similar,
    )


def assign_join_roles(
    flagged: DataFrame, bounds: DataFrame | None, is_similar: SimilarityPredicate
) -> DataFrame:
    """Assign rows to the probe side (``visits``) and build side (``hosts``) of each group's self-join.

    Every pair is compared unless it is already connected or pruned. Any new edge has a minority row (``stray``) as an
    endpoint. Its smaller set is also an anchor: a set whose overlap bound allows a match with a set of equal size.
    So it is enough to probe with either the minority rows or the anchors, whichever are fewer in the group.
    """
    if bounds is None:
        return _add_role_columns(flagged, F.col("stray"))
    return _choose_join_roles(
        flagged.join(bounds, ["node", "size"], "left"), is_similar
    )


def _choose_join_roles(df: DataFrame, is_similar: SimilarityPredicate) -> DataFrame:
    is_anchor = is_similar(F.coalesce("shareable", "size"), 2 * F.col("size"))
    groups = df.groupBy("group").agg(
        (F.count_if(is_anchor) < F.count_if("stray")).alias("few_anchors")
    )
    joined = salted_join(
        df, stage_lookup(groups.filter("few_anchors")), ["group"], ["node"], "left"
    )
    return _add_role_columns(
        joined, F.when(F.col("few_anchors"), is_anchor).otherwise(F.col("stray"))
    )


def _add_role_columns(df: DataFrame, visits: Column) -> DataFrame:
    with_roles = df.withColumns({"visits": visits, "hosts": F.lit(True)})
    return with_roles.drop(
        "few_anchors", "stray", "crowded", "smallest", "size", "shareable"
    )
