"""Bin-pack document pieces into as few training sequences as possible, without splitting any piece."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm.packing_plan import MAX_PRICING_ROUNDS, Layout, plan_layouts
from lapwright.llm.prefix_sums import add_prefix_sum
from lapwright.sources.literal import create_literal_df
from lapwright.sources.scratch import stage

_SLOT_SCHEMA = "length long, first_piece long, pieces long, per_sequence long, first_sequence long, first_offset long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    small_piece_ratio: float = 0.25,
    num_groups: int = 256,
    max_pricing_rounds: int = MAX_PRICING_ROUNDS,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, contiguous from 0.

    The corpus is aggregated into a length histogram, from which ``plan_layouts`` computes a global packing plan. Each
    piece is then mapped to a slot by its rank among pieces of the same length. The sizes of the histogram and plan
    depend only on ``capacity`` and ``num_groups``, and ranking is distributed across tasks even when lengths are
    skewed. The plan is optimised for at most ``max_pricing_rounds`` rounds. Reaching that limit is logged and may
    reduce packing efficiency, but never drops a piece.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows get
    separate slots. Pieces of equal length are ordered by a hash of ``doc_id`` and ``piece``, which may be null. Empty
    input returns an empty result. Raises ValueError if a length is null or outside 1 to ``capacity``;
    ``tokenize_and_chunk`` never produces such lengths.
    """
    staged_pieces = stage(
        pieces.drop("sequence_id", "offset").select(
            F.col("length").cast("long"),
            F.xxhash64("doc_id", "piece").alias("draw"),
            F.struct("*").alias("row"),
        )
    )
    histogram = dict(
        staged_pieces.groupBy(
            F.when(F.col("length").between(1, capacity), F.col("length"))
        )
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    layouts = plan_layouts(
        histogram, capacity, small_piece_ratio, num_groups, max_pricing_rounds
    )
    slots = create_literal_df(
        staged_pieces.sparkSession, _build_slots(layouts), _SLOT_SCHEMA
    )

    rank_in_slot = F.col("before") - F.col("first_piece")
    candidates = add_prefix_sum(staged_pieces, "length", F.lit(1), []).join(
        F.broadcast(slots), "length"
    )
    return candidates.filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    ).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences, along with the pieces' start ``offsets``.

    Rows are not deduplicated, and pieces with the same offset are ordered by ``ids``. A null ``ids`` value makes the
    whole sequence's ``ids`` null. Other columns are ignored, and empty input returns an empty result.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _build_slots(layouts: list[Layout]) -> list[dict[str, int]]:
    """Map consecutive rank ranges of each piece length to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for num_sequences, contents in layouts:
        offset = 0
        for length, count in contents:
            slots.append(
                {
                    "length": length,
                    "first_piece": assigned_counts[length],
                    "pieces": num_sequences * count,
                    "per_sequence": count,
                    "first_sequence": next_sequence_id,
                    "first_offset": offset,
                }
            )
            assigned_counts[length] += num_sequences * count
            offset += length * count
        next_sequence_id += num_sequences
    return slots
