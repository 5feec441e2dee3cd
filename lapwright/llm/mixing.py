"""Weighted mixing of corpus sources, with each source truncated to an exact word budget."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwright.llm.prefix_sums import add_prefix_sum
from lapwright.llm.words import WHITE_SPACE
from lapwright.operators.joins import salted_join
from lapwright.operators.ordering import with_ranks
from lapwright.sources.scratch import stage, stage_lookup

_RESULT_COLUMNS = ("size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    scale: float,
    max_epochs: float,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute how many words to sample from each document (``doc_id``, ``text``, ``source``).

    The total budget is ``scale`` times the corpus size, allocated by the ``weight`` of each ``source``. Sources are
    capped at ``max_epochs`` epochs, and any shortfall is redistributed by weight. Each source contributes full epochs
    first, then documents in hash order until its target, rounded to whole words, is met exactly.

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's budget),
    ``taken`` (words sampled, including repeats) and any ``carry`` columns that don't collide with those names.

    Null or blank texts have size 0, and long texts are counted in full. Null sources and ids are treated as ordinary
    values, and duplicate rows are counted separately. Sources without a positive weight contribute nothing, and
    multiple weights for a source are summed. Empty input returns an empty result. The result is deterministic for a
    given ``seed``, regardless of input partitioning.
    """
    passthrough_cols = [
        name for name in carry if name.lower() not in ("doc_id", *_RESULT_COLUMNS)
    ]
    doc_sizes = stage(
        docs.select(
            "doc_id",
            F.struct("source").alias("origin"),
            F.coalesce(F.regexp_count("text", F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
            F.struct("doc_id", *passthrough_cols).alias("row"),
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        source_sizes.join(source_weights.filter("weight > 0"), "origin", "left").fillna(
            {"weight": 0.0}
        )
    )
    doc_offsets = add_prefix_sum(doc_sizes, "origin", F.col("size"), ["doc_id", "size"])
    joined = salted_join(
        doc_offsets,
        stage_lookup(_add_source_targets(sources, scale, max_epochs)),
        ["origin"],
        ["draw"],
    )

    budget = F.round("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        "size", F.greatest(budget % epoch_size - F.col("before"), F.lit(0))
    )
    sampled_words = (
        F.call_function("div", budget, epoch_size) * F.col("size") + partial_epoch_words
    )
    return joined.withColumn("taken", sampled_words).select(
        "doc_id", *_RESULT_COLUMNS, *(f"row.{name}" for name in passthrough_cols)
    )


def build_mixed_corpus(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build the corpus described by ``mix_sources``, with one row per sampled document copy and all input columns.

    In each source, the copy that exhausts the budget is truncated after its last sampled word. Documents with no
    words are never sampled.
    """
    allocations = mix_sources(
        docs.withColumn("document", F.struct("*")),
        weights,
        scale,
        max_epochs,
        seed,
        ["document"],
    )
    remaining_words = F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias(
        "words"
    )
    copies = allocations.filter("taken > 0").select("document", "size", remaining_words)
    text = F.col("document.text")
    truncated = F.when(
        F.col("words") < F.col("size"),
        _truncate_to_words(text, F.col("words").cast("int")),
    ).otherwise(text)
    return copies.select(
        F.col("document").withField("text", truncated).alias("document")
    ).select("document.*")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources by cycling through ``weight_cycle``, in code point order with nulls last."""
    ranked = with_ranks(
        docs.select("source").distinct(), [], place=[F.asc_nulls_last("source")]
    )
    weight = F.array(*(F.lit(float(value)) for value in weight_cycle))[
        ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _add_source_targets(
    sources: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` by increasing the words per unit weight until the set of capped sources is stable."""
    total_budget = scale * (sources.select(F.sum("source_size")).first()[0] or 0)
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > max_words
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_words_per_weight := (total_budget - (capped_words or 0))
                / uncapped_weight
            )
            <= words_per_weight
        ):
            return sources.select(
                "origin",
                "source_size",
                F.least(max_words, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _truncate_to_words(text: Column, count: Column) -> Column:
    words = F.split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])", count + 1)
    return F.array_join(F.slice(words, 1, count), "")
