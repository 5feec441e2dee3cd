"""Five common filters for training text, computed as flags without dropping rows, and manual labels to evaluate them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwright.llm.words import WHITE_SPACE
from lapwright.operators.joins import salted_join
from lapwright.sources.scratch import stage, stage_lookup

FILTER_FLAGS = ("is_short", "is_repetitive", "is_shouting", "has_symbols", "is_copy")


@dataclass(frozen=True)
class TextFilterConfig:
    """Thresholds for the text filters. ``symbols`` is a regular expression matching disallowed symbols."""

    fewest_words: int = 50
    least_distinct_percent: int = 65
    most_capitals_percent: int = 5
    symbols: str = "[#$%&*|]"


def compute_filter_flags(
    docs: DataFrame, config: TextFilterConfig = TextFilterConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source`` and the ``FILTER_FLAGS`` columns for each row, computed from its full ``text``.

    ``is_short`` checks the word count, ``is_repetitive`` the case-sensitive share of distinct words, and ``is_shouting``
    the share of code points in A to Z. ``is_copy`` is set if any row with a smaller id has the same text.

    Null text is treated as empty, and flags are never null. Rows with the same id are not duplicates of each other,
    and rows with a null id are excluded from duplicate detection. Other columns are ignored, and empty input gives
    empty output. The text itself is never shuffled.
    """
    text = F.col("text")
    word_count = F.size("words").cast("long")
    texts = docs.select("doc_id", "source", F.coalesce(text, F.lit("")).alias("text"))
    distinct_word_count = F.size(F.array_distinct("words")).cast("long")
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flagged = stage(
        texts.withColumn(
            "words", F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)
        ).select(
            "doc_id",
            "source",
            (word_count < config.fewest_words).alias("is_short"),
            (
                100 * distinct_word_count < config.least_distinct_percent * word_count
            ).alias("is_repetitive"),
            (
                100 * uppercase_count
                > config.most_capitals_percent * F.length(text).cast("long")
            ).alias("is_shouting"),
            text.rlike(config.symbols).alias("has_symbols"),
            F.unhex(F.sha2(text, 256)).alias("content"),
        )
    )
    id_range_by_hash = flagged.groupBy("content").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_hashes = stage_lookup(
        id_range_by_hash.filter(F.col("first") < F.col("last")).drop("last")
    )
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    joined = salted_join(flagged, duplicate_hashes, ["content"], ["doc_id"], "left")
    return joined.withColumn("is_copy", is_copy).select(
        "doc_id", "source", *FILTER_FLAGS
    )


def with_manual_labels(flags: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_toxic``: whether any label of the ``doc_id`` has a ``quality`` or ``toxic`` of 1.

    Both are null for unlabelled documents. Labels are aggregated per document first, so the join does not fan out.
    """
    label_aggs = [
        F.bool_or(F.col("quality") == 1).alias("is_good"),
        F.bool_or(F.col("toxic") == 1).alias("is_toxic"),
    ]
    doc_labels = stage_lookup(labels.groupBy("doc_id").agg(*label_aggs))
    unlabelled = flags.drop("is_good", "is_toxic")
    return salted_join(unlabelled, doc_labels, ["doc_id"], unlabelled.columns, "left")
