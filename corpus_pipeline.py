"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except
the last preserve the document schema. This module is part of ``lapwright.llm``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwright.llm import queries
from lapwright.llm.minhash import drop_near_duplicates
from lapwright.llm.mixing import assign_cyclic_weights, build_mixed_corpus
from lapwright.llm.quality import filter_accepted_documents
from lapwright.llm.suffix_dedup import deduplicate_passages
from lapwright.session import start_session
from lapwright.sources.paths import require_no_input_overlap
from lapwright.sources.scratch import scratch_path, scratch_scope
from lapwright.sources.tables import source_path, write_table

_INPUT_TABLES = ("documents", "labels")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table.

    Scores depend only on the text, so duplicate rows get the same result. Null text is scored as an empty string,
    and a score of exactly 0.5 is accepted.
    """
    return filter_accepted_documents(docs, queries.quality_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id. Rows without id or words stay."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text, and drop documents left empty as a result.

    Duplicate rows are treated like any other repeated passage. Null text stays null, and ``n_chars`` is recomputed.
    """
    return _recompute_n_chars(deduplicate_passages(docs))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, returning one row per sampled copy with its original id.

    Documents with no words are dropped, duplicate rows count separately, and the sampling order is hash-based.
    ``n_chars`` is recomputed because the last copy may be truncated.
    """
    weights = assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _recompute_n_chars(
        build_mixed_corpus(docs, weights, queries.MIX_SCALE, queries.MAX_EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicates, into 2,048-token sequences. Null text is one EOS token."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    There is no limit on text length, extra columns pass through to the last stage unchanged, and empty input
    produces empty output.
    """
    return _run_stages(spark, sf_dir, STAGES)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the training sequences with their token ids as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables_dir")
    parser.add_argument("output_path")
    args = parser.parse_args(argv)
    spark = start_session()
    require_no_input_overlap(
        spark,
        args.output_path,
        *(source_path(args.tables_dir, name) for name in _INPUT_TABLES)
    )
    with scratch_scope(spark):
        mixed_docs = _run_stages(spark, args.tables_dir, STAGES[:-1])
        write_table(queries.build_packed_sequences(mixed_docs), args.output_path)


def _run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    """Run the stages in order, deleting each stage's intermediate tables as soon as its output is written."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in stages:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage_fn(spark, docs, sf_dir), path)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
